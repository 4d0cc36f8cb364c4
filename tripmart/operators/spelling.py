"""An exact edit-distance join that avoids comparing all pairs of names.

Names are only compared within small buckets. In an oversized bucket, each name is split into
``max_edits + 2`` segments, so any allowed misspelling leaves two segments intact, shifted by a few
characters at most. The hash of such a segment pair, its signature, is the key of a smaller bucket.
If that bucket is also oversized, as with the branches of a chain, the remainder of each name is
split the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement, pairwise, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.grids import (
    grid_cell,
    explode_cells_in_range,
    with_spatial_coordinates,
)
from tripmart.operators.groups import union_by_name
from tripmart.operators.proximity import find_nearest_match
from tripmart.workspace import materialize, materialize_if_nonempty

# Up to this bucket size, pairwise comparison is cheaper than generating signatures.
NAMES_PER_BUCKET = 200
# Longer names are too expensive to compare once per shared signature.
LONG_NAME_LENGTH = 200

# Returned by Spark's levenshtein when the edit distance exceeds the threshold.
_TOO_MANY_EDITS = -1


class _Alignment(NamedTuple):
    """The indices of two intact segments, their shifts, and the change in the name's length."""

    first: int
    second: int
    first_shift: int = 0
    second_shift: int = 0
    growth: int = 0


def find_similar_names(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    on: Sequence[str] = (),
    max_edits: int = 2,
) -> DataFrame:
    """Return distinct pairs of names that match on ``on`` and differ by 1 to ``max_edits`` edits.

    ``edits`` is the Levenshtein distance: an edit inserts, deletes or replaces one code point. Pass
    the smaller table as ``left``, since that side is exploded for every possible shift.
    """
    alignments = _enumerate_alignments(max_edits)
    unshifted = {
        _Alignment(alignment.first, alignment.second) for alignment in alignments
    }
    # The signature hashes the other join keys and comes first, because numbers sort fastest.
    bucket_keys = ["signature", *on]
    num_segments = max_edits + 2
    probes = _init_signatures(left, left_col, on).withColumn(
        "left_letters", _char_bitmask(left_col)
    )
    index = _init_signatures(right, right_col, on).withColumn(
        "right_letters", _char_bitmask(right_col)
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    should_split = (F.count("*") > NAMES_PER_BUCKET) & (
        F.max(F.length("rest")) >= num_segments
    )

    def find_candidate_pairs(probes: DataFrame, index: DataFrame) -> DataFrame:
        # Force a sort-merge join: Spark underestimates the exploded index and would broadcast it.
        pairs = probes.join(index.hint("merge"), bucket_keys)
        return pairs.where(
            _edit_distance_lower_bound("left_letters", "right_letters") <= max_edits
        )

    def select_rows_to_split(df: DataFrame, oversized_buckets: DataFrame) -> DataFrame:
        # Fix the partition count, or AQE would coalesce the splitting into one or two tasks.
        repartitioned = df.join(
            oversized_buckets, bucket_keys, "left_semi"
        ).repartition(num_partitions, "signature", "rest")
        return materialize(repartitioned.distinct())

    candidates = []
    while True:
        buckets = index.groupBy(bucket_keys).agg(should_split.alias("crowded"))
        oversized_buckets = materialize_if_nonempty(buckets.where("crowded"))
        if oversized_buckets is None:
            candidates.append(find_candidate_pairs(probes, index))
            break
        unsplit_index = materialize(
            index.join(oversized_buckets, bucket_keys, "left_anti").drop("rest")
        )
        candidates.append(find_candidate_pairs(probes, unsplit_index))
        probes, index = (
            _explode_signatures(
                select_rows_to_split(df, oversized_buckets),
                side_alignments,
                num_segments,
            )
            for df, side_alignments in ((probes, alignments), (index, unshifted))
        )

    edit_distance = F.levenshtein(left_col, right_col, max_edits)
    return (
        union_by_name(pairs.select(*on, left_col, right_col) for pairs in candidates)
        .where(F.col(left_col) != F.col(right_col))
        .where(
            (F.length(left_col) > LONG_NAME_LENGTH) | (edit_distance != _TOO_MANY_EDITS)
        )
        .distinct()
        # Filter with explode, because Spark would push a plain filter down below the distinct.
        .withColumn(
            "edits", F.explode(F.array_remove(F.array(edit_distance), _TOO_MANY_EDITS))
        )
    )


def find_nearby_misspellings(
    places: DataFrame, other_places: DataFrame, radius_km: float, max_edits: int = 2
) -> DataFrame:
    """For each place, find slightly different names among ``other_places`` within the radius.

    Both tables have ``id``, ``name_key``, ``latitude`` and ``longitude``. Returns the place's
    ``id`` and ``name_key``, the ``other_name``, the nearest place with that name as ``other_id``,
    and the ``edits``. Distinct names are matched per grid cell before positions are compared.
    """
    cell_size_km = 4 * radius_km
    places = with_spatial_coordinates(places).withColumn(
        "cell", grid_cell(cell_size_km)
    )
    other_places = other_places.select(
        "id", F.col("name_key").alias("other_name"), "latitude", "longitude"
    )
    others_by_cell = explode_cells_in_range(
        with_spatial_coordinates(other_places), radius_km, cell_size_km
    )
    name_pairs = find_similar_names(
        places, others_by_cell, "name_key", "other_name", ["cell"], max_edits
    )

    match_keys = ["other_name", "latitude", "longitude"]
    candidates = materialize(
        places.join(name_pairs, ["cell", "name_key"]).select(
            "id", "name_key", "edits", *match_keys
        )
    )
    nearest_matches = find_nearest_match(
        candidates, other_places, ["other_name"], radius_km
    )
    return candidates.join(
        nearest_matches.withColumnRenamed("id", "other_id"), match_keys
    ).select("id", "name_key", "other_name", "other_id", "edits")


def _init_signatures(df: DataFrame, name_col: str, on: Sequence[str]) -> DataFrame:
    initial_columns = {"rest": F.col(name_col), "signature": F.xxhash64(F.lit(0), *on)}
    return df.select(*on, name_col).distinct().withColumns(initial_columns)


def _char_bitmask(name_col: str) -> Column:
    """Return a bitmask of a name's characters, indexed by code point modulo 64."""
    zero, one = (F.lit(number).cast("long") for number in (0, 1))
    return F.aggregate(
        F.split(name_col, ""),
        zero,
        lambda acc, char: acc.bitwiseOR(
            F.call_function("shiftleft", one, F.ascii(char))
        ),
    )


def _edit_distance_lower_bound(left_mask_col: str, right_mask_col: str) -> Column:
    """Return a cheap lower bound: each character missing from the other name requires an edit."""
    left = F.col(left_mask_col)
    right = F.col(right_mask_col)
    return F.greatest(F.bit_count(left), F.bit_count(right)) - F.bit_count(
        left.bitwiseAND(right)
    )


def _enumerate_alignments(max_edits: int) -> set[_Alignment]:
    segments = range(max_edits + 2)
    alignments = set()
    for edited in combinations_with_replacement(segments, max_edits):
        intact = [segment for segment in segments if segment not in edited][:2]
        for length_deltas in product((-1, 0, 1), repeat=max_edits):
            shifts = (
                sum(
                    delta
                    for segment, delta in zip(edited, length_deltas)
                    if segment < intact_segment
                )
                for intact_segment in intact
            )
            alignments.add(_Alignment(*intact, *shifts, sum(length_deltas)))
    return alignments


def _explode_signatures(
    df: DataFrame, alignments: Iterable[_Alignment], num_segments: int
) -> DataFrame:
    """Explode each row per alignment, moving its two segments from ``rest`` into ``signature``."""
    text = F.col("rest")
    original_length = F.length(text) - F.col("growth")
    bounds = [
        (original_length * (F.col(segment) + offset) / num_segments).cast("int")
        + F.col(f"{segment}_shift")
        for segment in ("first", "second")
        for offset in (0, 1)
    ]
    prefix, first, middle, second, suffix = (
        F.substring(text, start + 1, end - start)
        for start, end in pairwise([F.lit(0), *bounds, F.length(text)])
    )
    updated_columns = {
        "signature": F.xxhash64(
            "signature", original_length, "first", "second", first, second
        ),
        "rest": F.concat(prefix, middle, suffix),
    }
    alignment_array = F.expr(
        f"array({', '.join(str(tuple(alignment)) for alignment in sorted(alignments))})"
    )
    exploded = df.select("*", F.inline(alignment_array).alias(*_Alignment._fields))
    return exploded.withColumns(updated_columns).select(df.columns)
