"""Joins for building star schemas.

Input tables get no broadcast hints: Spark broadcasts a side when its runtime size allows, and
otherwise shuffles and splits skewed keys.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.groups import union_by_name
from tripmart.session import get_block_rows
from tripmart.workspace import materialize_if_nonempty

MAX_TILED_KEYS = 100_000


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Join two DataFrames and keep all columns, adding suffixes to overlapping column names."""
    common_columns = set(left.columns) & set(right.columns)
    left_renames, right_renames = (
        {name: name + suffix for name in common_columns} for suffix in suffixes
    )
    left = left.withColumnsRenamed(left_renames)
    right = right.withColumnsRenamed(right_renames)
    columns = left.columns + right.columns
    if duplicates := sorted({name for name in columns if columns.count(name) > 1}):
        raise ValueError(
            f"Suffixes {suffixes} leave columns ambiguous: {', '.join(duplicates)}"
        )
    left_key = left_renames.get(left_on, left_on)
    right_key = right_renames.get(right_on, right_on)
    return left.join(right, F.col(left_key) == F.col(right_key), how)


def filter_by_foreign_key(
    df: DataFrame, foreign_key: str, target: DataFrame
) -> DataFrame:
    """Return the rows whose ``foreign_key`` matches an ``id`` in ``target``."""
    ids = target.select(F.col("id").alias("_id"))
    return df.join(ids, F.col(foreign_key) == F.col("_id"), "left_semi")


def filter_referenced_members(
    members: DataFrame, bridge: DataFrame, foreign_key: str
) -> DataFrame:
    """Return the members whose ``id`` is referenced by ``foreign_key`` in the ``bridge`` table."""
    return filter_by_foreign_key(
        members, "id", bridge.select(F.col(foreign_key).alias("id")).distinct()
    )


def flatten_lookups(
    df: DataFrame, lookups: Mapping[str, tuple[DataFrame, str]], how: str = "inner"
) -> DataFrame:
    """Add names from lookup tables; ``lookups`` maps each foreign key to a table and output column.

    Rows with a null or unmatched key are dropped by default. With ``how="left"`` their name is null.
    """
    for foreign_key, (lookup, output_column) in lookups.items():
        names = lookup.select(
            F.col("id").alias(foreign_key), F.col("name").alias(output_column)
        )
        df = df.join(names, foreign_key, how)
    return df


def join_child_tables(
    parents: DataFrame, key: str, children: Sequence[tuple[DataFrame, str]]
) -> DataFrame:
    """Join ``parents``, unique on ``key``, to each child table with an ``inner`` or ``left`` join.

    A key's output size is the product of its child row counts, so it can be huge even when Spark
    detects no skew in the inputs. The most skewed keys are salted: each child is sliced by row hash,
    and every combination of slices (a tile) is joined separately. Other keys form a single tile.
    """
    slice_counts = _plan_skewed_key_slices(key, [child for child, _ in children])
    if slice_counts is None:
        return reduce(
            lambda acc, child: acc.join(child[0], key, child[1]), children, parents
        )

    salt_columns = [f"_slice_{i}" for i in range(len(children))]

    def with_salt_columns(df: DataFrame, hashed_salt_column: str | None) -> DataFrame:
        row_hash = F.hash(*df.columns)
        df = df.join(F.broadcast(slice_counts), key, "left")
        for i, salt_column in enumerate(salt_columns):
            num_slices = F.coalesce(F.col("_slices")[i], F.lit(1))
            all_salts = F.explode(F.sequence(F.lit(0), num_slices - 1))
            df = df.withColumn(
                salt_column,
                (
                    F.pmod(row_hash, num_slices)
                    if salt_column == hashed_salt_column
                    else all_salts
                ),
            )
        return df

    joined = with_salt_columns(parents, None)
    for i, (child, how) in enumerate(children):
        salted_child = (
            with_salt_columns(child, salt_columns[i])
            .drop("_slices")
            .withColumn("_found", F.lit(True))
        )
        # Pin the partition count: adaptive execution only sees the small inputs and would coalesce tiles.
        salted_child = salted_child.repartition(
            _get_shuffle_partitions(parents), key, *salt_columns
        ).hint("merge")
        # An empty slice must not produce an unmatched row if the child has rows in other slices.
        is_valid = F.col("_found") | F.coalesce(F.col("_slices")[i] == 1, F.lit(True))
        joined = (
            joined.join(salted_child, [key, *salt_columns], how)
            .where(is_valid)
            .drop("_found")
        )
    return joined.drop("_slices", *salt_columns)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _plan_skewed_key_slices(
    key: str, children: Sequence[DataFrame]
) -> DataFrame | None:
    """Return each skewed key's per-child ``_slices`` counts, for about one block of rows per tile."""
    rows_per_tile = get_block_rows(children[0].sparkSession)
    child_indices = range(len(children))
    child_keys = union_by_name(
        children[n].select(key, F.lit(n).alias("child")) for n in child_indices
    )
    sizes = F.array(
        *(
            F.greatest(F.count_if(F.col("child") == n), F.lit(1.0))
            for n in child_indices
        )
    )
    skewed_keys = (
        child_keys.dropna(subset=key)
        .groupBy(key)
        .agg(sizes.alias("sizes"))
        .withColumn(
            "output", reduce(operator.mul, (F.col("sizes")[n] for n in child_indices))
        )
        .where(F.col("output") > rows_per_tile)
    )
    # Smaller children are not sliced, and larger ones share the tile's remaining row budget equally.
    sorted_sizes = F.sort_array("sizes")
    row_budget = F.lit(rows_per_tile)
    slice_sizes = [F.lit(1.0)]
    for i in child_indices:
        slice_sizes.append(F.pow(row_budget, 1 / (len(children) - i)))
        row_budget = row_budget / sorted_sizes[i]
    slice_counts = F.transform(
        "sizes", lambda size: F.ceil(size / F.greatest(*slice_sizes)).cast("int")
    )
    # The limit caps the broadcast size. Remaining keys are joined unsalted, with the same result.
    top_skewed_keys = skewed_keys.orderBy(F.desc("output")).limit(MAX_TILED_KEYS)
    return materialize_if_nonempty(
        top_skewed_keys.select(key, slice_counts.alias("_slices"))
    )
