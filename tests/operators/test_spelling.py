from __future__ import annotations

import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_final_plan, create_df
from tripmart.operators.spelling import find_nearby_misspellings, find_similar_names


@cache
def edits(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    substitution_cost = edits(one[1:], other[1:]) + (one[0] != other[0])
    return min(substitution_cost, edits(one[1:], other) + 1, edits(one, other[1:]) + 1)


@pytest.mark.parametrize("names_per_bucket", [0, 2, 200])
@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_similar_names_match_brute_force(
    spark, monkeypatch, max_edits, names_per_bucket
):
    monkeypatch.setattr(
        "tripmart.operators.spelling.NAMES_PER_BUCKET", names_per_bucket
    )
    rng = random.Random(7)
    alphabet = "abé🎒 "

    def add_typos(name: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", *alphabet])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    known_names = {
        "".join(rng.choices(alphabet, k=length)) for length in [*range(1, 15)] * 3
    }
    typed_names = {add_typos(name) for name in sorted(known_names) for _ in range(8)}
    matches_df = find_similar_names(
        create_df(spark, "typed string", zip(typed_names)),
        create_df(spark, "known string", zip(known_names)),
        "typed",
        "known",
        max_edits=max_edits,
    )
    pairs = (
        (typed, known, edits(typed, known))
        for typed in typed_names
        for known in known_names
    )
    assert_same_rows(matches_df, [pair for pair in pairs if 1 <= pair[2] <= max_edits])


def test_common_prefix_does_not_explode_candidate_pairs(spark):
    """Blocking on the shared prefix alone would produce 400 million candidate pairs."""
    name = F.concat(
        F.lit("warung sederhana "), F.md5(F.col("id").cast("string")).substr(1, 14)
    )
    known_df = spark.range(20_000).select(name.alias("known"))
    typed_df = known_df.select(F.concat("known", F.lit("x")).alias("typed"))
    matches_df = find_similar_names(typed_df, known_df, "typed", "known")
    assert_same_rows(matches_df.groupBy("edits").count(), [(1, 20_000)])


def test_name_segments_are_not_broadcast(spark):
    """Spark estimates size from the stored names, but there are 100 times as many segments."""
    name = F.md5(F.col("id").cast("string")).substr(1, 15)
    known_df = spark.range(1000).select(
        (F.col("id") % 2).alias("town"), name.alias("known")
    )
    typed_df = known_df.select("town", F.concat("known", F.lit("x")).alias("typed"))
    matches_df = find_similar_names(
        typed_df, known_df, "typed", "known", ["town"], max_edits=3
    )
    assert "Broadcast" not in get_final_plan(matches_df)
    assert_same_rows(matches_df.groupBy("edits").count(), [(1, 1000)])


def test_long_names_are_compared_without_truncation(spark):
    prefix = "pantai " * 5000
    left = create_df(spark, "one string", [(prefix + "biru",)])
    right = create_df(spark, "other string", [(prefix + "baru",), (prefix + "emas",)])
    assert_same_rows(
        find_similar_names(left, right, "one", "other"),
        [(prefix + "biru", prefix + "baru", 1)],
    )


def test_misspellings_match_only_within_radius(spark):
    schema = "id long, name_key string, latitude double, longitude double"
    places_df = create_df(
        spark,
        schema,
        [(1, "blue cove", -6.0, 179.999), (2, "blue cove", -6.01, 179.999)],
    )
    nearby_df = create_df(
        spark,
        schema,
        [(8, "blue cave", -6.0, -179.999), (9, "blue cove", -6.0, 179.999)],
    )
    assert_same_rows(
        find_nearby_misspellings(places_df, nearby_df, 0.5),
        [(1, "blue cove", "blue cave", 8, 1)],
    )
