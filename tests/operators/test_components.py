from __future__ import annotations

import random
from itertools import pairwise

from tests.support import assert_same_rows, brute_force_groups, create_df
from tripmart.operators.components import with_connected_components
from tripmart.session import overridden


def test_chains_stars_and_cycles_across_many_blocks_match_brute_force(
    spark, small_blocks
):
    rng = random.Random(8)
    ids = rng.sample(range(-5000, 5000), 900)
    chain_ids = ids[:400]
    star_ids = ids[400:600]
    other_ids = ids[600:]
    edges = [*pairwise(chain_ids), *((star_ids[0], id_) for id_ in star_ids)]
    edges += [(rng.choice(other_ids), rng.choice(other_ids)) for _ in range(150)] * 2
    rng.shuffle(edges)
    components_df = with_connected_components(
        create_df(spark, "id long", zip(ids)), create_df(spark, "a long, b long", edges)
    )
    assert_same_rows(components_df, brute_force_groups(ids, edges))


def test_supports_string_ids(spark):
    ids = ["é", "z", "B", "a", "🎒"]
    edges = [("é", "z"), ("🎒", "é"), ("a", "a")]
    components_df = with_connected_components(
        create_df(spark, "id string", zip(ids)),
        create_df(spark, "a string, b string", edges),
    )
    assert_same_rows(components_df, brute_force_groups(ids, edges))


def test_edges_in_small_partitions_are_merged_in_full_blocks(spark, monkeypatch):
    monkeypatch.delattr("tripmart.operators.components._large_star")
    edges_df = spark.range(99).selectExpr("id AS a", "id + 1 AS b")
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        components_df = with_connected_components(spark.range(100), edges_df)
    assert_same_rows(components_df, [(id_, 0, 100) for id_ in range(100)])
