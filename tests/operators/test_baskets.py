from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCASTS,
    assert_matches_statement,
    assert_same_rows,
    get_final_plan,
    create_df,
    get_shuffle_stats,
    write_source,
)
from tripmart.analytics.network import co_visited_destinations
from tripmart.operators.baskets import (
    _Baskets,
    find_frequent_triples,
    find_similar_items,
)
from tripmart.session import overridden
from tripmart.workspace import materialize


@pytest.fixture(scope="module")
def baskets():
    """Return short baskets, overlapping long baskets and duplicates of one long basket."""
    rng = random.Random(2)
    short_baskets = [rng.choices(range(25), k=rng.randint(1, 6)) for _ in range(80)]
    long_baskets = [rng.sample(range(60), size) for size in (55, 50, 30, 20, 12, 12)]
    return [
        *short_baskets,
        *long_baskets,
        long_baskets[3],
        long_baskets[3],
        [None, 1, 1],
    ]


@pytest.fixture(scope="module")
def rows(spark, baskets):
    pairs = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return create_df(spark, "cart long, thing long", [*pairs, (None, 1), (None, 2)])


@pytest.mark.parametrize("short_basket_rows", [1, 8, 100])
def test_similar_items_match_brute_force(rows, baskets, short_basket_rows):
    baskets_by_item = defaultdict(set)
    for basket_id, items in enumerate(baskets):
        for item in set(items) - {None}:
            baskets_by_item[item].add(basket_id)
    expected = []
    for item, item_baskets in baskets_by_item.items():
        ranked = sorted(
            (
                -len(item_baskets & other_baskets) / len(item_baskets | other_baskets),
                other,
                len(item_baskets & other_baskets),
            )
            for other, other_baskets in baskets_by_item.items()
            if other != item and len(item_baskets & other_baskets) >= 2
        )
        for rank, (neg_similarity, other, shared_count) in enumerate(ranked[:3], 1):
            expected.append((item, rank, other, shared_count, -neg_similarity))
    result_df = find_similar_items(
        rows,
        "cart",
        "thing",
        partners=3,
        min_shared=2,
        short_basket_rows=short_basket_rows,
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("short_basket_rows", [1, 8, 100])
def test_frequent_triples_match_brute_force(rows, baskets, short_basket_rows):
    counts = Counter(
        triple
        for items in baskets
        for triple in combinations(sorted(set(items) - {None}), 3)
    )
    result_df = find_frequent_triples(
        rows, "cart", "thing", min_shared=4, short_basket_rows=short_basket_rows
    )
    assert_same_rows(
        result_df, [(list(triple), n) for triple, n in counts.items() if n >= 4]
    )


def test_huge_baskets_avoid_pair_explosion(spark):
    """Enumerating all item pairs in these two baskets would produce ten billion rows."""
    num_items = 100_000
    df = spark.range(num_items).select(F.explode(F.lit([1, 2])).alias("cart"), "id")
    similar_df = find_similar_items(df, "cart", "id", partners=2, min_shared=2)
    neighbour_counts = dict(similar_df.groupBy("other").count().collect())
    assert neighbour_counts == {0: num_items - 1, 1: num_items - 1, 2: 2}
    assert find_frequent_triples(df, "cart", "id", min_shared=3).isEmpty()


@pytest.mark.parametrize("short_basket_rows", [10, 100])
def test_duplicate_baskets_are_expanded_once(spark, short_basket_rows):
    """Enumerating the triples of every duplicate basket would produce about 340 million rows."""
    df = spark.range(10_000).withColumn(
        "thing", F.explode(F.sequence(F.lit(1), F.lit(60)))
    )
    result_df = find_frequent_triples(
        df, "id", "thing", min_shared=20, short_basket_rows=short_basket_rows
    )
    assert_same_rows(result_df.groupBy("shared").count(), [(10_000, math.comb(60, 3))])


def test_items_below_min_support_are_never_paired(spark):
    df = create_df(
        spark,
        "cart long, thing long",
        [(c, t) for c in (1, 2) for t in (7, 8, 100 + c)],
    )
    pairs_df = _Baskets(df, "cart", "thing", min_shared=2, short_rows=10)._short_pairs()
    assert_same_rows(pairs_df.select("rarer.item", "commoner.item"), [(7, 8)] * 2)


def create_baskets_df(spark, baskets):
    pairs = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return create_df(spark, "cart long, thing long", pairs)


def test_infrequent_pairs_are_shuffled_at_most_once_without_support_counts(spark):
    df = create_baskets_df(spark, [*combinations(range(30), 2), (0, 1)])
    with overridden(spark, NO_BROADCASTS):
        result_df = find_similar_items(df, "cart", "thing", partners=5, min_shared=2)
        column_counts = [
            len(columns)
            for columns, rows_written in get_shuffle_stats(result_df)
            if rows_written > 30
        ]
    assert len(column_counts) == 1 and column_counts[0] <= 3
    assert_same_rows(result_df, [(0, 1, 1, 2, 2 / 58), (1, 1, 0, 2, 2 / 58)])


def test_infrequent_pairs_are_pruned_unless_a_long_basket_can_make_them_frequent(spark):
    df = create_baskets_df(spark, [*combinations(range(30), 2), (8, 9), (0, 1, 2)])
    pair_counts_df = _Baskets(
        df, "cart", "thing", min_shared=2, short_rows=2
    )._summed_as_items()
    candidates_df = pair_counts_df.select("rarer.item", "commoner.item", "copies")
    assert_same_rows(candidates_df, [(0, 1, 1), (0, 2, 1), (1, 2, 1), (8, 9, 2)])


def test_partition_count_scales_with_pair_count(spark, small_blocks):
    def get_partition_count(num_items: int) -> int:
        df = create_baskets_df(spark, combinations(range(num_items), 2))
        plan = get_final_plan(
            find_similar_items(df, "cart", "thing", partners=1, min_shared=1)
        )
        return int(re.search(r"hashpartitioning\(items#\d+, (\d+)\)", plan)[1])

    assert (get_partition_count(10), get_partition_count(20)) == (2, 8)


def test_baskets_of_infrequent_items_avoid_pair_explosion(spark, small_blocks):
    df = create_baskets_df(
        spark, [(0, 1, *range(100 * n, 100 * n + 30)) for n in range(1, 4)]
    )
    result_df = find_similar_items(df, "cart", "thing", partners=5, min_shared=2)
    assert (
        max(rows_written for _, rows_written in get_shuffle_stats(result_df))
        <= df.count()
    )
    assert_same_rows(result_df, [(0, 1, 1, 3, 1.0), (1, 1, 0, 3, 1.0)])


@pytest.mark.parametrize("revisits", [1, 100])
def test_co_visits_ignore_null_keys_and_duplicate_stops(spark, tmp_path, revisits):
    routes = {
        None: [1, 4, 5],
        1: [1, 2, 3, None],
        2: [3, 2, 1, 1],
        3: [1, 4, 99],
        4: [None],
        5: [5],
        6: [1, 4, 5] * revisits,
    }
    stops = [
        {"id": 1, "route_id": route_id, "destination_id": destination_id}
        for route_id, destination_ids in routes.items()
        for destination_id in destination_ids
    ]
    source = write_source(tmp_path, route_details=stops * 2)
    result_df = co_visited_destinations(spark, source)
    assert_matches_statement(result_df, "co_visited_destinations", source)


def test_half_overlapping_long_baskets_generate_few_candidate_pairs(spark, monkeypatch):
    """These 30 baskets contain 120 million ordered pairs."""
    rng = np.random.default_rng(1)
    candidate_counts = []
    original_proposed_pairs = _Baskets.proposed_pairs
    membership = np.stack([rng.permutation(4000) < 2000 for _ in range(30)], axis=1)

    def spy_proposed_pairs(*args):
        pairs_df = materialize(original_proposed_pairs(*args))
        candidate_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(_Baskets, "proposed_pairs", spy_proposed_pairs)
    df = create_df(spark, "thing long, cart long", np.argwhere(membership).tolist())
    result_df = find_similar_items(df, "cart", "thing", partners=5, min_shared=2)
    intersection_sizes = membership.astype(float) @ membership.T
    union_sizes = (
        membership.sum(axis=1)[:, None] + membership.sum(axis=1) - intersection_sizes
    )
    similarity = intersection_sizes / union_sizes - 2 * np.eye(4000)
    top_items = np.argsort(-similarity, axis=1, kind="stable")[:, :5]
    expected = [
        (item, index + 1, int(other))
        for (item, index), other in np.ndenumerate(top_items)
    ]
    assert_same_rows(result_df.select("item", "place", "other"), expected)
    assert candidate_counts[0] < 1_000_000
