from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df
from tripmart.operators.sequences import OrderedGroups, with_row_number


def ordered_window():
    return Window.partitionBy("key").orderBy("step", "id")


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["warm"] * 2 + [None, *"abc"]
    # Values are sparse enough that some blocks contain only nulls.
    return create_df(
        spark,
        "id long, key string, step int, value long",
        [
            (n, rng.choice(keys), rng.choice([None, 1, 1, 2, 9]), None if n % 70 else n)
            for n in range(1000)
        ],
    )


@pytest.fixture(params=["one window", "blocks"])
def groups(request, rows):
    if request.param == "blocks":
        request.getfixturevalue("small_blocks")
    return OrderedGroups(rows, ["key"], ["step", "id"])


def test_with_previous_matches_lag(groups, rows):
    expected = rows.withColumn(
        "before", F.lag(F.struct("id", "value")).over(ordered_window())
    )
    assert_same_rows(
        groups.with_previous(rows, "before", F.struct("id", "value")), expected
    )


def test_with_previous_forward_fills_across_all_null_blocks(groups, rows):
    preceding_window = ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    expected = rows.withColumn(
        "before", F.last("value", ignorenulls=True).over(preceding_window)
    )
    assert_same_rows(groups.with_previous(rows, "before", F.col("value")), expected)


def test_with_position_matches_row_number_on_subset_of_sampled_input(groups, rows):
    subset_df = rows.where("step IS NULL OR step = 9")
    expected = subset_df.withColumn("position", F.row_number().over(ordered_window()))
    assert_same_rows(groups.with_position(subset_df, "position"), expected)


def test_with_count_matches_window_count(groups, rows):
    expected = rows.withColumn("steps", F.count("step").over(Window.partitionBy("key")))
    assert_same_rows(groups.with_count(rows, "steps", "step"), expected)


def test_lists_matches_sorted_collect_list(groups, rows):
    ids = F.sort_array(F.collect_list(F.struct("step", "id")))["id"]
    expected = rows.groupBy("key").agg(ids, F.sum("value"))
    assert_same_rows(groups.lists(rows, "ids", "id", "value"), expected)


def test_hot_key_is_split_into_blocks_near_target_size(rows, small_blocks):
    blocked_df = OrderedGroups(rows, ["key"], ["step", "id"]).with_block(rows)
    block_sizes = [
        row["count"]
        for row in blocked_df.where("key = 'hot'").groupBy("_block").count().collect()
    ]
    assert len(block_sizes) > 15 and max(block_sizes) <= 50


def test_with_row_number_assigns_global_row_numbers(rows, small_blocks):
    numbered_df = with_row_number(rows.select("id"), "number", [-F.col("id")])
    assert_same_rows(numbered_df, [(n, 1000 - n) for n in range(1000)])
