from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    AGGRESSIVE_SKEW_JOIN,
    assert_same_rows,
    get_final_plan,
    create_df,
)
from tripmart.operators.groups import (
    mode_per_group,
    top_per_group,
    union_by_name,
    with_group_aggregates,
)
from tripmart.operators.joins import (
    join_child_tables,
    flatten_lookups,
    join_with_suffixes,
    filter_referenced_members,
)
from tripmart.session import overridden


def test_suffixes_are_added_to_overlapping_columns_only(spark):
    left_df = create_df(
        spark, "id long, name string, owner long", [(1, "a", 7), (2, "b", None)]
    )
    right_df = create_df(
        spark, "id long, name string, age int", [(7, "x", 30), (None, "y", 40)]
    )
    joined_df = join_with_suffixes(left_df, right_df, "owner", "id", "left")
    assert joined_df.columns == ["id_x", "name_x", "owner", "id_y", "name_y", "age"]
    assert_same_rows(
        joined_df, [(1, "a", 7, 7, "x", 30), (2, "b", None, None, None, None)]
    )


def test_suffix_collision_raises(spark):
    left_df = create_df(spark, "id long, id_x long", [])
    with pytest.raises(ValueError, match="id_x"):
        join_with_suffixes(left_df, create_df(spark, "id long", []), "id", "id")


def test_lookups_keep_null_names_and_drop_unmatched_keys(spark):
    towns_df = create_df(
        spark, "id long, name string", [(1, "Ubud"), (2, None), (3, "Unused")]
    )
    df = create_df(spark, "town_id long", [(1,), (1,), (2,), (9,), (None,)])
    flattened_df = flatten_lookups(df, {"town_id": (towns_df, "town")})
    assert_same_rows(flattened_df, [(1, "Ubud"), (1, "Ubud"), (2, None)])
    assert_same_rows(
        filter_referenced_members(towns_df, df, "town_id"), [(1, "Ubud"), (2, None)]
    )


def child(spark, value_col, rows_per_key):
    rows = [
        (key, value) for key, count in enumerate(rows_per_key) for value in range(count)
    ]
    return create_df(spark, f"key long, {value_col} long", rows)


def test_tiled_fan_out_join_matches_plain_joins(spark, small_blocks):
    parents_df = spark.range(6).toDF("key")
    a_df = child(spark, "a", [200, 4, 1, 0, 30, 2, 90])
    b_df = child(spark, "b", [0, 4, 100, 50, 30, 1])
    c_df = child(spark, "c", [3, 4, 0, 50, 4, 0])
    joined_df = join_child_tables(
        parents_df, "key", [(a_df, "inner"), (b_df, "left"), (c_df, "left")]
    )
    assert_same_rows(
        joined_df,
        parents_df.join(a_df, "key")
        .join(b_df, "key", "left")
        .join(c_df, "key", "left"),
    )


def test_fan_out_join_spreads_hot_key_across_partitions(spark, small_blocks):
    children = [(child(spark, name, [60]), "inner") for name in "ab"]
    joined_df = join_child_tables(spark.range(1).toDF("key"), "key", children)
    partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 60 * 60 / 2


def test_group_aggregates_allow_skew_join_on_hot_key(spark):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    df = spark.range(20_000, numPartitions=8).withColumn("key", key)
    with overridden(spark, AGGRESSIVE_SKEW_JOIN):
        assert "skew=true" in get_final_plan(
            with_group_aggregates(df, ["key"], size=F.count("*"))
        )


def test_top_per_group_limits_rows_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("key", F.col("id") % 2)
    top_df = top_per_group(df, ["key"], [F.desc("id")], 2)
    assert_same_rows(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
    assert "Partial" in get_final_plan(top_df)


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    df = create_df(
        spark, "key int, value int", [(1, 5), (1, 4), (1, None), (1, None), (2, None)]
    )
    assert_same_rows(mode_per_group(df, ["key"], "value"), [(1, 4, 0.5)])


def test_union_aligns_by_name_and_keeps_duplicates(spark):
    left_df = create_df(spark, "a int, b int", [(1, 2)])
    right_df = create_df(spark, "c int, a int", [(3, 1)])
    assert_same_rows(
        union_by_name([left_df, left_df, right_df]),
        [(1, 2, None), (1, 2, None), (1, None, 3)],
    )
