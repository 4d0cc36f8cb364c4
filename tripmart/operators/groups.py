"""Skew-resistant grouping and aggregation operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import ColumnOrName


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, keeping the result eligible for skew join optimization.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle. After
    a plain ``groupBy`` on the join key, Spark would reuse that partitioning instead, so the keys
    are grouped as a single struct.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return (
        rows.groupBy(F.struct(*keys).alias("_key"))
        .agg(*agg_exprs)
        .select("_key.*", *aggregates)
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. The keys must not be null.

    Unlike a window, this aggregates before the shuffle and never sends a whole group to one task.
    """
    return rows.join(aggregate_by_key(rows, keys, **aggregates), list(keys))


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so each task emits at most ``limit`` rows for
    a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).where(F.col("place") <= limit)


def mode_per_group(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the non-null mode of ``column`` and its ``share`` per key; ties go to the smallest."""
    value_counts = rows.dropna(subset=column).groupBy(*keys, column).count()
    mode = F.min(F.struct(-F.col("count"), column))[column]
    return aggregate_by_key(
        value_counts, keys, **{column: mode, "share": F.max("count") / F.sum("count")}
    )
