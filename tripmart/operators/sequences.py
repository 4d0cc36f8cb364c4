"""Window functions for skewed groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripmart.functions import ColumnOrName, as_column
from tripmart.session import get_block_rows
from tripmart.workspace import materialize_if_nonempty

SAMPLES_PER_BLOCK = 20


class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order_by``, which must have no ties.

    A regular window processes each group in a single task. This class samples ``like`` to find
    oversized groups and the range boundaries that split them into blocks. Windows run per block,
    and a summary table with one row per block carries state across blocks. The block size scales
    with the input so that there are about ``session.MAX_BLOCKS`` blocks at most, which bounds the
    size of every broadcast. If no group is oversized, each method uses a regular window or
    aggregation.

    The boundaries only affect how work is distributed, so ``like`` can be any table that is cheap
    to scan and distributed like the actual input, such as the source before its joins. It is
    counted first, unless ``like_rows`` provides its row count.
    """

    def __init__(
        self,
        like: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[ColumnOrName],
        like_rows: int | None = None,
    ):
        self._keys = list(keys)
        self._order = [as_column(column) for column in order_by]
        self._sort_key = F.struct(
            *(column.alias(f"_{i}") for i, column in enumerate(self._order))
        )
        self._cuts = self._find_cuts(
            like, like.count() if like_rows is None else like_rows
        )

    def with_previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the last non-null ``value`` among the group's preceding rows.

        A struct is never null, so passing one behaves like ``lag``: it returns the previous row's
        value, or null on a group's first row.
        """

        def get_last_preceding(column: ColumnOrName, window: WindowSpec) -> Column:
            preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
            return F.last(column, ignorenulls=True).over(preceding_window)

        df = df.withColumn("_value", value)
        last_in_block = F.max_by(
            "_value", F.when(F.col("_value").isNotNull(), self._sort_key)
        )
        df = self._across_blocks(
            df,
            output_col,
            within=lambda block: get_last_preceding(
                "_value", block.orderBy(*self._order)
            ),
            summary=last_in_block,
            carried=lambda blocks: get_last_preceding(
                "_summary", blocks.orderBy("_block")
            ),
            combine=F.coalesce,
        )
        return df.drop("_value")

    def with_position(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self._across_blocks(
            df,
            output_col,
            within=lambda block: F.row_number()
            .over(block.orderBy(*self._order))
            .cast("long"),
            summary=F.count("*"),
            carried=lambda blocks: _sum_preceding_blocks(blocks.orderBy("_block")),
            combine=_add_offset,
        )

    def with_count(
        self, df: DataFrame, output_col: str, column: ColumnOrName = "*"
    ) -> DataFrame:
        """Add the group's row count, or its count of non-null values in ``column``."""
        return self._across_blocks(
            df,
            output_col,
            within=F.count(column).over,
            summary=F.count(column),
            carried=_sum_preceding_blocks,
            combine=_add_offset,
        )

    def lists(
        self, df: DataFrame, output_col: str, value: ColumnOrName, *sum_cols: str
    ) -> DataFrame:
        """Return one row per group with an ordered array of its values and sums of ``sum_cols``.

        An oversized group is sorted and collected per block; only the resulting arrays are merged
        in a single task.
        """

        def collect_sorted(
            df: DataFrame, keys: list[str], sort_key: Column, value: Column
        ) -> DataFrame:
            entries = F.sort_array(
                F.collect_list(F.struct(sort_key, value.alias("value")))
            )
            sums = (F.sum(column).alias(column) for column in sum_cols)
            return df.groupBy(keys).agg(entries["value"].alias(output_col), *sums)

        if self._cuts is None:
            return collect_sorted(df, self._keys, self._sort_key, as_column(value))
        block_keys = [*self._keys, "_block"]
        blocks = collect_sorted(
            self.with_block(df), block_keys, self._sort_key, as_column(value)
        )
        groups = collect_sorted(blocks, self._keys, F.col("_block"), F.col(output_col))
        return groups.withColumn(output_col, F.flatten(output_col))

    def _across_blocks(
        self,
        df: DataFrame,
        output_col: str,
        *,
        within: Callable[[WindowSpec], Column],
        summary: Column,
        carried: Callable[[WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Evaluate ``within`` per block and ``carried`` over block summaries, then combine them."""
        group_window = Window.partitionBy(*self._keys)
        if self._cuts is None:
            return df.withColumn(output_col, within(group_window))
        block_keys = [*self._keys, "_block"]
        blocked_df = self.with_block(df)
        carryover_df = (
            self.with_block(df, long_groups_only=True)
            .groupBy(block_keys)
            .agg(summary.alias("_summary"))
            .select(*block_keys, carried(group_window).alias("_carried"))
        )
        return (
            blocked_df.withColumn(output_col, within(Window.partitionBy(*block_keys)))
            .join(F.broadcast(carryover_df), block_keys, "left")
            .select(
                *df.columns,
                combine(F.col(output_col), F.col("_carried")).alias(output_col),
            )
        )

    def with_block(self, df: DataFrame, long_groups_only: bool = False) -> DataFrame:
        """Add ``_block``, the number of the group's boundaries before the row, by binary search."""
        join_type = "inner" if long_groups_only else "left"
        df = df.join(F.broadcast(self._cuts), self._keys, join_type)
        df = df.withColumns({"_block": F.lit(0), "_sort_key": self._sort_key})
        block = F.col("_block")
        for bit in reversed(range(self._most_cuts.bit_length())):
            past_boundary = F.get("_cuts", block + (2**bit - 1)) < F.col("_sort_key")
            df = df.withColumn(
                "_block", F.when(past_boundary, block + 2**bit).otherwise(block)
            )
        return df.drop("_cuts", "_sort_key")

    def _find_cuts(self, like: DataFrame, row_count: int) -> DataFrame | None:
        rows_per_block = get_block_rows(like.sparkSession, row_count)
        self._most_cuts = 2 * row_count // rows_per_block
        if row_count <= rows_per_block:
            return None
        stride = min(SAMPLES_PER_BLOCK, rows_per_block)
        sample = like.select(*self._keys, self._sort_key.alias("cut"))
        sample = sample.sample(stride / rows_per_block, seed=0).dropna(
            subset=self._keys
        )
        boundaries = F.filter(
            F.sort_array("sampled"), lambda _, i: (i + 1) % stride == 0
        )
        return materialize_if_nonempty(
            sample.groupBy(self._keys)
            .agg(F.collect_list("cut").alias("sampled"))
            .where(F.size("sampled") > stride)
            .select(*self._keys, boundaries.alias("_cuts"))
        )


def with_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a global 1-based row number by ascending ``order_by``, using blocks for large inputs."""
    keyed_df = df.withColumn("_all", F.lit(0))
    return (
        OrderedGroups(keyed_df, ["_all"], order_by)
        .with_position(keyed_df, output_col)
        .drop("_all")
    )


def _sum_preceding_blocks(blocks: WindowSpec) -> Column:
    return F.sum("_summary").over(blocks) - F.col("_summary")


def _add_offset(within: Column, carried: Column) -> Column:
    return within + F.coalesce(carried, F.lit(0))
