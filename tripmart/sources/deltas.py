"""Merge-on-read deltas: changes stored alongside a base table and applied at read time.

A delta contains the new rows for a set of keys, plus a tombstone marker row per key. It supersedes
all rows for those keys in the base table and earlier deltas, so a key without new rows is deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import named
from tripmart.operators.groups import aggregate_by_key, union_by_name

MARKER_COLUMN = "_marker"
# A table is compacted once its deltas reach this fraction of its row count.
COMPACTION_RATIO = 0.25
MAX_DELTAS = 8


def as_delta(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    flagged_dfs = [
        df.withColumn(MARKER_COLUMN, F.lit(False)),
        keys_df.withColumn(MARKER_COLUMN, F.lit(True)),
    ]
    return union_by_name(flagged_dfs)


def merge_deltas(deltas: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Merge deltas, ordered oldest first, into one that keeps the latest change for each key."""
    if len(deltas) == 1:
        return deltas[0]
    changes_df = union_by_name(
        df.withColumn("_age", F.lit(-i)) for i, df in enumerate(deltas)
    )
    latest_df = aggregate_by_key(
        changes_df.where(MARKER_COLUMN), key, _age=F.min("_age")
    )
    return changes_df.join(latest_df, [*key, "_age"], "left_semi").drop("_age")


def apply_delta(
    base_df: DataFrame, delta_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    unchanged_df = base_df.join(delta_df.where(MARKER_COLUMN), list(key), "left_anti")
    upserts_df = delta_df.where(~F.col(MARKER_COLUMN)).drop(MARKER_COLUMN)
    return unchanged_df.unionByName(upserts_df).select(*map(named, base_df.columns))


def count_deltas_to_merge(sizes: Sequence[int]) -> int:
    """Return how many of the most recent deltas to merge into the next one.

    An older delta is not merged until later deltas total at least as many rows. This limits write
    amplification: a row is rewritten only when its delta doubles in size.
    """
    if len(sizes) < MAX_DELTAS:
        return 0
    mergeable_indices = (
        i for i in range(len(sizes)) if sizes[i] <= sum(sizes[i + 1 :])
    )
    return len(sizes) - next(mergeable_indices, len(sizes) - 1)
