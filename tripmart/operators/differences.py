"""Row-level diffs between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import named


def diff_rows(
    before_df: DataFrame, after_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the key, ``change`` type and ``changed_columns`` of each row that differs.

    ``key_cols`` must uniquely identify a row. ``change`` is inserted, deleted or updated, and only
    updates list their changed columns, sorted by name. Comparisons are null-safe, including on
    keys, and a column missing from one version is treated as null in that version.
    """
    value_cols = sorted({*before_df.columns, *after_df.columns} - set(key_cols))

    def pack_into_structs(df: DataFrame, alias: str) -> DataFrame:
        missing_cols = dict.fromkeys(set(value_cols) - set(df.columns), F.lit(None))
        values = F.struct(*map(named, value_cols)).alias(alias)
        return df.withColumns(missing_cols).select(
            F.struct(*key_cols).alias("key"), values
        )

    old, new = F.col("old"), F.col("new")
    diff_exprs = (
        F.when(~old[column].eqNullSafe(new[column]), column) for column in value_cols
    )
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    changed_cols = F.when(
        change_type == "updated", F.array_compact(F.array(*diff_exprs))
    ).otherwise(F.array())
    return (
        pack_into_structs(before_df, "old")
        .join(pack_into_structs(after_df, "new"), "key", "full")
        .withColumns(
            {
                "change": change_type,
                "changed_columns": changed_cols.cast("array<string>"),
            }
        )
        .select("key.*", "change", "changed_columns")
        .where((F.col("change") != "updated") | (F.size("changed_columns") > 0))
    )
