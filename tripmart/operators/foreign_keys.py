"""Validate multiple foreign keys in a single aggregation, without joins."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripmart.functions.numbers import sum_or_zero
from tripmart.operators.groups import union_by_name

# Table name -> foreign key column -> name of the table whose ``id`` it references.
ForeignKeys = Mapping[str, Mapping[str, str]]


def list_table_names(foreign_keys: ForeignKeys) -> list[str]:
    """Return the distinct names of all referencing and referenced tables."""
    targets = (target for keys in foreign_keys.values() for target in keys.values())
    return list(dict.fromkeys([*foreign_keys, *targets]))


def profile_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: ForeignKeys
) -> DataFrame:
    """Return referential integrity metrics per ``table_name`` and ``column_name``.

    Out of ``row_count`` rows, ``null_keys`` have a null key and ``orphan_rows`` have a key that is
    missing from the target table. ``orphan_keys`` counts the distinct missing keys, and
    ``unused_targets`` counts the target ids that no row references. Rows are partially aggregated
    before the shuffle, so a hot key contributes only one row per task.
    """
    relations = [
        (table, *key) for table, keys in foreign_keys.items() for key in keys.items()
    ]
    targets = sorted({target for _, _, target in relations})
    has_string_ids = any(
        tables[name].schema["id"].dataType == StringType() for name in targets
    )

    def unpivot_keys(columns: Mapping[int, str]) -> Column:
        key_type = "string" if has_string_ids else "long"
        key_structs = (
            F.struct(F.lit(i).alias("link"), F.col(column).cast(key_type).alias("key"))
            for i, column in columns.items()
        )
        return F.inline(F.array(*key_structs))

    key_dfs = []
    for name in foreign_keys:
        columns = {
            i: column for i, (table, column, _) in enumerate(relations) if table == name
        }
        key_dfs.append(
            tables[name].select(unpivot_keys(columns), F.lit(True).alias("points"))
        )
    for name in targets:
        columns = {
            i: "id" for i, (_, _, target) in enumerate(relations) if target == name
        }
        key_dfs.append(
            tables[name].select(unpivot_keys(columns), F.lit(False).alias("points"))
        )
    # Add a placeholder row per foreign key so it is reported even if both tables are empty.
    placeholders = key_dfs[0].sparkSession.range(len(relations), numPartitions=1)
    key_dfs.append(placeholders.select(F.col("id").cast("int").alias("link")))

    relation_id = F.col("link")
    is_reference = F.col("points")
    reference_count = F.col("rows")
    is_null = F.col("key").isNull()
    is_target = F.col("is_target")
    is_orphan = ~is_null & ~is_target
    table_names, column_names, _ = map(list, zip(*relations))
    return (
        union_by_name(key_dfs)
        .groupBy(relation_id, "key")
        .agg(
            F.count_if(is_reference).alias("rows"),
            (F.count_if(~is_reference) > 0).alias("is_target"),
        )
        .groupBy(relation_id)
        .agg(
            F.lit(table_names)[relation_id].alias("table_name"),
            F.lit(column_names)[relation_id].alias("column_name"),
            F.sum(reference_count).alias("row_count"),
            sum_or_zero(F.when(is_null, reference_count)).alias("null_keys"),
            sum_or_zero(F.when(is_orphan, reference_count)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
            F.count_if(is_target & (reference_count == 0)).alias("unused_targets"),
        )
        .drop("link")
    )
