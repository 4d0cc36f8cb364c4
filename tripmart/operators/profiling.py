"""Data quality metrics. Each covers all columns at once, rather than scanning once per column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from tripmart.functions import named
from tripmart.functions.numbers import nan_to_null, sum_or_zero
from tripmart.functions.times import try_parse_timestamp
from tripmart.workspace import materialize_if_nonempty

FLOAT_TYPES = (FloatType, DoubleType)


def columns_of_type(rows: DataFrame, types: type | tuple[type, ...]) -> list[str]:
    return [field.name for field in rows.schema if isinstance(field.dataType, types)]


def null_counts(rows: DataFrame) -> DataFrame:
    """Return the ``row_count`` and the ``missing`` (null or NaN) count per ``column_name``."""
    predicates = {
        name: column.isNull() for name, column in _normalized_columns(rows).items()
    }
    return _count_per_column(rows, predicates, "missing")


def missing_count_aggs(rows: DataFrame) -> dict[str, Column]:
    """Build a ``missing_NAME`` aggregate for each column that counts nulls and NaNs."""
    return {
        f"missing_{name}": F.count_if(column.isNull())
        for name, column in _normalized_columns(rows).items()
    }


def count_rows_and_nulls(rows: DataFrame) -> DataFrame:
    """Return a single row with the ``row_count`` and total ``null_cells`` across all columns."""
    missing_counts = missing_count_aggs(rows).values()
    return rows.agg(
        F.count("*").alias("row_count"),
        sum(missing_counts, F.lit(0)).alias("null_cells"),
    )


def timestamp_evidence(rows: DataFrame, more_formats: Sequence[str] = ()) -> DataFrame:
    """Count the valid timestamps in each string column, and flag columns where every value parses.

    ``is_timestamp`` is false if any value is null or unparseable, or if the table is empty.
    """
    predicates = {
        name: try_parse_timestamp(named(name), more_formats).isNotNull()
        for name in columns_of_type(rows, StringType)
    }
    all_valid = (F.col("valid_count") == F.col("row_count")) & (F.col("row_count") > 0)
    return _count_per_column(rows, predicates, "valid_count").withColumn(
        "is_timestamp", all_valid
    )


def count_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Return a single row with ``row_count`` and duplicate counts, treating NaN and null as equal.

    ``duplicate_rows`` counts exact duplicates, and ``duplicates_without_key`` also counts rows that
    differ only in ``key``. Exact duplicates share a key, so only rows with duplicate keys are
    checked for them, and a table with unique keys needs just one full-width shuffle.
    """
    columns = _normalized_columns(rows)
    key_counts = rows.groupBy(columns[key].alias("_key")).count()
    duplicate_keys = materialize_if_nonempty(
        key_counts.where(F.col("count") > 1).select("_key")
    )

    non_key_columns = [column for name, column in columns.items() if name != key]
    group_counts = rows.groupBy(non_key_columns).agg(F.count("*").alias("_alike"))
    group_counts = group_counts.select("_alike", F.lit(1).alias("_identical"))
    if duplicate_keys is not None:
        candidates = rows.join(
            duplicate_keys, columns[key].eqNullSafe(F.col("_key")), "left_semi"
        )
        exact_counts = candidates.groupBy(*columns.values()).agg(
            F.count("*").alias("_identical")
        )
        group_counts = group_counts.unionByName(
            exact_counts.select("_identical"), allowMissingColumns=True
        )
    return group_counts.agg(
        sum_or_zero("_alike").alias("row_count"),
        sum_or_zero(F.col("_identical") - 1).alias("duplicate_rows"),
        sum_or_zero(F.col("_alike") - 1).alias("duplicates_without_key"),
    )


def _normalized_columns(rows: DataFrame) -> dict[str, Column]:
    float_columns = columns_of_type(rows, FLOAT_TYPES)
    return {
        name: nan_to_null(named(name)) if name in float_columns else named(name)
        for name in rows.columns
    }


def _count_per_column(
    rows: DataFrame, predicates: Mapping[str, Column], metric_name: str
) -> DataFrame:
    names = F.lit(list(predicates)).cast("array<string>")
    counts = F.array(*map(F.count_if, predicates.values())).cast("array<long>")
    totals = rows.agg(
        F.count("*").alias("row_count"), F.map_from_arrays(names, counts).alias("by")
    )
    per_column = totals.select(
        "row_count", F.explode("by").alias("column_name", metric_name)
    )
    return per_column.select("column_name", "row_count", metric_name)
