"""Data quality profiles of the source tables that a refresh reads."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.foreign_keys import profile_foreign_keys, list_table_names
from tripmart.operators.groups import union_by_name
from tripmart.operators.profiling import (
    count_duplicates,
    null_counts,
    timestamp_evidence,
)
from tripmart.session import run_concurrently
from tripmart.sources import SourceLike, open_source

LARGE_TABLES = (
    "destinations",
    "destination_media",
    "destination_facilities",
    "destination_addresses",
    "users",
    "routes",
    "route_details",
    "destination_extracts",
)
TABLES_WITH_FREE_TEXT = ("destination_extracts", "destination_addresses", "users")

# Foreign keys used by the two star schemas, as {table: {column: referenced table}}.
FOREIGN_KEYS = {
    "destinations": {"category_id": "categories"},
    "destination_media": {"destination_id": "destinations"},
    "destination_facilities": {
        "destination_id": "destinations",
        "facility_id": "facilities",
    },
    "destination_addresses": {
        "destination_id": "destinations",
        "province_id": "provinces",
        "city_id": "cities",
        "subdistrict_id": "subdistricts",
    },
    "routes": {"user_id": "users"},
    "route_details": {"route_id": "routes", "destination_id": "destinations"},
}


def source_null_profile(
    spark: SparkSession, source: SourceLike, tables: Sequence[str] = LARGE_TABLES
) -> DataFrame:
    """Count the missing values (null or NaN) in every column of the large source tables."""
    return _profile_tables(spark, source, tables, null_counts)


def source_duplicate_report(
    spark: SparkSession, source: SourceLike, tables: Sequence[str] = LARGE_TABLES
) -> DataFrame:
    """Count duplicate rows per table, both exact and ignoring the ``id`` column."""
    report = _profile_tables(
        spark, source, tables, lambda df: count_duplicates(df, key="id")
    )
    return report.withColumnRenamed("duplicates_without_key", "duplicates_without_id")


def detect_timestamp_columns(
    spark: SparkSession,
    source: SourceLike,
    tables: Sequence[str] = TABLES_WITH_FREE_TEXT,
) -> DataFrame:
    """Detect string columns that contain only timestamps, and report partial matches too."""
    return _profile_tables(spark, source, tables, timestamp_evidence)


def orphan_key_report(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the rows with a null or orphaned value for each foreign key of the star schemas."""
    tables = open_source(spark, source).snapshot(list_table_names(FOREIGN_KEYS))
    return profile_foreign_keys(tables, FOREIGN_KEYS).drop("unused_targets")


def _profile_tables(
    spark: SparkSession,
    source: SourceLike,
    names: Sequence[str],
    profiler: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    tables = open_source(spark, source)
    reports = run_concurrently(spark, lambda name: profiler(tables[name]), names)
    return union_by_name(
        report.select(F.lit(name).alias("table_name"), "*")
        for name, report in reports.items()
    )
