"""Versioned destination records from the hourly extracts.

A version is identified by ``id`` and ``extracted_at``. Retries produce exact duplicates, and
versions may arrive out of order. A row from the initial full load has a null ``extracted_at`` and
is the oldest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.cleaning import normalize_missing
from tripmart.operators.groups import top_per_group
from tripmart.operators.sequences import OrderedGroups

VERSION_KEY = ("id", "extracted_at")


def get_initial_versions(destinations: DataFrame, *columns: str) -> DataFrame:
    null_extracted_at = F.lit(None).cast("timestamp_ntz").alias("extracted_at")
    return normalize_missing(destinations.select("id", null_extracted_at, *columns))


def get_distinct_versions(extracts: DataFrame, *columns: str) -> DataFrame:
    return normalize_missing(extracts.select(*VERSION_KEY, *columns)).distinct()


def get_latest_versions(extracts: DataFrame, *columns: str) -> DataFrame:
    versions = normalize_missing(extracts.select(*VERSION_KEY, *columns))
    return top_per_group(versions, ["id"], [F.desc("extracted_at")], 1).drop("place")


def filter_newer_versions(
    versions: DataFrame, stored: DataFrame, *stored_columns: str
) -> DataFrame:
    """Return versions newer than the stored row for their id, with its ``stored_columns``."""
    stored_versions = stored.select(
        "id", F.col("extracted_at").alias("_stored_at"), *stored_columns
    )
    is_newer = F.coalesce(F.col("extracted_at") > F.col("_stored_at"), F.lit(True))
    return (
        versions.join(stored_versions, "id", "left").where(is_newer).drop("_stored_at")
    )


def group_in_version_order(extracts: DataFrame) -> OrderedGroups:
    return OrderedGroups(extracts, ["id"], ["extracted_at"])
