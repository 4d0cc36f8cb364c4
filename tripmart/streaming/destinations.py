"""Streaming jobs for destination changes from the hourly extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.numbers import revenue
from tripmart.operators.cleaning import normalize_missing
from tripmart.plans.versions import (
    VERSION_KEY,
    get_initial_versions,
    get_latest_versions,
    filter_newer_versions,
)
from tripmart.sources import Load, Loads, WarehouseLike
from tripmart.streaming.runner import AVAILABLE_NOW, Pace, StreamJob
from tripmart.workspace import materialize, materialize_with_metrics

VERSIONS_TABLE = "destination_versions"
TOTALS_TABLE = "category_totals"
# The latest version of each destination.
CURRENT_DESTINATIONS_TABLE = "category_totals_destinations"

_TOTALS_INPUT_COLUMNS = ("category_id", "entry_price", "visit_count")


def stream_distinct_extracts(
    spark: SparkSession,
    source: str,
    warehouse: WarehouseLike = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Store destination versions with all columns, deduplicating rows from retried extracts.

    Duplicates share their ``extracted_at``, so a batch is only checked against the date partitions
    that it covers. Returns each version's name, price and visit count.
    """
    job = StreamJob(spark, VERSIONS_TABLE, source, warehouse, pace)

    def get_distinct_versions(extracts: DataFrame) -> DataFrame:
        versions = normalize_missing(extracts).distinct()
        return versions.withColumn(
            "extract_date", F.col("extracted_at").cast("date").cast("string")
        )

    def initialize(extracts: DataFrame) -> Loads:
        return {VERSIONS_TABLE: Load(get_distinct_versions(extracts), "extract_date")}

    def update(extracts: DataFrame) -> Loads:
        incoming, metrics, _ = materialize_with_metrics(
            get_distinct_versions(extracts), days=F.collect_set("extract_date")
        )
        existing = job.warehouse.read(VERSIONS_TABLE, metrics["days"])
        new_versions = incoming.join(existing, list(VERSION_KEY), "left_anti")
        return {VERSIONS_TABLE: job.warehouse.appending(VERSIONS_TABLE, new_versions)}

    job.maintain(job.arrivals("destination_extracts"), initialize, update)
    return job.warehouse[VERSIONS_TABLE].select(
        *VERSION_KEY, "name", "entry_price", "visit_count"
    )


def stream_category_totals(
    spark: SparkSession,
    source: str,
    warehouse: WarehouseLike = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the destination count, visits and revenue per category as destinations change.

    Each batch writes only the changed destinations. Totals are fully recomputed from three narrow
    columns, because applying increments would accumulate floating-point error over time.
    """
    job = StreamJob(spark, TOTALS_TABLE, source, warehouse, pace)

    def compute_totals(destinations: DataFrame) -> DataFrame:
        totals = destinations.groupBy("category_id").agg(
            F.count("*").alias("destinations"),
            F.sum("visit_count").alias("visits"),
            F.sum(revenue()).alias("revenue"),
        )
        categories = (
            job.current("categories")["categories"].select("id").toDF("category_id")
        )
        zero_filled = {
            name: F.coalesce(name, F.lit(0))
            for name in ("destinations", "visits", "revenue")
        }
        return categories.join(totals, "category_id", "left").withColumns(zero_filled)

    def initialize(extracts: DataFrame) -> Loads:
        initial_versions = get_initial_versions(
            job.current("destinations")["destinations"], *_TOTALS_INPUT_COLUMNS
        )
        versions = initial_versions.union(extracts.select(initial_versions.columns))
        latest_versions = materialize(
            get_latest_versions(versions, *_TOTALS_INPUT_COLUMNS)
        )
        return {
            CURRENT_DESTINATIONS_TABLE: latest_versions,
            TOTALS_TABLE: compute_totals(latest_versions),
        }

    def update(extracts: DataFrame) -> Loads:
        existing = job.warehouse[CURRENT_DESTINATIONS_TABLE]
        incoming = materialize(get_latest_versions(extracts, *_TOTALS_INPUT_COLUMNS))
        changes = materialize(
            filter_newer_versions(incoming, existing.join(incoming, "id", "left_semi"))
        )
        return {
            CURRENT_DESTINATIONS_TABLE: job.warehouse.changing(
                CURRENT_DESTINATIONS_TABLE, changes.select("id"), changes
            ),
            TOTALS_TABLE: compute_totals(
                existing.join(changes, "id", "left_anti").unionByName(changes)
            ),
        }

    job.maintain(job.arrivals("destination_extracts"), initialize, update)
    return job.warehouse[TOTALS_TABLE]
