"""Data quality checks for the two fact tables and the rows that their joins drop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.numbers import sum_or_zero
from tripmart.operators.foreign_keys import profile_foreign_keys, list_table_names
from tripmart.operators.groups import union_by_name
from tripmart.plans import BUILDERS
from tripmart.plans.destination_star import build_destination_fact_with_counts
from tripmart.session import run_concurrently
from tripmart.sources import (
    SourceLike,
    Tables,
    WarehouseLike,
    open_source,
    open_warehouse,
)

QUARANTINED_STOPS = "rejected_route_stops"

# The foreign keys of each fact table and the dimensions they reference.
FACT_KEYS = {
    "destination_fact": {
        "destinations_id": "dim_destinations",
        "categories_id": "dim_categories",
        "medias_id": "dim_medias",
        "facilities_id": "dim_facilities",
        "address_id": "dim_address",
    },
    "routes_fact": {
        "route_id": "dim_routes",
        "user_id": "dim_users",
        "route_details_id": "dim_route_details",
        "destinations_id": "dim_destinations",
    },
}


def compute_fact_quality(
    fact: DataFrame, raw_count_col: str | None = None
) -> DataFrame:
    """Return row, duplicate and per-column null counts as rows of ``measure`` and ``amount``.

    If ``raw_count_col`` names a column with the number of raw rows that each row represents, the
    duplicates removed upstream are reported too.
    """
    columns = [name for name in fact.columns if name != raw_count_col]
    groups = fact.groupBy(columns).agg(
        F.count("*").alias("_rows"), F.sum(raw_count_col or F.lit(1)).alias("_raw_rows")
    )
    row_count = sum_or_zero("_rows")
    measures = {"rows": row_count}
    if raw_count_col:
        measures["duplicates_removed"] = sum_or_zero("_raw_rows") - row_count
    measures["duplicates_left"] = row_count - F.count("*")
    for name in columns:
        measures[f"missing_{name}"] = sum_or_zero(
            F.when(F.col(name).isNull(), F.col("_rows"))
        )
    totals = groups.agg(
        *(amount.alias(measure) for measure, amount in measures.items())
    )
    return totals.unpivot([], list(measures), "measure", "amount")


def count_fact_duplicates(fact: DataFrame, tables: Tables) -> int:
    """Count the duplicate rows in a destination fact table built from ``tables``.

    Only duplicate source ids can cause duplicate rows, so the source ids are checked first. The
    much larger fact table is shuffled only if that check finds a duplicate.
    """
    id_hashes = union_by_name(
        tables[name].select(F.xxhash64(F.lit(name), "id").alias("id"))
        for name in (
            "destinations",
            "categories",
            "destination_media",
            "destination_addresses",
        )
    )
    if id_hashes.groupBy("id").count().where(F.col("count") > 1).isEmpty():
        return 0
    return dict(compute_fact_quality(fact).collect())["duplicates_left"]


def fact_quality_report(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report missing values and duplicate rows in the destination fact table before loading."""
    return compute_fact_quality(
        build_destination_fact_with_counts(open_source(spark, source)), "copies"
    )


def destination_fact_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report how many fact rows each destination fans out to, or why it has none.

    The result is derived from media, facility and address counts without building the fact table.
    """
    tables = open_source(spark, source)
    facility_links = tables["destination_facilities"].select(
        "destination_id", "facility_id"
    )
    child_tables = {
        "media": tables["destination_media"],
        "facilities": facility_links.distinct(),
        "addresses": tables["destination_addresses"],
    }
    child_counts = (
        union_by_name(
            df.select("destination_id", F.lit(True).alias(name))
            for name, df in child_tables.items()
        )
        .groupBy("destination_id")
        .agg(*(F.count(name).alias(name) for name in child_tables))
    )
    status = (
        F.when(F.col("has_category").isNull(), "no_category")
        .when(F.col("media") == 0, "no_media")
        .otherwise("loaded")
    )
    fan_out = F.col("media") * _at_least_one("facilities") * _at_least_one("addresses")
    destinations = tables["destinations"].select(
        F.col("id").alias("destination_id"), "category_id"
    )
    return (
        destinations.join(
            _select_flagged_ids(tables["categories"], "category_id", "has_category"),
            "category_id",
            "left",
        )
        .join(child_counts, "destination_id", "left")
        .fillna(0, list(child_tables))
        .select("destination_id", *child_tables, status.alias("status"))
        .withColumn(
            "fact_rows", F.when(F.col("status") == "loaded", fan_out).otherwise(0)
        )
    )


def rejected_route_stops(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Quarantine stops dropped from the route fact table, with the first applicable ``reason``."""
    tables = open_source(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    routes = (
        tables["routes"]
        .select(
            F.col("id").alias("route_id"), "user_id", F.lit(True).alias("has_route")
        )
        .join(
            _select_flagged_ids(tables["users"], "user_id", "has_user"),
            "user_id",
            "left",
        )
    )
    destinations = _select_flagged_ids(
        tables["destinations"], "destination_id", "has_destination"
    )
    reason = (
        F.when(F.col("has_route").isNull(), "no_route")
        .when(F.col("has_user").isNull(), "no_user")
        .when(F.col("has_destination").isNull(), "no_destination")
    )
    rejected = (
        tables["route_details"]
        .select(F.col("id").alias("route_details_id"), "route_id", "destination_id")
        .join(routes, "route_id", "left")
        .join(destinations, "destination_id", "left")
        .select(
            "route_details_id",
            "route_id",
            "destination_id",
            "user_id",
            reason.alias("reason"),
        )
        .dropna(subset="reason")
    )
    warehouse.publish({QUARANTINED_STOPS: rejected})
    return warehouse[QUARANTINED_STOPS]


def star_integrity_report(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report referential integrity for each foreign key of the two fact tables.

    Counts the rows that a dashboard would lose in an inner join to the dimension: fact rows with
    ``null_keys``, ``orphan_rows`` whose key is missing from the dimension, and ``unused_targets``,
    the dimension rows that no fact row references.
    """
    tables = open_source(spark, source)
    star_tables = run_concurrently(
        spark, lambda name: BUILDERS[name](tables), list_table_names(FACT_KEYS)
    )
    return profile_foreign_keys(star_tables, FACT_KEYS)


def _select_flagged_ids(df: DataFrame, join_key: str, flag_col: str) -> DataFrame:
    return df.select(F.col("id").alias(join_key), F.lit(True).alias(flag_col))


def _at_least_one(count_col: str) -> Column:
    return F.greatest(count_col, F.lit(1))
