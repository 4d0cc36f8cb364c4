"""Jobs that update tables incrementally and track the history that a full refresh discards."""

from __future__ import annotations

import re
from collections import ChainMap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.times import month_key
from tripmart.operators.joins import filter_by_foreign_key
from tripmart.plans import FILE_SORT_COLUMNS
from tripmart.plans.destination_star import DESTINATION_ATTRIBUTES, destination_fact
from tripmart.plans.route_star import UNKNOWN_MONTH, route_month, routes_fact
from tripmart.plans.versions import (
    VERSION_KEY,
    get_distinct_versions,
    get_initial_versions,
    group_in_version_order,
    get_latest_versions,
    filter_newer_versions,
)
from tripmart.sources import (
    Load,
    SourceLike,
    Tables,
    Warehouse,
    WarehouseLike,
    open_source,
    open_updatable,
)
from tripmart.workspace import intermediate_tables, materialize, materialize_if_nonempty

DIMENSION_TABLE = "dim_destinations"
FACT_TABLE = "destination_fact"
# Tracks which extract each updated destination's fact rows were built from.
FACT_VERSIONS_TABLE = "destination_fact_versions"
HISTORY_TABLE = "destination_history"
ROUTES_FACT_TABLE = "routes_fact"

HISTORY_ATTRIBUTES = ("name", "category_id", "entry_price")

# Table property set by this module's initial load. A full refresh clears it.
_MERGE_METADATA = {"merges_extracts": True}
_AUDIT_COLUMNS = ("extracted_at", "first_digest", "outcome")
_FACT_ATTRIBUTES = ("category_id", "entry_price", "visit_count")
_FACT_CHILD_TABLES = (
    "destination_media",
    "destination_facilities",
    "destination_addresses",
)


def upsert_dim_destinations(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Upsert source extracts into the destination dimension, running an initial load if needed.

    Returns the dimension with each row's ``outcome`` relative to the initial load: inserted,
    updated or unchanged. Replayed extracts and those older than the stored version are ignored.
    """
    tables = open_source(spark, source)
    warehouse = open_updatable(spark, warehouse)
    if warehouse.table_properties(DIMENSION_TABLE) != _MERGE_METADATA:
        initial_df = get_initial_versions(
            tables["destinations"], *DESTINATION_ATTRIBUTES
        ).withColumns(
            {"first_digest": _hash_attributes(), "outcome": F.lit("unchanged")}
        )
        warehouse.publish(
            {
                DIMENSION_TABLE: Load(
                    initial_df, properties=_MERGE_METADATA, hidden=_AUDIT_COLUMNS
                )
            }
        )
    merge_into_dimension(warehouse, tables["destination_extracts"])
    return warehouse.read(DIMENSION_TABLE).select(
        "id", *DESTINATION_ATTRIBUTES, "outcome"
    )


@intermediate_tables()
def merge_into_dimension(warehouse: Warehouse, extracts: DataFrame) -> None:
    """Upsert the dimension rows that have a newer version in ``extracts``."""
    incoming_df = get_latest_versions(extracts, *DESTINATION_ATTRIBUTES)
    existing_df = warehouse.read(DIMENSION_TABLE).join(extracts, "id", "left_semi")
    outcome = (
        F.when(F.col("first_digest").isNull(), "inserted")
        .when(F.col("first_digest") == _hash_attributes(), "unchanged")
        .otherwise("updated")
    )
    newer_df = filter_newer_versions(
        incoming_df, existing_df, "first_digest"
    ).withColumn("outcome", outcome)
    if (changes := materialize_if_nonempty(newer_df)) is not None:
        warehouse.publish(
            {
                DIMENSION_TABLE: warehouse.changing(
                    DIMENSION_TABLE, changes.select("id"), changes
                )
            }
        )


def _hash_attributes() -> Column:
    """Hash a row's attributes to detect changes without retaining the initial load's values."""
    numeric_columns = ("entry_price", "longitude", "latitude")
    # Adding zero normalizes -0.0 to 0.0, so both serialize identically.
    values = (
        (F.col(name) + 0).alias(name) if name in numeric_columns else F.col(name)
        for name in DESTINATION_ATTRIBUTES
    )
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))


def incremental_destination_fact(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Apply source extracts to the destination fact table, running an initial load if needed.

    The result matches a full rebuild from each destination's latest version.
    """
    tables = open_source(spark, source)
    warehouse = open_updatable(spark, warehouse)
    if warehouse.table_properties(FACT_TABLE) != _MERGE_METADATA:
        with intermediate_tables():
            fact_load = Load(
                destination_fact(tables),
                sort_by=FILE_SORT_COLUMNS[FACT_TABLE],
                properties=_MERGE_METADATA,
            )
            warehouse.publish(
                {
                    FACT_TABLE: fact_load,
                    FACT_VERSIONS_TABLE: get_initial_versions(tables["destinations"]),
                }
            )
    apply_to_fact(warehouse, tables, tables["destination_extracts"])
    return warehouse[FACT_TABLE]


@intermediate_tables()
def apply_to_fact(warehouse: Warehouse, tables: Tables, extracts: DataFrame) -> None:
    """Rebuild the fact rows of destinations that have a newer version in ``extracts``."""
    existing_df = warehouse[FACT_VERSIONS_TABLE].join(extracts, "id", "left_semi")
    changes = materialize_if_nonempty(
        filter_newer_versions(
            get_latest_versions(extracts, *_FACT_ATTRIBUTES), existing_df
        )
    )
    if changes is None:
        return
    child_tables = {
        name: filter_by_foreign_key(tables[name], "destination_id", changes)
        for name in _FACT_CHILD_TABLES
    }
    fact_df = destination_fact(
        ChainMap({**child_tables, "destinations": changes}, tables)
    )
    changed_ids = changes.select("id")
    loads = {
        FACT_TABLE: warehouse.changing(
            FACT_TABLE, changed_ids.toDF("destinations_id"), fact_df
        ),
        FACT_VERSIONS_TABLE: warehouse.changing(
            FACT_VERSIONS_TABLE, changed_ids, changes.select(*VERSION_KEY)
        ),
    }
    warehouse.publish(loads)


def reload_routes_fact_by_month(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    month: str | None = None,
) -> DataFrame:
    """Overwrite one month partition of the route fact table and summarize all stored months.

    ``month`` is ``yyyy-MM``, or ``unknown`` for routes without a date, and defaults to the latest.
    The table is first fully loaded if it isn't partitioned by month yet, or compacted if it has
    pending streaming changes. Otherwise, files in other partitions are left untouched.
    """
    tables = open_source(spark, source)
    warehouse = open_updatable(spark, warehouse)
    with intermediate_tables():
        if warehouse.partition_column(ROUTES_FACT_TABLE) != "route_month":
            warehouse.publish(
                {
                    ROUTES_FACT_TABLE: _build_month_partitioned_load(
                        routes_fact(tables, route_month())
                    )
                }
            )
        warehouse.compact(ROUTES_FACT_TABLE)
        month = month or tables["routes"].agg(month_key(F.max("created_at"))).first()[0]
        if month:
            warehouse.publish(
                {
                    ROUTES_FACT_TABLE: _build_month_partitioned_load(
                        _build_fact_for_month(tables, month), [month]
                    )
                }
            )
    return _summarize_months(warehouse.read(ROUTES_FACT_TABLE))


def _build_month_partitioned_load(
    fact_df: DataFrame, overwrite_partitions: list[str] | None = None
) -> Load:
    return Load(fact_df, "route_month", overwrite_partitions, hidden=["route_month"])


def _build_fact_for_month(tables: Tables, month: str) -> DataFrame:
    """Build one month's fact rows, filtering stops first to reduce the input to later joins."""
    routes = tables["routes"].where(created_in_month(month))
    stops = tables["route_details"].select("id", "route_id", "destination_id")
    stops = materialize(filter_by_foreign_key(stops, "route_id", routes))
    return routes_fact(
        ChainMap({"routes": routes, "route_details": stops}, tables), route_month()
    )


def created_in_month(month: str) -> Column:
    """Return a ``created_at`` filter for ``month``, using a range to allow predicate pushdown."""
    created_at = F.col("created_at")
    if month == UNKNOWN_MONTH:
        return created_at.isNull()
    if not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"A month is written yyyy-MM or {UNKNOWN_MONTH}, not {month}")
    start = F.lit(f"{month}-01").cast("timestamp_ntz")
    return (created_at >= start) & (
        created_at < F.timestamp_add("MONTH", F.lit(1), start)
    )


def _summarize_months(fact_df: DataFrame) -> DataFrame:
    stop_counts = fact_df.groupBy("route_month", "user_id", "route_id").agg(
        F.count("*").alias("stops")
    )
    monthly_stats = stop_counts.groupBy("route_month").agg(
        F.sum("stops").alias("fact_rows"),
        F.count("*").alias("routes"),
        F.count_distinct("user_id").alias("users"),
        F.max("stops").alias("longest_route"),
    )
    destination_counts = fact_df.groupBy("route_month").agg(
        F.count_distinct("destinations_id").alias("destinations")
    )
    return monthly_stats.join(destination_counts, "route_month").select(
        "route_month", "fact_rows", "routes", "users", "destinations", "longest_route"
    )


def destination_history(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each destination's name, category and price.

    A validity period runs from its first extract to the start of the next period. The current
    period has a null ``valid_to``. Reverting to earlier values starts a new period.
    """
    warehouse = open_updatable(spark, warehouse)
    with intermediate_tables():
        warehouse.publish(
            {
                HISTORY_TABLE: _build_validity_periods(
                    open_source(spark, source)["destination_extracts"]
                )
            }
        )
    return warehouse[HISTORY_TABLE]


def _build_validity_periods(extracts: DataFrame) -> DataFrame:
    ordered_groups = group_in_version_order(extracts)
    attributes = F.struct(*HISTORY_ATTRIBUTES)
    extracted_at = F.col("extracted_at")
    versions = ordered_groups.with_previous(
        get_distinct_versions(extracts, *HISTORY_ATTRIBUTES), "before", attributes
    )
    versions = versions.withColumn(
        "opens", F.when(~attributes.eqNullSafe(F.col("before")), extracted_at)
    )
    versions = ordered_groups.with_previous(
        versions.drop("before"), "open_since", F.col("opens")
    )

    # Each version emits a row for its own period. If it starts one, it also closes the previous one.
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    version_row = F.struct(
        F.coalesce("opens", "open_since").alias("valid_from"),
        null_timestamp.alias("ends"),
    )
    closing_row = F.struct(
        F.col("open_since").alias("valid_from"), F.col("opens").alias("ends")
    )
    closes_previous = F.col("opens").isNotNull() & F.col("open_since").isNotNull()
    period_rows = F.when(closes_previous, F.array(version_row, closing_row)).otherwise(
        F.array(version_row)
    )
    is_version_row = F.col("ends").isNull()
    return (
        versions.select("*", F.inline(period_rows))
        .groupBy("id", "valid_from")
        .agg(
            F.max("ends").alias("valid_to"),
            *(
                F.max(F.when(is_version_row, F.col(name))).alias(name)
                for name in HISTORY_ATTRIBUTES
            ),
            F.count_if(is_version_row).alias("versions"),
        )
    )
