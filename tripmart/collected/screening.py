"""Validate and match collected listings before they are inserted into the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.collected import LISTING_COLUMNS
from tripmart.functions.geo import (
    SAME_PLACE_KM,
    coordinates_in_range,
    is_valid_position,
)
from tripmart.functions.text import normalize_text, plain_number, text_key, trim_to_null
from tripmart.operators.groups import aggregate_by_key
from tripmart.operators.proximity import find_nearest_match
from tripmart.operators.spelling import find_nearby_misspellings
from tripmart.sources import (
    SourceLike,
    Tables,
    WarehouseLike,
    open_source,
    open_warehouse,
)
from tripmart.sources.csv_files import CsvFiles
from tripmart.workspace import intermediate_tables, materialize

ACCEPTED_TABLE = "accepted_listings"
QUARANTINED_TABLE = "quarantined_listings"
NEW_LISTINGS_TABLE = "new_listings"
KNOWN_LISTINGS_TABLE = "known_listings"

SITE_KEY = ["name_key", "latitude", "longitude"]


def validate_collected_listings(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Parse and validate every collected record, and publish it as accepted or quarantined.

    A quarantined record keeps its file name, its raw fields and the first ``reason`` that
    applies. Returns the typed columns of all records, with that reason or ``ok`` as ``status``.
    """
    tables = open_source(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    typed_columns = [
        "file_name",
        "name",
        "category_id",
        "entry_price",
        "latitude",
        "longitude",
    ]
    text_columns = [name for name in LISTING_COLUMNS if name not in typed_columns]
    with intermediate_tables():
        validated = materialize(validate_records(tables))
        is_valid = F.col("reason").isNull()
        warehouse.publish(
            {
                ACCEPTED_TABLE: validated.where(is_valid).select(
                    *typed_columns, *text_columns
                ),
                QUARANTINED_TABLE: validated.where(~is_valid).select(
                    *typed_columns, "reason", "original_fields"
                ),
            }
        )
    accepted = warehouse[ACCEPTED_TABLE].select(
        *typed_columns, F.lit("ok").alias("status")
    )
    return accepted.union(warehouse[QUARANTINED_TABLE].select(*typed_columns, "reason"))


def build_id_lookup(lookup: DataFrame, prefix: str) -> DataFrame:
    """Map each normalized name (``<prefix>_key``) to its smallest id (``<prefix>_id``)."""
    keyed = lookup.withColumn(f"{prefix}_key", normalize_text("name"))
    return aggregate_by_key(keyed, [f"{prefix}_key"], **{f"{prefix}_id": F.min("id")})


def validate_records(tables: Tables) -> DataFrame:
    """Parse collected records into typed columns, adding a rejection ``reason`` if invalid."""
    parsed = {
        "name": trim_to_null("name"),
        "category_key": normalize_text("category"),
        "has_price": F.col("entry_price").isNotNull(),
        **{
            name: plain_number(name)
            for name in ("entry_price", "latitude", "longitude")
        },
    }
    reason = (
        F.when(F.col("name").isNull(), "no_name")
        .when(F.col("category_id").isNull(), "unknown_category")
        .when(~coordinates_in_range(), "bad_position")
        .when(F.coalesce(F.col("entry_price") < 0, "has_price"), "bad_price")
    )
    return (
        CsvFiles(tables["collected_files"])
        .records(
            LISTING_COLUMNS,
            keep=["file_name", "record_no"],
            as_written=True,
            spread=False,
        )
        .withColumns(parsed)
        .join(build_id_lookup(tables["categories"], "category"), "category_key", "left")
        .withColumn("reason", reason)
        .withColumn(
            "original_fields", F.when(F.col("reason").isNotNull(), F.col("as_written"))
        )
        .drop("category_key", "has_price", "as_written")
    )


def match_collected_listings(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    radius_km: float = SAME_PLACE_KM,
) -> DataFrame:
    """Match each collected name and position to the nearest destination of that name.

    Listings without a ``destination_id`` are new. ``hand_over_new_destinations`` fills in their
    remaining attributes.
    """
    tables = open_source(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    with intermediate_tables():
        listings = _get_collected_sites(tables)
        matches = find_nearest_match(
            listings, get_catalogued_sites(tables), ["name_key"], radius_km
        )
        matches = matches.select(*SITE_KEY, F.col("id").alias("destination_id"))
        warehouse.publish(
            {
                NEW_LISTINGS_TABLE: listings.join(matches, SITE_KEY, "left_anti"),
                KNOWN_LISTINGS_TABLE: listings.join(matches, SITE_KEY),
            }
        )
    return warehouse[KNOWN_LISTINGS_TABLE].unionByName(
        warehouse[NEW_LISTINGS_TABLE], allowMissingColumns=True
    )


def misspelt_listing_candidates(
    spark: SparkSession,
    source: SourceLike,
    radius_km: float = SAME_PLACE_KM,
    max_edits: int = 2,
) -> DataFrame:
    """Find collected names that are likely misspellings of a nearby destination.

    If inserted unchanged, these listings would create duplicates that exact matching misses.
    """
    tables = open_source(spark, source)
    listings = _get_collected_sites(tables).withColumn("id", F.lit(0))
    return find_nearby_misspellings(
        get_catalogued_sites(tables), listings, radius_km, max_edits
    ).select(
        F.col("other_name").alias("name_key"),
        F.col("id").alias("destination_id"),
        "edits",
    )


def _get_collected_sites(tables: Tables) -> DataFrame:
    """Count the collected ``records`` for each distinct name and valid position."""
    sites = (
        CsvFiles(tables["collected_files"])
        .records(["name", "latitude", "longitude"], spread=False)
        .select(
            text_key("name").alias("name_key"),
            plain_number("latitude").alias("latitude"),
            plain_number("longitude").alias("longitude"),
        )
    )
    return materialize(
        filter_valid_sites(sites).groupBy(SITE_KEY).agg(F.count("*").alias("records"))
    )


def get_catalogued_sites(tables: Tables) -> DataFrame:
    """Return the id, normalized name and position of named destinations with a valid position."""
    destinations = tables["destinations"].withColumn("name_key", text_key("name"))
    return filter_valid_sites(destinations).select("id", *SITE_KEY)


def filter_valid_sites(df: DataFrame) -> DataFrame:
    return df.where(F.col("name_key").isNotNull() & is_valid_position())
