"""The destination star schema: five dimensions, the admins table and the fact table.

Soft-deleted rows are loaded like any others, and NaN is published as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numbers import equals_flag, revenue
from tripmart.operators.cleaning import normalize_missing
from tripmart.operators.groups import aggregate_by_key
from tripmart.operators.joins import (
    join_child_tables,
    flatten_lookups,
    filter_referenced_members,
    filter_by_foreign_key,
)
from tripmart.sources import Tables
from tripmart.sources.schemas import AUDIT_COLUMNS, require_columns

DESTINATION_ATTRIBUTES = (
    "name",
    "description",
    "open_time",
    "close_time",
    "entry_price",
    "longitude",
    "latitude",
    "visit_count",
)
VIDEO = "video"


def drop_columns(df: DataFrame, names: Sequence[str], table_name: str) -> DataFrame:
    """Drop columns, failing if one is missing so a renamed column can't leak into the warehouse."""
    require_columns(df, names, table_name)
    return df.drop(*names)


def dim_destinations(tables: Tables) -> DataFrame:
    """Return one row per destination. Both star schemas share this dimension."""
    return normalize_missing(
        tables["destinations"].select("id", *DESTINATION_ATTRIBUTES)
    )


def dim_categories(tables: Tables) -> DataFrame:
    """Return one row per category, without the image URL and audit columns."""
    return drop_columns(tables["categories"], ["url", *AUDIT_COLUMNS], "categories")


def dim_medias(tables: Tables) -> DataFrame:
    """Return one row per image or video. The fact table links each to its destination."""
    media = tables["destination_media"]
    return drop_columns(media, ["destination_id", *AUDIT_COLUMNS], "destination_media")


def dim_facilities(tables: Tables) -> DataFrame:
    """Return the facilities referenced by at least one ``destination_facilities`` row."""
    facilities = tables["facilities"].select("id", "name", "url")
    return filter_referenced_members(
        facilities, tables["destination_facilities"], "facility_id"
    )


def dim_address(tables: Tables) -> DataFrame:
    """Return addresses whose province, city and subdistrict exist, with keys resolved to names."""
    lookups = {
        "province_id": (tables["provinces"], "provinces"),
        "city_id": (tables["cities"], "cities"),
        "subdistrict_id": (tables["subdistricts"], "subdistricts"),
    }
    return flatten_lookups(tables["destination_addresses"], lookups).select(
        "id", "provinces", "cities", "subdistricts", "street_name", "postal_code"
    )


def admins(tables: Tables, exclude: Sequence[str] = ()) -> DataFrame:
    """Return the admins table without the columns in ``exclude``, such as password hashes."""
    return drop_columns(tables["admins"], exclude, "admins")


def destination_fact(tables: Tables) -> DataFrame:
    """Build the fact table with one row per destination, media item, facility and address.

    A destination must have an existing category and at least one media item; the facility and
    address keys are null if it has none. The measures repeat across the other keys, so they can't
    be summed over this table.
    """
    return build_destination_fact_with_counts(tables).drop("copies")


def build_destination_fact_with_counts(tables: Tables) -> DataFrame:
    """Build the fact table with ``copies``, each row's count in a join of the raw tables.

    Only duplicate facility links can raise the count. Deduplicating them before the fan-out avoids
    deduplicating the much larger fact table.
    """
    categorized = filter_by_foreign_key(
        tables["destinations"], "category_id", tables["categories"]
    )
    destinations = categorized.select(
        F.col("id").alias("destination_id"),
        F.col("category_id").alias("categories_id"),
        revenue().alias("total_pendapatan"),
    )
    media = tables["destination_media"].select(
        "destination_id",
        F.col("id").alias("medias_id"),
        equals_flag("type", VIDEO).alias("total_content_video"),
    )
    facilities = (
        tables["destination_facilities"]
        .groupBy("destination_id", F.col("facility_id").alias("facilities_id"))
        .agg(F.count("*").alias("copies"))
    )
    addresses = tables["destination_addresses"].select(
        "destination_id", F.col("id").alias("address_id")
    )
    child_tables = [(media, "inner"), (addresses, "left"), (facilities, "left")]
    return join_child_tables(destinations, "destination_id", child_tables).select(
        F.col("destination_id").alias("destinations_id"),
        "categories_id",
        "medias_id",
        "facilities_id",
        "address_id",
        "total_content_video",
        "total_pendapatan",
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )


def get_primary_addresses(tables: Tables, *columns: str) -> DataFrame:
    """Return ``columns`` from the address with the smallest id for each ``destination_id``."""
    aggregations = {column: F.min_by(column, "id") for column in columns}
    return aggregate_by_key(
        tables["destination_addresses"], ["destination_id"], **aggregations
    )
