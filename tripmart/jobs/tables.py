"""Rebuild a single warehouse table, for instance after a fix to its source.

Each job replaces one table and returns the published result. ``tripmart.plans`` defines the tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans import BUILDERS, Builder, as_loads, destination_star
from tripmart.sources import SourceLike, WarehouseLike, open_source, open_warehouse
from tripmart.workspace import intermediate_tables


def refresh_table(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike,
    table_name: str,
    builder: Builder | None = None,
) -> DataFrame:
    """Replace the warehouse table ``table_name`` and read it back."""
    builder = builder or BUILDERS[table_name]
    warehouse = open_warehouse(spark, warehouse)
    with intermediate_tables():
        warehouse.publish(as_loads({table_name: builder(open_source(spark, source))}))
    return warehouse[table_name]


def refresh_dim_destinations(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Rebuild the destination dimension shared by both star schemas."""
    return refresh_table(spark, source, warehouse, "dim_destinations")


def refresh_dim_categories(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Rebuild the category dimension."""
    return refresh_table(spark, source, warehouse, "dim_categories")


def refresh_dim_medias(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Rebuild the media dimension (images and videos)."""
    return refresh_table(spark, source, warehouse, "dim_medias")


def refresh_dim_facilities(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Rebuild the facility dimension, which contains only facilities in use."""
    return refresh_table(spark, source, warehouse, "dim_facilities")


def refresh_dim_address(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Rebuild the address dimension."""
    return refresh_table(spark, source, warehouse, "dim_address")


def refresh_destination_fact(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Rebuild the destination fact table."""
    return refresh_table(spark, source, warehouse, "destination_fact")


def refresh_dim_users(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Rebuild the user dimension."""
    return refresh_table(spark, source, warehouse, "dim_users")


def refresh_dim_routes(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Rebuild the route dimension."""
    return refresh_table(spark, source, warehouse, "dim_routes")


def refresh_dim_route_details(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Rebuild the route stop dimension."""
    return refresh_table(spark, source, warehouse, "dim_route_details")


def refresh_routes_fact(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Rebuild the route fact table."""
    return refresh_table(spark, source, warehouse, "routes_fact")


def copy_admins(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Replace the warehouse copy of the admins table, omitting the columns in ``exclude``."""
    builder = partial(destination_star.admins, exclude=exclude)
    return refresh_table(spark, source, warehouse, "admins", builder)
