"""Consistency checks for addresses and coordinates, with a suggested fix for each conflict."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.geo import (
    SAME_PLACE_KM,
    distance_km,
    position_struct,
    is_valid_position,
)
from tripmart.operators.groups import mode_per_group
from tripmart.sources import SourceLike, open_source

# Maps each level of the address hierarchy to its parent level.
ADDRESS_LEVELS = {"city": "province", "subdistrict": "city"}


def address_hierarchy_conflicts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find addresses that assign a city or subdistrict to a different parent than the majority.

    The lookup tables don't map cities to provinces, and an address sets all three levels
    independently. The parent used by over half of an area's addresses is therefore assumed correct.
    """
    level_structs = (
        F.struct(
            F.lit(level).alias("level"),
            F.col(f"{level}_id").alias("area_id"),
            F.col(f"{parent}_id").alias("parent_id"),
        )
        for level, parent in ADDRESS_LEVELS.items()
    )
    addresses = open_source(spark, source)["destination_addresses"]
    parent_links = addresses.select(
        F.col("id").alias("address_id"), F.inline(F.array(*level_structs))
    ).dropna()
    majority_parents = (
        mode_per_group(parent_links, ["level", "area_id"], "parent_id")
        .withColumnRenamed("parent_id", "usual_parent_id")
        .where(F.col("share") > 0.5)
    )
    return (
        parent_links.join(majority_parents, ["level", "area_id"])
        .where(F.col("parent_id") != F.col("usual_parent_id"))
        .select(
            "address_id", "level", "area_id", "parent_id", "usual_parent_id", "share"
        )
    )


def misplaced_route_stops(
    spark: SparkSession, source: SourceLike, radius_km: float = SAME_PLACE_KM
) -> DataFrame:
    """Find stops not within ``radius_km`` of their destination and suggest its position as the fix.

    The ``problem`` is ``swapped`` if swapping latitude and longitude brings the stop within range,
    ``missing`` if it has no valid position, and ``elsewhere`` otherwise. Such stops distort route
    lengths and maps.
    """
    tables = open_source(spark, source)
    destinations = tables["destinations"].where(is_valid_position())
    destinations = destinations.select(
        F.col("id").alias("destination_id"), position_struct().alias("fix")
    )

    def is_near_destination(latitude: str, longitude: str) -> Column:
        within_radius = (
            distance_km(position_struct(latitude, longitude), "fix") <= radius_km
        )
        return is_valid_position(latitude, longitude) & within_radius

    problem = (
        F.when(is_near_destination("longitude", "latitude"), "swapped")
        .when(~is_valid_position(), "missing")
        .otherwise("elsewhere")
    )
    return (
        tables["route_details"]
        .join(destinations, "destination_id")
        .where(~is_near_destination("latitude", "longitude"))
        .select(
            F.col("id").alias("route_details_id"),
            "destination_id",
            problem.alias("problem"),
            F.col("fix.latitude").alias("suggested_latitude"),
            F.col("fix.longitude").alias("suggested_longitude"),
        )
    )
