"""Reports on route itineraries, distances and planned visit times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.geo import distance_km, position_struct, is_valid_position
from tripmart.functions.numbers import floor_div
from tripmart.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, clock_to_seconds
from tripmart.operators.joins import flatten_lookups
from tripmart.plans.route_star import (
    group_stops_in_travel_order,
    filter_stops_with_destination,
)
from tripmart.sources import SourceLike, open_source


def route_itineraries(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each route's known destinations in order, with travel time and schedule conflicts.

    ``clashes`` counts the visits that start before the previous visit ends.
    """
    tables = open_source(spark, source)
    route_groups = group_stops_in_travel_order(tables["route_details"])
    stops = filter_stops_with_destination(tables).dropna(subset="route_id")
    stops = route_groups.with_previous(
        stops, "before", F.struct("visit_end")
    ).withColumns(
        {
            "travel_seconds": F.coalesce("duration", F.lit(0)),
            "clashes": F.when(
                F.col("visit_start") < F.col("before.visit_end"), 1
            ).otherwise(0),
        }
    )
    routes = (
        route_groups.lists(
            stops, "destination_ids", "destination_id", "travel_seconds", "clashes"
        )
        .join(tables["routes"].select(F.col("id").alias("route_id")), "route_id")
        .withColumn("first_id", F.element_at("destination_ids", 1))
        .withColumn("last_id", F.element_at("destination_ids", -1))
    )
    endpoint_lookups = {
        "first_id": (tables["destinations"], "first_stop"),
        "last_id": (tables["destinations"], "last_stop"),
    }
    return flatten_lookups(routes, endpoint_lookups, "left").select(
        "route_id",
        "destination_ids",
        "first_stop",
        "last_stop",
        "travel_seconds",
        "clashes",
    )


def route_distances(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each route's length from its start through its stops, skipping invalid positions."""
    tables = open_source(spark, source)
    stops = tables["route_details"].dropna(subset="route_id").where(is_valid_position())
    stops = group_stops_in_travel_order(tables["route_details"]).with_previous(
        stops, "before", position_struct()
    )
    is_first_stop = F.col("before").isNull()
    leg_stats = (
        stops.withColumn("leg", distance_km("before", position_struct()))
        .groupBy("route_id")
        .agg(
            F.count("leg").alias("legs"),
            F.sum("leg").alias("total"),
            F.max("leg").alias("longest"),
            F.max(F.when(is_first_stop, F.col("latitude"))).alias("latitude"),
            F.max(F.when(is_first_stop, F.col("longitude"))).alias("longitude"),
        )
    )
    start_cols = ("start_latitude", "start_longitude")
    return (
        tables["routes"]
        .select(
            F.col("id").alias("route_id"),
            F.when(is_valid_position(*start_cols), position_struct(*start_cols)).alias(
                "start"
            ),
        )
        .join(leg_stats, "route_id", "left")
        .withColumn(
            "first_leg",
            F.when(is_valid_position(), distance_km("start", position_struct())),
        )
        .fillna(0, ["legs", "total"])
        .select(
            "route_id",
            (F.col("legs") + F.col("first_leg").isNotNull().cast("int")).alias("legs"),
            (F.coalesce("first_leg", F.lit(0.0)) + F.col("total")).alias("distance_km"),
            F.greatest("first_leg", "longest").alias("longest_leg_km"),
        )
    )


def visits_outside_opening_hours(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the planned visits that start outside opening hours, per destination.

    Destinations with unparseable hours are excluded. Hours may span midnight, and equal opening
    and closing times mean always open.
    """
    tables = open_source(spark, source)
    opening_hours = (
        tables["destinations"]
        .select(
            F.col("id").alias("destination_id"),
            clock_to_seconds("open_time").alias("opens"),
            clock_to_seconds("close_time").alias("closes"),
        )
        .dropna()
    )
    open_seconds = _seconds_since_midnight(F.col("closes") - F.col("opens"))
    since_opening = _seconds_since_midnight(
        _seconds_since_midnight(F.col("visit_start")) - F.col("opens")
    )
    return (
        tables["route_details"]
        .where(F.col("visit_start").isNotNull())
        .join(opening_hours, "destination_id")
        .groupBy("destination_id")
        .agg(
            F.count("*").alias("visits"),
            F.count_if((open_seconds > 0) & (since_opening >= open_seconds)).alias(
                "closed_visits"
            ),
        )
    )


def destination_busy_hours(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Aggregate planned visits and visit time by destination and hour of day.

    Each visit explodes to one row per hour of day it overlaps, so at most 24 for any duration.
    """
    start = F.col("visit_start")
    end = F.col("visit_end")
    hour = F.col("hour_of_day")

    def cumulative_seconds_in_hour(cutoff: Column) -> Column:
        current_day = F.greatest(
            _seconds_since_midnight(cutoff) - hour * SECONDS_PER_HOUR, F.lit(0)
        )
        previous_days = floor_div(cutoff, SECONDS_PER_DAY) * SECONDS_PER_HOUR
        return previous_days + F.least(current_day, F.lit(SECONDS_PER_HOUR))

    overlap_seconds = cumulative_seconds_in_hour(end) - cumulative_seconds_in_hour(
        start
    )
    first_hour = floor_div(start, SECONDS_PER_HOUR)
    last_hour = F.least(floor_div(end - 1, SECONDS_PER_HOUR), first_hour + 23)
    return (
        open_source(spark, source)["route_details"]
        .where(F.col("destination_id").isNotNull() & (start < end))
        .withColumn("hour", F.explode(F.sequence(first_hour, last_hour)))
        .withColumn("hour_of_day", F.pmod("hour", F.lit(24)).cast("int"))
        .groupBy("destination_id", "hour_of_day")
        .agg(
            F.count("*").alias("visits"), F.sum(overlap_seconds).alias("visit_seconds")
        )
    )


def _seconds_since_midnight(seconds: Column) -> Column:
    return F.pmod(seconds, F.lit(SECONDS_PER_DAY))
