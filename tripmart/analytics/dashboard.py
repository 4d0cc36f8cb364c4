"""Dashboard metrics computed directly from source tables, as the next refresh would show them.

``tripmart.plans.metrics`` computes the same metrics from a published warehouse. This module skips
building the fact tables, since counting their keys doesn't require the join fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.cleaning import normalize_missing
from tripmart.operators.joins import filter_referenced_members
from tripmart.plans import BUILDERS, metrics
from tripmart.plans.destination_star import dim_categories
from tripmart.plans.route_star import dim_users, filter_stops_with_destination
from tripmart.sources import SourceLike, open_source


def dashboard_totals(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the total counts of users, routes, admins, videos and destinations."""
    table_names = ["users", "routes", "admins", "destination_media", "destinations"]
    tables = open_source(spark, source).snapshot(table_names)
    dimensions = ("dim_users", "dim_routes", "admins", "dim_medias", "dim_destinations")
    return metrics.totals({name: BUILDERS[name](tables) for name in dimensions})


def destinations_by_category(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count destinations per category, excluding those without media to match the fact table."""
    tables = open_source(spark, source)
    with_media = filter_referenced_members(
        tables["destinations"], tables["destination_media"], "destination_id"
    )
    category_ids = with_media.select(F.col("category_id").alias("categories_id"))
    return metrics.count_category_members(dim_categories(tables), category_ids)


def user_routes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each known user's routes with their price and stop count at known destinations."""
    tables = open_source(spark, source)
    stop_counts = (
        filter_stops_with_destination(tables)
        .groupBy("route_id")
        .agg(F.count("*").alias("total_destination"))
    )
    routes = normalize_missing(tables["routes"]).withColumnRenamed("id", "route_id")
    return metrics.routes_with_users(
        stop_counts.join(routes, "route_id"), dim_users(tables)
    )


def monthly_user_growth(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return new and cumulative user counts for each month with a sign-up."""
    return metrics.monthly_user_growth(
        {"dim_users": dim_users(open_source(spark, source))}
    )
