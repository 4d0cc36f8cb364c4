"""Reports on user activity, destination popularity and travel between provinces.

Each route belongs to one user, so distinct routes and users are counted by aggregating stops by
route and then by user. This avoids expanding every stop once per distinct count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.numbers import nan_to_null
from tripmart.functions.text import normalize_text
from tripmart.functions.times import start_of_month
from tripmart.operators.groups import aggregate_by_key, top_per_group
from tripmart.operators.joins import flatten_lookups
from tripmart.plans.destination_star import get_primary_addresses
from tripmart.plans.route_star import get_stops_with_route_and_user
from tripmart.sources import SourceLike, open_source


def user_travel_summary(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Summarize routes, planned spending, stops, destinations and favourite category per user."""
    tables = open_source(spark, source)
    routes = tables["routes"].withColumnRenamed("id", "route_id")
    route_stats = routes.groupBy("user_id").agg(
        F.count("*").alias("routes"),
        F.sum(nan_to_null("price")).alias("total_price"),
        F.max("created_at").alias("last_route_at"),
    )

    categories = tables["destinations"].select(
        F.col("id").alias("destination_id"), "category_id"
    )
    sort_key = F.when(
        F.col("category_id").isNotNull(), F.struct(-F.col("stops"), "category_id")
    )
    stop_stats = (
        tables["route_details"]
        .join(routes.select("route_id", "user_id"), "route_id")
        .groupBy("user_id", "destination_id")
        .agg(F.count("*").alias("stops"))
        .join(categories, "destination_id")
        .groupBy("user_id", "category_id")
        .agg(F.sum("stops").alias("stops"), F.count("*").alias("destinations"))
        .groupBy("user_id")
        .agg(
            F.sum("stops").alias("stops"),
            F.sum("destinations").alias("destinations"),
            F.min_by("category_id", sort_key).alias("favourite_category_id"),
        )
    )
    return (
        tables["users"]
        .select(F.col("id").alias("user_id"))
        .join(route_stats, "user_id", "left")
        .join(stop_stats, "user_id", "left")
        .fillna(0, ["routes", "total_price", "stops", "destinations"])
    )


def signup_cohort_activity(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count users who saved a route, by monthly sign-up cohort and months since sign-up."""
    tables = open_source(spark, source)
    users = tables["users"].select(
        F.col("id").alias("user_id"), start_of_month("created_at").alias("cohort")
    )
    cohort_sizes = users.groupBy("cohort").agg(F.count("*").alias("cohort_users"))
    return (
        tables["routes"]
        .select("user_id", start_of_month("created_at").alias("month"))
        .distinct()
        .join(users, "user_id")
        .where(F.col("month") >= F.col("cohort"))
        .groupBy(
            "cohort",
            F.months_between("month", "cohort").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_users"))
        .join(cohort_sizes, "cohort")
        .withColumn("share", F.col("active_users") / F.col("cohort_users"))
    )


def top_destinations_by_province(
    spark: SparkSession, source: SourceLike, top: int = 5
) -> DataFrame:
    """Return the top destinations in each province, ranked by distinct route count.

    A destination is ranked in every province where it has an address.
    """
    tables = open_source(spark, source)
    traffic = _aggregate_traffic(
        get_stops_with_route_and_user(tables), ["destination_id"]
    )
    destinations = flatten_lookups(
        traffic, {"destination_id": (tables["destinations"], "destination")}
    )
    provinces = (
        tables["destination_addresses"]
        .select("destination_id", "province_id")
        .distinct()
    )
    candidates = destinations.join(provinces, "destination_id")
    ranked = top_per_group(
        candidates, ["province_id"], [F.desc("routes"), "destination_id"], top
    )
    return flatten_lookups(
        ranked, {"province_id": (tables["provinces"], "province")}
    ).select(
        "province_id",
        "province",
        "place",
        "destination_id",
        "destination",
        "routes",
        "travellers",
    )


def province_travel_flows(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count stops, routes and travellers by home province and visited province.

    The home province is matched from the user's free-text province field, and the visited province
    comes from the destination's first address. Either is null when unknown.
    """
    tables = open_source(spark, source)
    provinces = tables["provinces"]
    province_lookup = aggregate_by_key(
        provinces.withColumn("home", normalize_text("name")),
        ["home"],
        home_province_id=F.min("id"),
    )
    users = tables["users"].select(
        F.col("id").alias("user_id"), normalize_text("province").alias("home")
    )
    routes = (
        tables["routes"]
        .select(F.col("id").alias("route_id"), "user_id")
        .join(users.join(province_lookup, "home", "left"), "user_id")
    )
    visited_provinces = provinces.select(F.col("id").alias("visited_province_id"))
    # The last join uses a different key from the join with stops, which lets Spark split a skewed
    # destination's partition; see ``aggregate_by_key``.
    destinations = (
        tables["destinations"]
        .select(F.col("id").alias("destination_id"))
        .join(get_primary_addresses(tables, "province_id"), "destination_id", "left")
        .join(
            visited_provinces,
            F.col("province_id") == F.col("visited_province_id"),
            "left",
        )
    )
    stops = (
        tables["route_details"]
        .join(destinations, "destination_id")
        .join(routes, "route_id")
    )
    return _aggregate_traffic(stops, ["home_province_id", "visited_province_id"])


def _aggregate_traffic(stops: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``stops``, distinct ``routes`` and distinct ``travellers`` per key.

    The aggregations barely reduce the row count, so each holds about as many rows as it reads.
    ``aggregate_by_key`` adds a shuffle between them, so they don't all accumulate state in the
    task that joins stops to routes.
    """
    return (
        aggregate_by_key(stops, [*keys, "user_id", "route_id"], stops=F.count("*"))
        .groupBy(*keys, "user_id")
        .agg(F.sum("stops").alias("stops"), F.count("*").alias("routes"))
        .groupBy(*keys)
        .agg(
            F.sum("stops").alias("stops"),
            F.sum("routes").alias("routes"),
            F.count("*").alias("travellers"),
        )
    )
