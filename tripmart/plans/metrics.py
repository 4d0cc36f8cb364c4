"""Dashboard metrics, computed from warehouse tables keyed by name, such as a ``Warehouse``.

The fact tables both repeat and omit entities, so totals come from the dimensions, and the fact
tables are only used for distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.times import month_label
from tripmart.operators.groups import union_by_name
from tripmart.plans.destination_star import VIDEO
from tripmart.sources import Tables


def totals(warehouse: Tables) -> DataFrame:
    """Return one row with the counts of users, routes, admins, videos and destinations."""
    metric_sources = {
        "total_users": warehouse["dim_users"],
        "total_routes": warehouse["dim_routes"],
        "total_admins": warehouse["admins"],
        "total_video_content": warehouse["dim_medias"].where(F.col("type") == VIDEO),
        "total_destinations": warehouse["dim_destinations"],
    }
    tagged = union_by_name(
        df.select(F.lit(True).alias(metric)) for metric, df in metric_sources.items()
    )
    return tagged.agg(*(F.count(metric).alias(metric) for metric in metric_sources))


def destinations_by_category(warehouse: Tables) -> DataFrame:
    """Count destinations for every category using the fact table, the only link between them."""
    members = (
        warehouse["destination_fact"]
        .select("categories_id", "destinations_id")
        .distinct()
    )
    return count_category_members(warehouse["dim_categories"], members)


def count_category_members(dim_categories: DataFrame, members: DataFrame) -> DataFrame:
    """Count ``members`` rows per ``categories_id``, returning 0 for empty categories."""
    counts = members.groupBy(F.col("categories_id").alias("id")).count()
    return dim_categories.join(counts, "id", "left").select(
        F.col("id").alias("category_id"),
        F.col("name").alias("category"),
        F.coalesce("count", F.lit(0)).alias("total_destinations"),
    )


def user_routes(warehouse: Tables) -> DataFrame:
    """Return each route in the fact table with its user, price and stop count."""
    routes = (
        warehouse["routes_fact"]
        .select("route_id", "user_id", "total_destination")
        .distinct()
    )
    enriched = routes.join(
        warehouse["dim_routes"].withColumnRenamed("id", "route_id"), "route_id"
    )
    return routes_with_users(enriched, warehouse["dim_users"])


def routes_with_users(routes: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Inner join routes to their users and select the dashboard columns.

    ``routes`` must already have a ``total_destination`` column.
    """
    users = dim_users.select(F.col("id").alias("user_id"), "username")
    return (
        routes.withColumnRenamed("name", "route_name")
        .join(users, "user_id")
        .select(
            "user_id",
            "username",
            "route_id",
            "route_name",
            "price",
            "total_destination",
        )
    )


def monthly_user_growth(warehouse: Tables) -> DataFrame:
    """Return the label, new user count and running total for each month with sign-ups."""
    monthly_counts = count_monthly_new_users(
        warehouse["dim_users"], F.col("tanggallengkap").cast("date")
    )
    label = month_label(F.make_date("tahun", "month", F.lit(1)))
    return with_total_users(
        monthly_counts.select("tahun", "month", label.alias("bulan"), "new_users")
    )


def count_monthly_new_users(users: DataFrame, signup_date: Column) -> DataFrame:
    """Count ``new_users`` per ``tahun`` (year) and ``month`` in a batch or streaming DataFrame."""
    return (
        users.where(signup_date.isNotNull())
        .groupBy(
            F.year(signup_date).alias("tahun"), F.month(signup_date).alias("month")
        )
        .agg(F.count("*").alias("new_users"))
    )


def with_total_users(monthly_counts: DataFrame) -> DataFrame:
    """Add the running total. The window is unpartitioned, as there is only one row per month."""
    return monthly_counts.withColumn(
        "total_users", F.sum("new_users").over(Window.orderBy("tahun", "month"))
    )
