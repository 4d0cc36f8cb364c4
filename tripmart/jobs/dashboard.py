"""Publish small summary tables after a refresh, so the dashboard doesn't scan fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.jobs.refresh import ensure_star_schemas
from tripmart.jobs.upkeep import query_warehouse
from tripmart.operators.groups import union_by_name
from tripmart.plans import metrics
from tripmart.sources import SourceLike, WarehouseLike

PANELS = {
    "dashboard_totals": metrics.totals,
    "dashboard_categories": metrics.destinations_by_category,
    "dashboard_user_routes": metrics.user_routes,
    "dashboard_user_growth": metrics.monthly_user_growth,
}

_CATEGORY_TRAFFIC_SQL = """
    WITH places AS (
        SELECT categories_id AS id, destinations_id, count(*) AS fact_rows
        FROM destination_fact GROUP BY ALL
    ),
    sizes AS (
        SELECT id, sum(fact_rows) AS fact_rows, count(*) AS destinations FROM places GROUP BY id
    ),
    traffic AS (
        SELECT id, count(*) AS stops, count(DISTINCT user_id) AS travellers
        FROM routes_fact JOIN places USING (destinations_id) GROUP BY id
    )
    SELECT id AS category_id, name AS category, fact_rows, destinations, stops, travellers
    FROM dim_categories LEFT JOIN sizes USING (id) LEFT JOIN traffic USING (id)
"""


def category_traffic(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Count destinations, stops and travellers per category, using only published star schemas."""
    return query_warehouse(spark, warehouse, _CATEGORY_TRAFFIC_SQL).fillna(0)


def publish_dashboard(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Publish each dashboard panel from the star schemas, loading them first if missing.

    Returns all metrics in long format: ``metric``, ``item`` (the category, user or month) and
    ``amount``. The user routes panel is summarized as a route count per user.
    """
    warehouse = ensure_star_schemas(spark, source, warehouse)
    warehouse.publish({name: build(warehouse) for name, build in PANELS.items()})

    def unpivot_metrics(
        panel: DataFrame, item: Column, *metric_columns: str
    ) -> DataFrame:
        return panel.unpivot(
            [item.cast("string").alias("item")],
            list(metric_columns),
            "metric",
            "amount",
        )

    totals, categories, routes, growth = (warehouse[name] for name in PANELS)
    routes = routes.groupBy("user_id").agg(F.count("*").alias("user_routes"))
    categories = categories.withColumnRenamed(
        "total_destinations", "category_destinations"
    )
    growth = growth.withColumnRenamed("total_users", "users_to_date")
    month = F.format_string("%04d-%02d", "tahun", "month")
    return union_by_name(
        [
            unpivot_metrics(totals, F.lit("all"), *totals.columns),
            unpivot_metrics(categories, F.col("category_id"), "category_destinations"),
            unpivot_metrics(routes, F.col("user_id"), "user_routes"),
            unpivot_metrics(growth, month, "new_users", "users_to_date"),
        ]
    ).select("metric", "item", "amount")
