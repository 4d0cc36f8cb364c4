"""Approximate dashboard metrics using sketches, which need bounded memory for any group size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.numbers import nan_to_null
from tripmart.functions.times import start_of_month
from tripmart.plans.route_star import get_stops_with_route_and_user
from tripmart.sources import SourceLike, WarehouseLike, open_source, open_warehouse

PLANNER_SKETCHES = "monthly_planner_sketches"

# Exact up to 8,192 travellers, with about 1% error above that. Uses at most 64 KB.
TRAVELLER_SKETCH_BITS = 13
# About 0.4% error, using 64 KB per month.
PLANNER_SKETCH_BITS = 16
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PRICE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_destination_travellers(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the exact stop count and approximate distinct traveller count per destination.

    A theta sketch depends only on the set of users, so duplicates and row order don't affect it.
    """
    tables = open_source(spark, source)
    sketch = F.theta_sketch_agg(F.xxhash64("user_id"), TRAVELLER_SKETCH_BITS)
    counts = (
        get_stops_with_route_and_user(tables)
        .groupBy("destination_id")
        .agg(
            F.count("*").alias("stops"),
            F.theta_sketch_estimate(sketch).alias("travellers"),
        )
    )
    return counts.join(
        tables["destinations"].select(F.col("id").alias("destination_id")),
        "destination_id",
    )


def approx_monthly_planners(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Publish monthly HLL sketches of route planners and estimate monthly and cumulative counts."""
    warehouse = open_warehouse(spark, warehouse)
    sketches = (
        open_source(spark, source)["routes"]
        .where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy(start_of_month("created_at").alias("month_start"))
        .agg(
            F.count("*").alias("routes"),
            F.hll_sketch_agg("user_id", PLANNER_SKETCH_BITS).alias("sketch"),
        )
    )
    warehouse.publish({PLANNER_SKETCHES: sketches})
    # An unpartitioned window is safe here because there is only one row per month.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("month_start"))
    return warehouse[PLANNER_SKETCHES].select(
        "month_start",
        "routes",
        F.hll_sketch_estimate("sketch").alias("planners"),
        F.hll_sketch_estimate(cumulative_sketch).alias("planners_to_date"),
    )


def estimate_planners_between(
    sketches: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Estimate distinct ``planners`` from stored sketches in an inclusive ``month_start`` range."""
    in_range = sketches.where(F.col("month_start").between(first_month, last_month))
    return in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("planners")
    )


def approx_route_price_quantiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate the median and upper quantiles of route prices per month, without interpolation."""
    quantiles = F.percentile_approx(
        "price", list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        open_source(spark, source)["routes"]
        .where(F.col("created_at").isNotNull() & nan_to_null("price").isNotNull())
        .groupBy(start_of_month("created_at").alias("month_start"))
        .agg(
            F.count("*").alias("routes"),
            *(quantiles[i].alias(name) for i, name in enumerate(PRICE_QUANTILES)),
        )
    )
