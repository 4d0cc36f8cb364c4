"""Per-user destination recommendations.

Users tend to plan routes in areas they have chosen before. A destination's score estimates the
probability that it is the user's next stop: the user's share of stops in its area, times its share
of that area's stops. A global area covering the whole country is the fallback that fills each list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.geo import is_valid_position
from tripmart.functions.times import is_before
from tripmart.operators.groups import top_per_group, with_group_aggregates
from tripmart.operators.sequences import OrderedGroups
from tripmart.plans.route_star import get_stops_with_route_and_user
from tripmart.sources import SourceLike, Tables, open_source
from tripmart.workspace import materialize

AREAS_PER_DEGREE = 10
GLOBAL_AREA_ID = -1
# Smoothing pseudo-counts that prevent overconfident scores for users or areas with few stops.
USER_PRIOR_STOPS, AREA_PRIOR_STOPS = 10, 20
RANKS_PER_PAGE = 10_000


def recommend_destinations(
    spark: SparkSession, source: SourceLike, cutoff: str = "2025-04-01", top: int = 5
) -> DataFrame:
    """Recommend the top destinations for each user with routes before ``cutoff``.

    Excludes soft-deleted destinations and those already in these routes. All users share the same
    ranking within an area, so if a user has planned ``n`` destinations there, only the first
    ``n + top`` candidates need scoring.
    """
    history = materialize(_history(open_source(spark, source), cutoff))
    area_history = history.withColumn("area", F.explode("areas"))
    # An agency may have planned most of the catalogue, so explode ranks in pages to limit skew.
    max_rank = F.col("planned") + top
    page_starts = F.sequence(F.lit(1), max_rank, F.lit(RANKS_PER_PAGE))
    ranks = F.sequence("page", F.least(F.col("page") + (RANKS_PER_PAGE - 1), max_rank))
    scored_df = (
        _compute_area_affinity(area_history)
        .withColumn("page", F.explode(page_starts))
        .repartition("user_id", "page")
        .withColumn("rank", F.explode(ranks))
        .join(_rank_destinations_by_area(area_history), ["area", "rank"])
        .select(
            "user_id",
            "destination_id",
            (F.col("affinity") * F.col("share")).alias("score"),
        )
    )
    candidates = (
        scored_df.groupBy("user_id", "destination_id")
        .agg(F.max("score").alias("score"))
        .join(history, ["user_id", "destination_id"], "left_anti")
    )
    recommendations = top_per_group(
        candidates, ["user_id"], [F.desc("score"), "destination_id"], top
    )
    return recommendations.select("user_id", "place", "destination_id")


def _history(tables: Tables, cutoff: str) -> DataFrame:
    """Count pre-cutoff ``stops`` per user and non-deleted destination, and add its ``areas``."""
    lat_bucket, lon_bucket = (
        F.floor(F.col(name) * AREAS_PER_DEGREE) for name in ("latitude", "longitude")
    )
    local_area_id = F.when(is_valid_position(), F.xxhash64(lat_bucket, lon_bucket))
    areas = F.array_compact(F.array(F.lit(GLOBAL_AREA_ID), local_area_id))
    destinations = (
        tables["destinations"]
        .where(F.col("deleted_at").isNull())
        .select(F.col("id").alias("destination_id"), areas.alias("areas"))
    )
    return (
        get_stops_with_route_and_user(tables, "created_at")
        .where(is_before("created_at", cutoff))
        .groupBy("user_id", "destination_id")
        .agg(F.count("*").alias("stops"))
        .join(destinations, "destination_id")
    )


def _compute_area_affinity(area_history: DataFrame) -> DataFrame:
    """Compute the ``planned`` destination count and ``affinity`` score per user and area."""
    user_area_stats = area_history.groupBy("user_id", "area").agg(
        F.sum("stops").alias("stops"), F.count("*").alias("planned")
    )
    affinity = F.col("stops") / (F.col("all_stops") + USER_PRIOR_STOPS)
    user_area_stats = with_group_aggregates(
        materialize(user_area_stats), ["user_id"], all_stops=F.max("stops")
    )
    return user_area_stats.select(
        "user_id", "area", "planned", affinity.alias("affinity")
    )


def _rank_destinations_by_area(area_history: DataFrame) -> DataFrame:
    """Compute each destination's smoothed ``share`` of an area's stops and its ``rank`` by share."""
    stop_counts = materialize(
        area_history.groupBy("area", "destination_id").agg(
            F.sum("stops").alias("stops")
        )
    )
    ordered_groups = OrderedGroups(
        stop_counts, ["area"], [-F.col("stops"), "destination_id"]
    )
    ranked_df = ordered_groups.with_position(
        with_group_aggregates(stop_counts, ["area"], all_stops=F.sum("stops")), "rank"
    )
    return ranked_df.withColumn(
        "share", F.col("stops") / (F.col("all_stops") + AREA_PRIOR_STOPS)
    )
