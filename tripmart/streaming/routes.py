"""Streaming jobs for routes and their stops.

Each batch recomputes and writes only the affected routes or sessions, even for late-arriving data.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.numbers import floor_div, nan_to_null, sum_or_zero
from tripmart.functions.times import epoch_seconds, month_key, start_of_hour
from tripmart.operators.groups import aggregate_by_key, union_by_name
from tripmart.plans.route_star import build_fact_keys, route_month, with_measures
from tripmart.sources import Load, Loads, WarehouseLike
from tripmart.streaming.runner import AVAILABLE_NOW, Pace, StreamJob
from tripmart.workspace import materialize, materialize_with_metrics

ROUTES_FACT_TABLE = "routes_fact"
HOURLY_ROUTES_TABLE = "hourly_routes"
# The users already counted in each hour.
HOURLY_PLANNERS_TABLE = "hourly_route_planners"
SESSIONS_TABLE = "planning_sessions"

SESSION_GAP = timedelta(minutes=30)


def stream_routes_fact(
    spark: SparkSession,
    source: str,
    warehouse: WarehouseLike = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert incoming stops into the route fact table and update their routes' stop counts.

    A stop is included if its route, user and destination exist in the source when it arrives. The
    stream updates the warehouse's existing fact table, so it can alternate with a batch refresh.
    """
    job = StreamJob(spark, ROUTES_FACT_TABLE, source, warehouse, pace)

    def upsert(stops: DataFrame) -> Loads:
        tables = {
            **job.current("destinations", "routes", "users"),
            "route_details": stops,
        }
        partition_columns = (
            [route_month()] if job.warehouse.partition_column(ROUTES_FACT_TABLE) else []
        )
        incoming = materialize(build_fact_keys(tables, *partition_columns))
        if ROUTES_FACT_TABLE not in job.warehouse:
            return {ROUTES_FACT_TABLE: with_measures(incoming, like=incoming)}
        affected_route_ids = materialize(incoming.select("route_id").distinct())
        existing = job.warehouse.read(ROUTES_FACT_TABLE).join(
            affected_route_ids, "route_id", "left_semi"
        )
        retained_stops = existing.join(
            incoming, "route_details_id", "left_anti"
        ).select(incoming.columns)
        fact_keys = materialize(incoming.union(retained_stops))
        fact_df = with_measures(fact_keys, like=fact_keys)
        return {
            ROUTES_FACT_TABLE: job.warehouse.changing(
                ROUTES_FACT_TABLE, affected_route_ids, fact_df
            )
        }

    job.maintain(job.arrivals("route_details"), upsert, upsert)
    return job.warehouse[ROUTES_FACT_TABLE]


def stream_hourly_routes(
    spark: SparkSession,
    source: str,
    warehouse: WarehouseLike = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the new route count, distinct user count and total price per clock hour."""
    job = StreamJob(spark, HOURLY_ROUTES_TABLE, source, warehouse, pace)
    user_hour_key = ["hour_start", "user_id", "month"]

    def aggregate_by_user_hour(routes: DataFrame) -> DataFrame:
        return (
            routes.where(F.col("created_at").isNotNull())
            .groupBy(start_of_hour("created_at").alias("hour_start"), "user_id")
            .agg(
                F.count("*").alias("routes"),
                F.sum(nan_to_null("price")).alias("total_price"),
            )
            .withColumn("month", month_key("hour_start"))
        )

    def aggregate_by_hour(
        incoming: DataFrame, new_user_hours: DataFrame, *existing: DataFrame
    ) -> DataFrame:
        partial_totals = union_by_name(
            [incoming, new_user_hours.withColumn("users", F.lit(1)), *existing]
        )
        sums = (
            sum_or_zero(name).alias(name) for name in ("routes", "users", "total_price")
        )
        return partial_totals.groupBy("hour_start").agg(*sums)

    def initialize(routes: DataFrame) -> Loads:
        incoming = materialize(aggregate_by_user_hour(routes))
        user_hours = incoming.select(user_hour_key).dropna()
        return {
            HOURLY_ROUTES_TABLE: aggregate_by_hour(incoming, user_hours),
            HOURLY_PLANNERS_TABLE: Load(user_hours, "month"),
        }

    def update(routes: DataFrame) -> Loads:
        incoming, metrics, _ = materialize_with_metrics(
            aggregate_by_user_hour(routes), months=F.collect_set("month")
        )
        existing_user_hours = job.warehouse.read(
            HOURLY_PLANNERS_TABLE, metrics["months"]
        )
        new_user_hours = (
            incoming.select(user_hour_key)
            .dropna()
            .join(existing_user_hours, user_hour_key, "left_anti")
        )
        return {
            HOURLY_ROUTES_TABLE: aggregate_by_hour(
                incoming, new_user_hours, job.warehouse[HOURLY_ROUTES_TABLE]
            ),
            HOURLY_PLANNERS_TABLE: job.warehouse.appending(
                HOURLY_PLANNERS_TABLE, new_user_hours
            ),
        }

    job.maintain(job.arrivals("routes"), initialize, update)
    return job.warehouse[HOURLY_ROUTES_TABLE]


def stream_planning_sessions(
    spark: SparkSession,
    source: str,
    warehouse: WarehouseLike = None,
    pace: Pace = AVAILABLE_NOW,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Sessionize each user's routes, ending a session after inactivity longer than ``gap``.

    A late-arriving route can extend an existing session or merge two sessions.
    """
    job = StreamJob(spark, SESSIONS_TABLE, source, warehouse, pace)
    session_start = F.col("session_start")
    session_end = F.col("session_end")

    def initialize(routes: DataFrame) -> Loads:
        return {
            SESSIONS_TABLE: Load(
                _merge_into_sessions(_aggregate_by_time_slot(routes, gap), gap),
                sort_by=["session_end"],
            )
        }

    def update(routes: DataFrame) -> Loads:
        intervals, metrics, _ = materialize_with_metrics(
            _aggregate_by_time_slot(routes, gap),
            since=(F.min(session_start) - gap).cast("string"),
        )
        if not metrics["since"]:
            return {}
        # The files are sorted by session_end, so this filter skips most of them.
        recent_sessions = job.warehouse[SESSIONS_TABLE].where(
            session_end >= F.lit(metrics["since"]).cast("timestamp_ntz")
        )
        user_bounds = aggregate_by_key(
            intervals,
            ["user_id"],
            since=F.min(session_start) - gap,
            until=F.max(session_end) + gap,
        )
        affected_sessions = materialize(
            recent_sessions.join(user_bounds, "user_id")
            .where((session_end >= F.col("since")) & (session_start <= F.col("until")))
            .drop("since", "until")
        )
        sessions = materialize(
            _merge_into_sessions(intervals.unionByName(affected_sessions), gap)
        )
        keys = (
            affected_sessions.unionByName(sessions)
            .select("user_id", "session_start")
            .distinct()
        )
        return {SESSIONS_TABLE: job.warehouse.changing(SESSIONS_TABLE, keys, sessions)}

    job.maintain(job.arrivals("routes"), initialize, update)
    return job.warehouse[SESSIONS_TABLE]


def _aggregate_by_time_slot(routes: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each user's routes into time slots of half the session gap.

    Routes in one slot always belong to the same session. This bounds the downstream rows per user
    by the time range, regardless of how many routes the user saves.
    """
    slot = floor_div(epoch_seconds("created_at"), int(gap.total_seconds()) // 2)
    return (
        routes.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("user_id", slot.alias("slot"))
        .agg(
            F.min("created_at").alias("session_start"),
            F.max("created_at").alias("session_end"),
            F.count("*").alias("routes"),
        )
        .drop("slot")
    )


def _merge_into_sessions(intervals: DataFrame, gap: timedelta) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_pause", F.col("session_start") > max_previous_end + gap
        )
        .withColumn("session", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("routes").alias("routes"),
        )
        .drop("session")
    )
