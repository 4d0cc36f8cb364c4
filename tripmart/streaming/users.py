"""Streaming job for user sign-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans.metrics import count_monthly_new_users, with_total_users
from tripmart.sources import Loads, WarehouseLike
from tripmart.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

USER_GROWTH_TABLE = "monthly_user_growth"
# Use few partitions: the state is one count per month, and each partition writes a file per batch.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": 2}


def stream_monthly_user_growth(
    spark: SparkSession,
    source: str,
    warehouse: WarehouseLike = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain monthly new and cumulative user counts. Late sign-ups update all later totals."""
    job = StreamJob(
        spark, USER_GROWTH_TABLE, source, warehouse, pace, _SMALL_STATE_CONF
    )

    def build_loads(monthly_counts: DataFrame) -> Loads:
        return {USER_GROWTH_TABLE: with_total_users(monthly_counts)}

    monthly_counts = count_monthly_new_users(job.arrivals("users"), F.col("created_at"))
    job.maintain(monthly_counts, build_loads, build_loads, output_mode="complete")
    return job.warehouse[USER_GROWTH_TABLE]
