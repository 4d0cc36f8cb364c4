"""Forecast daily sign-ups to extend the dashboard's growth chart."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.learning.linear import linear_predictor, training_set
from tripmart.sources import SourceLike, open_source
from tripmart.workspace import materialize_with_metrics

DAYS_PER_YEAR = 365.25
# Half-life of the exponential decay applied to sample weights.
HALF_LIFE_DAYS = 180
# Prior standard deviation of each component's effect on the log rate.
WEEKDAY_SPREAD = 0.3
TREND_SPREAD = 1.0
SEASON_SPREAD = 0.1
# Standard deviation of day-to-day noise in the log rate, independent of sign-up volume.
DAILY_NOISE = 0.1

_DAYS_PER_TASK = 50_000


def forecast_daily_signups(
    spark: SparkSession, source: SourceLike, start: str = "2025-06-01", days: int = 30
) -> DataFrame:
    """Return forecast and actual daily sign-ups for ``days`` days from ``start``.

    Fits a Poisson regression with trend, weekday and seasonality features on all days before
    ``start``. L2 regularization shrinks weakly supported effects, so a short history gives a
    nearly flat forecast. With no earlier sign-ups, the forecast is 0.
    """
    start_date = F.lit(date.fromisoformat(start))
    day_offset = F.col("day")
    weight = F.when(day_offset < 0, F.pow(2.0, day_offset / HALF_LIFE_DAYS))
    signup_counts, metrics, _ = materialize_with_metrics(
        open_source(spark, source)["users"]
        .groupBy(F.datediff(F.col("created_at").cast("date"), start_date).alias("day"))
        .agg(F.count("*").alias("users")),
        since=F.min(F.when(day_offset < 0, day_offset)),
        users=F.sum(weight * F.col("users")),
    )
    # Join to a date spine so there is exactly one row per day.
    min_offset = metrics["since"] or 0
    features = _build_features(day_offset)
    num_partitions = 1 + (days - min_offset) // _DAYS_PER_TASK
    date_spine = spark.range(min_offset, days, numPartitions=num_partitions).toDF("day")
    daily_df = (
        date_spine.join(signup_counts, "day", "left")
        .fillna(0)
        .coalesce(num_partitions)
        .withColumns(features)
    )

    forecast = F.lit(0.0)
    if min_offset:
        weighted_days = (
            (1 - 2 ** (min_offset / HALF_LIFE_DAYS)) * HALF_LIFE_DAYS / math.log(2)
        )
        # Spark's regParam is relative to the mean loss, so use the variance of the mean log rate.
        reg_param = 1 / (metrics["users"] + 1) + DAILY_NOISE**2 / weighted_days
        regression = GeneralizedLinearRegression(
            family="poisson",
            labelCol="users",
            weightCol="weight",
            regParam=reg_param,
            tol=1e-3,
        )
        history_df = daily_df.where(day_offset < 0).withColumn("weight", weight)
        with training_set(history_df, list(features)) as training_df:
            forecast = F.exp(
                linear_predictor(regression.fit(training_df), list(features))
            )
    return daily_df.where(day_offset >= 0).select(
        F.date_add(start_date, day_offset.cast("int")).alias("signup_date"),
        F.col("users").alias("actual_users"),
        forecast.alias("forecast_users"),
    )


def _build_features(day_offset: Column) -> dict[str, Column]:
    """Build trend, weekday and Fourier features, each scaled by its prior standard deviation.

    The trend saturates so that distant days can't dominate the fit.
    """
    features = {"trend": TREND_SPREAD * 2 * F.tanh(day_offset / (2 * DAYS_PER_YEAR))}
    for weekday in range(7):
        is_weekday = (F.pmod(day_offset, F.lit(7)) == weekday).cast("int")
        features[f"weekday_{weekday}"] = WEEKDAY_SPREAD * is_weekday
    for harmonic in (1, 2):
        angle = 2 * math.pi * harmonic * day_offset / DAYS_PER_YEAR
        features[f"sin_{harmonic}"] = SEASON_SPREAD * F.sin(angle)
        features[f"cos_{harmonic}"] = SEASON_SPREAD * F.cos(angle)
    return features
