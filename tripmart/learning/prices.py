"""Predict a route's price from its stops."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.numbers import finite_or_null, nan_to_null
from tripmart.functions.times import SECONDS_PER_HOUR, is_before
from tripmart.learning.linear import linear_predictor, training_set
from tripmart.sources import SourceLike, Tables, open_source
from tripmart.workspace import materialize_with_metrics

FEATURES = ("stops", "entry_fees", "unpriced_stops", "travel_hours")
REWEIGHTING_PASSES = 3
# Residuals below this fraction of the median price all get the same weight.
NOISE_SHARE = 0.05


def predict_route_price(
    spark: SparkSession, source: SourceLike, cutoff: str = "2025-01-01"
) -> DataFrame:
    """Predict the price of every route that is newer than ``cutoff`` or has no finite price.

    Trains a linear model on the other routes' stop features. Some prices are zero or ten times too
    high, so the fit uses least absolute deviations, which is robust to these outliers.
    """
    is_training = is_before("created_at", cutoff) & finite_or_null("price").isNotNull()
    routes, metrics, _ = materialize_with_metrics(
        _with_features(open_source(spark, source)),
        typical=F.percentile_approx(F.when(is_training, F.col("price")), 0.5),
    )
    prediction = F.lit(None).cast("double")
    if metrics["typical"] is not None:
        raw_prediction = _fit_least_absolute_deviations(
            routes.where(is_training), metrics["typical"]
        )
        prediction = F.greatest(finite_or_null(raw_prediction), F.lit(0.0))
    return routes.where(~is_training).select(
        "route_id", "price", prediction.alias("predicted_price")
    )


def _with_features(tables: Tables) -> DataFrame:
    fee = F.when(F.col("entry_price") >= 0, finite_or_null("entry_price"))
    fees = tables["destinations"].select(
        F.col("id").alias("destination_id"), fee.alias("fee")
    )
    features = (
        tables["route_details"]
        .join(fees, "destination_id", "left")
        .groupBy("route_id")
        .agg(
            F.count("*").alias("stops"),
            F.sum("fee").alias("entry_fees"),
            F.count_if(F.col("fee").isNull()).alias("unpriced_stops"),
            F.sum(F.greatest("duration", F.lit(0)) / SECONDS_PER_HOUR).alias(
                "travel_hours"
            ),
        )
    )
    price = nan_to_null("price").cast("double").alias("price")
    routes = tables["routes"].select(F.col("id").alias("route_id"), price, "created_at")
    return routes.join(features, "route_id", "left").fillna(0, FEATURES)


def _fit_least_absolute_deviations(routes: DataFrame, median_price: float) -> Column:
    """Fit by iteratively reweighted least squares (IRLS), weighting by inverse absolute residual.

    Residuals grow with route length, so long routes are downweighted to avoid dominating the fit.
    """
    residual_floor = F.lit(max(NOISE_SHARE * abs(median_price), 1.0))
    prediction = F.lit(median_price)
    regression = LinearRegression(
        labelCol="price", weightCol="weight", solver="normal", regParam=1e-6
    )
    with training_set(routes.select("price", *FEATURES), FEATURES) as training_df:
        for _ in range(REWEIGHTING_PASSES):
            weight = (
                residual_floor
                / F.greatest(F.abs(F.col("price") - prediction), residual_floor)
                / (F.col("stops") + 1)
            )
            prediction = linear_predictor(
                regression.fit(training_df.withColumn("weight", weight)), FEATURES
            )
    return prediction
