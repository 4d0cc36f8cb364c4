"""Geographic zones built by k-means clustering of destination coordinates."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.geo import is_valid_position
from tripmart.learning.linear import training_set
from tripmart.sources import SourceLike, open_source

# Training converges when no centroid moves further than this many degrees, about 100 metres.
CONVERGENCE_TOLERANCE_DEGREES = 1e-3


def cluster_tourist_zones(
    spark: SparkSession, source: SourceLike, zones: int = 20, seed: int = 7
) -> DataFrame:
    """Assign each destination with valid coordinates to the zone of its nearest k-means centroid.

    Zones are used for maps and regional reports that shouldn't depend on addresses. Coordinates are
    treated as planar, a reasonable approximation for a country on the equator.
    """
    points = (
        open_source(spark, source)["destinations"]
        .where(is_valid_position())
        .select(F.col("id").alias("destination_id"), "longitude", "latitude")
    )
    candidates = (
        F.struct(
            ((F.col("longitude") - lon) ** 2 + (F.col("latitude") - lat) ** 2).alias(
                "distance"
            ),
            F.lit(zone).alias("zone"),
            F.lit(lon).alias("centre_longitude"),
            F.lit(lat).alias("centre_latitude"),
        )
        for zone, (lon, lat) in enumerate(_fit_centroids(points, zones, seed))
    )
    nearest = points.select(
        "destination_id", F.array_min(F.array(*candidates)).alias("nearest")
    )
    return nearest.select("destination_id", "nearest.*").drop("distance")


def _fit_centroids(points: DataFrame, zones: int, seed: int) -> list[list[float]]:
    """Fit k-means and return up to ``zones`` centroids, sorted from west to east."""
    with training_set(
        points.drop("destination_id"), ["longitude", "latitude"]
    ) as training_df:
        if training_df.isEmpty():
            return [[0.0, 0.0]]
        model = KMeans(k=zones, seed=seed, tol=CONVERGENCE_TOLERANCE_DEGREES).fit(
            training_df
        )
    return sorted(centroid.tolist() for centroid in model.clusterCenters())
