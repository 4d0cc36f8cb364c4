"""Nearest-neighbour search over destinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.geo import is_valid_position
from tripmart.operators.proximity import find_nearest_neighbours
from tripmart.sources import SourceLike, open_source


def nearby_destinations(
    spark: SparkSession, source: SourceLike, top: int = 3, radius_km: float = 2.0
) -> DataFrame:
    """Find each active destination's nearest neighbours within ``radius_km``, to suggest stops."""
    points = (
        open_source(spark, source)["destinations"]
        .where(F.col("deleted_at").isNull() & is_valid_position())
        .select("id", "latitude", "longitude")
    )
    return find_nearest_neighbours(points, top, radius_km).withColumnRenamed(
        "id", "destination_id"
    )
