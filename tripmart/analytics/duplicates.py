"""Duplicate detection for destinations and users, grouping matches into connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.geo import SAME_PLACE_KM, is_valid_position
from tripmart.functions.text import phone_key, text_key
from tripmart.operators.components import with_connected_components
from tripmart.operators.groups import aggregate_by_key
from tripmart.operators.proximity import build_proximity_edges
from tripmart.sources import SourceLike, open_source


def duplicate_destination_groups(
    spark: SparkSession, source: SourceLike, radius_km: float = SAME_PLACE_KM
) -> DataFrame:
    """Group duplicate destinations that share a normalized name and lie within ``radius_km``."""
    destinations = open_source(spark, source)["destinations"]
    points = destinations.withColumn("name_key", text_key("name")).dropna(
        subset="name_key"
    )
    edges = build_proximity_edges(
        points.where(is_valid_position()), ["name_key"], radius_km
    )
    return with_connected_components(
        destinations.select("id"), edges
    ).withColumnRenamed("id", "destination_id")


def duplicate_user_groups(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Group accounts that share an email or phone number, so user counts can be deduplicated.

    Each account is linked only to the lowest id with the same email and the lowest id with the
    same phone number, so even a widely shared contact adds just one edge per account.
    """
    users = open_source(spark, source)["users"]
    match_keys = F.array(text_key("email"), phone_key("phone_number"))
    contacts = users.select(
        "id", F.posexplode(match_keys).alias("kind", "contact")
    ).dropna()
    contact_stats = aggregate_by_key(
        contacts, ["kind", "contact"], first=F.min("id"), accounts=F.count("*")
    )
    edges = contacts.join(
        contact_stats.where(F.col("accounts") > 1), ["kind", "contact"]
    ).select(F.col("id").alias("a"), F.col("first").alias("b"))
    return with_connected_components(users.select("id"), edges).withColumnRenamed(
        "id", "user_id"
    )
