"""Reports on the destination catalogue.

Media, facilities and addresses are each reduced to one row per destination before joining, to
avoid double counting and join fan-out on popular destinations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.numbers import revenue, sum_or_zero
from tripmart.operators.joins import (
    flatten_lookups,
    filter_referenced_members,
    filter_by_foreign_key,
)
from tripmart.plans.destination_star import VIDEO, get_primary_addresses
from tripmart.sources import SourceLike, open_source

# Rollup level names, indexed by grouping id.
ROLLUP_LEVELS = ("province_category", "province", "category", "total")


def revenue_rollup(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Aggregate visits and revenue by province and category, with subtotals and a grand total.

    Each destination in the fact table is counted once, in the province of its first address.
    """
    tables = open_source(spark, source)
    destinations = filter_by_foreign_key(
        tables["destinations"], "category_id", tables["categories"]
    )
    base_totals = (
        filter_referenced_members(
            destinations, tables["destination_media"], "destination_id"
        )
        .withColumnRenamed("id", "destination_id")
        .join(get_primary_addresses(tables, "province_id"), "destination_id", "left")
        .groupBy("province_id", "category_id")
        .agg(
            F.count("*").alias("destinations"),
            F.sum("visit_count").alias("visits"),
            F.sum(revenue()).alias("revenue"),
        )
    )
    sum_exprs = [
        sum_or_zero(name).alias(name) for name in ("destinations", "visits", "revenue")
    ]
    level = F.lit(list(ROLLUP_LEVELS))[F.grouping_id().cast("int")]
    cube = base_totals.cube("province_id", "category_id").agg(
        level.alias("level"), *sum_exprs
    )
    # A cube over empty input returns no rows, but the grand total must always be reported.
    grand_total = spark.sql("SELECT 'total' AS level")
    return (
        cube.unionByName(grand_total, allowMissingColumns=True)
        .groupBy("level", "province_id", "category_id")
        .agg(*sum_exprs)
    )


def facility_coverage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the count and share of destinations offering each facility, per category.

    Pairs with no destinations are included to expose coverage gaps. The share is null for a
    category without destinations. Categories and facilities are small, fixed lookup tables, so
    the cross join is cheap.
    """
    tables = open_source(spark, source)
    destinations = tables["destinations"].select(
        F.col("id").alias("destination_id"), "category_id"
    )
    category_sizes = destinations.groupBy("category_id").agg(
        F.count("*").alias("category_size")
    )
    facility_counts = (
        tables["destination_facilities"]
        .select("destination_id", "facility_id")
        .distinct()
        .join(destinations, "destination_id")
        .groupBy("category_id", "facility_id")
        .count()
    )

    facilities = (
        tables["facilities"].select("id", "name").toDF("facility_id", "facility")
    )
    destination_count = F.coalesce("count", F.lit(0))
    return (
        tables["categories"]
        .select(F.col("id").alias("category_id"))
        .crossJoin(facilities)
        .join(category_sizes, "category_id", "left")
        .join(facility_counts, ["category_id", "facility_id"], "left")
        .select(
            "category_id",
            "facility_id",
            "facility",
            destination_count.alias("destinations"),
            (destination_count / F.col("category_size")).alias("share"),
        )
    )


def live_destination_catalogue(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return one denormalized row per active destination, for search indexes and partner feeds.

    Soft-deleted destinations, categories and media are excluded. The city comes from the
    destination's first address.
    """
    tables = open_source(spark, source)
    is_active = F.col("deleted_at").isNull()

    facility_links = tables["destination_facilities"].select(
        "destination_id", "facility_id"
    )
    # The collected set is bounded by the size of the lookup table, even with duplicate links.
    sorted_facilities = F.sort_array(F.collect_set(F.struct("facility_id", "facility")))
    facilities = (
        flatten_lookups(
            facility_links, {"facility_id": (tables["facilities"], "facility")}
        )
        .dropna(subset="facility")
        .groupBy("destination_id")
        .agg(sorted_facilities["facility"].alias("facilities"))
    )
    media_counts = (
        tables["destination_media"]
        .where(is_active)
        .groupBy("destination_id")
        .agg(
            F.count("*").alias("media"),
            F.count_if(F.col("type") == VIDEO).alias("videos"),
        )
    )
    destinations = (
        tables["destinations"]
        .where(is_active)
        .select(F.col("id").alias("destination_id"), "name", "category_id")
        .join(get_primary_addresses(tables, "city_id"), "destination_id", "left")
        .join(facilities, "destination_id", "left")
        .join(media_counts, "destination_id", "left")
    )
    lookups = {
        "category_id": (tables["categories"].where(is_active), "category"),
        "city_id": (tables["cities"], "city"),
    }
    return flatten_lookups(destinations, lookups, "left").select(
        "destination_id",
        "name",
        "category",
        "city",
        F.coalesce("facilities", F.array()).alias("facilities"),
        F.coalesce("media", F.lit(0)).alias("media"),
        F.coalesce("videos", F.lit(0)).alias("videos"),
    )
