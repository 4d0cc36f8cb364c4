"""Reports on changes between the hourly destination extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.numbers import revenue, sum_or_zero
from tripmart.operators.joins import filter_referenced_members
from tripmart.plans.destination_star import DESTINATION_ATTRIBUTES
from tripmart.plans.versions import (
    get_distinct_versions,
    get_initial_versions,
    group_in_version_order,
)
from tripmart.sources import SourceLike, open_source


def daily_revenue_gain(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute daily visit and revenue gains from the cumulative visit counts in the extracts.

    ``steps`` counts versions with a non-null visit count, excluding each destination's first. A
    decrease is treated as a counter reset with zero gain. Revenue uses the later version's price.
    """
    extracts = open_source(spark, source)["destination_extracts"]
    versions = get_distinct_versions(
        extracts.dropna(subset="visit_count"), "visit_count", "entry_price"
    )
    visit_delta = F.col("visit_count") - F.col("count_before")
    new_visits = F.greatest(visit_delta, F.lit(0))
    return (
        group_in_version_order(extracts)
        .with_previous(versions, "count_before", F.col("visit_count"))
        .dropna(subset="count_before")
        .groupBy(F.col("extracted_at").cast("date").alias("extract_date"))
        .agg(
            F.count("*").alias("steps"),
            F.count_if(visit_delta < 0).alias("resets"),
            F.sum(new_visits).alias("visits"),
            sum_or_zero(revenue("entry_price", new_visits)).alias("revenue"),
        )
    )


def extract_change_report(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the versions that changed each destination attribute, per day.

    Each version is compared with the previous one, or with the catalogue row if there is none.
    ``change`` holds the attribute name, ``inserted`` for a new destination, or ``nothing`` for a
    redundant version with no changes.
    """
    tables = open_source(spark, source)
    attributes = ("category_id", *DESTINATION_ATTRIBUTES)

    def hash_description(df: DataFrame) -> DataFrame:
        return df.withColumn("description", F.sha2("description", 256))

    extracts = hash_description(tables["destination_extracts"])
    baseline = hash_description(
        filter_referenced_members(tables["destinations"], extracts, "id")
    )
    versions = get_initial_versions(baseline, *attributes).union(
        get_distinct_versions(extracts, *attributes)
    )
    previous = F.col("before")
    changed_columns = F.array_compact(
        F.array(
            *(
                F.when(~previous[name].eqNullSafe(F.col(name)), name)
                for name in attributes
            )
        )
    )
    change_labels = (
        F.when(previous.isNull(), F.lit(["inserted"]))
        .when(F.size(changed_columns) == 0, F.lit(["nothing"]))
        .otherwise(changed_columns)
    )
    return (
        group_in_version_order(extracts)
        .with_previous(versions, "before", F.struct(*attributes))
        .dropna(subset="extracted_at")
        .select(
            F.col("extracted_at").cast("date").alias("extract_date"),
            F.explode(change_labels).alias("change"),
        )
        .groupBy("extract_date", "change")
        .agg(F.count("*").alias("versions"))
    )
