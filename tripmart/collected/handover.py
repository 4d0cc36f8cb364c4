"""Export new places for the application team and report coverage gaps for the collectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.collected.screening import (
    SITE_KEY,
    get_catalogued_sites,
    validate_records,
    build_id_lookup,
    filter_valid_sites,
)
from tripmart.functions.geo import SAME_PLACE_KM
from tripmart.functions.text import normalize_text, text_key
from tripmart.operators.components import with_connected_components
from tripmart.operators.groups import aggregate_by_key, union_by_name
from tripmart.operators.proximity import build_proximity_edges, find_nearest_match
from tripmart.operators.spelling import find_nearby_misspellings
from tripmart.sources import SourceLike, Tables, open_source
from tripmart.sources.csv_files import CsvFiles, write_csv
from tripmart.storage import require_no_path_overlap
from tripmart.workspace import materialize, resolve_output_path

_FIRST_RECORD_COLUMNS = (
    "file_name",
    "record_no",
    "name",
    "category_id",
    "latitude",
    "longitude",
)
_FIRST_NON_NULL_COLUMNS = (
    "description",
    "entry_price",
    "province_id",
    "postal_code",
    "video_url",
)
_OUTPUT_COLUMNS = (
    "file_name",
    "record_no",
    "name",
    "category_id",
    "description",
    "entry_price",
    "latitude",
    "longitude",
    "province_id",
    "postal_code",
    "facility_ids",
    "video_url",
    "records",
    "needs_review",
)


def hand_over_new_destinations(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    radius_km: float = SAME_PLACE_KM,
    max_edits: int = 2,
) -> DataFrame:
    """Overwrite ``output`` with one merged CSV listing per newly collected place.

    Valid records that match no destination are grouped by name and proximity, transitively. Name,
    category and position come from the first record, other attributes take the first non-null
    value, and ``facility_ids`` is the union over all records. Likely misspellings of an existing
    destination are flagged with ``needs_review``.
    """
    tables = open_source(spark, source)
    output = resolve_output_path(spark, output, "hand-over")
    require_no_path_overlap(tables["collected_files"], output)
    validated = validate_records(tables).drop("original_fields")
    validated = validated.withColumn("name_key", F.lower("name"))
    located = materialize(filter_valid_sites(validated))
    catalogue = get_catalogued_sites(tables)

    records = located.where(F.col("reason").isNull() & (F.col("name") != "-"))
    records = records.join(_find_new_places(records, catalogue, radius_km), SITE_KEY)
    sites = located.select(*SITE_KEY, F.lit(0).alias("id")).distinct()
    misspellings = find_nearby_misspellings(
        catalogue, materialize(sites), radius_km, max_edits
    )
    review_flags = misspellings.select("other_name", F.lit(True)).toDF(
        "name_key", "needs_review"
    )
    listings = _merge_group_records(materialize(records), tables).join(
        review_flags.distinct(), "name_key", "left"
    )
    listings = materialize(
        listings.fillna({"needs_review": False}).select(*_OUTPUT_COLUMNS)
    )
    facility_ids_str = F.array_join(F.col("facility_ids").cast("array<string>"), ",")
    write_csv(listings.withColumn("facility_ids", facility_ids_str), output)
    return listings


def _find_new_places(
    records: DataFrame, catalogue: DataFrame, radius_km: float
) -> DataFrame:
    """Return each name and position that matches no destination, with its place's ``group_id``."""
    sites = materialize(records.select(SITE_KEY).distinct())
    new_sites = sites.join(
        find_nearest_match(sites, catalogue, ["name_key"], radius_km),
        SITE_KEY,
        "left_anti",
    )
    new_sites = materialize(new_sites.withColumn("id", F.monotonically_increasing_id()))
    edges = build_proximity_edges(new_sites, ["name_key"], radius_km)
    return with_connected_components(new_sites, edges).select(*SITE_KEY, "group_id")


def _merge_group_records(records: DataFrame, tables: Tables) -> DataFrame:
    def first_non_null(name: str) -> Column:
        ranked = F.when(
            F.col(name).isNotNull(), F.struct("file_name", "record_no", name)
        )
        return F.min(ranked)[name].alias(name)

    facility_names = records.select(
        "group_id", F.explode(F.split("facilities", ",")).alias("facility")
    )
    facilities = aggregate_by_key(
        facility_names.withColumn("facility_key", normalize_text("facility")).join(
            build_id_lookup(tables["facilities"], "facility"), "facility_key"
        ),
        ["group_id"],
        facility_ids=F.sort_array(F.collect_set("facility_id")),
    )
    return (
        records.withColumn("province_key", normalize_text("province"))
        .join(build_id_lookup(tables["provinces"], "province"), "province_key", "left")
        .groupBy("group_id", "name_key")
        .agg(
            F.min(F.struct(*_FIRST_RECORD_COLUMNS)).alias("first"),
            F.count("*").alias("records"),
            *map(first_non_null, _FIRST_NON_NULL_COLUMNS),
        )
        .join(facilities, "group_id", "left")
        .withColumn("facility_ids", F.coalesce("facility_ids", F.array()))
        .select("*", "first.*")
    )


def collection_coverage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report collected, catalogued and uncatalogued counts per province and category.

    Combinations with no data are included, since they need collectors most. Provinces and
    categories are small, fixed lookup tables, so the cross join is cheap.
    """
    tables = open_source(spark, source)
    group_keys = ["province_id", "category_id"]
    collected = (
        CsvFiles(tables["collected_files"])
        .records(["name", "province", "category"], keep=["modified_at"], spread=False)
        .withColumns(
            {
                "province_key": normalize_text("province"),
                "category_key": normalize_text("category"),
            }
        )
        .groupBy("province_key", "category_key", text_key("name").alias("name_key"))
        .agg(F.count("*").alias("records"), F.max("modified_at").alias("modified_at"))
        .join(build_id_lookup(tables["provinces"], "province"), "province_key")
        .join(build_id_lookup(tables["categories"], "category"), "category_key")
    )
    addresses = tables["destination_addresses"].select(
        F.col("destination_id").alias("id"), group_keys[0]
    )
    catalogued = (
        tables["destinations"]
        .where(F.col("deleted_at").isNull())
        .join(addresses.distinct(), "id")
        .select(
            *group_keys,
            text_key("name").alias("name_key"),
            F.lit(1).alias("destinations"),
        )
    )
    sums = [
        F.sum("records").alias("records"),
        F.sum("destinations").alias("destinations"),
    ]
    is_collected_name = F.col("name_key").isNotNull() & F.col("records").isNotNull()
    counts = (
        union_by_name([collected, catalogued])
        .groupBy(*group_keys, "name_key")
        .agg(*sums, F.max("modified_at").alias("modified_at"))
        .groupBy(group_keys)
        .agg(
            sums[0],
            F.count_if(is_collected_name).alias("collected_names"),
            F.max("modified_at").alias("last_collected_at"),
            sums[1],
            F.count_if(is_collected_name & F.isnull("destinations")).alias(
                "uncatalogued_names"
            ),
        )
    )
    combinations = (
        tables["provinces"].select("id").crossJoin(tables["categories"].select("id"))
    )
    return combinations.toDF(*group_keys).join(counts, group_keys, "left").fillna(0)
