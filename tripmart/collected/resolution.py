"""Entity resolution: merge collected records into one golden record per place.

Nearby records with the same or a slightly misspelt name resolve to one place. A record without a
position is assigned to the place of that name in its province, if there is exactly one. Each
place's values are then chosen by plurality vote, with duplicate records counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.collected import LISTING_COLUMNS
from tripmart.functions.geo import is_valid_position
from tripmart.functions.text import normalize_text, plain_number
from tripmart.operators.components import with_connected_components
from tripmart.operators.groups import aggregate_by_key, with_group_aggregates
from tripmart.operators.proximity import build_proximity_edges
from tripmart.operators.sequences import with_row_number
from tripmart.operators.spelling import find_nearby_misspellings, find_similar_names
from tripmart.session import measured_broadcasts
from tripmart.sources import SourceLike, WarehouseLike, open_source, open_warehouse
from tripmart.sources.csv_files import CsvFiles
from tripmart.workspace import intermediate_tables, materialize

PLACES_TABLE = "resolved_places"
PLACE_RECORDS_TABLE = "resolved_place_records"
PLACE_FACILITIES_TABLE = "resolved_place_facilities"

# Collectors may record coordinates anywhere within a large site, such as a beach or park.
MATCH_RADIUS_KM = 2.0
MAX_EDIT_DISTANCE = 3
# Short names need fewer edits to become another real name.
CHARACTERS_PER_EDIT = 5
FREE_ENTRY = ("free", "gratis")
# Vote weight of an estimated price ("about ..."); an exact price has weight 1.
ESTIMATE_WEIGHT = 0.4

_EMBEDDED_NUMBER_PATTERN = r"\A[^\d-]*(\d{1,3}(?:[.,]\d{3})+|\d+)\D*\z"
_TEXT_COLUMNS = (
    "name",
    "category",
    "description",
    "province",
    "postal_code",
    "facilities",
    "video_url",
)
_VOTED_COLUMNS = (
    "name",
    "category",
    "entry_price",
    "province",
    "postal_code",
    "video_url",
)
_OBSERVATION_COLUMNS = (
    *_VOTED_COLUMNS,
    "price_is_estimate",
    "description",
    "facilities",
    "latitude",
    "longitude",
)


def resolve_collected_places(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    radius_km: float = MATCH_RADIUS_KM,
) -> DataFrame:
    """Publish and return one listing per place, and publish its record-level lineage.

    ``records`` sums to the number of collected records. ``name_variants``, ``lowest_price`` and
    ``highest_price`` show where collectors disagreed. Facilities are free text and unbounded per
    place, so the listing holds only a count and the names go to a separate table.
    """
    tables = open_source(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    with intermediate_tables(), measured_broadcasts(spark):
        observations = materialize(_clean_and_deduplicate(tables["collected_files"]))
        members = materialize(_with_place_id(observations, radius_km))
        lineage = members.select(
            "place_id", "file_name", *_OBSERVATION_COLUMNS, "records"
        )
        votes = materialize(_count_votes(members))
        facilities = votes.where("attribute = 'facility'").select(
            "place_id", F.col("value").alias("facility"), "votes"
        )
        places = _build_golden_records(members, votes)
        warehouse.publish(
            {
                PLACES_TABLE: places,
                PLACE_RECORDS_TABLE: lineage,
                PLACE_FACILITIES_TABLE: facilities,
            }
        )
    return warehouse[PLACES_TABLE]


def _clean_and_deduplicate(files: DataFrame) -> DataFrame:
    """Return distinct cleaned records, each with its earliest source file and occurrence count."""
    first_file = F.min(F.struct("modified_at", "file_name"))
    deduplicated = materialize(
        CsvFiles(files)
        .records(LISTING_COLUMNS, keep=["file_name", "modified_at"], spread=False)
        .withColumns({name: _clean_text(name) for name in _TEXT_COLUMNS})
        .transform(_with_repaired_position)
        .transform(_with_parsed_price)
        .groupBy(*_OBSERVATION_COLUMNS)
        .agg(F.count("*").alias("records"), first_file.alias("first"))
        .select(*_OBSERVATION_COLUMNS, "records", "first.*")
    )
    # Number records in arrival order so place ids stay stable as new files arrive.
    arrival_order = ["modified_at", F.md5(F.to_json(F.struct(*_OBSERVATION_COLUMNS)))]
    match_keys = {
        "name_key": F.lower("name"),
        "region": F.coalesce(F.lower("province"), F.lit("")),
    }
    return with_row_number(deduplicated, "id", arrival_order).withColumns(match_keys)


def _clean_text(name: str) -> Column:
    """Trim and collapse spaces, returning null for blank text or a dash."""
    has_content = ~F.trim(name).isin("", "-")
    return F.when(has_content, F.regexp_replace(F.trim(name), "  +", " "))


def _with_repaired_position(records: DataFrame) -> DataFrame:
    """Parse decimal commas, and swap coordinates that are valid only when swapped."""
    original = ("latitude", "longitude")
    swapped = ("longitude", "latitude")
    parsed = {name: plain_number(F.translate(name, ",", ".")) for name in original}
    repaired = {
        name: F.when(is_valid_position(*original), F.col(name)).when(
            is_valid_position(*swapped), F.col(other)
        )
        for name, other in (original, swapped)
    }
    return records.withColumns(parsed).withColumns(repaired)


def _with_parsed_price(records: DataFrame) -> DataFrame:
    """Parse prices, treating "free" as 0 and text such as "about 62,000" as an estimate."""
    is_free = normalize_text("entry_price").isin(*FREE_ENTRY)
    embedded_number = F.regexp_extract("entry_price", _EMBEDDED_NUMBER_PATTERN, 1)
    parsed_prices = {
        "stated": F.when(is_free, 0.0).otherwise(plain_number("entry_price")),
        "estimated": F.translate(embedded_number, ".,", "").try_cast("double"),
    }
    price = F.coalesce("stated", "estimated")
    return records.withColumns(parsed_prices).withColumns(
        {
            "entry_price": F.when(price >= 0, price),
            "price_is_estimate": F.col("stated").isNull() & price.isNotNull(),
        }
    )


def _with_place_id(observations: DataFrame, radius_km: float) -> DataFrame:
    """Add ``place_id``. A record without a name can't be matched, so it gets its own place id."""
    named = observations.select("id", "name_key", "region", "latitude", "longitude")
    named = named.dropna(subset="name_key")
    located = named.dropna()
    unlocated = named.where(F.col("latitude").isNull())

    typo_pairs = _filter_likely_typos(
        find_nearby_misspellings(located, located, radius_km, MAX_EDIT_DISTANCE)
    )
    edges = build_proximity_edges(located, ["name_key"], radius_km).union(
        typo_pairs.select("id", "other_id")
    )
    components = with_connected_components(located, edges).withColumnRenamed(
        "group_id", "place_id"
    )
    located = materialize(components.select("id", "name_key", "region", "place_id"))

    assignments = located.select("id", "place_id").union(
        _match_by_name(unlocated, located)
    )
    members = observations.join(assignments, "id", "left")
    return members.withColumn("place_id", F.coalesce("place_id", "id"))


def _match_by_name(unlocated: DataFrame, located: DataFrame) -> DataFrame:
    """Match each record without a position to the place with the closest name in its region.

    Records with no unique best match are grouped by name and region instead. A record without a
    province has an empty region, under which every place is also indexed.
    """
    join_keys = ["region", "name_key"]
    regions = F.explode(F.array_distinct(F.array("region", F.lit(""))))
    known_names = aggregate_by_key(
        located.select(
            regions.alias("region"), F.col("name_key").alias("other_name"), "place_id"
        ),
        ["region", "other_name"],
        first=F.min("place_id"),
        last=F.max("place_id"),
    )
    known_names = materialize(known_names)
    exact_pairs = unlocated.select(
        *join_keys, F.col("name_key").alias("other_name"), F.lit(0).alias("edits")
    )
    # An exact match always ranks first, so skip fuzzy matching for known names.
    unmatched = materialize(
        exact_pairs.distinct().join(known_names, ["region", "other_name"], "left_anti")
    )
    fuzzy_pairs = find_similar_names(
        unmatched, known_names, "name_key", "other_name", ["region"], MAX_EDIT_DISTANCE
    )
    # Materialize, or Spark would use the names' digits as a join key and re-extract them in each sort step.
    typo_pairs = _filter_likely_typos(materialize(fuzzy_pairs))
    best_matches = aggregate_by_key(
        exact_pairs.distinct()
        .unionByName(typo_pairs)
        .join(known_names, ["region", "other_name"]),
        join_keys,
        first=F.min(F.struct("edits", "first"))["first"],
        last=F.max(F.struct(-F.col("edits"), "last"))["last"],
    )
    return (
        with_group_aggregates(unlocated, join_keys, namesake=F.min("id"))
        .join(best_matches.where(F.col("first") == F.col("last")), join_keys, "left")
        .select("id", F.coalesce("first", "namesake").alias("place_id"))
    )


def _filter_likely_typos(pairs: DataFrame) -> DataFrame:
    """Keep name pairs that are likely typos, excluding pairs such as "Pier 1" and "Pier 2"."""
    name_columns = ("name_key", "other_name")
    digits, other_digits = (F.regexp_replace(name, r"\D", "") for name in name_columns)
    is_long_enough = (
        F.greatest(*map(F.length, name_columns)) >= F.col("edits") * CHARACTERS_PER_EDIT
    )
    return pairs.where(is_long_enough & (digits == other_digits))


def _build_golden_records(members: DataFrame, votes: DataFrame) -> DataFrame:
    aggregates = members.groupBy("place_id").agg(
        F.max(F.struct(F.length("description"), "description"))["description"].alias(
            "description"
        ),
        F.percentile_approx("latitude", 0.5).alias("latitude"),
        F.percentile_approx("longitude", 0.5).alias("longitude"),
        F.sum("records").alias("records"),
        F.min("entry_price").alias("lowest_price"),
        F.max("entry_price").alias("highest_price"),
    )
    return aggregates.join(_select_top_voted_values(votes), "place_id", "left").select(
        "place_id",
        "name",
        "category",
        "description",
        F.col("entry_price").cast("double"),
        "latitude",
        "longitude",
        "province",
        "postal_code",
        F.coalesce("facilities", F.lit(0)).alias("facilities"),
        "video_url",
        "records",
        F.coalesce("name_variants", F.lit(0)).alias("name_variants"),
        "lowest_price",
        "highest_price",
    )


def _count_votes(members: DataFrame) -> DataFrame:
    """Return the vote total and latest timestamp for each place, attribute and value.

    Voting is case-insensitive; a mixed-case spelling is preferred for the output value.
    """

    def build_vote(attribute: str, value: Column) -> Column:
        return F.struct(
            F.lit(attribute).alias("attribute"), value.cast("string").alias("value")
        )

    attribute = F.col("attribute")
    value = F.col("value")
    facility_names = F.split(F.coalesce("facilities", F.lit("")), " *[,;] *")
    votes = F.concat(
        F.array(*(build_vote(name, F.col(name)) for name in _VOTED_COLUMNS)),
        F.transform(facility_names, lambda facility: build_vote("facility", facility)),
    )
    is_estimate = (attribute == "entry_price") & F.col("price_is_estimate")
    is_mixed_case = (value != F.upper(value)) & (value != F.lower(value))
    return (
        members.select("place_id", "modified_at", "price_is_estimate", F.inline(votes))
        .where(value != "")
        .groupBy("place_id", attribute, F.lower(value))
        .agg(
            F.sum(F.when(is_estimate, ESTIMATE_WEIGHT).otherwise(1.0)).alias("votes"),
            F.max("modified_at").alias("latest"),
            F.max(F.struct(is_mixed_case, value))["value"].alias("value"),
        )
    )


def _select_top_voted_values(votes: DataFrame) -> DataFrame:
    """Select the top-voted value per place and attribute, breaking ties by recency."""
    attribute = F.col("attribute")
    sort_key = F.struct("votes", "latest", "value")
    return votes.groupBy("place_id").agg(
        *(
            F.max(F.when(attribute == name, sort_key))["value"].alias(name)
            for name in _VOTED_COLUMNS
        ),
        F.count_if(attribute == "facility").alias("facilities"),
        F.count_if(attribute == "name").alias("name_variants"),
    )
