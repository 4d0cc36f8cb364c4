"""Export tables as files for downstream stages, teams and tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.groups import union_by_name
from tripmart.operators.joins import join_with_suffixes
from tripmart.plans import STAR_SCHEMAS
from tripmart.plans.destination_star import dim_destinations
from tripmart.sources import SourceLike, open_source
from tripmart.sources.csv_files import read_written_csv, write_csv
from tripmart.sources.json_snapshots import read_snapshot, write_snapshot
from tripmart.sources.schemas import SOURCE_SCHEMAS
from tripmart.workspace import resolve_output_path

WIDE_STOP_COLUMNS = (
    "id_routes",
    "id_route_details",
    "id_routes_users",
    "id_destinations",
    "name_routes_users",
    "name_destinations",
    "username",
    "longitude_routes_users",
    "latitude_routes_users",
    "longitude_destinations",
    "latitude_destinations",
    "created_at_routes",
    "created_at_users",
    "created_at",
)


def export_destinations_csv(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Export the destination dimension as UTF-8 CSV files sorted by id, and read them back."""
    output = resolve_output_path(spark, output, "destinations-csv")
    destinations = dim_destinations(open_source(spark, source))
    write_csv(destinations.orderBy(F.asc_nulls_last("id")), output)
    return read_written_csv(spark, output, destinations.schema)


def write_json_snapshot(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    uncompressed: bool = False,
) -> DataFrame:
    """Export the route star's source tables as JSON and return one summary row per written record.

    Each row has the record's field count, null field count and serialized timestamps.
    The files are gzipped unless ``uncompressed`` is set.
    """
    output = resolve_output_path(spark, output, "snapshot")
    tables = open_source(spark, source).snapshot(STAR_SCHEMAS["routes"].sources)
    write_snapshot(spark, tables, output, compressed=not uncompressed)
    record = F.col("record")
    field_count = F.size(record)
    return union_by_name(
        spark.read.text(f"{output}/{name}")
        .select(F.from_json("value", "map<string, string>").alias("record"))
        .select(
            F.lit(name).alias("table_name"),
            record["id"].cast(df.schema["id"].dataType).alias("id"),
            field_count.alias("members"),
            (field_count - F.size(F.array_compact(F.map_values(record)))).alias(
                "null_members"
            ),
            record["created_at"].alias("created_at"),
            record["visit_start"].alias("visit_start"),
        )
        for name, df in tables.items()
    )


def stops_from_snapshot(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read typed stops from a JSON snapshot and add each route's name and creation time."""
    schemas = {name: SOURCE_SCHEMAS[name] for name in ("routes", "route_details")}
    tables = read_snapshot(spark, snapshot, schemas)
    routes = tables["routes"].select(
        F.col("id").alias("route_id"),
        F.col("name").alias("route_name"),
        F.col("created_at").alias("route_created_at"),
    )
    stops = tables["route_details"]
    return stops.join(routes, "route_id", "left").select(
        *stops.columns, "route_name", "route_created_at"
    )


def route_stops_wide(
    spark: SparkSession, source: SourceLike, all_columns: bool = False
) -> DataFrame:
    """Denormalize stops with their route, user and destination, for tools that can't join.

    Conflicting column names get a suffix at each join, so ``id_routes_users`` is the user's id and
    ``name_routes_users`` is the route's name. Only ids, names, coordinates and creation times are
    selected unless ``all_columns`` is set.
    """
    tables = open_source(spark, source)
    wide_df = tables["routes"]
    for table, left_on, right_on, suffixes in (
        ("route_details", "id", "route_id", ("_routes", "_route_details")),
        ("users", "user_id", "id", ("_routes", "_users")),
        ("destinations", "destination_id", "id", ("_routes_users", "_destinations")),
    ):
        wide_df = join_with_suffixes(
            wide_df, tables[table], left_on, right_on, suffixes=suffixes
        )
    return wide_df if all_columns else wide_df.select(*WIDE_STOP_COLUMNS)
