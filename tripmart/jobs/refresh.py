"""Hourly full refresh of one or both star schemas."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.groups import union_by_name
from tripmart.operators.profiling import missing_count_aggs, count_rows_and_nulls
from tripmart.plans import BUILDERS, STAR_SCHEMAS, as_loads
from tripmart.quality.facts import count_fact_duplicates
from tripmart.session import run_concurrently
from tripmart.sources import (
    SourceLike,
    Tables,
    WarehouseLike,
    open_source,
    open_warehouse,
)
from tripmart.sources.loads import PublishedTables
from tripmart.workspace import intermediate_tables

log = logging.getLogger(__name__)

_FACT_TABLE = "destination_fact"


def refresh_warehouse(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    stars: Sequence[str] = tuple(STAR_SCHEMAS),
) -> DataFrame:
    """Rebuild the given star schemas and return each published table's row and null counts.

    All sources are validated before any write, and both stars read the same snapshot. Published
    tables are registered as views. If the run fails, readers still see the previous tables and the
    next run needs no cleanup. Metrics are collected during the write.
    """
    if unknown := [star for star in stars if star not in STAR_SCHEMAS]:
        raise ValueError(f"Unknown stars {unknown}; choose from {list(STAR_SCHEMAS)}")
    source_names = [name for star in stars for name in STAR_SCHEMAS[star].sources]
    table_names = list(
        dict.fromkeys(name for star in stars for name in STAR_SCHEMAS[star].builders)
    )
    warehouse = open_warehouse(spark, warehouse)
    with intermediate_tables():
        tables = open_source(spark, source).snapshot(source_names)
        loads = as_loads(
            run_concurrently(spark, lambda name: BUILDERS[name](tables), table_names)
        )
        for name, load in loads.items():
            loads[name] = replace(load, measures=missing_count_aggs(load.rows))
        warehouse.publish(loads)
        published = warehouse.register_views(table_names)
        if _FACT_TABLE in published:
            duplicate_metrics = {
                "duplicates_left": count_fact_duplicates(published[_FACT_TABLE], tables)
            }
            log.info(
                "Quality of %s: %s",
                _FACT_TABLE,
                warehouse.measured[_FACT_TABLE] | duplicate_metrics,
            )

    def build_stats_struct(name: str) -> Column:
        row_count, *null_counts = warehouse.measured[name].values()
        return F.struct(
            F.lit(name),
            F.lit(row_count).cast("long"),
            F.lit(sum(null_counts)).cast("long"),
        )

    stats_df = spark.range(1, numPartitions=1).select(
        F.inline(F.array(*map(build_stats_struct, table_names)))
    )
    return stats_df.toDF("table_name", "row_count", "null_cells")


def refresh_destination_star(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Rebuild the destination star's seven tables and log the fact's null and duplicate counts."""
    return refresh_warehouse(spark, source, warehouse, ["destinations"])


def refresh_route_star(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Rebuild the route star's five tables."""
    return refresh_warehouse(spark, source, warehouse, ["routes"])


def ensure_star_schemas(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike
) -> PublishedTables:
    """Return the warehouse, running a full refresh first if any star schema table is missing."""
    warehouse = open_warehouse(spark, warehouse)
    if not all(name in warehouse for name in BUILDERS):
        refresh_warehouse(spark, source, warehouse)
    return warehouse


def compute_table_stats(tables: Tables) -> DataFrame:
    """Return the ``row_count`` and ``null_cells`` for each ``table_name``."""
    return union_by_name(
        count_rows_and_nulls(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
