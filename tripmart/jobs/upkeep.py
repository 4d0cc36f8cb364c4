"""Warehouse inspection and maintenance: SQL queries, load diffs, compaction and retention."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.differences import diff_rows
from tripmart.operators.groups import union_by_name
from tripmart.plans import STAR_SCHEMAS
from tripmart.sources import WarehouseLike, open_updatable, open_warehouse
from tripmart.sources.warehouse import DEFAULT_GRACE_PERIOD
from tripmart.workspace import clean_up_unscoped_tables

GRACE_HOURS = DEFAULT_GRACE_PERIOD / timedelta(hours=1)

_FACT_KEY = ("medias_id", "facilities_id", "address_id")


def query_warehouse(
    spark: SparkSession, warehouse: WarehouseLike, sql: str
) -> DataFrame:
    """Run SQL against warehouse tables by name, from any session and without source access.

    All tables are pinned to the latest load, even if a refresh commits while the query runs.
    """
    open_warehouse(spark, warehouse).register_views()
    return spark.sql(sql)


def changes_between_loads(
    spark: SparkSession, warehouse: WarehouseLike, earlier: int = 0, later: int = 0
) -> DataFrame:
    """Diff the destination star between two stored loads, by default the last two.

    Returns one row per ``table_name`` and changed key, with its ``change`` and ``changed_columns``.
    The fact table's key is the media id (returned as ``id``), ``facilities_id`` and ``address_id``.
    """
    warehouse, table_names = open_updatable(spark, warehouse), list(
        STAR_SCHEMAS["destinations"].builders
    )
    later = later or warehouse.load_no
    before, after = (
        warehouse.snapshot(table_names, load_no)
        for load_no in (earlier or later - 1, later)
    )

    def diff_table(name: str) -> DataFrame:
        key_columns = _FACT_KEY if name == "destination_fact" else ("id",)
        diff_df = diff_rows(before[name], after[name], key_columns).withColumnRenamed(
            key_columns[0], "id"
        )
        return diff_df.withColumn("table_name", F.lit(name))

    return union_by_name(map(diff_table, table_names)).select(
        "table_name", "id", *_FACT_KEY[1:], "change", "changed_columns"
    )


def compact_warehouse(spark: SparkSession, warehouse: WarehouseLike) -> None:
    """Compact pending changes into their tables so external tools can read the files directly."""
    open_updatable(spark, warehouse).compact()


def expired_load_folders(
    spark: SparkSession, warehouse: WarehouseLike, grace_hours: float = GRACE_HOURS
) -> DataFrame:
    """List each ``folder`` of a superseded or failed load that has been unused for ``grace_hours``.

    They can be deleted in any order while the warehouse is in use. Deletion is left to the storage
    system's tools because this library never removes data written by an earlier run.
    """
    folders = open_updatable(spark, warehouse).expired(timedelta(hours=grace_hours))
    return spark.createDataFrame(zip(folders), "folder string")


def expire_own_loads(
    spark: SparkSession, warehouse: WarehouseLike, grace_hours: float = GRACE_HOURS
) -> DataFrame:
    """Delete expired loads written by this process and return a summary of the recorded loads.

    Intended for processes that refresh repeatedly. Also drops the process's intermediate tables
    once they are older than one day or the grace period, whichever is longer.
    """
    grace_period = timedelta(hours=grace_hours)
    open_updatable(spark, warehouse).free_own_loads(grace_period)
    clean_up_unscoped_tables(max(grace_period, DEFAULT_GRACE_PERIOD))
    return stored_loads(spark, warehouse)


def stored_loads(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """List each recorded table version, whether it is retained (``kept``) and, if so, its row count."""
    warehouse = open_updatable(spark, warehouse)
    versions = warehouse.versions()
    deleted_versions = [
        (*version, False, None)
        for version, is_retained in versions.items()
        if not is_retained
    ]
    schema = "table_name string, load_no int, kept boolean, row_count long"
    version_dfs = [spark.createDataFrame(deleted_versions, schema)]
    for name, load_no in filter(versions.get, versions):
        count_df = warehouse.snapshot([name], load_no)[name].agg(F.count("*"))
        version_dfs.append(
            count_df.select(F.lit(name), F.lit(load_no), F.lit(True), "*")
        )
    return union_by_name(df.toDF(*version_dfs[0].columns) for df in version_dfs)
