from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    STORED_TABLES,
    assert_matches_statement,
    assert_same_rows,
    get_sample_folder,
    fetch_sql_rows,
)
from tripmart.jobs.incremental import (
    incremental_destination_fact,
    reload_routes_fact_by_month,
    upsert_dim_destinations,
)
from tripmart.plans.destination_star import dim_destinations
from tripmart.sources import ConnectorWarehouse, Warehouse, open_source

INCREMENTAL_JOBS = {
    "dim_destinations": upsert_dim_destinations,
    "destination_fact": incremental_destination_fact,
}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def frames(spark, odd_source):
    return open_source(spark, odd_source).snapshot(STORED_TABLES)


def filter_extracts(frames, condition):
    return frames | {
        "destination_extracts": frames["destination_extracts"].where(condition)
    }


@pytest.mark.parametrize("table", INCREMENTAL_JOBS)
def test_merge_handles_late_extracts_and_is_idempotent(
    spark, odd_source, frames, warehouse, table
):
    merge = INCREMENTAL_JOBS[table]
    is_recent = F.dayofmonth("extracted_at") > 10
    merge(spark, filter_extracts(frames, is_recent), warehouse)
    merged_df = merge(spark, filter_extracts(frames, ~is_recent), warehouse)
    assert_matches_statement(merged_df, merge.__name__, odd_source)
    previous_load_no = warehouse.load_no
    merge(spark, frames, warehouse)
    assert warehouse.load_no == previous_load_no


@pytest.mark.parametrize("table", INCREMENTAL_JOBS)
def test_hourly_extract_writes_under_five_percent_of_table(spark, warehouse, table):
    source = get_sample_folder("sf0.1")
    frames = open_source(spark, source).snapshot(STORED_TABLES)
    hours_sql = (
        "SELECT extracted_at FROM destination_extracts GROUP BY 1 ORDER BY count(*), 1"
    )
    hours = fetch_sql_rows(source, hours_sql)
    (p90_hour,) = hours[len(hours) * 9 // 10]
    merged_df = INCREMENTAL_JOBS[table](
        spark, filter_extracts(frames, f"extracted_at = '{p90_hour}'"), warehouse
    )
    assert warehouse.load_no == 2
    assert 0 < warehouse.measured[table]["row_count"] < merged_df.count() / 20


def test_upserted_dimension_reads_same_before_and_after_compaction(
    spark, frames, warehouse
):
    merged_rows = (
        upsert_dim_destinations(spark, frames, warehouse).drop("outcome").collect()
    )
    for _ in ("with a delta", "compacted"):
        assert warehouse["dim_destinations"].columns == dim_destinations(frames).columns
        assert_same_rows(warehouse["dim_destinations"], merged_rows)
        warehouse.compact()
    assert spark.read.parquet(*warehouse.folders("dim_destinations")).count() == len(
        merged_rows
    )


def test_failed_upsert_leaves_dimension_unchanged(
    spark, frames, warehouse, monkeypatch
):
    before = upsert_dim_destinations(
        spark, filter_extracts(frames, "false"), warehouse
    ).collect()

    def raise_disk_full(*_):
        raise OSError("disk full")

    monkeypatch.setattr(warehouse.folder, "create_text", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        upsert_dim_destinations(spark, frames, warehouse)
    assert_same_rows(
        warehouse.read("dim_destinations").select(*before[0].asDict()), before
    )


@pytest.mark.parametrize("month", ["2024-03", "unknown"])
def test_reload_overwrites_only_target_month_partition(spark, frames, warehouse, month):
    before = reload_routes_fact_by_month(spark, frames, warehouse).collect()
    other_folders = [
        folder
        for folder in warehouse.folders("routes_fact")
        if month not in folder.split("=")
    ]
    frames_without_stops = frames | {
        "route_details": frames["route_details"].where("false")
    }
    after_df = reload_routes_fact_by_month(
        spark, frames_without_stops, warehouse, month
    )
    assert month in [row.route_month for row in before]
    assert_same_rows(after_df, [row for row in before if row.route_month != month])
    assert warehouse.folders("routes_fact") == other_folders
    assert_same_rows(
        reload_routes_fact_by_month(spark, frames, warehouse, month), before
    )


def test_default_reload_picks_up_new_source_month(spark, frames, warehouse):
    is_before_cutoff = F.col("created_at") < F.lit(datetime(2025, 1, 1)).cast(
        "timestamp_ntz"
    )
    reload_routes_fact_by_month(
        spark, frames | {"routes": frames["routes"].where(is_before_cutoff)}, warehouse
    )
    reload_routes_fact_by_month(spark, frames, warehouse)
    assert "2025-05" in warehouse.partitions("routes_fact")


def test_reload_rejects_invalid_month(spark, empty_source, warehouse):
    with pytest.raises(ValueError, match="yyyy-MM"):
        reload_routes_fact_by_month(spark, empty_source, warehouse, "2024-13")


def test_upsert_rejects_connector_warehouse(spark, empty_source):
    with pytest.raises(TypeError, match="warehouse folder"):
        upsert_dim_destinations(
            spark, empty_source, ConnectorWarehouse(spark, "jdbc", {})
        )
