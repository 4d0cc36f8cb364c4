from __future__ import annotations

import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import STORED_TABLES, assert_matches_statement, assert_same_rows
from tripmart.jobs.refresh import refresh_warehouse, compute_table_stats
from tripmart.jobs.tables import refresh_destination_fact
from tripmart.plans import BUILDERS
from tripmart.quality.facts import count_fact_duplicates
from tripmart.sources import SchemaError, Warehouse, open_source


@pytest.fixture
def frames(spark, sample):
    return open_source(spark, sample).snapshot(STORED_TABLES)


def test_both_star_schemas_are_published_logged_and_queryable(
    spark, sample, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "tripmart"):
        refresh_warehouse(spark, sample, tmp_path)
    for name in set(BUILDERS) - {"admins"}:
        assert_matches_statement(spark.table(name), name, sample)
    assert [caplog.text.count(f"Loaded {name}:") for name in BUILDERS] == [1] * 11
    assert "'duplicates_left': 0" in caplog.text and "missing_address_id" in caplog.text


def test_missing_source_column_fails_before_any_write(spark, frames, tmp_path):
    frames["route_details"] = frames["route_details"].drop("visit_end")
    with pytest.raises(
        SchemaError, match="route_details lacks required columns: visit_end"
    ):
        refresh_warehouse(spark, frames, tmp_path)
    assert not list(tmp_path.iterdir())


def test_failed_refresh_preserves_tables_and_next_refresh_replaces_them(
    spark, odd_source, sample, frames, tmp_path
):
    before = refresh_warehouse(spark, odd_source, tmp_path, ["routes"]).collect()
    frames["users"] = frames["users"].withColumn(
        "email", F.raise_error(F.lit("disk full")).cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        refresh_warehouse(spark, frames, tmp_path, ["routes"])
    assert_same_rows(compute_table_stats(Warehouse(spark, str(tmp_path))), before)
    after_df = refresh_warehouse(spark, sample, tmp_path, ["routes"])
    assert_matches_statement(after_df, "refresh_route_star", sample)


def test_fact_files_are_sorted_by_destination_id(
    spark, odd_source, small_blocks, tmp_path
):
    refresh_destination_fact(spark, odd_source, tmp_path)
    (folder,) = Warehouse(spark, str(tmp_path)).folders("destination_fact")
    files = [pq.ParquetFile(file).read() for file in Path(folder).glob("*.parquet")]
    assert len(files) > 1
    for file in files:
        ids = file["destinations_id"].to_pylist()
        assert ids == sorted(ids)


def test_duplicate_source_ids_are_counted_as_fact_duplicates(spark, frames):
    frames["destination_media"] = frames["destination_media"].union(
        frames["destination_media"]
    )
    fact_df = BUILDERS["destination_fact"](frames)
    assert count_fact_duplicates(fact_df, frames) == fact_df.count() / 2 > 0
