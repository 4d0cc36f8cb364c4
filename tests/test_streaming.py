"""Test that streams match batch results regardless of arrival order, batch size and restarts."""

from __future__ import annotations

import json
import shutil
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    STORED_TABLES,
    add_file,
    assert_matches_statement,
    assert_same_rows,
    write_source,
)
from tripmart.collected.consolidate import merge_collected_csv
from tripmart.jobs.incremental import reload_routes_fact_by_month
from tripmart.jobs.tables import refresh_routes_fact
from tripmart.sources import Warehouse
from tripmart.streaming import collected, destinations, routes, users
from tripmart.streaming.runner import Pace

STREAMED_TABLES = {
    routes.stream_routes_fact: "route_details",
    routes.stream_hourly_routes: "routes",
    routes.stream_planning_sessions: "routes",
    users.stream_monthly_user_growth: "users",
    destinations.stream_distinct_extracts: "destination_extracts",
    destinations.stream_category_totals: "destination_extracts",
}


class CrashAfterPublish(Warehouse):
    """Warehouse that fails after publishing a batch, before Spark commits it to the checkpoint."""

    def publish(self, tables, properties=None):
        super().publish(tables, properties)
        raise OSError("power cut")


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_stream_matches_batch_after_out_of_order_data_and_crash(spark, tmp_path, job):
    tables = generate_edge_case_tables(seed=1)
    name = STREAMED_TABLES[job]
    first_batch, second_batch, third_batch = (
        tables[name][start::3] for start in range(3)
    )
    source = write_source(tmp_path / "source", **tables | {name: first_batch})
    warehouse = tmp_path / "out"
    assert_matches_statement(job(spark, source, warehouse), job.__name__, source)

    add_file(source, name, second_batch)
    with pytest.raises(StreamingQueryException, match="power cut"):
        job(spark, source, CrashAfterPublish(spark, str(warehouse)))

    add_file(source, name, third_batch)
    add_file(source, name, [])
    resumed_df = job(spark, source, warehouse, Pace(files_per_batch=1))
    assert_matches_statement(resumed_df, job.__name__, source)


def test_collected_files_are_ingested_exactly_once_with_extra_columns(spark, tmp_path):
    files = generate_edge_case_tables(seed=1)["collected_files"]
    source = write_source(tmp_path / "source", collected_files=files[:7])
    warehouse = tmp_path / "out"
    collected.stream_collected_files(spark, source, warehouse)
    extra_column_file = {
        "file_name": "x.csv",
        "modified_at": datetime(2001, 1, 1),
        "csv_bytes": b"name,wifi\nA,\xe9",
    }
    add_file(
        source,
        "collected_files",
        [*files[7:], extra_column_file],
        age=timedelta(days=4000),
    )
    for _ in range(2):
        counts_df = collected.stream_collected_files(spark, source, warehouse)
        assert_matches_statement(counts_df, "stream_collected_files", source)
    output_df = spark.read.csv(
        str(warehouse / "collected_records"), header=True, escape='"', multiLine=True
    )
    assert json.loads(output_df.where("file_name = 'x.csv'").first().other_fields) == {
        "wifi": "é"
    }


def test_late_route_merges_sessions_across_month_boundary(spark, tmp_path):
    midnight = datetime(2024, 6, 1)
    half_hour = timedelta(minutes=30)

    def make_routes(*timestamps):
        return [
            {"id": int(ts.timestamp()), "user_id": 1, "created_at": ts}
            for ts in timestamps
        ]

    source = write_source(
        tmp_path / "source",
        routes=make_routes(midnight - half_hour, midnight + half_hour),
    )
    assert routes.stream_planning_sessions(spark, source, tmp_path / "out").count() == 2
    add_file(source, "routes", make_routes(midnight))
    sessions_df = routes.stream_planning_sessions(spark, source, tmp_path / "out")
    assert_same_rows(sessions_df, [(1, midnight - half_hour, midnight + half_hour, 3)])


def test_warehouse_restored_without_checkpoint_is_rebuilt(spark, tmp_path):
    route_rows = generate_edge_case_tables()["routes"]
    source = write_source(tmp_path / "source", routes=route_rows[:40])
    routes.stream_hourly_routes(spark, source, tmp_path / "out")
    shutil.copytree(
        tmp_path / "out",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("_streams"),
    )
    add_file(source, "routes", route_rows[40:])
    hourly_df = routes.stream_hourly_routes(spark, source, tmp_path / "restored")
    assert_matches_statement(hourly_df, "stream_hourly_routes", source)


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "users.parquet").mkdir()
    assert users.stream_monthly_user_growth(
        spark, str(tmp_path), tmp_path / "out"
    ).isEmpty()
    add_file(tmp_path, "users", [{"id": 1, "created_at": datetime(2024, 5, 1)}])
    growth_df = users.stream_monthly_user_growth(spark, str(tmp_path), tmp_path / "out")
    assert_same_rows(growth_df, [(2024, 5, 1, 1)])


def test_ingests_raw_csv_files(spark, tmp_path):
    landing_dir = tmp_path / "collected"
    landing_dir.mkdir()
    for index, content in enumerate([b"name\nA\nB\n", b"entry_price,name\n5,\n"]):
        (landing_dir / f"{index}.csv").write_bytes(content)
        counts_df = collected.stream_collected_files(
            spark, str(tmp_path), tmp_path / "out"
        )
    assert [row[1:] for row in sorted(counts_df.collect())] == [(2, 2, 0), (1, 0, 1)]
    assert merge_collected_csv(spark, tmp_path).count() == 3


def test_lost_checkpoint_raises_instead_of_skipping_collected_files(spark, tmp_path):
    source = write_source(
        tmp_path / "source",
        collected_files=generate_edge_case_tables()["collected_files"],
    )
    collected.stream_collected_files(spark, source, tmp_path / "out")
    shutil.copytree(
        tmp_path / "out",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("_streams"),
    )
    for _ in range(2):
        with pytest.raises(RuntimeError, match="checkpoint of .* is lost"):
            collected.stream_collected_files(spark, source, tmp_path / "restored")


def test_routes_fact_stream_interleaves_with_batch_refreshes(spark, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    first_batch, *later_batches = (
        tables["route_details"][start::3] for start in range(3)
    )
    source = write_source(
        tmp_path / "source", **tables | {"route_details": first_batch}
    )
    for refresh, stops in zip(
        [refresh_routes_fact, reload_routes_fact_by_month], later_batches
    ):
        refresh(spark, source, warehouse)
        add_file(source, "route_details", stops)
        routes.stream_routes_fact(spark, source, warehouse)
        assert_matches_statement(warehouse["routes_fact"], "routes_fact", source)
    reload_routes_fact_by_month(spark, source, warehouse)
    snapshots = (
        warehouse.snapshot(load_no=index + 1) for index in range(warehouse.load_no)
    )
    row_counts = [snapshot["routes_fact"].count() for snapshot in snapshots]
    assert (
        row_counts == sorted(row_counts)
        and row_counts[0] > 0
        and row_counts[-1] == row_counts[-3]
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (routes.stream_routes_fact, routes.ROUTES_FACT_TABLE),
        (routes.stream_planning_sessions, routes.SESSIONS_TABLE),
        (destinations.stream_category_totals, destinations.CURRENT_DESTINATIONS_TABLE),
    ],
)
def test_late_data_across_months_writes_under_5_percent_of_rows(
    spark, sample, tmp_path, job, table
):
    tables = {
        name: pq.read_table(f"{sample}/{name}.parquet").to_pylist()
        for name in STORED_TABLES
    }
    streamed_rows = tables[STREAMED_TABLES[job]]
    late_rows = streamed_rows[::400]
    del streamed_rows[::400]
    source = write_source(tmp_path / "in", **tables)
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    job(spark, source, warehouse)
    add_file(source, STREAMED_TABLES[job], late_rows)
    assert_matches_statement(job(spark, source, warehouse), job.__name__, source)
    assert 0 < warehouse.measured[table]["row_count"] < warehouse[table].count() / 20
