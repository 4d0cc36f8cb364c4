from __future__ import annotations

import gzip
import json

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_statement, assert_same_rows, write_source
from tripmart.jobs.staged import STAGED_REFRESHES, STAGES, StagedRefresh, staged_refresh
from tripmart.plans import BUILDERS, views
from tripmart.sources import Warehouse, open_source

VIEWS = {
    "destinations": views.labelled_destination_fact,
    "routes": views.labelled_routes_fact,
}


class FakeStagedRefresh(StagedRefresh):
    """Test double that records stage calls and fails the first ``failures`` transform attempts."""

    def __init__(self, spark, handoff, failures):
        super().__init__(spark, None, handoff=str(handoff))
        self.failures, self.ran = failures, []

    def extract(self):
        self.ran.append("extract")

    def transform(self):
        self.ran.append("transform")
        if self.ran.count("transform") <= self.failures:
            raise OSError("stopped")

    def load(self):
        self.ran.append("load")


def test_failed_stage_is_retried_once_without_rerunning_others(spark, tmp_path):
    job = FakeStagedRefresh(spark, tmp_path, failures=1)
    job.run()
    assert job.ran == ["extract", "transform", "transform", "load"]


def test_second_failure_aborts_run_and_restart_resumes_at_failed_stage(spark, tmp_path):
    job = FakeStagedRefresh(spark, tmp_path, failures=2)
    with pytest.raises(OSError, match="stopped"):
        job.run()
    assert job.ran == ["extract", "transform", "transform"]
    resumed_job = FakeStagedRefresh(spark, tmp_path, failures=0)
    resumed_job.run()
    assert resumed_job.ran == ["transform", "load"]


def test_stage_fails_if_upstream_stage_is_incomplete(spark, tmp_path):
    with pytest.raises(RuntimeError, match="before extract"):
        FakeStagedRefresh(spark, tmp_path, failures=0).run_stage("load")


@pytest.mark.parametrize("rows", ["odd_source", "empty_source"])
@pytest.mark.parametrize("star", STAGED_REFRESHES)
def test_running_stages_separately_builds_star_schema(
    spark, request, zone_with_summer_time, tmp_path, star, rows
):
    source = request.getfixturevalue(rows)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for stage in STAGES:
        stage_source = source if stage == "extract" else None
        staged_refresh(
            spark, star, stage_source, warehouse, str(tmp_path / "handoff"), [stage]
        )
    assert set(warehouse) == set(STAGED_REFRESHES[star].star.builders)
    assert_matches_statement(VIEWS[star](warehouse), VIEWS[star].__name__, source)
    if star == "destinations":
        assert dict(warehouse["admins"].dtypes)["created_at"] == "string"


def test_routes_are_staged_in_small_gzip_files(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("tripmart.sources.json_snapshots.RECORDS_PER_GZIP_FILE", 400)
    source = write_source(
        tmp_path / "source",
        users=[{"id": 1}],
        destinations=[{"id": 1}],
        routes=[{"id": 1, "user_id": 1}],
        route_details=[
            {"id": n, "route_id": 1, "destination_id": 1} for n in range(1000)
        ],
    )
    staged_refresh(
        spark, "routes", source, handoff=str(tmp_path / "handoff"), stages=STAGES[:2]
    )
    key_columns = {
        "extracted/route_details": "id",
        "transformed/routes_fact": "route_details_id",
    }
    for table, key in key_columns.items():
        compressed = [
            file.read_bytes() for file in (tmp_path / "handoff" / table).glob("part-*")
        ]
        decompressed = list(map(gzip.decompress, compressed))
        ids = [
            [json.loads(line)[key] for line in text.splitlines()]
            for text in decompressed
        ]
        assert sorted(id_ for part in ids for id_ in part) == list(range(1000))
        assert max(map(len, ids)) <= 400
        assert 5 * sum(map(len, compressed)) < sum(map(len, decompressed))


def test_transform_parses_and_counts_stops_in_one_pass(spark, odd_source, monkeypatch):
    job = STAGED_REFRESHES["routes"](spark, odd_source)
    inputs = {}
    job.run_stage("extract")

    def record_input_files(spark, tables, path, compressed):
        inputs.update({name: set(df.inputFiles()) for name, df in tables.items()})

    monkeypatch.setattr("tripmart.jobs.staged.write_snapshot", record_input_files)
    monkeypatch.setattr(
        type(spark.range(0)), "count", lambda df: pytest.fail("Counted anew")
    )
    job.run_stage("transform", retries=0)
    parsed_stop_files = inputs["dim_route_details"]
    assert parsed_stop_files and parsed_stop_files <= inputs["routes_fact"]
    assert not any(
        "extracted/route_details" in file for file in set().union(*inputs.values())
    )


def test_staging_preserves_edge_case_stops(spark, small_blocks, tmp_path):
    stop = {"route_id": 1, "destination_id": 1}
    folder = write_source(
        tmp_path,
        users=[{"id": 1}, {"id": 1}, {"id": 2}],
        destinations=[{"id": 1}, {"id": 1}, {"id": None}],
        routes=[
            {"id": 1, "user_id": 1},
            {"id": 1, "user_id": 2},
            {"id": 2},
            {"user_id": 1},
        ],
        route_details=[
            *(stop | {"id": n // 2, "visit_start": 3600 * (n - 5)} for n in range(120)),
            stop | {"longitude": float("nan"), "latitude": float("inf")},
            stop | {"id": 2**62 + 1, "route_id": None},
            stop | {"id": 101, "route_id": 2},
            stop | {"id": 102, "destination_id": None},
            {},
        ],
    )
    tables = open_source(spark, folder).snapshot(
        STAGED_REFRESHES["routes"].star.sources
    )
    tables["route_details"] = tables["route_details"].withColumn("note", F.lit(None))
    job = STAGED_REFRESHES["routes"](spark, tables)
    job.run(retries=0)
    for name in ("dim_route_details", "routes_fact"):
        assert_same_rows(job.warehouse[name], BUILDERS[name](tables))
