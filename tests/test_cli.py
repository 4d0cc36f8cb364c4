from __future__ import annotations

import pytest

from tests.support import assert_matches_statement
from tripmart.cli import main
from tripmart.commands import JOBS
from tripmart.sources import Warehouse


def test_every_job_prints_help(capsys):
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            main([job.__name__, "--help"])
        assert "--save" in capsys.readouterr().out


def test_report_is_saved_with_cli_options_applied(spark, sample, tmp_path):
    output_path = str(tmp_path / "nearby")
    main(
        [
            "nearby_destinations",
            "--source",
            sample,
            "--top",
            "1",
            "--radius-km",
            "0.3",
            "--save",
            output_path,
        ]
    )
    rows = spark.read.parquet(output_path).collect()
    assert rows and all(row.place == 1 and row.distance_km <= 0.3 for row in rows)


def test_stages_run_as_separate_commands(spark, sample, tmp_path):
    args = [
        "staged_refresh",
        "--star",
        "routes",
        "--handoff",
        str(tmp_path / "handoff"),
    ]
    main([*args, "--stages", "extract", "--source", sample])
    main(
        [
            *args,
            "--stages",
            "transform",
            "load",
            "--warehouse",
            str(tmp_path / "warehouse"),
        ]
    )
    fact_df = Warehouse(spark, str(tmp_path / "warehouse"))["routes_fact"]
    assert_matches_statement(fact_df, "routes_fact", sample)


def test_streaming_job_processes_backlog_and_prints_result(spark, sample, capsys):
    main(["stream_monthly_user_growth", "--source", sample, "--files-per-batch", "1"])
    assert "total_users" in capsys.readouterr().out
