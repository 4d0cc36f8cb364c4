from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df
from tripmart.jobs.exports import stops_from_snapshot
from tripmart.operators.cleaning import normalize_missing
from tripmart.sources import open_source
from tripmart.sources.json_snapshots import read_records, read_snapshot, write_snapshot
from tripmart.sources.schemas import SOURCE_SCHEMAS

SCHEMAS = {name: SOURCE_SCHEMAS[name] for name in ("routes", "route_details")}


def test_snapshot_writes_times_as_strings_and_explicit_nulls(spark, tmp_path):
    schema = "id long, price double, at timestamp_ntz, visit_start long, note string"
    df = create_df(
        spark,
        schema,
        [(2**62 + 1, float("nan"), datetime(2024, 5, 1, 8, 0, 1, 999), -3600, None)],
    )
    write_snapshot(spark, {"old": df.union(df)}, str(tmp_path))
    write_snapshot(spark, {"old": df}, str(tmp_path))
    lines = [
        line
        for file in tmp_path.glob("old/*.json")
        for line in file.read_text().splitlines()
    ]
    times = {"at": "2024-05-01 08:00:01", "visit_start": "-1 days +23:00:00"}
    assert list(map(json.loads, lines)) == [
        {"id": 2**62 + 1, "price": None, "note": None, **times}
    ]


def test_snapshot_round_trip_preserves_types(
    spark, odd_source, zone_with_summer_time, tmp_path
):
    tables = open_source(spark, odd_source).snapshot(SCHEMAS)
    write_snapshot(spark, tables, str(tmp_path))
    restored_tables = read_snapshot(spark, str(tmp_path), SCHEMAS)
    assert_same_rows(
        restored_tables["route_details"], normalize_missing(tables["route_details"])
    )
    expected_routes = [
        (*route[:-1], route.created_at and route.created_at.replace(microsecond=0))
        for route in normalize_missing(tables["routes"]).collect()
    ]
    assert_same_rows(restored_tables["routes"], expected_routes)
    stops_df = stops_from_snapshot(spark, str(tmp_path))
    route_names = {route[0]: route[2] for route in expected_routes}
    assert stops_df.count() == tables["route_details"].count()
    assert all(
        stop.route_name == route_names.get(stop.route_id) for stop in stops_df.collect()
    )


def test_extreme_doubles_round_trip_exactly(spark, tmp_path):
    prices = [
        float("inf"),
        float("-inf"),
        5e-324,
        1.7976931348623157e308,
        0.1 + 0.2,
        -0.0,
        None,
    ]
    write_snapshot(
        spark, {"prices": create_df(spark, "price double", zip(prices))}, str(tmp_path)
    )
    actual = read_records(spark, str(tmp_path), ["prices"])["prices"].collect()
    assert sorted(repr(row.price) for row in actual) == sorted(map(repr, prices))


def test_empty_table_preserves_schema(spark, empty_source, tmp_path):
    write_snapshot(
        spark, open_source(spark, empty_source).snapshot(SCHEMAS), str(tmp_path)
    )
    assert (
        read_snapshot(spark, str(tmp_path), SCHEMAS)["routes"].schema
        == SCHEMAS["routes"]
    )
    records = read_records(spark, str(tmp_path), ["routes"])
    assert records["routes"].columns == SCHEMAS["routes"].names


# These records are deliberately malformed.
@pytest.mark.parametrize(
    "record",
    [
        '{"id": 2, "name": "cut',
        "{'id': 2}",
        '{"id": "two"}',
        "two",
        '{"id":1}{"id":2}',
        '{"id":1},{"id":2}',
        '{"id":1} garbage',
        '{"id":1}] garbage',
        '{"id":1,"price":NaN}',
        '[{"id":1}]',
        "null",
    ],
)
def test_read_fails_on_malformed_record(spark, tmp_path, record):
    (tmp_path / "routes").mkdir()
    (tmp_path / "routes" / "part.json").write_text('{"id": 1}\n' + record)
    routes_df = read_snapshot(spark, str(tmp_path), {"routes": SCHEMAS["routes"]})[
        "routes"
    ]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        routes_df.agg(F.max("id")).collect()
