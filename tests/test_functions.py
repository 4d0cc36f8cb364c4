from __future__ import annotations

from datetime import datetime

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from tests.support import create_df
from tripmart.functions import geo, numbers, text, times
from tripmart.session import overridden

# This local time does not exist in New York because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 5, 999999)


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def check(request, spark, zone_with_summer_time):
    """Yield a helper that checks a column function against ``{input: expected}`` cases."""

    def assert_cases(function, input_type: str, cases: dict) -> None:
        df = create_df(spark, f"given {input_type}", zip(cases)).repartition(1)
        assert dict(df.select("given", function("given")).collect()) == cases

    with overridden(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_cases


def test_month_labels_are_indonesian(check):
    cases = {
        datetime(2024, month, 1): label
        for month, label in [(5, "Mei"), (8, "Agu"), (12, "Des")]
    }
    check(times.month_label, "timestamp_ntz", cases | {None: None})


def test_time_functions_ignore_session_time_zone(check):
    check(
        times.format_timestamp,
        "timestamp_ntz",
        {DST_GAP_TIMESTAMP: "2024-03-10 02:30:05", None: None},
    )
    check(
        times.start_of_hour,
        "timestamp_ntz",
        {DST_GAP_TIMESTAMP: datetime(2024, 3, 10, 2)},
    )
    check(
        times.start_of_day, "timestamp_ntz", {DST_GAP_TIMESTAMP: datetime(2024, 3, 10)}
    )
    check(times.epoch_seconds, "timestamp_ntz", {datetime(1970, 1, 2, 1): 90000})


def test_try_parse_timestamp_requires_exact_format(check):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "1582-10-10 23:59:59": datetime(1582, 10, 10, 23, 59, 59),
    }
    invalid = [
        "",
        "08:00",
        "40115",
        "2024",
        "2023-02-29",
        "0000-01-01",
        " 2024-06-01",
        "2024-6-1",
    ]
    invalid += ["2024-06-01T10:00:00", "2024-06-01 24:00:00", "2024-06-01 10:00:00.5"]
    invalid += ["２０２４-06-01"]
    check(times.try_parse_timestamp, "string", valid | dict.fromkeys([None, *invalid]))


def test_try_parse_timestamp_accepts_extra_formats(check):
    cases = {"10/03/2024 02:30": datetime(2024, 3, 10, 2, 30), "31/02/2024 02:30": None}
    cases |= {"1/3/2024 2:30": None, "2024-06-01": datetime(2024, 6, 1)}
    check(
        lambda column: times.try_parse_timestamp(column, ["dd/MM/yyyy HH:mm"]),
        "string",
        cases,
    )


@pytest.mark.parametrize("strict", [times.parse_timestamp, times.duration_to_seconds])
def test_strict_parsing_accepts_null_and_reports_invalid_value(check, strict):
    check(strict, "string", {None: None})
    with pytest.raises(PySparkException, match="soon"):
        check(strict, "string", {"soon": None})


def test_duration_format_matches_pandas_and_round_trips(check):
    seconds = [0, 1, 59, 30605, 86399, 86400, 90000, 10**9, -1, -3600, -86400, -86401]
    cases = {value: str(pd.Timedelta(seconds=value)) for value in seconds}
    check(times.duration_to_text, "long", cases | {None: None})
    check(
        times.duration_to_seconds,
        "string",
        {formatted: value for value, formatted in cases.items()},
    )


def test_duration_to_seconds_parses_large_and_negative_times(check):
    check(
        times.duration_to_seconds, "string", {"838:59:59": 3020399, "-00:30:01": -1801}
    )


def test_clock_to_seconds_requires_valid_hh_mm(check):
    invalid = dict.fromkeys(
        [None, "8:00", "8.00", "24:01", "12:60", "all day", "08:00 "]
    )
    check(
        times.clock_to_seconds,
        "string",
        {"08:30": 30600, "24:00": 0, "23:59": 86340} | invalid,
    )


def test_floor_div_is_exact_at_int64_bounds(check):
    values = [-(2**63), -8, -7, -1, 0, 6, 7, 2**63 - 1]
    check(
        lambda column: numbers.floor_div(column, 7),
        "long",
        {value: value // 7 for value in values},
    )


def test_equals_flag_requires_exact_match(check):
    cases = {"video": 1, "Video": 0, "video ": 0, None: 0}
    check(lambda column: numbers.equals_flag(column, "video"), "string", cases)


def test_normalizes_free_text_keys_and_numbers(check):
    check(text.text_key, "string", {" CAFÉ ": "café", "\tx": "\tx", "  ": None})
    check(
        text.phone_key, "string", {"+999 (0) 12-3": "9990123", "000-0": None, "-": None}
    )
    invalid = dict.fromkeys(["1,5", "1e3", "+1", ".5", "5.", "NaN", "5\n", "5d"])
    check(text.plain_number, "string", {" -6.25 ": -6.25, "007": 7.0} | invalid)


def test_distance_km_handles_antimeridian_poles_and_identical_points(spark):
    point_pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (90.0, 0.0, -90.0, 0.0),
        (-6.2, 106.8, -6.2, 106.8),
    ]
    df = create_df(spark, "a double, b double, c double, d double", point_pairs)
    distances = df.select(
        geo.distance_km(geo.position_struct("a", "b"), geo.position_struct("c", "d"))
    ).collect()
    assert [row[0] for row in distances] == [
        pytest.approx(111.194927),
        pytest.approx(20015.0868),
        0.0,
    ]
