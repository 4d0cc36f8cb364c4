"""Test reports on small datasets against manually calculated results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, write_source
from tripmart.analytics import catalogue, changes, itineraries, travellers
from tripmart.collected.consolidate import resent_collected_files
from tripmart.collected.handover import collection_coverage
from tripmart.jobs.dashboard import publish_dashboard
from tripmart.jobs.incremental import destination_history
from tripmart.quality import facts, geography

HOUR, DAY, NAN = 3600, 86400, float("nan")


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build rows with the given columns, assigning sequential ids from 1 unless provided."""
    return [
        {"id": n, **dict(zip(columns.split(), row))} for n, row in enumerate(rows, 1)
    ]


def july(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 7, day, hour)


@pytest.fixture
def run(spark, tmp_path):
    return lambda report, **tables: report(spark, write_source(tmp_path, **tables))


def test_history_starts_new_period_when_price_reverts(run):
    versions = [(1, 5.0), (2, 5.0), (2, 5.0), (3, NAN), (4, None), (5, 5.0)]
    extracts = table(
        "id extracted_at entry_price", *((7, july(d), p) for d, p in reversed(versions))
    )
    expected = [
        (july(1), july(3), 5.0, 2),
        (july(3), july(5), None, 2),
        (july(5), None, 5.0, 1),
    ]
    history = run(destination_history, destination_extracts=extracts)
    assert_same_rows(
        history.select("valid_from", "valid_to", "entry_price", "versions"), expected
    )


def test_revenue_gain_ignores_null_counts_and_resets_and_uses_later_price(run):
    extracts = table(
        "id extracted_at visit_count entry_price",
        (1, july(1), 10, 1.0),
        (1, july(2), None, 1.0),
        (1, july(3), 14, 2.0),
        (1, july(3), 14, 2.0),
        (1, july(3, 5), 0, 2.0),
        (1, july(4), 3, NAN),
        (2, july(4), 99, 9.0),
    )
    expected = [(date(2025, 7, 3), 2, 1, 4, 8.0), (date(2025, 7, 4), 1, 0, 3, 0.0)]
    assert_same_rows(
        run(changes.daily_revenue_gain, destination_extracts=extracts), expected
    )


def test_busy_hours_wrap_at_midnight_and_count_long_visits_once_per_hour(run):
    stops = table(
        "destination_id visit_start visit_end",
        (1, -600, 300),
        (1, 0, HOUR),
        (1, 5 * HOUR, 5 * HOUR),
        (2, 0, DAY + 60),
    )
    all_day_rows = [(2, hour, 1, HOUR + 60 * (hour == 0)) for hour in range(24)]
    busy_hours = run(itineraries.destination_busy_hours, route_details=stops)
    assert_same_rows(busy_hours, [(1, 23, 1, 600), (1, 0, 2, 3900), *all_day_rows])


def test_opening_hours_are_start_inclusive_and_can_cross_midnight(run):
    opening_hours = [
        ("08:00", "24:00"),
        ("22:00", "02:00"),
        ("09:00", "09:00"),
        ("8.00", "17:00"),
    ]
    visit_starts = [8 * HOUR, DAY, -1, DAY + 2 * HOUR]
    report = run(
        itineraries.visits_outside_opening_hours,
        destinations=table("open_time close_time", *opening_hours),
        route_details=table(
            "destination_id visit_start",
            *((d, s) for d in range(5) for s in visit_starts),
        ),
    )
    assert_same_rows(report, [(1, 4, 2), (2, 4, 2), (3, 4, 0)])


def test_rollup_counts_each_destination_once_at_primary_address(run):
    rollup = run(
        catalogue.revenue_rollup,
        categories=table("name", ("Coast",)),
        destinations=table(
            "category_id entry_price visit_count",
            (1, 2.0, 10),
            (1, NAN, 5),
            (1, 9.0, 9),
            (4, 9.0, 9),
        ),
        destination_media=table("destination_id", (1,), (1,), (2,), (4,)),
        destination_addresses=table("destination_id province_id", (1, 30), (1, 20)),
    )
    expected = [
        ("province_category", 30, 1, 1, 10, 20.0),
        ("province_category", None, 1, 1, 5, 0.0),
        ("province", 30, None, 1, 10, 20.0),
        ("province", None, None, 1, 5, 0.0),
        ("category", None, 1, 2, 15, 20.0),
        ("total", None, None, 2, 15, 20.0),
    ]
    assert_same_rows(rollup, expected)


def test_cohorts_use_calendar_months_and_include_inactive_users(run):
    new_year_eve = datetime(2024, 12, 31, 23)
    new_year = datetime(2025, 1, 1)
    activity = run(
        travellers.signup_cohort_activity,
        users=table("created_at", (new_year_eve,), (datetime(2024, 12, 1),), (None,)),
        routes=table(
            "user_id created_at",
            (1, new_year),
            (1, new_year),
            (2, datetime(2024, 11, 30)),
            (3, new_year),
        ),
    )
    assert_same_rows(activity, [(date(2024, 12, 1), 1, 1, 2, 0.5)])


def test_change_report_compares_with_previous_version(run):
    report = run(
        changes.extract_change_report,
        destinations=table("name entry_price", ("Cove", None)),
        destination_extracts=table(
            "id extracted_at name entry_price",
            (1, july(1), "Cove", NAN),
            (1, july(2), "Bay", 1.0),
            (1, july(2), "Bay", 1.0),
            (2, july(2), "Hill", 1.0),
            (2, july(2, 1), "Peak", 1.0),
        ),
    )
    expected = [
        (1, "nothing", 1),
        (2, "name", 2),
        (2, "entry_price", 1),
        (2, "inserted", 1),
    ]
    assert_same_rows(report, [(date(2025, 7, day), *rest) for day, *rest in expected])


def test_earliest_duplicate_file_is_treated_as_original(run):
    files = [
        ("a", 3, b"x"),
        ("b", 1, b"x"),
        ("c", 2, b"x "),
        ("d", 1, b""),
        ("e", 2, b""),
    ]
    collected = table(
        "file_name modified_at csv_bytes", *((n, july(d), b) for n, d, b in files)
    )
    assert_same_rows(
        run(resent_collected_files, collected_files=collected), [("a", july(3), 1, "b")]
    )


def test_address_conflict_requires_majority_parent(run):
    addresses = table(
        "province_id city_id", *[(1, 10)] * 3, (2, 10), (None, 10), (1, 11), (2, 11)
    )
    conflicts = run(
        geography.address_hierarchy_conflicts, destination_addresses=addresses
    )
    assert_same_rows(conflicts, [(4, "city", 10, 2, 1, 0.75)])


def test_misplaced_stops_are_classified_by_problem(run):
    coordinates = [
        (-6.001, 106.0),
        (106.0, -6.0),
        (0.0, 0.0),
        (None, 106.0),
        (-6.01, 106.0),
    ]
    misplaced = run(
        geography.misplaced_route_stops,
        destinations=table("latitude longitude", (-6.0, 106.0)),
        route_details=table(
            "destination_id latitude longitude", *((1, *point) for point in coordinates)
        ),
    )
    problems = enumerate(["swapped", "missing", "missing", "elsewhere"], 2)
    assert_same_rows(
        misplaced, [(id_, 1, problem, -6.0, 106.0) for id_, problem in problems]
    )


def test_coverage_distinguishes_collected_and_catalogued_names(run):
    csv_bytes = b"name,province,category\nCove,bali,coast\n COVE,Bali,Coast\n"
    csv_bytes += b"Bay,Bali,Coast\nX,Java,Coast"
    coverage = run(
        collection_coverage,
        collected_files=table(
            "file_name modified_at csv_bytes", ("a", july(1), csv_bytes)
        ),
        lookups=table(
            "kind name", ("province", "Bali"), ("province", "BALI"), ("city", "Java")
        ),
        categories=table("name", ("Coast",)),
        destinations=table(
            "category_id name deleted_at", (1, "cove ", None), (1, "Bay", july(1))
        ),
        destination_addresses=table(
            "destination_id province_id", (1, 1), (1, 1), (2, 1)
        ),
    )
    assert_same_rows(coverage, [(1, 1, 3, 2, july(1), 1, 1), (2, 1, 0, 0, None, 0, 0)])


STAR_SOURCE_TABLES = {
    "categories": table("name", ("Coast",), ("Hills",)),
    "destinations": table("category_id", (1,), (1,)),
    "destination_media": table("destination_id type", (1, "video"), (1, "Video")),
    "destination_facilities": table("destination_id facility_id", (1, 99)),
    "users": table("created_at", (datetime(2025, 5, 9),), (july(1),)),
    "routes": table("user_id", (1,), (1,)),
    "route_details": table("route_id destination_id", (1, 1), (1, 2), (2, 3)),
}


def test_dashboard_counts_entities_not_fact_rows(run):
    totals = {
        "users": 2,
        "routes": 2,
        "admins": 0,
        "video_content": 1,
        "destinations": 2,
    }
    expected = [
        *((f"total_{name}", "all", amount) for name, amount in totals.items()),
        ("category_destinations", "1", 1),
        ("category_destinations", "2", 0),
        ("user_routes", "1", 1),
        ("new_users", "2025-05", 1),
        ("new_users", "2025-07", 1),
        ("users_to_date", "2025-05", 1),
        ("users_to_date", "2025-07", 2),
    ]
    assert_same_rows(run(publish_dashboard, **STAR_SOURCE_TABLES), expected)


def test_integrity_report_counts_rows_dropped_by_inner_joins(run):
    report = run(facts.star_integrity_report, **STAR_SOURCE_TABLES)
    rows = report.select(
        "column_name", "null_keys", "orphan_rows", "unused_targets"
    ).collect()
    expected = [
        ("destinations_id", 0, 0, 1),
        ("categories_id", 0, 0, 1),
        ("facilities_id", 0, 2, 0),
        ("address_id", 2, 0, 0),
        ("route_id", 0, 0, 1),
        ("user_id", 0, 0, 1),
        ("route_details_id", 0, 0, 1),
    ]
    assert_same_rows([row for row in rows if any(row[1:])], expected)
