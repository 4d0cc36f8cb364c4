from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

import pytest

from tests.support import STORED_TABLES, assert_same_rows, fetch_sql_rows, write_source
from tripmart.analytics import estimates
from tripmart.sources import Warehouse, open_source
from tripmart.statements import load_statement

MONTH_SQL = "date_trunc('month', created_at)::DATE"


@pytest.fixture(scope="module")
def crowd(tmp_path_factory):
    """Write enough users per destination and routes per month to make the sketches approximate."""
    route_count, start = 90_000, datetime(2024, 1, 1)
    return write_source(
        tmp_path_factory.mktemp("crowd"),
        destinations=[{"id": 0}, {"id": 1}],
        users=[{"id": n} for n in range(50_000)],
        routes=[
            {
                "id": n,
                "user_id": n % 50_000,
                "price": n * 7919 % 10007,
                "created_at": start + timedelta(minutes=n),
            }
            for n in range(route_count)
        ],
        route_details=[
            {"id": n, "route_id": n, "destination_id": n % 9 // 8}
            for n in range(route_count)
        ],
    )


@pytest.fixture(params=["sample", "odd_source", "crowd", "empty_source"])
def source(request):
    return request.getfixturevalue(request.param)


def test_traveller_estimates_are_close_to_exact_counts(spark, source):
    select_sql = "SELECT destinations_id, count(*), count(DISTINCT user_id)"
    exact = sorted(
        fetch_sql_rows(
            source, f"{select_sql} FROM ({load_statement('routes_fact')}) GROUP BY 1"
        )
    )
    actual = sorted(estimates.approx_destination_travellers(spark, source).collect())
    assert actual == [
        (id_, stops, pytest.approx(users, rel=0.05)) for id_, stops, users in exact
    ]


def test_estimate_is_unaffected_by_duplicate_and_reordered_stops(spark, crowd):
    tables = open_source(spark, crowd).snapshot(STORED_TABLES)
    baseline_df = estimates.approx_destination_travellers(spark, tables)
    tables["route_details"] = (
        tables["route_details"].union(tables["route_details"]).repartition(7)
    )
    with_duplicates_df = estimates.approx_destination_travellers(spark, tables)
    assert_same_rows(baseline_df.drop("stops"), with_duplicates_df.drop("stops"))


def test_monthly_and_cumulative_planner_estimates_are_close_to_exact_counts(
    spark, source
):
    predicate = "user_id IS NOT NULL AND created_at IS NOT NULL"
    months = fetch_sql_rows(
        source,
        f"SELECT {MONTH_SQL}, list(user_id) FROM routes WHERE {predicate} GROUP BY 1",
    )
    expected, seen_ids = [], set()
    for month, planners in sorted(months):
        seen_ids.update(planners)
        counts = (
            pytest.approx(len(users), rel=0.05, abs=2)
            for users in (set(planners), seen_ids)
        )
        expected.append((month, len(planners), *counts))
    assert (
        sorted(estimates.approx_monthly_planners(spark, source).collect()) == expected
    )


def test_stored_sketches_support_date_range_estimates(spark, crowd, tmp_path):
    estimates.approx_monthly_planners(spark, crowd, tmp_path)
    sketches_df = Warehouse(spark, str(tmp_path))[estimates.PLANNER_SKETCHES]
    ((exact,),) = fetch_sql_rows(
        crowd, "SELECT count(DISTINCT user_id) FROM routes WHERE month(created_at) > 1"
    )
    actual = (
        estimates.estimate_planners_between(sketches_df, "2024-02-01", "2024-03-01")
        .first()
        .planners
    )
    assert actual == pytest.approx(exact, rel=0.02)


def test_price_quantiles_are_observed_values_within_rank_tolerance(spark, source):
    predicate = "created_at IS NOT NULL AND NOT isnan(price)"
    prices_by_month = dict(
        fetch_sql_rows(
            source,
            f"SELECT {MONTH_SQL}, list_sort(list(price)) FROM routes WHERE {predicate} GROUP BY 1",
        )
    )
    actual = estimates.approx_route_price_quantiles(spark, source).collect()
    assert {row.month_start: row.routes for row in actual} == {
        month: len(prices_by_month[month]) for month in prices_by_month
    }
    for row in actual:
        prices = prices_by_month[row.month_start]
        for name, quantile in estimates.PRICE_QUANTILES.items():
            assert row[name] in prices
            assert (
                bisect_left(prices, row[name]) <= (quantile + 0.005) * len(prices) + 1
            )
            assert (
                bisect_right(prices, row[name]) >= (quantile - 0.005) * len(prices) - 1
            )
