"""Test the star schemas and dashboard metrics against hand-computed results on a small dataset."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import STORED_TABLES, assert_same_rows, write_source
from tripmart.jobs.tables import copy_admins, refresh_dim_categories
from tripmart.plans import BUILDERS, metrics
from tripmart.plans.route_star import dim_users
from tripmart.quality.sources import orphan_key_report
from tripmart.sources import SchemaError, open_source


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = write_source(
        tmp_path_factory.mktemp("by-hand"),
        categories=rows("id name", (1, "Nature"), (2, "Arts"), (3, "History")),
        lookups=rows(
            "id kind name",
            *[
                (1, "facility", "Toilet"),
                (2, "facility", "Parking"),
                (3, "facility", "Unused"),
            ],
            *[
                (1, "province", "Bali"),
                (1, "city", "Denpasar"),
                (1, "subdistrict", "Sanur"),
            ],
        ),
        destinations=rows(
            "id category_id entry_price visit_count deleted_at",
            (1, 1, 10000.0, 5),
            (2, 3, 2500.5, 2, datetime(2024, 6, 1)),
            (3, 1, 0.0, 7),
            (4, 99, 500.0, 1),
            (5, 2, None, 3),
        ),
        destination_media=rows(
            "id destination_id type",
            *[
                (11, 1, "video"),
                (12, 1, "image"),
                (13, 2, None),
                (14, 4, "video"),
                (15, 5, "Video"),
            ],
        ),
        destination_facilities=rows(
            "id destination_id facility_id",
            (21, 1, 1),
            (22, 1, 2),
            (23, 1, 2),
            (24, 5, 9),
        ),
        destination_addresses=rows(
            "id destination_id province_id city_id subdistrict_id postal_code",
            (31, 1, 1, 1, 1, "04011"),
            (32, 5, 1, 99, 1),
        ),
        admins=rows("id username", (1, "first"), (2, "second")),
        users=rows(
            "id username created_at",
            (1, "u1", datetime(2024, 5, 17, 13, 45, 10)),
            (2, "u2", datetime(2024, 5, 31, 23, 59, 59)),
            (3, "u3", datetime(2024, 8, 1)),
            (4, "u4", datetime(2025, 5, 2, 8)),
            (5, "u5"),
        ),
        routes=rows(
            "id user_id name price",
            *[
                (41, 1, "Loop", 30000.0),
                (42, 2, "Short", 0.0),
                (43, 99, "Ownerless"),
                (44, 3, "Empty"),
            ],
        ),
        route_details=rows(
            "id route_id destination_id",
            *[
                (51, 41, 1),
                (52, 41, 2),
                (53, 41, 1),
                (54, 41, 99),
                (55, 42, 3),
                (56, 43, 1),
            ],
        ),
    )
    return open_source(spark, folder)


@pytest.fixture(scope="module")
def star(tables):
    return {name: build(tables) for name, build in BUILDERS.items()}


def test_destination_fact_fans_out_once_per_distinct_link(star):
    expected = [
        (1, 1, 11, 1, 31, 1, 50000.0),
        (1, 1, 11, 2, 31, 1, 50000.0),
        (1, 1, 12, 1, 31, 0, 50000.0),
        (1, 1, 12, 2, 31, 0, 50000.0),
        (2, 3, 13, None, None, 0, 5001.0),
        (5, 2, 15, 9, 32, 0, None),
    ]
    assert_same_rows(star["destination_fact"], expected)


def test_dimensions_exclude_rows_without_lookup_match(star):
    assert_same_rows(
        star["dim_facilities"], [(1, "Toilet", None), (2, "Parking", None)]
    )
    assert_same_rows(
        star["dim_address"], [(31, "Bali", "Denpasar", "Sanur", None, "04011")]
    )


def test_routes_fact_counts_revisits_but_not_unknown_destinations(star):
    expected = [(41, 1, 51, 1), (41, 1, 52, 2), (41, 1, 53, 1)]
    expected = [(*keys, 1, 1, 3) for keys in expected] + [(42, 2, 55, 3, 1, 1, 1)]
    assert_same_rows(star["routes_fact"], expected)


def test_signup_date_is_truncated_unless_keep_time_is_set(tables):
    is_first_user = F.col("id") == 1
    assert dim_users(tables).where(is_first_user).first()[-4:] == (
        2024,
        "Mei",
        17,
        datetime(2024, 5, 17),
    )
    assert dim_users(tables, keep_time=True).where(is_first_user).first()[-1].hour == 13


def test_dashboard_metrics(star):
    assert_same_rows(metrics.totals(star), [(5, 4, 2, 2, 5)])
    categories = [(1, "Nature", 1), (2, "Arts", 1), (3, "History", 1)]
    assert_same_rows(metrics.destinations_by_category(star), categories)
    routes = [(1, "u1", 41, "Loop", 30000.0, 3), (2, "u2", 42, "Short", 0.0, 1)]
    assert_same_rows(metrics.user_routes(star), routes)
    months = [(2024, 5, "Mei", 2, 2), (2024, 8, "Agu", 1, 3), (2025, 5, "Mei", 1, 4)]
    assert_same_rows(metrics.monthly_user_growth(star), months)


def test_string_keys_produce_equivalent_star_schemas(spark, tables, star):
    def with_string_keys(df):
        keys = [name for name in df.columns if name == "id" or name.endswith("_id")]
        return df.withColumns({key: F.concat(F.lit("key-"), key) for key in keys})

    source = open_source(
        spark, {name: with_string_keys(tables[name]) for name in STORED_TABLES}
    )
    for name in ("destination_fact", "routes_fact", "dim_address", "dim_facilities"):
        assert_same_rows(BUILDERS[name](source), with_string_keys(star[name]))
    assert_same_rows(orphan_key_report(spark, source), orphan_key_report(spark, tables))


def test_supports_decimal_prices_and_interval_times(spark, tables):
    frames = {name: tables[name] for name in STORED_TABLES}
    frames["destinations"] = frames["destinations"].withColumn(
        "entry_price", F.lit(Decimal("0.10"))
    )
    frames["route_details"] = frames["route_details"].withColumn(
        "visit_end", F.lit(timedelta(hours=25))
    )
    source = open_source(spark, frames)
    fact_df = BUILDERS["destination_fact"](source).where("destinations_id = 5")
    assert fact_df.first().total_pendapatan == Decimal("0.30")
    assert BUILDERS["dim_route_details"](source).first().visit_end == "1 days 01:00:00"


def test_admin_columns_can_be_excluded(spark, tables):
    assert (
        "password_hash"
        not in copy_admins(spark, tables, exclude=["password_hash"]).columns
    )
    with pytest.raises(SchemaError, match="pasword"):
        copy_admins(spark, tables, exclude=["pasword"])


def test_dropping_missing_column_raises_schema_error(spark, tables):
    with pytest.raises(SchemaError, match="url"):
        refresh_dim_categories(spark, {"categories": tables["categories"].drop("url")})
