from __future__ import annotations

import pytest

from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    create_df,
    get_sample_folder,
)
from tripmart.jobs import upkeep
from tripmart.jobs.dashboard import category_traffic
from tripmart.jobs.refresh import refresh_warehouse
from tripmart.operators.differences import diff_rows
from tripmart.plans import STAR_SCHEMAS
from tripmart.sources import Warehouse

FACT_SCHEMA = (
    "medias_id long, facilities_id long, address_id long, total_pendapatan double"
)


@pytest.fixture
def twice_loaded(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    base_tables = dict.fromkeys(
        STAR_SCHEMAS["destinations"].builders,
        create_df(spark, "id long, name string", [(1, "a")]),
    )
    warehouse.publish(
        base_tables
        | {
            "destination_fact": create_df(
                spark, FACT_SCHEMA, [(1, None, 2, 5.0), (1, 3, 2, 5.0)]
            )
        }
    )
    warehouse.publish(
        {
            "dim_medias": create_df(
                spark, "id long, name string", [(1, "a"), (2, None)]
            ),
            "destination_fact": create_df(spark, FACT_SCHEMA, [(1, None, 2, None)]),
        }
    )
    return str(tmp_path)


def test_new_session_resolves_table_names_to_current_versions(
    spark, odd_source, tmp_path
):
    refresh_warehouse(spark, get_sample_folder("sf0.001"), tmp_path)
    refresh_warehouse(spark, odd_source, tmp_path)
    session = spark.newSession()
    assert_matches_statement(
        category_traffic(session, tmp_path), "traffic_by_category", odd_source
    )
    users_df = upkeep.query_warehouse(session, tmp_path, "SELECT * FROM dim_users")
    assert_matches_statement(users_df, "dim_users", odd_source)


def test_last_two_loads_are_compared_by_key(spark, twice_loaded):
    expected = [
        ("dim_medias", 2, None, None, "inserted", []),
        ("destination_fact", 1, None, 2, "updated", ["total_pendapatan"]),
        ("destination_fact", 1, 3, 2, "deleted", []),
    ]
    assert_same_rows(upkeep.changes_between_loads(spark, twice_loaded), expected)


def test_added_column_marks_only_non_null_rows_as_updated(spark):
    after_df = create_df(
        spark, "id long, b string, a string", [(0, None, None), (1, "x", "y")]
    )
    assert_same_rows(
        diff_rows(spark.range(2), after_df, ["id"]), [(1, "updated", ["a", "b"])]
    )


def test_superseded_versions_expire_after_grace_period(spark, twice_loaded):
    assert upkeep.expired_load_folders(spark, twice_loaded).count() == 0
    assert upkeep.expired_load_folders(spark, twice_loaded, grace_hours=0).count() == 2
    report = upkeep.expire_own_loads(spark, twice_loaded, grace_hours=0).collect()
    assert len(report) == 9 and {
        ("admins", 1, True, 1),
        ("dim_medias", 2, True, 2),
    } < set(report)
    expected_expired = [
        ("destination_fact", 1, False, None),
        ("dim_medias", 1, False, None),
    ]
    assert_same_rows([row for row in report if not row.kept], expected_expired)
