"""Test physical plan properties that matter when tables are too large to broadcast."""

from __future__ import annotations

import re

import pytest

from tests.support import (
    AGGRESSIVE_SKEW_JOIN,
    STORED_TABLES,
    get_final_plan,
    write_source,
)
from tripmart.analytics import catalogue, dashboard, itineraries, network, travellers
from tripmart.jobs.incremental import created_in_month
from tripmart.plans import BUILDERS
from tripmart.quality import facts, geography, sources
from tripmart.session import overridden
from tripmart.sources import Load, open_source
from tripmart.streaming.runner import AVAILABLE_NOW, StreamJob
from tripmart.workspace import materialize

REPORTS = [
    catalogue.live_destination_catalogue,
    catalogue.revenue_rollup,
    dashboard.dashboard_totals,
    dashboard.destinations_by_category,
    dashboard.user_routes,
    facts.destination_fact_audit,
    facts.star_integrity_report,
    geography.misplaced_route_stops,
    itineraries.route_distances,
    itineraries.route_itineraries,
    network.co_visited_destinations,
    sources.orphan_key_report,
    travellers.province_travel_flows,
    travellers.top_destinations_by_province,
    travellers.user_travel_summary,
]


def get_physical_plan(df) -> str:
    with overridden(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_reports_avoid_forced_broadcasts_and_prune_long_text_columns(
    spark, sample, report
):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_physical_plan(report(spark, sample))
    assert not re.search(
        "Broadcast|CartesianProduct|NestedLoop|EvalPython|description", plan
    )


def test_facility_coverage_cross_joins_only_lookup_tables(spark, sample):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_physical_plan(catalogue.facility_coverage(spark, sample))
    _, subplan = plan.split("CartesianProduct")
    assert re.findall(r"(\w+)\.parquet", subplan)[:2] == ["categories", "lookups"]
    assert not re.search("Broadcast|NestedLoop|EvalPython|description", plan)


def test_routes_fact_reads_only_key_columns(spark, sample):
    plan = get_physical_plan(BUILDERS["routes_fact"](open_source(spark, sample)))
    read_columns = re.findall(
        r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    )
    assert set(read_columns) == {"id", "user_id", "route_id", "destination_id"}


def test_reload_month_filter_is_pushed_down_to_scan(spark, sample):
    plan = get_physical_plan(
        open_source(spark, sample)["routes"].where(created_in_month("2024-12"))
    )
    assert "GreaterThanOrEqual(created_at,2024-12-01" in plan
    assert "LessThan(created_at,2025-01-01" in plan


@pytest.fixture(scope="module")
def lopsided(spark, tmp_path_factory):
    """Build skewed tables with a hot route and destination in stops and a hot user in routes."""
    ids = range(30_000)
    source = write_source(
        tmp_path_factory.mktemp("lopsided"),
        lookups=[{"id": 1, "kind": "province", "name": "Bali"}],
        users=[{"id": n} for n in ids],
        destinations=[{"id": n} for n in ids],
        destination_addresses=[
            {"id": n, "destination_id": n, "province_id": 1} for n in ids
        ],
        routes=[{"id": n, "user_id": 0 if n % 5 else n} for n in ids],
        route_details=[
            {
                "id": n,
                "route_id": 0 if n % 5 else n,
                "destination_id": 0 if n % 7 else n,
            }
            for n in ids
        ],
    )
    # AQE splits a skewed partition by map task, so each table needs several files.
    tables = open_source(spark, source)
    return {name: materialize(tables[name].repartition(8)) for name in STORED_TABLES}


def get_skew_join_keys(df) -> set[str]:
    return set(re.findall(r"Join\(skew=true\) \[(\w+)", get_final_plan(df)))


def test_routes_fact_uses_skew_joins_for_all_hot_keys(spark, lopsided):
    with overridden(spark, AGGRESSIVE_SKEW_JOIN):
        fact_df = BUILDERS["routes_fact"](lopsided)
        assert get_skew_join_keys(fact_df) == {"route_id", "user_id", "destination_id"}


def test_travel_flows_use_skew_joins_for_hot_keys(spark, lopsided):
    with overridden(spark, AGGRESSIVE_SKEW_JOIN | {"spark.sql.shuffle.partitions": 32}):
        flows_df = travellers.province_travel_flows(spark, lopsided)
        assert get_skew_join_keys(flows_df) >= {"route_id", "user_id", "destination_id"}


@pytest.mark.parametrize(
    "report",
    [travellers.top_destinations_by_province, travellers.province_travel_flows],
)
def test_stages_have_at_most_two_user_level_hash_aggregates(spark, sample, report):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        stages = get_physical_plan(report(spark, sample)).split("Exchange")
    user_agg_pattern = r"HashAggregate\(keys=\[[^\]]*(?:user_id|_groupingexpression)"
    assert max(len(re.findall(user_agg_pattern, stage)) for stage in stages) == 2


def test_micro_batches_use_adaptive_query_execution(spark, sample):
    job = StreamJob(spark, "probe", sample, None, AVAILABLE_NOW)
    aqe_flags = []

    def record_aqe_usage(batch_df):
        aqe_flags.append("AdaptiveSparkPlan" in get_physical_plan(batch_df.distinct()))
        return {"probe": Load(batch_df)}

    job.maintain(job.arrivals("categories"), record_aqe_usage, record_aqe_usage)
    assert aqe_flags == [True]
