"""Test that each model beats a naive baseline on held-out data and handles sparse input."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    STORED_TABLES,
    assert_same_rows,
    get_sample_folder,
    fetch_sql_rows,
    write_source,
)
from tripmart.functions.times import is_before
from tripmart.learning.categories import suggest_destination_category
from tripmart.learning.prices import predict_route_price
from tripmart.learning.recommendations import recommend_destinations
from tripmart.learning.signups import forecast_daily_signups
from tripmart.learning.zones import cluster_tourist_zones
from tripmart.operators.groups import union_by_name
from tripmart.sources import open_source
from tripmart.statements import load_statement

OLD_TIMESTAMP = datetime(2024, 1, 1)


@pytest.fixture
def frames(spark, sample):
    return open_source(spark, sample).snapshot(STORED_TABLES)


def fetch_scalar(source: str, sql: str):
    return fetch_sql_rows(source, sql)[0][0]


def mean_absolute_error(pairs) -> float:
    return float(np.mean([abs(actual - predicted) for actual, predicted in pairs]))


@pytest.mark.parametrize("rows", ["sample", "odd_source"])
def test_zones_are_compact_and_assigned_by_nearest_centroid(spark, request, rows):
    source = request.getfixturevalue(rows)
    locations = fetch_sql_rows(
        source,
        f"SELECT id, longitude, latitude FROM ({load_statement('placed_destinations')})",
    )
    zones = sorted(cluster_tourist_zones(spark, source).collect())
    assert [row[0] for row in zones] == sorted(row[0] for row in locations)
    assert len({row[1:] for row in zones}) == len({row.zone for row in zones}) <= 20
    points = np.array([row[1:] for row in sorted(locations)])
    centroids = np.array([row[2:] for row in zones])
    sq_distances = ((points - centroids) ** 2).sum(axis=1)
    assert sq_distances == pytest.approx(
        ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert sq_distances.sum() < 0.05 * ((points - points.mean(axis=0)) ** 2).sum()


def test_identical_coordinates_form_single_zone(spark, tmp_path):
    source = write_source(
        tmp_path,
        destinations=[{"id": n, "latitude": 1, "longitude": 2} for n in (1, 2)],
    )
    assert_same_rows(
        cluster_tourist_zones(spark, source), [(1, 0, 2.0, 1.0), (2, 0, 2.0, 1.0)]
    )


def test_category_suggestions_beat_majority_class_baseline(spark, sample):
    majority_class = fetch_scalar(
        sample,
        "SELECT mode(category_id) FROM destinations WHERE year(created_at) < 2025",
    )
    labelled_rows = suggest_destination_category(spark, sample).dropna().collect()
    accuracy = np.mean(
        [row.category_id == row.suggested_category_id for row in labelled_rows]
    )
    assert (
        accuracy
        > np.mean([row.category_id == majority_class for row in labelled_rows]) + 0.2
    )
    assert accuracy > 0.8


def test_category_suggestions_ignore_case_and_holdout_labels(spark, frames):
    before_df = suggest_destination_category(spark, frames)
    is_training = is_before("created_at", "2025-01-01")
    overrides = {name: F.upper(name) for name in ("name", "description")}
    overrides["category_id"] = F.when(is_training, F.col("category_id")).otherwise(8)
    after_df = suggest_destination_category(
        spark, frames | {"destinations": frames["destinations"].withColumns(overrides)}
    )
    assert_same_rows(after_df.drop("category_id"), before_df.drop("category_id"))


@pytest.mark.parametrize(
    ("created_at", "expected"), [(OLD_TIMESTAMP, 2**62 + 1), (None, None)]
)
def test_category_model_needs_only_one_example_without_text(
    spark, tmp_path, created_at, expected
):
    example = {"id": 1, "category_id": 2**62 + 1, "created_at": created_at}
    source = write_source(
        tmp_path, categories=[{"id": 2**62 + 1}], destinations=[example, {"id": 2}]
    )
    suggestions_df = suggest_destination_category(spark, source).where(
        "destination_id = 2"
    )
    assert_same_rows(suggestions_df, [(2, None, expected)])


def test_category_model_does_not_truncate_large_vocabulary(spark, empty_source):
    vocab_size = 300_000
    empty_tables = open_source(spark, empty_source)
    word_index = F.col("id") % vocab_size
    destinations_df = spark.range(2 * vocab_size).select(
        "id",
        (word_index % 3).alias("category_id"),
        F.concat(F.lit("w"), word_index).alias("description"),
        F.when(F.col("id") < vocab_size, OLD_TIMESTAMP)
        .cast("timestamp_ntz")
        .alias("created_at"),
    )
    tables = {"destinations": destinations_df, "categories": spark.range(3)}
    source = {
        name: union_by_name([empty_tables[name], df]) for name, df in tables.items()
    }
    suggestions_df = suggest_destination_category(spark, source)
    assert (
        suggestions_df.where("category_id = suggested_category_id").count()
        == vocab_size
    )


def test_price_predictions_beat_median_baseline(spark, sample):
    median = fetch_scalar(
        sample, "SELECT median(price) FROM routes WHERE year(created_at) < 2025"
    )
    labelled_rows = predict_route_price(spark, sample).dropna().collect()
    baseline_mae = mean_absolute_error((row.price, median) for row in labelled_rows)
    assert (
        mean_absolute_error((row.price, row.predicted_price) for row in labelled_rows)
        < 0.6 * baseline_mae
    )


def test_price_predictions_have_no_target_leakage(spark, frames):
    before_df = predict_route_price(spark, frames)
    masked_price = F.when(
        is_before("created_at", "2025-01-01"), F.col("price")
    ).otherwise(1.0)
    after_df = predict_route_price(
        spark, frames | {"routes": frames["routes"].withColumn("price", masked_price)}
    )
    assert_same_rows(after_df.drop("price"), before_df.drop("price"))


def test_price_model_is_robust_to_outlier_route(spark, frames):
    def compute_mae(tables):
        return mean_absolute_error(
            row[1:] for row in predict_route_price(spark, tables).dropna().collect()
        )

    stops_df = frames["route_details"]
    training_route_id = (
        frames["routes"].where("price > 0 AND year(created_at) = 2023").first().id
    )
    outlier_df = stops_df.withColumns(
        {"id": -F.col("id"), "route_id": F.lit(training_route_id)}
    )
    assert compute_mae(
        frames | {"route_details": stops_df.union(outlier_df)}
    ) < 1.05 * compute_mae(frames)


def test_edge_case_routes_get_finite_non_negative_prices(spark, odd_source):
    predictions = [
        row.predicted_price for row in predict_route_price(spark, odd_source).collect()
    ]
    training_filter = "year(created_at) < 2025 AND isfinite(price)"
    assert len(predictions) == fetch_scalar(
        odd_source, f"SELECT count(*) FROM routes WHERE ({training_filter}) IS NOT TRUE"
    )
    assert all(0 <= price < math.inf for price in predictions)


@pytest.mark.parametrize(
    ("price", "expected"), [(700.0, 700.0), (0.0, 0.0), (-5.0, 0.0), (None, None)]
)
def test_price_model_needs_only_one_example(spark, tmp_path, price, expected):
    source = write_source(
        tmp_path,
        routes=[{"id": 1, "price": price, "created_at": OLD_TIMESTAMP}, {"id": 2}],
    )
    assert_same_rows(
        predict_route_price(spark, source).where("route_id = 2"), [(2, None, expected)]
    )


def get_planned_destinations_by_user(
    source: str, comparison_op: str
) -> dict[int, set[int]]:
    pairs = fetch_sql_rows(
        source,
        f"""SELECT f.user_id, destinations_id FROM ({load_statement("routes_fact")}) f
        JOIN routes r ON r.id = route_id JOIN destinations d ON d.id = destinations_id
        WHERE d.deleted_at IS NULL AND r.created_at {comparison_op} '2025-04-01'""",
    )
    by_user = defaultdict(set)
    for user, destination in pairs:
        by_user[user].add(destination)
    return by_user


@pytest.mark.parametrize(("rows", "top"), [("sample", 5), ("odd_source", 45)])
def test_recommends_top_n_unseen_destinations_per_user(
    spark, request, monkeypatch, rows, top
):
    monkeypatch.setattr("tripmart.learning.recommendations.RANKS_PER_PAGE", 7)
    source = request.getfixturevalue(rows)
    history = get_planned_destinations_by_user(source, "<")
    rankings = defaultdict(dict)
    for user, rank, destination in recommend_destinations(
        spark, source, top=top
    ).collect():
        rankings[user][destination] = rank
    catalogue = set().union(*history.values())
    assert set(rankings) <= set(history)
    for user, seen in history.items():
        assert set(rankings[user]) <= catalogue - seen
        assert sorted(rankings[user].values()) == list(
            range(1, min(top, len(catalogue - seen)) + 1)
        )


def test_recommendations_beat_popularity_baseline(spark, sample):
    history = get_planned_destinations_by_user(sample, "<")
    holdout = get_planned_destinations_by_user(sample, ">=")
    user_counts = Counter(
        destination for seen in history.values() for destination in seen
    )
    popular = sorted(
        user_counts, key=lambda destination: (-user_counts[destination], destination)
    )
    baseline_hits = sum(
        len(holdout[user].intersection([d for d in popular if d not in seen][:5]))
        for user, seen in history.items()
    )
    recommended = recommend_destinations(spark, sample).collect()
    assert (
        sum(row.destination_id in holdout[row.user_id] for row in recommended)
        > 2 * baseline_hits
    )


def test_forecast_beats_trailing_mean_without_data_leakage(spark):
    source = get_sample_folder("sf0.1")
    trailing_filter = "created_at >= '2025-05-04' AND created_at < '2025-06-01'"
    baseline = fetch_scalar(
        source, f"SELECT count(*) / 28 FROM users WHERE {trailing_filter}"
    )
    forecasts = sorted(forecast_daily_signups(spark, source).collect())
    actuals_sql = "SELECT created_at::DATE AS d, count(*) FROM users WHERE d >= '2025-06-01' GROUP BY d"
    assert [row[:2] for row in forecasts] == sorted(fetch_sql_rows(source, actuals_sql))
    assert mean_absolute_error(
        row[1:] for row in forecasts
    ) < 0.7 * mean_absolute_error((row[1], baseline) for row in forecasts)

    training_df = open_source(spark, source)["users"].where(
        is_before("created_at", "2025-06-01")
    )
    forecast_df = forecast_daily_signups(spark, {"users": training_df})
    assert_same_rows(
        forecast_df, [(row.signup_date, 0, row.forecast_users) for row in forecasts]
    )


@pytest.mark.parametrize(
    "days_ago", [[], [1], [20], [900], [900, 1, 1, 1], [60, 3, 2, 1], [700_000, 1]]
)
def test_forecast_is_bounded_for_sparse_history(spark, tmp_path, days_ago):
    users = [
        {"id": n, "created_at": datetime(2025, 6, 1) - timedelta(age)}
        for n, age in enumerate(days_ago)
    ]
    forecasts = forecast_daily_signups(
        spark, write_source(tmp_path, users=users)
    ).collect()
    assert len(forecasts) == 30 and all(
        0 <= row.forecast_users <= 10 * len(users) for row in forecasts
    )


def test_forecast_is_stable_across_signup_ages_and_history_lengths(spark, tmp_path):
    def run_forecast(history_days: int, *extra_ages: int) -> list[float]:
        ages = [*range(1, history_days + 1)] * 10 + list(extra_ages)
        users = [
            {"id": n, "created_at": datetime(2025, 6, 1) - timedelta(a)}
            for n, a in enumerate(ages)
        ]
        source = write_source(
            tmp_path / f"{history_days}-{sum(extra_ages)}", users=users
        )
        return [
            row.forecast_users
            for row in sorted(forecast_daily_signups(spark, source).collect())
        ]

    assert run_forecast(10) == pytest.approx([10] * 30, rel=0.01)
    assert run_forecast(10, 9540) == pytest.approx(run_forecast(10, 9541), rel=1e-6)
    assert run_forecast(10, 55) == pytest.approx(run_forecast(10, 56), rel=0.05)


@pytest.mark.parametrize(
    "model",
    [
        cluster_tourist_zones,
        suggest_destination_category,
        predict_route_price,
        recommend_destinations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_source, model):
    assert model(spark, empty_source).collect() == []
