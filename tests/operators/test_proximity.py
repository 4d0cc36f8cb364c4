from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    brute_force_groups,
    create_df,
    great_circle_km,
)
from tripmart.operators.proximity import (
    build_proximity_edges,
    find_nearest_match,
    find_nearest_neighbours,
)

POINTS_SCHEMA = "id long, name string, latitude double, longitude double"


def generate_points(seed: int) -> list[tuple]:
    """Generate mm- to km-wide clusters, including coincident, antimeridian and polar points."""
    rng = random.Random(seed)
    clusters = [
        (-6.2, 106.8, 0.03, 80),
        (-6.2, 106.8, 0.0004, 200),
        (-6.2, 106.8052, 0.0004, 200),
        (-6.2052, 106.8, 1e-7, 100),
        (-6.21, 106.81, 0, 50),
        (-16.8, 180.0, 0.01, 40),
        (89.995, 0.0, 0.005, 20),
    ]
    points = []
    for latitude, longitude, spread, count in clusters:
        for _ in range(count):
            lon_offset = rng.uniform(-1, 1) * (180 if latitude > 89 else spread)
            lat_offset = rng.uniform(-1, 1) * spread
            points.append(
                (
                    rng.choice("aab"),
                    latitude + lat_offset,
                    (longitude + lon_offset + 180) % 360 - 180,
                )
            )
    rng.shuffle(points)
    return [(point_id, *point) for point_id, point in enumerate(points)]


def brute_force_neighbours(
    point: tuple, candidates: list[tuple], radius_km: float
) -> list[tuple[float, int]]:
    distances = (
        (great_circle_km(point[2:], other[2:]), other[0]) for other in candidates
    )
    return sorted(neighbour for neighbour in distances if neighbour[0] <= radius_km)


def test_nearest_neighbours_match_brute_force(spark):
    points = generate_points(3)
    expected = []
    for point in points:
        candidates = [other for other in points if other is not point]
        for rank, (distance, other) in enumerate(
            brute_force_neighbours(point, candidates, 1.0)[:3], 1
        ):
            expected.append((point[0], rank, other, distance))
    assert_same_rows(
        find_nearest_neighbours(create_df(spark, POINTS_SCHEMA, points), 3, 1.0),
        expected,
    )


def test_nearest_match_matches_brute_force(spark):
    probes = generate_points(4)
    targets = generate_points(5)
    expected = set()
    for probe in probes:
        same_name_targets = [target for target in targets if target[1] == probe[1]]
        for distance, target in brute_force_neighbours(probe, same_name_targets, 0.5)[
            :1
        ]:
            expected.add((*probe[1:], target, distance))
    result_df = find_nearest_match(
        create_df(spark, POINTS_SCHEMA, probes),
        create_df(spark, POINTS_SCHEMA, targets),
        ["name"],
        0.5,
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("radius_km", [0.485, 0.5])
def test_proximity_edges_yield_same_components_as_all_pairs(spark, radius_km):
    """The two dense clusters are just over 0.485 km apart; only border points are within 0.5 km."""
    points = [point for point in generate_points(6) if point[1] == "a" or point[0] % 2]
    pairs_within_radius = [
        (left[0], right[0])
        for left, right in combinations(points, 2)
        if left[1] == right[1] and great_circle_km(left[2:], right[2:]) <= radius_km
    ]
    edges = build_proximity_edges(
        create_df(spark, POINTS_SCHEMA, points), ["name"], radius_km
    ).collect()
    ids = [point[0] for point in points]
    assert brute_force_groups(ids, edges) == brute_force_groups(
        ids, pairs_within_radius
    )
    assert len(edges) < 2 * len(points)


def test_dense_cluster_avoids_pair_explosion(spark):
    """All points are within the radius of each other, so a naive join yields ten billion pairs."""
    points_df = spark.range(100_000).select(
        "id",
        (F.rand(1) / 1000 - 6).alias("latitude"),
        (F.rand(2) / 1000 + 106).alias("longitude"),
    )
    assert find_nearest_neighbours(points_df, 3, 2.0).count() == 300_000
