"""Test the graph reports against reference implementations."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    get_sample_folder,
    fetch_sql_rows,
    write_source,
)
from tripmart.analytics.network import destination_flow_rank, fastest_travel_from_hub
from tripmart.operators.graphs import build_chain_shortcuts
from tripmart.operators.groups import union_by_name
from tripmart.statements import load_statement


@pytest.fixture(params=["sample", "odd rows with hubs"])
def source(request):
    if request.param == "sample":
        return get_sample_folder("sf0.001")
    request.getfixturevalue("small_blocks")
    return request.getfixturevalue("odd_source")


def fetch_edges(source: str) -> list[tuple]:
    return fetch_sql_rows(
        source, f"SELECT from_id, to_id, duration FROM ({load_statement('moves')})"
    )


def write_single_route_source(folder, destination_ids, duration=10) -> str:
    stops = [
        {"id": n, "route_id": 1, "destination_id": id_, "duration": duration}
        for n, id_ in enumerate(destination_ids)
    ]
    return write_source(folder, route_details=stops)


def assert_stationary(spark, source):
    edges = fetch_edges(source)
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transitions = np.zeros((len(nodes), len(nodes)))
    for src, dst, _ in edges:
        transitions[nodes.index(dst), nodes.index(src)] += 1
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0)
    expected = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    scores = dict(destination_flow_rank(spark, source).collect())
    assert scores == pytest.approx(dict(zip(nodes, expected)), rel=1e-7)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)


def test_flow_rank_matches_stationary_distribution(spark, source):
    assert_stationary(spark, source)


def test_flow_rank_handles_chain_into_directed_cycle(spark, tmp_path):
    assert_stationary(
        spark, write_single_route_source(tmp_path, [*range(100, 120), *range(15), 0])
    )


def test_fastest_travel_matches_dijkstra(spark, source):
    adjacency = defaultdict(list)
    for src, dst, duration in fetch_edges(source):
        if duration is not None and duration >= 0:
            adjacency[src].append((dst, duration))
    out_degrees = Counter(
        {node: len(edges) for node, edges in sorted(adjacency.items())}
    )
    settled = {}
    queue = [(0, 0, out_degrees.most_common(1)[0][0])]
    while queue:
        seconds, hops, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = (node, seconds, hops)
            for dst, duration in adjacency[node]:
                heapq.heappush(queue, (seconds + duration, hops + 1, dst))
    assert_same_rows(fastest_travel_from_hub(spark, source), settled.values())


def test_fastest_travel_traverses_long_zero_weight_cycle_once(spark, tmp_path):
    source = write_single_route_source(tmp_path, [*range(40), 0], duration=0)
    assert_same_rows(
        fastest_travel_from_hub(spark, source), [(n, 0, n) for n in range(40)]
    )


def test_fastest_travel_handles_long_bidirectional_chain(spark, tmp_path):
    outbound = [0, -1, 0, -2, *range(3000)]
    source = write_single_route_source(tmp_path, [*outbound, *reversed(outbound)])
    expected = [(-1, 10, 1), (-2, 10, 1), *((n, 10 * n, n) for n in range(3000))]
    assert_same_rows(fastest_travel_from_hub(spark, source), expected)


@pytest.mark.parametrize("report", [destination_flow_rank, fastest_travel_from_hub])
def test_graph_without_edges_returns_no_rows(spark, tmp_path, report):
    assert report(spark, write_single_route_source(tmp_path, [5, 5])).collect() == []
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_shortcut_count_scales_only_with_chain_length(spark):
    clique = [(-a, -b) for a in range(1, 60) for b in range(1, 60) if a != b]
    chain = [pair for n in range(-1, 100) for pair in ((n, n + 1), (n + 1, n))]
    schema = "source long, target long, weight long, hops int"
    edges_df = create_df(spark, schema, [(*pair, 7, 1) for pair in clique + chain])
    shortcuts = union_by_name(build_chain_shortcuts(edges_df)).collect()
    assert 100 < len(shortcuts) <= 200
    assert all(
        row.weight == 7 * row.hops == 7 * abs(row.source - row.target)
        for row in shortcuts
    )
