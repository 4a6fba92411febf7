"""Test the distributed graph algorithms against single-machine reference implementations."""

import heapq
from collections import defaultdict

import numpy as np
import pytest

from fareflow.network.communities import find_communities
from fareflow.network.queries import zone_communities, zone_flow_rank, zone_travel_times
from fareflow.network.rank import rank_zones
from fareflow.network.travel_times import shortest_travel_times
from tests.compare import sql_rows, collect_spark_metrics
from tests.rows import make_silver_df, trip, values

DATASETS = ["small_data", "awkward_data"]

EDGES_SQL = """
    WITH {{silver}}
    SELECT pulocationid, dolocationid, count(*), quantile_disc(trip_duration_minutes, 0.5)
    FROM silver WHERE pulocationid <> dolocationid GROUP BY ALL
"""


def make_trips_from_edges(spark, edges: list[tuple]):
    rows = [
        trip(seconds=60 * minutes, pulocationid=u, dolocationid=v)
        for u, v, n, minutes in edges
        for _ in range(n)
    ]
    return make_silver_df(spark, rows)


def trip_matrix(edges: list[tuple]) -> tuple[list[int], np.ndarray]:
    zones = sorted({zone for edge in edges for zone in edge[:2]})
    adjacency = np.zeros((len(zones), len(zones)))
    for src, dst, trip_count, _ in edges:
        adjacency[zones.index(src), zones.index(dst)] = trip_count
    return zones, adjacency


def assert_is_page_rank(result_df, edges: list[tuple]) -> None:
    zones, adjacency = trip_matrix(edges)
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transition = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / len(zones)
    )
    expected = np.linalg.solve(
        np.eye(len(zones)) - 0.85 * transition.T, np.full(len(zones), 0.15 / len(zones))
    )
    ids, scores, trips_out, trips_in = zip(*sorted(result_df.collect()), strict=True)
    assert (list(ids), list(trips_out), list(trips_in)) == (
        zones,
        list(adjacency.sum(axis=1)),
        list(adjacency.sum(axis=0)),
    )
    assert np.abs(np.array(scores) - expected).sum() <= 1e-10


@pytest.mark.parametrize("data", DATASETS)
def test_scores_solve_the_page_rank_equations(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_is_page_rank(zone_flow_rank(spark, data_dir), sql_rows(data_dir, EDGES_SQL))


def test_page_rank_handles_source_node_dangling_node_and_cycle(spark):
    edges = [
        (1, 2, 3, 5),
        (1, 3, 1, 5),
        (2, 3, 1, 5),
        (4, 5, 1, 5),
        (5, 4, 2, 5),
        (2, 4, 1, 5),
    ]
    assert_is_page_rank(
        rank_zones(
            make_trips_from_edges(spark, [*edges, (6, 6, 1, 5), (7, None, 1, 5)])
        ),
        edges,
    )


def dijkstra_from_every_zone(edges: list[tuple]) -> list[tuple]:
    graph = defaultdict(dict)
    for src, dst, trip_count, minutes in edges:
        if trip_count >= 3:
            graph[src][dst] = minutes
    rows = []
    for origin in list(graph):
        visited, queue = {}, [(0, 0, origin)]
        while queue:
            minutes, hops, zone = heapq.heappop(queue)
            if zone not in visited:
                visited[zone] = (minutes, hops)
                for neighbor, cost in graph[zone].items():
                    heapq.heappush(queue, (minutes + cost, hops + 1, neighbor))
        rows += [
            (origin, zone, *best, graph[origin].get(zone))
            for zone, best in visited.items()
            if zone != origin
        ]
    return sorted(rows)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "barren_data"])
def test_travel_times_match_dijkstra(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert sorted(
        zone_travel_times(spark, data_dir).collect()
    ) == dijkstra_from_every_zone(sql_rows(data_dir, EDGES_SQL))


def test_finds_long_paths_and_breaks_ties_by_fewest_hops(spark):
    edges = [(zone, zone + 1, 3, 1) for zone in range(12)] + [
        (0, 12, 3, 13),
        (0, 2, 3, 2),
        (12, 0, 2, 1),
    ]
    travel_times = sorted(
        shortest_travel_times(make_trips_from_edges(spark, edges)).collect()
    )
    assert (0, 12, 12, 11, 13) in travel_times
    assert travel_times == dijkstra_from_every_zone(edges)


def modularity_matrix(adjacency: np.ndarray) -> np.ndarray:
    normalized_weights = (adjacency + adjacency.T) / (2 * adjacency.sum())
    return normalized_weights - np.outer(
        normalized_weights.sum(axis=1), normalized_weights.sum(axis=1)
    )


def greedy_modularity(adjacency: np.ndarray) -> float:
    gains = modularity_matrix(adjacency)
    while (merge_gains := gains - np.diag(np.diag(gains))).max() > 0:
        target, source = np.unravel_index(merge_gains.argmax(), merge_gains.shape)
        gains[target] += gains[source]
        gains[:, target] += gains[:, source]
        gains[source] = gains[:, source] = 0
    return np.trace(gains)


@pytest.mark.parametrize("data", DATASETS)
def test_community_modularity_is_comparable_to_greedy_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    zones, adjacency = trip_matrix(sql_rows(data_dir, EDGES_SQL))
    result_rows = sorted(zone_communities(spark, data_dir).collect())
    ids, communities, trip_counts, modularity = map(
        np.array, zip(*result_rows, strict=True)
    )
    assert list(ids) == zones
    assert list(trip_counts) == list((adjacency + adjacency.T).sum(axis=1))
    assert all(
        community == ids[communities == community].min() for community in communities
    )
    same_community = communities[:, None] == communities[None, :]
    assert modularity == pytest.approx(
        modularity_matrix(adjacency)[same_community].sum(), abs=1e-12
    )
    assert modularity[0] >= 0.95 * greedy_modularity(adjacency)


def test_two_triangles_with_a_bridge_are_two_communities(spark):
    edges = [(1, 2), (2, 3), (3, 1), (4, 5), (5, 6), (6, 4), (3, 4)]
    communities_df = find_communities(
        make_trips_from_edges(spark, [(*edge, 1, 5) for edge in edges])
    )
    assert values(communities_df, "locationid", "community_id") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 4),
        (6, 4),
    ]
    assert communities_df.first().modularity == pytest.approx(5 / 14)


@pytest.mark.parametrize(
    ("query", "most_jobs"), [(zone_flow_rank, 30), (zone_communities, 70)]
)
def test_does_not_launch_a_spark_job_per_iteration(spark, small_data, query, most_jobs):
    assert (
        collect_spark_metrics(spark, lambda: query(spark, small_data).collect()).jobs
        <= most_jobs
    )


def test_empty_graph_returns_no_zones(spark, barren_data):
    assert zone_flow_rank(spark, barren_data).isEmpty()
    assert zone_communities(spark, barren_data).isEmpty()
