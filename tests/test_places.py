"""Tests that compare the iterative location reports with single-machine reference implementations."""

import heapq
import math
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pytest import approx

from tests.support import leg, rows_of, run_sql, write_tables
from tripledger.operators import graph, skew
from tripledger.operators.graph import connected_components, page_rank, shortest_paths
from tripledger.plans import places, places_sql
from tripledger.sources.scratch import estimate_size_bytes


def read_stop_positions(data_dir: str) -> np.ndarray:
    return run_sql("SELECT xcoord, ycoord FROM legs", data_dir).to_pandas().to_numpy()


def get_zone_edge_weights(data_dir: str, weight_col: str) -> dict:
    flows = run_sql(places_sql.ZONE_FLOWS, data_dir).to_pylist()
    edges = {
        ((f["from_x"], f["from_y"]), (f["to_x"], f["to_y"])): f[weight_col]
        for f in flows
    }
    return {
        (source, target): weight
        for (source, target), weight in edges.items()
        if source != target
    }


def flood_fill_sites(data_dir: str) -> list[tuple]:
    counts = Counter(
        (math.floor(x * 1000), math.floor(y * 1000))
        for x, y in read_stop_positions(data_dir)
        if x or y
    )
    unvisited = {cell for cell, count in counts.items() if count >= 3}
    rows = []
    while unvisited:
        site_cells = [unvisited.pop()]
        for x, y in site_cells:
            neighbours = unvisited.intersection(
                product((x - 1, x, x + 1), (y - 1, y, y + 1))
            )
            unvisited -= neighbours
            site_cells.extend(neighbours)
        summary = (
            *min(site_cells),
            len(site_cells),
            sum(counts[cell] for cell in site_cells),
        )
        rows += [(*cell, counts[cell], *summary) for cell in site_cells]
    return sorted(rows)


def solve_page_rank(weights: dict) -> dict:
    nodes = sorted({node for edge in weights for node in edge})
    node_index = {node: k for k, node in enumerate(nodes)}
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transition_matrix[node_index[target], node_index[source]] = weight
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix,
        np.full(len(nodes), 0.15) / len(nodes),
    )
    return dict(zip(nodes, scores, strict=True))


def test_site_clusters_match_flood_fill(spark, any_dir):
    assert rows_of(places.stop_site_clusters(spark, any_dir)) == flood_fill_sites(
        any_dir
    )


def test_long_diagonal_cluster_splits_only_at_sparse_cell(spark, tmp_path):
    legs = [
        leg(str(k), leg_number, position=((k + 0.5) / 1000, (0.5 - k) / 1000))
        for k in range(-300, 300)
        for leg_number in range(1, 3 if k == 200 else 4)
    ]
    sites = places.stop_site_clusters(spark, write_tables(tmp_path, legs=legs))
    assert set(rows_of(sites, "site_x", "site_y", "site_cells")) == {
        (-300, 300, 500),
        (201, -201, 99),
    }


def test_connected_components_size_estimate_does_not_compound_across_iterations(spark):
    edges = spark.range(15).selectExpr(
        "stack(2, id, id + 1, id + 1, id) AS (source, target)"
    )
    components = connected_components(edges)
    assert rows_of(components) in [
        [(node, component_id) for node in range(16)] for component_id in range(16)
    ]
    assert estimate_size_bytes(components).bit_length() <= 64


def test_zone_rank_matches_exact_page_rank_solution(spark, any_dir):
    weights = get_zone_edge_weights(any_dir, "num_segments")
    inflow, outflow = Counter(), Counter()
    for (source, target), count in weights.items():
        outflow[source] += count
        inflow[target] += count
    expected = [
        (*z, inflow[z], outflow[z], approx(score, rel=1e-3))
        for z, score in solve_page_rank(weights).items()
    ]
    assert rows_of(places.zone_rank(spark, any_dir)) == expected


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("extrapolations", [1, 12])
def test_page_rank_handles_cycles_sinks_and_disconnected_graph_without_broadcast(
    spark, monkeypatch, extrapolations
):
    monkeypatch.setattr(graph, "_MAX_EXTRAPOLATIONS", extrapolations)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    weights = {
        (0, 1): 9,
        (1, 2): 1,
        (2, 0): 1,
        (3, 0): 5,
        (3, 4): 1,
        (5, 6): 1,
        (6, 5): 1000,
    }
    edges = spark.createDataFrame(
        [(*edge, w) for edge, w in weights.items()],
        "source int, target int, weight long",
    )
    assert dict(rows_of(page_rank(edges), "node", "score")) == approx(
        solve_page_rank(weights), rel=1e-3
    )


def test_page_rank_terminates_when_initial_scores_are_converged(spark):
    edges = spark.createDataFrame(
        [(0, 1, 1), (1, 0, 1)], "source int, target int, weight long"
    )
    assert dict(rows_of(page_rank(edges), "node", "score")) == approx({0: 0.5, 1: 0.5})


def test_fastest_routes_match_dijkstra(spark, any_dir):
    departures = Counter()
    adjacency = defaultdict(list)
    for (source, _), count in get_zone_edge_weights(any_dir, "num_segments").items():
        departures[source] += count
    for (source, target), seconds in get_zone_edge_weights(
        any_dir, "median_seconds"
    ).items():
        adjacency[source].append((seconds, target))
    queue = [
        (0.0, hub)
        for hub in sorted(departures, key=lambda zone: (-departures[zone], zone))[:1]
    ]
    min_seconds = {}
    while queue:
        total_seconds, zone = heapq.heappop(queue)
        if zone not in min_seconds:
            min_seconds[zone] = total_seconds
            for seconds, target in adjacency[zone]:
                heapq.heappush(queue, (total_seconds + seconds, target))
    actual = {
        (x, y): seconds
        for x, y, seconds in rows_of(places.fastest_routes_from_hub(spark, any_dir))
    }
    assert actual == approx(min_seconds)


def test_shortest_paths_prefers_cheaper_multi_hop_path_and_respects_edge_direction(
    spark,
):
    rows = [*((k, k + 1, 1.0) for k in range(6)), (0, 5, 100.0), (9, 0, 1.0)]
    edges = spark.createDataFrame(rows, "source long, target long, length double")
    assert rows_of(shortest_paths(edges, spark.range(1).toDF("node"))) == [
        (k, k) for k in range(7)
    ]


def test_depot_centres_are_centroids_of_their_nearest_stops(
    spark, sample_dir, awkward_dir, tmp_path
):
    clustered_legs = [
        leg(str(k), 1, position=(41.001 + k // 20 / 10 + k % 20 / 1e5, 60.001))
        for k in range(180)
    ]
    for data_dir in (
        sample_dir,
        awkward_dir,
        write_tables(tmp_path, legs=clustered_legs),
    ):
        stops = read_stop_positions(data_dir)
        stops = stops[(np.abs(stops - np.median(stops, axis=0)) <= 2).all(axis=1)]
        rows = rows_of(places.depot_centres(spark, data_dir))
        centres = [(x, y) for _, x, y, _, _ in rows]
        assert [row[0] for row in rows] == list(range(1, 13))
        assert centres == sorted(set(centres))

        sq_dists = ((stops[:, None] - np.array(centres)) ** 2).sum(axis=2)
        for cluster_id, x, y, num_stops, sum_sq_dist in rows:
            in_cluster = sq_dists.argmin(axis=1) == cluster_id - 1
            assert num_stops == in_cluster.sum()
            assert sum_sq_dist == approx(sq_dists[in_cluster, cluster_id - 1].sum())
            assert math.dist((x, y), stops[in_cluster].mean(axis=0)) <= 0.002
        assert (
            sq_dists.min(axis=1).sum() <= ((stops - stops.mean(axis=0)) ** 2).sum() / 4
        )


def test_each_position_is_a_depot_when_fewer_positions_than_clusters(
    spark, empty_dir, tmp_path
):
    legs = [
        leg(str(k), 1, position=point)
        for k, point in enumerate([(41, 60), (40, 61), (41, 60), (0, 0), (60, 41)])
    ]
    centres = places.depot_centres(spark, write_tables(tmp_path, legs=legs))
    assert rows_of(centres) == [(1, 40, 61, 1, 0), (2, 41, 60, 2, 0)]
    assert places.depot_centres(spark, empty_dir).isEmpty()
