"""Test the graph jobs against single-machine reference implementations."""

import heapq
from collections import Counter
from random import Random

import numpy as np
import pytest

from haulscope.operators.graph import connected_components
from haulscope.plans.maps import group_cells_into_zones
from haulscope.plans.network import (
    find_fastest_paths,
    lane_fastest_paths,
    place_importance,
    score_places,
)
from haulscope.plans.trips_sql import LANES_SQL
from haulscope.session import overridden
from tests.comparison import assert_rows_equal, collect_sorted_rows, run_sql
from tests.test_without_broadcasts import NO_BROADCAST_CONF

LANE_SCHEMA = "origin_place_id bigint, destination_place_id bigint, trips bigint, median_seconds double"

# A long chain with an equal-cost shortcut, a zero-cost cycle, a sink and a disconnected component.
EDGE_CASE_LANES = [(n, n + 1, 1, 10.0) for n in range(14)] + [
    (0, 3, 5, 30.0),
    (5, 20, 1, 0.0),
]
EDGE_CASE_LANES += [(20, 5, 900, 0.0), (30, 31, 2, 1.5), (31, 30, 2, 2.5)]


def load_lanes(data_dir):
    lanes = run_sql(LANES_SQL, data_dir)
    return collect_sorted_rows(
        lanes.select([column.split()[0] for column in LANE_SCHEMA.split(", ")])
    )


def dijkstra(lanes):
    departures = Counter()
    for origin, _, trips, _ in lanes:
        departures[origin] += trips
    for hub in sorted(departures, key=lambda place: (-departures[place], place))[:10]:
        queue, visited = [(0.0, 0, hub)], set()
        while queue:
            cost, legs, place = heapq.heappop(queue)
            if place not in visited:
                visited.add(place)
                yield hub, place, cost, legs
                for origin, destination, _, seconds in lanes:
                    if origin == place:
                        heapq.heappush(queue, (cost + seconds, legs + 1, destination))


def assert_page_rank(result, lanes):
    places = sorted({place for lane in lanes for place in lane[:2]})
    size = len(places)
    flow = np.zeros((size, size))
    for origin, destination, trips, _ in lanes:
        flow[places.index(origin), places.index(destination)] = trips
    outflow = flow.sum(axis=1, keepdims=True)
    transition_matrix = np.where(outflow > 0, flow / np.maximum(outflow, 1), 1 / size)
    expected = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix.T, np.full(size, 0.15 / size)
    )

    actual = result.toPandas().sort_values("place_id")
    assert actual.place_id.tolist() == places
    np.testing.assert_allclose(actual.score, expected, rtol=1e-3)
    assert actual.score.sum() == pytest.approx(1.0)
    assert (actual.trips_in == flow.sum(axis=0)).all()
    assert (actual.trips_out == flow.sum(axis=1)).all()


def test_fastest_paths_on_sample_tables(spark, sample_dir):
    assert_rows_equal(
        lane_fastest_paths(spark, sample_dir), dijkstra(load_lanes(sample_dir))
    )


def test_fastest_paths_on_edge_case_lanes(spark):
    assert_rows_equal(
        find_fastest_paths(spark.createDataFrame(EDGE_CASE_LANES, LANE_SCHEMA)),
        dijkstra(EDGE_CASE_LANES),
    )


def test_page_rank_on_sample_tables(spark, sample_dir):
    assert_page_rank(place_importance(spark, sample_dir), load_lanes(sample_dir))


def test_page_rank_on_edge_case_lanes(spark):
    assert_page_rank(
        score_places(spark.createDataFrame(EDGE_CASE_LANES, LANE_SCHEMA)),
        EDGE_CASE_LANES,
    )


def test_high_degree_hub_without_broadcast_joins(spark):
    spokes = [(0, n, 1 + n % 7, float(n)) for n in range(1, 400)] + [(1, 399, 9, 2.0)]
    lanes = spark.createDataFrame(spokes, LANE_SCHEMA)
    with overridden(spark, NO_BROADCAST_CONF):
        assert_rows_equal(find_fastest_paths(lanes), dijkstra(spokes))
        assert_page_rank(score_places(lanes), spokes)


def test_connected_components_on_long_chains_with_random_ids(spark):
    nodes = Random(3).sample(range(-1000, 1000), 1200)
    chains = [nodes[:1000], nodes[1000:1198], nodes[1198:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:], strict=False)]
    edges += [(5000, 5000), edges[0], edges[1][::-1]]
    assert_rows_equal(
        connected_components(
            spark.createDataFrame(edges, "source bigint, target bigint")
        ),
        [
            (node, min(chain))
            for chain in chains
            for node in chain
            if node != min(chain)
        ],
    )


def test_zones_cross_antimeridian_but_not_poles(spark):
    antimeridian_cells = [(-7, 2879), (-6, -2880), (-5, -2879)]
    polar_cells = [(1439, 0), (1439, -2880)]
    cells = spark.createDataFrame(
        antimeridian_cells + polar_cells, "cell_y int, cell_x int"
    )
    expected = [(*cell, -7, 2879, 3) for cell in antimeridian_cells]
    expected += [(*cell, *cell, 1) for cell in polar_cells]
    assert_rows_equal(group_cells_into_zones(cells), expected)
