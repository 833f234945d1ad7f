import math
import random

import pytest

from hearthmap.operators.graphs import (
    connected_components,
    z_order_index,
    shortest_path_distances,
)
from tests.support import to_sorted_tuples

EDGES_SCHEMA = "graph int, src long, dst long, length double, position long"


def make_irregular_edges() -> list[tuple]:
    """Build two graphs over the same nodes: a long chain with shuffled ids, a hub, self-loops, parallel edges and small components."""
    rng = random.Random(3)
    chain = rng.sample(range(-200, 200), 150)
    pairs = [
        *zip(chain, chain[1:]),
        *[(1000, 1001 + n) for n in range(80)],
        (2000, 2000),
        (3000, 3001),
        (3001, 3000),
    ]
    edges = [
        (0, src, dst, rng.uniform(1, 20), position)
        for position, (src, dst) in enumerate(pairs)
    ]
    return edges + [(1, *edge[1:]) for edge in edges if rng.random() < 0.8]


def relax_edges(values: dict, arcs: list[tuple]) -> dict:
    previous = None
    while values != previous:
        previous = dict(values)
        for src, dst, weight in arcs:
            values[src], values[dst] = min(values[src], values[dst] + weight), min(
                values[dst], values[src] + weight
            )
    return values


@pytest.mark.parametrize("edges_per_patch", [6, 10_000])
def test_connected_components_match_label_propagation(spark, edges_per_patch):
    edges = make_irregular_edges()
    arcs = [((graph, src), (graph, dst), 0) for graph, src, dst, _, _ in edges]
    labels = relax_edges({node: node[1] for arc in arcs for node in arc[:2]}, arcs)
    components_df = connected_components(
        spark.createDataFrame(edges, EDGES_SCHEMA), ["graph"], edges_per_patch
    )
    assert to_sorted_tuples(components_df) == sorted(
        (*node, label) for node, label in labels.items()
    )


@pytest.mark.parametrize(("edges_per_patch", "limit"), [(20, 500), (10_000, math.inf)])
def test_shortest_path_distances_match_bellman_ford(spark, edges_per_patch, limit):
    edges = [edge for edge in make_irregular_edges() if edge[0] == 0]
    edges.append((0, edges[5][1], edges[70][1], 3.0, 500))
    sources = [edges[0][1], edges[0][1], edges[100][1], 1005, 77_777]
    arcs = [edge[1:4] for edge in edges]
    expected = relax_edges(
        {
            node: 0.0 if node in sources else math.inf
            for arc in arcs
            for node in arc[:2]
        },
        arcs,
    )
    sources_df = spark.createDataFrame([(node,) for node in sources], "node long")
    actual = to_sorted_tuples(
        shortest_path_distances(
            spark.createDataFrame(edges, EDGES_SCHEMA),
            sources_df,
            limit,
            edges_per_patch,
        )
    )
    assert actual == sorted(
        (node, distance)
        for node, distance in expected.items()
        if distance <= limit and math.isfinite(distance)
    )


def test_z_order_index_preserves_spatial_locality(spark):
    points_df = spark.createDataFrame(
        [(52.2, 0.1), (54.0, 0.1001), (52.2002, 0.1002), (52.2001, -3.0)],
        ["lat", "lon"],
    )
    ordered_lats = [
        row.lat for row in points_df.orderBy(z_order_index("lat", "lon")).collect()
    ]
    assert abs(ordered_lats.index(52.2) - ordered_lats.index(52.2002)) == 1
