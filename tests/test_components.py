"""Tests for connected components against a reference implementation that merges sets edge by edge."""

import random

from forwardbook.functions.components import find_connected_components
from forwardbook.sources.store import ensure_checkpoint_dir

EDGES_SCHEMA = "graph string, node long, other long"


def test_nodes_map_to_component_minimum_within_each_graph(spark):
    ensure_checkpoint_dir(spark)
    rng, edges, expected = random.Random(5), [], []
    for graph in "ab":
        components = {node: {node} for node in range(-20, 20)}
        for _ in range(30):
            neighbour, node = sorted(rng.sample(range(-20, 20), 2))
            edges += [(graph, node, neighbour)] * 2
            merged = components[node] | components[neighbour]
            components |= dict.fromkeys(merged, merged)
        expected += [
            (graph, node, min(members))
            for node, members in components.items()
            if node != min(members)
        ]

    assert (
        sorted(
            find_connected_components(
                spark.createDataFrame(edges, EDGES_SCHEMA), ["graph"]
            ).collect()
        )
        == expected
    )
    assert find_connected_components(
        spark.createDataFrame([], EDGES_SCHEMA), ["graph"]
    ).isEmpty()
