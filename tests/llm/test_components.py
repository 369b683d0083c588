from __future__ import annotations

import random

import numpy as np

from gradeloom.llm.components import find_connected_components
from gradeloom.llm.tiles import find_local_roots
from gradeloom.sources.local import create_local_df
from gradeloom.sources.scratch import Workspace
from tests.llm.corpora import collect, components, sort_rows


def make_mixed_graph_edges() -> list[tuple[int, int]]:
    """Build a shuffled chain, a star centred on its largest node, sparse random edges, a self-loop and a duplicate."""
    rng = random.Random(0)
    chain = rng.sample(range(40), 40)
    sparse_edges = [
        (rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)
    ]
    return [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(40, 99)),
        *sparse_edges,
        (7, 7),
        (99, 40),
    ]


def test_maps_nodes_to_min_id_in_component(spark, as_if_large):
    component_by_node = components(range(200), make_mixed_graph_edges())
    with Workspace() as workspace:
        actual = collect(
            find_connected_components(
                create_local_df(spark, make_mixed_graph_edges(), "a LONG, b LONG"),
                workspace,
            )
        )
    assert actual == sort_rows(
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    )


def test_local_roots_are_min_id_in_component():
    component_by_node = components(range(200), make_mixed_graph_edges())
    assert find_local_roots(200, *np.array(make_mixed_graph_edges()).T).tolist() == [
        min(component_by_node[node]) for node in range(200)
    ]
