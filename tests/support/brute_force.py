"""Naive reference implementations of the graph algorithms."""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np


def reference_components(edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {}
    for source, target in edges:
        merged = component_by_node.get(
            source, frozenset([source])
        ) | component_by_node.get(target, frozenset([target]))
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def reference_hop_distances(edges: Iterable[tuple], root: str) -> dict[str, int]:
    adjacency = defaultdict(list)
    for source, target, *_ in edges:
        adjacency[source].append(target)
    distances, queue = {root: 0}, [root]
    for node in queue:
        for target in adjacency[node]:
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


def reference_page_rank(
    nodes: list[str], edges: Iterable[tuple], damping: float = 0.85
) -> dict[str, float]:
    """Compute PageRank by solving its linear system directly."""
    num_nodes = len(nodes)
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[node_index[target], node_index[source]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(num_nodes) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(num_nodes, (1 - damping) / num_nodes)
            ),
        )
    )
