"""Brute-force reference implementations of the graph algorithms."""

from collections import defaultdict
from collections.abc import Iterable, Mapping

import numpy as np


def components(nodes: Iterable, groups: Iterable[Iterable]) -> list[tuple]:
    """Return each node with the minimum node and size of its connected component; each group connects its nodes."""
    component_by_node = {node: {node} for node in nodes}
    for group in groups:
        merged = set().union(*[component_by_node[node] for node in group])
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    ]


def shortest_paths(costs: Mapping[tuple, int]) -> dict[tuple, tuple[int, int]]:
    """Return the minimum (cost, hops) for every reachable pair of distinct nodes, using Floyd-Warshall."""
    distances = defaultdict(dict)
    for (src, dst), cost in costs.items():
        distances[src][dst] = (cost, 1)
    for via in list(distances):
        for paths in distances.values():
            if via in paths:
                for dst, (cost, hops) in list(distances[via].items()):
                    candidate = (paths[via][0] + cost, paths[via][1] + hops)
                    paths[dst] = min(paths.get(dst, candidate), candidate)
    return {
        (src, dst): path
        for src, paths in distances.items()
        for dst, path in paths.items()
        if src != dst
    }


def pagerank(weights: Mapping[tuple, int], damping: float = 0.85) -> dict:
    """Compute the PageRank fixed point by solving a system of linear equations."""
    nodes = sorted({node for edge in weights for node in edge})
    transition = np.array(
        [[weights.get((src, dst), 0) for dst in nodes] for src in nodes], dtype=float
    )
    transition[transition.sum(axis=1) == 0] = 1
    transition /= transition.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, scores))
