"""Brute-force reference implementations for operator tests."""

from collections import defaultdict
from collections.abc import Iterable


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    adjacency = defaultdict(set, {node: set() for node in nodes})
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    component_ids = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids
