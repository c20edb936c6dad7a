"""Distributed connected components for graphs too large for a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scenevault.operators.frames import aggregate_by
from scenevault.operators.joins import lookup_join

EDGES_PER_BLOCK = 1_000_000


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `node, component_id` for each node that has an edge.

    `component_id` is the minimum `first_id` in the component. `nodes` has columns `node, first_id`,
    and `edges` has the endpoints `a, b`.
    """
    connected_nodes = lookup_join(
        connected_components(edges), nodes.select("node", "first_id"), ["node"], "inner"
    ).checkpoint()
    component_ids = aggregate_by(
        connected_nodes, ["root"], component_id="min(first_id)"
    )
    return lookup_join(connected_nodes, component_ids, ["root"], "inner").select(
        "node", "component_id"
    )


def connected_components(
    edges: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return `node, root` for each endpoint of edges `a, b`; `root` is the smallest reachable node.

    Edges are sorted by node and split into blocks, which spreads high-degree nodes across tasks.
    Each block is contracted to its local roots. A node with multiple roots adds edges between
    them, and this much smaller graph is contracted recursively.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, links_per_block):
            nodes, roots = find_local_roots(
                block["a"].to_numpy(), block["b"].to_numpy()
            )
            yield pa.record_batch({"node": nodes, "root": roots})

    local_roots = (
        edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        .distinct()
        .repartitionByRange("a", "b")
        .sortWithinPartitions("a", "b")
        .mapInArrow(contract, "node long, root long")
    )
    node_roots = aggregate_by(
        local_roots, ["node"], root="min(root)", roots="collect_set(root)"
    ).checkpoint()
    root_edges = node_roots.selectExpr(
        "root AS a", "explode(array_remove(roots, root)) AS b"
    )
    if root_edges.isEmpty():
        return node_roots.drop("roots")
    final_roots = connected_components(root_edges, links_per_block).toDF(
        "root", "final"
    )
    return lookup_join(node_roots, final_roots, ["root"], "left").selectExpr(
        "node", "coalesce(final, root) AS root"
    )


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct endpoints of the given edges and the smallest node reachable from each."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoint_indices, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return nodes, nodes[parent]


def build_spanning_forest(
    edge_batches: Iterator[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce batches of edges to at most one edge per node, preserving connectivity."""
    star_edges = [np.stack(find_local_roots(src, dst)) for src, dst in edge_batches]
    nodes, roots = find_local_roots(
        *np.hstack([np.empty((2, 0), np.int64), *star_edges])
    )
    return nodes[nodes != roots], roots[nodes != roots]


def _iter_blocks(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while table.num_rows > n_rows:
            yield table.slice(0, n_rows)
            table = table.slice(n_rows)
        buffered = table.to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)
