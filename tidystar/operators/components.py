"""Connected components for graphs of any diameter."""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import first

from tidystar.operators.joins import join_dimension
from tidystar.plans.workspace import materialize

# Two million edges at Arrow's default batch size. A task holds one chunk in memory at a time.
BATCHES_PER_CHUNK = 200


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Split the adjacency lists into bounded chunks and find the root of every node within each chunk.

    ``is_guest`` is true when a node appears in a chunk only as another node's neighbour.
    """

    # Nested functions are serialized by value, so executors don't need the package installed.
    def argsort_by_hash(nodes: np.ndarray) -> np.ndarray:
        """Return a pseudorandom node ordering that varies between iterations but is consistent across chunks."""
        hashes = (nodes.view(np.uint64) + np.uint64(seed)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        return np.argsort(
            (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        )

    def union_find(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
        """Run vectorized union-find: link each edge's higher root to its lower root, then compress paths."""
        root = np.arange(num_nodes)
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root[root] != root).any():
                root = root[root]
        return root

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            table = pa.Table.from_batches(chunk)
            nodes, endpoint_indices = np.unique(
                np.concatenate([table["a"], table["b"]]), return_inverse=True
            )
            order = argsort_by_hash(nodes)
            nodes = nodes[order]
            src, dst = np.split(np.argsort(order)[endpoint_indices], 2)
            roots = nodes[union_find(src, dst, len(nodes))]
            is_guest = np.bincount(src, minlength=len(nodes)) == 0
            yield pa.record_batch({"node": nodes, "root": roots, "is_guest": is_guest})

    symmetric_edges = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    adjacency_lists = symmetric_edges.repartitionByRange("a", "b").sortWithinPartitions(
        "a", "b"
    )
    return materialize(
        adjacency_lists.mapInArrow(
            find_roots, "node bigint, root bigint, is_guest boolean"
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected bigint edges ``(a, b)`` with a representative node id, ``component``.

    In each iteration, tasks contract every component within their chunk of edges to the node with the lowest random
    priority. A node with different roots in different chunks adds edges between those roots, which form the next
    iteration's graph. Nearly every node has its whole adjacency list in one chunk, so each iteration eliminates a
    constant fraction of the nodes regardless of topology, and far more when adjacent nodes have close ids.
    A high-degree node's edges are split like any other range, leaving it with one row per chunk.
    """
    labels_by_iteration = []
    for seed in count():
        node_window = Window.partitionBy("node").orderBy("is_guest", "root")
        roots = _find_local_roots(edges, seed).withColumn(
            "component", first("root").over(node_window)
        )
        roots = materialize(roots.drop("is_guest").distinct())
        labels_by_iteration.append(roots.filter("root = component").drop("root"))
        edges = roots.filter("root != component").selectExpr(
            "root AS a", "component AS b"
        )
        if edges.isEmpty():
            break
        edges = edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()

    labels = labels_by_iteration.pop()
    for earlier_labels in reversed(labels_by_iteration):
        relabelled = join_dimension(
            earlier_labels,
            labels.toDF("component", "final"),
            "component",
            spread_by="node",
        )
        labels = materialize(
            relabelled.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels
