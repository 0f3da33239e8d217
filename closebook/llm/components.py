"""Connected components of the near-duplicate graph.

Instead of emitting raw edges, each task contracts them to *stars*: one ``node, root`` row per node,
including the root itself, where the root is the smallest node connected to it within that task. A
cluster of n mutual duplicates therefore produces n rows rather than n squared.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from closebook.functions.sql import aliased_columns
from closebook.operators.skew import lookup_join
from closebook.sources.scratch import Materializer

STAR_SCHEMA = "node BIGINT, root BIGINT"
MAX_EDGES_IN_MEMORY = 1 << 19

Edges = tuple[np.ndarray, np.ndarray]


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> Edges:
    """Return the distinct nodes of the edges and the smallest node connected to each."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return nodes, nodes[parent]


def to_stars(edge_batches: Iterable[Edges]) -> Iterator[pa.RecordBatch]:
    """Contract edges to stars with the same connectivity, buffering a bounded number at a time."""
    buffer, n_edges = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        n_edges += len(edges[0])
        if n_edges >= MAX_EDGES_IN_MEMORY:
            yield _star_batch(buffer)
            buffer, n_edges = [], 0
    if n_edges:
        yield _star_batch(buffer)


def component_ids(
    nodes: DataFrame, stars: DataFrame, materializer: Materializer
) -> DataFrame:
    """Label each ``node`` in the stars with the smallest ``first_id`` in its component."""
    with_roots = materializer(
        nodes.select("node", "first_id").join(merge_stars(stars, materializer), "node")
    )
    components = with_roots.groupBy("root").agg(
        *aliased_columns(component_id="min(first_id)")
    )
    return lookup_join(with_roots, components, ["root"], "inner", "node").select(
        "node", "component_id"
    )


def merge_stars(stars: DataFrame, materializer: Materializer) -> DataFrame:
    """Return one row per ``node``, with the smallest node in its component as its ``root``.

    A node in several stars connects their roots. Those edges form the next, smaller graph, which
    is repartitioned by node and contracted to stars again, halving path lengths in each iteration.
    The result is correct under any partitioning, so Spark is free to split the skewed partition
    of a high-degree node.
    """
    levels = []
    while True:
        level = materializer(
            stars.groupBy("node").agg(*aliased_columns(roots="collect_set(root)"))
        )
        levels.append(level.selectExpr("node", "array_min(roots) AS root"))
        shared_nodes = level.filter("size(roots) > 1")
        if shared_nodes.isEmpty():
            break
        edges = shared_nodes.selectExpr(
            "explode(roots) AS a", "array_min(roots) AS b"
        ).filter("a <> b")
        symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        stars = symmetric_edges.hint("rebalance", "a").mapInArrow(
            _contract_edges, STAR_SCHEMA
        )

    merged = levels.pop()
    for level in reversed(levels):
        root_mapping = merged.selectExpr("node AS root", "root AS later_root")
        joined = lookup_join(level, root_mapping, ["root"], "left", spread_by="node")
        merged = materializer(
            joined.selectExpr("node", "coalesce(later_root, root) AS root")
        )
    return merged


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return to_stars((batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches)


def _star_batch(edge_batches: list[Edges]) -> pa.RecordBatch:
    return pa.record_batch(
        list(find_local_roots(*map(np.concatenate, zip(*edge_batches)))),
        ["node", "root"],
    )
