"""Distributed connected components over 64-bit node ids, without collecting to the driver.

Each edge points from a ``node`` to a smaller ``root``. Tasks contract their local edges into
stars, and joins shorten paths by pointer jumping, until each component is a single star.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.llm.batches import rebatch_by_key
from lintel.llm.frames import lookup, stored
from lintel.runtime import ship_package

EDGE_SCHEMA = "node long, root long"
# Number of edges a task buffers before contracting them.
EDGES_PER_TASK = 500_000

Pairs = tuple[np.ndarray, np.ndarray]


def _contract_to_stars(left: np.ndarray, right: np.ndarray) -> Pairs:
    """Return an edge from each non-root node to the smallest node in its local component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    roots = nodes[parents]
    return nodes[roots != nodes], roots[roots != nodes]


def reduce_to_spanning_edges(pairs: Iterable[Pairs]) -> Iterator[pa.RecordBatch]:
    """Reduce pairs within a task to about one edge per node, preserving connectivity."""
    buffer, num_edges = [], 0
    for left, right in pairs:
        buffer.append((left, right))
        num_edges += len(left)
        if num_edges >= EDGES_PER_TASK:
            yield _to_star_batch(buffer)
            buffer, num_edges = [], 0
    if num_edges:
        yield _to_star_batch(buffer)


def _to_star_batch(pairs: list[Pairs]) -> pa.RecordBatch:
    return pa.record_batch(
        list(_contract_to_stars(*map(np.concatenate, zip(*pairs)))), ["node", "root"]
    )


def _merge_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "node", 16 * EDGES_PER_TASK):
        yield _to_star_batch([(edges["node"].to_numpy(), edges["root"].to_numpy())])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root, treating each root as its own root."""
    node_roots = edges.selectExpr("explode(array(node, root)) AS node", "root")
    conflict_flags = node_roots.groupBy("node").agg(
        (F.min("root") < F.max("root")).alias("disputed")
    )
    return conflict_flags.where("disputed").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Every edge must satisfy ``root < node``. Edges are only grouped by their larger endpoint, which
    has few of them, so the centre of a huge star never skews its edges into a single task.
    """
    ship_package(edges.sparkSession)
    edges = stored(edges, "links")
    while not _is_star_forest(edges):
        parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "above")
        shortcut_edges = lookup(edges, parents, "root", "left")
        shortcut_edges = shortcut_edges.select(
            "node", F.coalesce("above", "root").alias("root")
        )
        sorted_edges = shortcut_edges.repartition("node").sortWithinPartitions("node")
        edges = stored(sorted_edges.mapInArrow(_merge_roots, EDGE_SCHEMA), "links")
    return edges.distinct()
