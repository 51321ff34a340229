"""Connected components by recursive graph contraction.

Each task runs union-find on a bounded partition of the edges and emits a root for each of its
nodes. When tasks assign a node different roots, those roots are connected in the next, smaller
graph. Most duplicate clusters converge after one level. A node has one row per task regardless of
its degree, and roots are chosen at random, so high-degree nodes and long chains cause no slowdown.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.words import mix64
from ordermill.operators.joins import salted_join
from ordermill.sources.workspace import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, scratch: str, edges_per_task: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Map each ``node`` in a materialized (node, partner) edge list to its component's ``root``."""
    num_partitions = ceil(edges.count() / edges_per_task)
    endpoints = edges.selectExpr(
        "least(node, partner) AS low", "greatest(node, partner) AS high"
    )
    partitioned = (
        endpoints.repartitionByRange(num_partitions, "low", "high")
        if num_partitions > 1
        else endpoints.coalesce(1)
    )
    local_roots = materialize(
        partitioned.mapInArrow(
            partial(_find_local_components, level), "node long, root long"
        ),
        scratch,
    )
    if num_partitions <= 1:
        return local_roots
    parents = materialize(
        local_roots.groupBy("node").agg(F.min("root").alias("parent")), scratch
    )
    contracted_edges = (
        local_roots.join(parents, "node")
        .filter("root <> parent")
        .select("root", "parent")
        .distinct()
    )
    contracted_edges = materialize(contracted_edges.toDF("node", "partner"), scratch)
    parent_roots = connected_components(
        contracted_edges, scratch, edges_per_task, level + 1
    ).toDF("parent", "root")
    resolved = salted_join(parents, parent_roots, "parent", "left", "node")
    return materialize(
        resolved.select("node", F.coalesce("root", "parent").alias("root")), scratch
    )


def with_component_min(nodes: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    """Add ``least``, the minimum of ``column`` over each node's connected component."""
    component_mins = (
        roots.join(nodes, "node").groupBy("root").agg(F.min(column).alias("least"))
    )
    node_mins = salted_join(roots, component_mins, "root", deal_by="node").drop("root")
    return nodes.join(node_mins, "node", "left").withColumn(
        "least", F.coalesce("least", column)
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each (left, right) pair, updating ``roots`` in place to each set's smallest element."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_local_components(
    level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (edges := [np.column_stack(batch.columns) for batch in batches]):
        return
    nodes, endpoints = np.unique(np.concatenate(edges), return_inverse=True)
    permutation = np.argsort(mix64(mix64(nodes) + np.uint64(level)))
    roots = np.arange(len(nodes))
    union_sets(roots, *np.argsort(permutation)[endpoints.reshape(-1, 2)].T)
    yield pa.record_batch(
        {"node": nodes[permutation], "root": nodes[permutation[roots]]}
    )
