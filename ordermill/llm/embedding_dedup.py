"""Cluster embeddings by cosine similarity, with candidates from collision-counting projections.

Candidate pairs are never shuffled. Each pair is counted in the first hash table where its vectors
share a cell, and a task emits only each vector's degree and one edge that preserves connectivity.

Two optimizations avoid quadratic cost on large clusters without changing the result. Identical
vectors are deduplicated. Vectors within half the threshold angle of a common center are all
connected to each other, so they are counted as a clique and compared only with non-members.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import rebatch_by_key
from ordermill.llm.components import (
    connected_components,
    with_component_min,
    union_sets,
)
from ordermill.llm.projections import RandomProjections
from ordermill.llm.tiles import FIRST, WHOLE, assign_tiles
from ordermill.operators.joins import salted_join
from ordermill.sources.workspace import materialize, materialize_small, scratch_folder

# Number of vectors sampled to find clique centers.
CENTER_SAMPLE_SIZE = 1_000

_MIN_SAMPLE_HITS = 5


def find_embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    cell_size: int = 1_000,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Rows are linked if the double-precision cosine similarity of their ``embedding`` values is at
    least ``threshold``. There are no false positives, and a pair exactly at the threshold is found
    with probability ``recall``. ``component_id`` is the smallest id in the connected component, and
    the row with that id is kept.

    Null, empty and zero vectors are never linked, nor are vectors with null or non-finite elements
    or pairs of different dimensions. Each row counts as a separate vector, so duplicate rows are
    linked to each other. ``component_id`` is null only if every id in the component is null. Other
    columns are ignored, and empty input returns no rows.
    """
    vector = F.col("embedding")
    if embeddings.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_vector = F.when(
        is_finite & F.exists(vector, lambda value: value != 0), vector
    )
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), "embedding").alias(salt) for salt in ("a", "b"))
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long"), valid_vector.alias("embedding")
    )
    rows = rows.withColumn("digest", digest)

    with scratch_folder(embeddings.sparkSession, "embeddings") as scratch:
        distinct_vectors = materialize(
            rows.filter(F.isnotnull("embedding"))
            .groupBy("digest", "embedding")
            .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
            .withColumn("node", F.monotonically_increasing_id()),
            scratch,
        )
        num_vectors = distinct_vectors.count()
        projections = RandomProjections(
            threshold, recall, ceil(log2(max(num_vectors / cell_size, 1)))
        )
        centres = _find_clique_centers(
            distinct_vectors, threshold, cell_size / 2 / max(num_vectors, 1)
        )
        output_schema = distinct_vectors.withColumns(
            {"label": F.col("node"), "cells": F.array("node")}
        ).schema
        vectors = distinct_vectors.mapInArrow(
            partial(_assign_cells, projections, centres), output_schema
        )
        groups = _link_similar_vectors(
            materialize(vectors, scratch), projections, 2 * cell_size, scratch
        )

        component_id = F.coalesce("least", "vec_id")
        result = salted_join(rows, groups, "digest", "left", "vec_id").select(
            "vec_id",
            F.zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
        return materialize_small(result)


def _link_similar_vectors(
    vectors: DataFrame, projections: RandomProjections, tile_size: int, scratch: str
) -> DataFrame:
    """Return ``digest``, ``n_links`` and the component's minimum id (``least``) for each vector."""
    bucketed = vectors.select("*", F.posexplode("cells").alias("table", "cell")).select(
        F.xxhash64(F.size("embedding"), "table", "cell").alias("bucket"),
        F.slice("cells", 1, F.col("table")).alias("earlier_cells"),
        "node",
        "label",
        "copies",
        "embedding",
    )
    compare = partial(_compare_tiles, projections)
    tiles = assign_tiles(bucketed, tile_size, scratch)
    matches = tiles.mapInArrow(compare, "node long, partner long, links long")
    matches = materialize_small(matches, scratch)

    # Each clique label acts as a virtual node with an edge to every member of the clique.
    clique_members = vectors.filter("label <> node")
    edges = (
        matches.filter("node <> partner")
        .drop("links")
        .union(clique_members.select("node", "label"))
    )
    clique_sizes = clique_members.groupBy("label").agg(F.sum("copies").alias("size"))
    members_with_size = salted_join(
        clique_members, clique_sizes, "label", deal_by="node"
    )
    clique_degrees = members_with_size.selectExpr("node", "size - copies")
    degrees = (
        matches.drop("partner")
        .union(clique_degrees)
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    components = with_component_min(
        vectors, connected_components(edges, scratch), "first_id"
    )
    n_links = F.zeroifnull("links") + F.col("copies") - 1
    return components.join(degrees, "node", "left").select(
        "digest", "least", n_links.alias("n_links")
    )


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension. Prescaling avoids overflow and underflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split each batch by embedding dimension, yielding the rows and their normalized vectors."""
    for batch in batches:
        dimensions = batch["embedding"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            rows = batch.filter(dimensions == dimension)
            yield rows, _normalize_rows(rows["embedding"])


def _clique_cosine(threshold: float) -> float:
    """Return the cosine of half the threshold angle, plus a margin for rounding error."""
    return sqrt((1 + threshold) / 2) + 1e-9


def _find_clique_centers(
    distinct_vectors: DataFrame, threshold: float, min_fraction: float
) -> list[np.ndarray]:
    """Find the centers of dense clusters that cover at least ``min_fraction`` of a bounded sample."""
    sample = (
        distinct_vectors.orderBy("digest")
        .select("embedding")
        .limit(CENTER_SAMPLE_SIZE)
        .toArrow()
    )
    min_cluster_size = max(_MIN_SAMPLE_HITS, min_fraction * len(sample))
    centres = []
    for _, vectors in _group_by_dimension(sample.combine_chunks().to_batches()):
        is_similar = vectors @ vectors.T >= threshold
        while (
            cluster_mask := is_similar[is_similar.sum(axis=1).argmax()].copy()
        ).sum() >= min_cluster_size:
            vector_sum = vectors[cluster_mask].sum(axis=0)
            centres.append(vector_sum / np.linalg.norm(vector_sum))
            is_similar[:, cluster_mask] = False
    return centres


def _assign_cells(
    projections: RandomProjections,
    centres: list[np.ndarray],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add ``cells`` and ``label``: a negative clique id for clique members, else the node id."""
    for rows, vectors in _group_by_dimension(batches):
        label = rows["node"].to_numpy().copy()
        for clique_id, centre in reversed(list(enumerate(centres, 1))):
            if len(centre) == vectors.shape[1]:
                label[vectors @ centre >= _clique_cosine(projections.threshold)] = (
                    -clique_id
                )
        cell_ids = projections.cells(vectors).ravel()
        cells = pa.FixedSizeListArray.from_arrays(cell_ids, projections.tables)
        labelled = rows.append_column("label", pa.array(label))
        yield labelled.append_column("cells", cells.cast(pa.list_(pa.int64())))


def _compare_tiles(
    projections: RandomProjections, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the new edge count and local component root of each vector with new edges in a tile."""
    for tile in rebatch_by_key(batches, "tile"):
        tile = tile.sort_by("side")
        node, label, copies, side = (
            tile[name].to_numpy() for name in ("node", "label", "copies", "side")
        )
        split = np.count_nonzero(side == FIRST)
        if side[0] != WHOLE and not 0 < split < len(tile):
            continue
        vectors = _normalize_rows(tile["embedding"])
        earlier_cells = (
            tile["earlier_cells"].flatten().to_numpy().reshape(len(tile), -1)
        )
        roots = np.arange(len(tile))
        degrees = np.zeros(len(tile), np.int64)
        for left, right in projections.candidates(vectors, split):
            for group_ids in (label, *earlier_cells.T):
                is_new = group_ids[left] != group_ids[right]
                left, right = left[is_new], right[is_new]
            (unique_left, row), (unique_right, column) = map(
                np.unique_inverse, (left, right)
            )
            is_similar = (vectors[unique_left] @ vectors[unique_right].T)[
                row, column
            ] >= projections.threshold
            left, right = left[is_similar], right[is_similar]
            np.add.at(degrees, np.append(left, right), copies[np.append(right, left)])
            union_sets(roots, left, right)
        result = pa.record_batch(
            {"node": node, "partner": node[roots], "links": degrees}
        )
        yield result.filter(degrees > 0)
