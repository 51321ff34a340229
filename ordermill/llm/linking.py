"""Cluster similar texts from bucketed sketches without enumerating all pairs in a cluster.

Identical texts are deduplicated into one node. The result is equivalent to verifying every pair of
nodes that share a bucket and have similar sketches, but each stage emits at most a few rows per
input row:

1. Verify two candidates per node: the nearest, and an arbitrary one that bridges subclusters. This
   connects almost every cluster regardless of size. Only nodes that may have more candidates remain
   unresolved.
2. Search the unresolved nodes' buckets exhaustively for candidates that are not yet connected.
   Tasks emit only spanning edges, which define the components of the candidate graph.
3. Join each candidate component to its texts, and verify the remaining pairs in the task that
   finds them.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.batches import interval_mask, run_starts, rebatch_by_key
from ordermill.llm.components import (
    connected_components,
    with_component_min,
    union_sets,
)
from ordermill.llm.documents import prefilter_by_keys
from ordermill.llm.tiles import SLICE, WHOLE, assign_tiles
from ordermill.llm.words import mix64
from ordermill.operators.joins import find_hot_keys, salted_join, skew_join
from ordermill.sources.workspace import materialize, materialize_small

Batches = Iterable[pa.RecordBatch]
Step = Callable[[DataFrame], DataFrame]

# In the first stage, a row may stop scanning a long run once it has this many candidates.
CANDIDATES_PER_NODE = 2
# A tile with texts holds two blocks of about this size. Each row adds a fixed overhead to its text.
TEXT_BLOCK_BYTES = 1 << 20
_ROW_BYTES = 1_000

_EDGE_SCHEMA = "node long, partner long"
_BATCH_ROWS = 10_000
# Scanning a run this short to the end is cheaper than leaving all its rows unresolved.
_SHORT_RUN = 100


class SimilarityMethod(Protocol):
    """Interface used by tasks for blocking, candidate filtering and exact verification."""

    tile_size: int

    def unpack(self, sketches: pa.Array) -> tuple[np.ndarray, ...]:
        """Decode the sketches into arrays with one row per node."""

    def keys(
        self, sketches: tuple[np.ndarray, ...], rows_per_tile: float
    ) -> Iterable[np.ndarray]:
        """Return arrays of 64-bit blocking keys. Nodes in a tile are compared if any key matches."""

    def close(
        self, left: list[np.ndarray], right: list[np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Return the indices and distances of the sketch pairs that qualify as candidates."""

    def prepare(self, text: str) -> Any:
        """Convert a full text to the representation used for comparison."""

    def confirms(self, first: Any, second: Any) -> bool:
        """Return whether two prepared texts are similar."""


def with_canonical_records(
    records: DataFrame,
    method: SimilarityMethod,
    assign_buckets: Step,
    texts: Step,
    scratch: str,
) -> DataFrame:
    """Return each ``place`` in a non-singleton cluster, with the cluster's minimum as ``keeper``.

    ``records`` is a materialized table with the ``place``, ``digest`` and ``sketch`` of each text.
    A node has a digest, a sketch and its minimum ``place`` as ``first``. ``assign_buckets`` takes
    nodes with a ``label`` and returns ``bucket``, ``node``, ``label`` and ``sketch`` for each bucket
    they belong to. ``texts`` takes a materialized table of nodes and returns ``node`` and ``text``.
    """
    deduplicated = records.groupBy("digest", "sketch").agg(
        F.min("place").alias("first"), F.count("*")
    )
    with_ids = deduplicated.select("*", F.monotonically_increasing_id())
    nodes = materialize(
        with_ids.toDF("digest", "sketch", "first", "copies", "node"), scratch
    )
    roots = _find_similarity_components(nodes, method, assign_buckets, texts, scratch)
    duplicates = nodes.filter("copies > 1").union(
        prefilter_by_keys(nodes.filter("copies = 1"), roots, "node")
    )
    grouped = with_component_min(duplicates, roots, "first")
    canonical = materialize_small(
        grouped.select("digest", F.col("least").alias("keeper")), scratch
    )
    filtered = prefilter_by_keys(records.drop("sketch"), canonical, "digest")
    hot_keys = find_hot_keys(records, "digest")
    return skew_join(filtered, canonical, "digest", hot=hot_keys, deal_by="place").drop(
        "digest"
    )


def _find_similarity_components(
    nodes: DataFrame,
    method: SimilarityMethod,
    assign_buckets: Step,
    texts: Step,
    scratch: str,
) -> DataFrame:
    """Return each linked ``node`` with the ``root`` of its connected component."""
    checkpoint = partial(materialize_small, scratch=scratch)

    def get_endpoints(pairs: DataFrame) -> DataFrame:
        endpoints = pairs.select(F.explode(F.array("node", "partner")).alias("node"))
        return prefilter_by_keys(nodes, endpoints, "node").join(
            endpoints.distinct(), "node", "left_semi"
        )

    # The initial label is the node id, so it need not be shuffled and gives the search a total order.
    members = assign_buckets(nodes.withColumn("label", F.col("node"))).drop("label")
    slices = assign_tiles(members, method.tile_size, scratch, complete=False)
    candidates = checkpoint(
        _generate_candidate_pairs(slices.withColumn("label", F.col("node")), method)
    )
    selected = candidates.filter("chosen").drop("chosen")
    deferred = candidates.filter("NOT chosen")
    selected_texts = checkpoint(
        texts(checkpoint(get_endpoints(selected).select("node", "first")))
    )
    edges = checkpoint(_confirm(selected, selected_texts, method))
    roots = connected_components(edges, scratch)
    if deferred.isEmpty():
        return roots

    with_roots = get_endpoints(deferred).join(roots, "node", "left")
    unresolved = checkpoint(with_roots.withColumn("label", F.coalesce("root", "node")))
    tiles = assign_tiles(assign_buckets(unresolved), method.tile_size, scratch)
    spanning_edges = checkpoint(
        tiles.mapInArrow(partial(_build_spanning_edges, method), _EDGE_SCHEMA)
    )
    if spanning_edges.isEmpty():
        return roots

    neighbours = checkpoint(
        unresolved.join(
            connected_components(spanning_edges, scratch).toDF("node", "bucket"), "node"
        )
    )
    members = neighbours.select("node", "bucket", "label", "sketch").join(
        texts(neighbours), "node"
    )
    members = checkpoint(
        members.withColumn("bytes", F.octet_length("text") + _ROW_BYTES)
    )
    tiles = assign_tiles(members, TEXT_BLOCK_BYTES, scratch, weight=F.col("bytes"))
    additional_edges = checkpoint(
        tiles.mapInArrow(partial(_confirm_in_place, method), _EDGE_SCHEMA)
    )
    return connected_components(edges.union(additional_edges), scratch)


def _generate_candidate_pairs(slices: DataFrame, method: SimilarityMethod) -> DataFrame:
    """Return candidate pairs, up to two ``chosen`` per node. The rest leave both nodes unresolved."""
    candidates = slices.mapInArrow(
        partial(_pick_candidates, method), f"{_EDGE_SCHEMA}, distance double"
    )
    is_pair = F.col("node") != F.col("partner")
    node_window = Window.partitionBy("node")
    nearest = F.min(F.struct("distance", "partner")).over(node_window)["partner"]
    arbitrary = F.min(F.when(is_pair, F.col("partner"))).over(node_window)
    is_chosen = is_pair & F.col("partner").isin(nearest, arbitrary)
    return (
        candidates.repartition("node")
        .distinct()
        .select("node", "partner", is_chosen.alias("chosen"))
    )


def _confirm(pairs: DataFrame, texts: DataFrame, method: SimilarityMethod) -> DataFrame:
    def filter_similar_pairs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prepared = (
                (method.prepare(text.as_py()) for text in batch[name])
                for name in ("text", "other")
            )
            is_similar = pa.array(list(map(method.confirms, *prepared)), pa.bool_())
            yield batch.select(["node", "partner"]).filter(is_similar)

    with_partner_text = salted_join(
        pairs, texts.toDF("partner", "other"), "partner", deal_by="node"
    )
    return skew_join(with_partner_text, texts, "node").mapInArrow(
        filter_similar_pairs, _EDGE_SCHEMA
    )


def _pick_candidates(
    method: SimilarityMethod, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield at most two candidates per row, plus a self-pair for each row that may have more."""
    for rows in rebatch_by_key(batches, "tile", _BATCH_ROWS):
        search = _CandidateSearch(rows, method)
        empty = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        left, right, distance = map(
            np.concatenate, zip(empty, *search.candidates(CANDIDATES_PER_NODE))
        )
        _, pairs = np.unique(left * len(rows) + right, return_index=True)
        starts = run_starts(left[pairs])
        by_distance = np.lexsort((distance[pairs], left[pairs]))
        selected = np.union1d(pairs[starts], pairs[by_distance[starts]])
        deferred = np.setdiff1d(pairs, selected)
        node, unresolved = search.node, search.unfinished
        unresolved[left[deferred]] = unresolved[right[deferred]] = True
        yield pa.record_batch(
            {
                "node": np.append(node[left[selected]], node[unresolved]),
                "partner": np.append(node[right[selected]], node[unresolved]),
                "distance": np.append(
                    distance[selected], np.full(unresolved.sum(), np.inf)
                ),
            }
        )


def _build_spanning_edges(
    method: SimilarityMethod, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per row, such that the nodes of every candidate pair are connected."""
    for rows in rebatch_by_key(batches, "tile", _BATCH_ROWS):
        search = _CandidateSearch(rows, method)
        root = np.arange(len(rows))
        for left, right, _ in search.candidates():
            union_sets(root, left, right)
        node, partner = search.node, search.node[root]
        yield pa.record_batch({"node": node, "partner": partner}).filter(
            node != partner
        )


def _confirm_in_place(
    method: SimilarityMethod, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield verified candidate pairs, skipping those already connected by earlier pairs."""
    for rows in rebatch_by_key(batches, "tile", TEXT_BLOCK_BYTES // 4, "bytes"):
        search, edges = _CandidateSearch(rows, method), []
        component = search.label.copy()
        texts = search.rows["text"].to_pylist()
        prepare = cache(method.prepare)
        for left, right, _ in search.candidates():
            disconnected = component[left] != component[right]
            for a, b in zip(left[disconnected], right[disconnected]):
                if component[a] != component[b] and method.confirms(
                    prepare(texts[a]), prepare(texts[b])
                ):
                    component[component == component[b]] = component[a]
                    edges.append(search.node[[a, b]])
        if edges:
            yield pa.record_batch(list(np.transpose(edges)), ["node", "partner"])


class _CandidateSearch:
    """Candidate pair search over a batch of complete tiles. Sorts the rows by label."""

    def __init__(self, rows: pa.RecordBatch, method: SimilarityMethod):
        self._rows_per_tile = len(rows) / len(run_starts(rows["tile"].to_numpy()))
        self.rows = rows.take(np.argsort(rows["label"].to_numpy()))
        columns = (
            self.rows[name].to_numpy() for name in ("node", "label", "tile", "side")
        )
        self.node, self.label, self._tile, self._side = columns
        self._method, self._sketches = method, method.unpack(self.rows["sketch"])
        self.unfinished = self._side == SLICE

    def candidates(self, limit: float = np.inf) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of row indices, partners with greater labels, and distances. Pairs may repeat.

        In a long run of equal keys, a row stops at ``limit`` matches and marks the run ``unfinished``.
        """
        tile_hash = mix64(self._tile)
        for key in self._method.keys(self._sketches, self._rows_per_tile):
            for left, right, distance in self._within_runs(
                mix64(key ^ tile_hash), limit
            ):
                # Rows from the same block are compared in that block's own tile.
                side = self._side[left]
                in_tile = (
                    (side == WHOLE) | (side == SLICE) | (side != self._side[right])
                )
                yield left[in_tile], right[in_tile], distance[in_tile]

    def _within_runs(
        self, key: np.ndarray, limit: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Sort by key and compare each row with the later rows in its run, vectorized across rows."""
        index_bits = len(key).bit_length()
        sorted_keys, order = _sort_with_indices(
            key.view(np.int64) >> index_bits, index_bits
        )
        sketches = [part[order] for part in self._sketches]
        run_end, right = _run_ends(sorted_keys), _run_ends(
            sorted_keys, self.label[order]
        )
        # Sort by step count so that the active rows always form a contiguous slice.
        steps, left = _sort_with_indices(run_end - right, index_bits)
        active = [steps, left, right[left], *(part[left] for part in sketches)]
        match_counts = np.zeros(len(key), np.int64)
        stopped = np.zeros(len(key), bool)
        for step in range(steps[-1]):
            n_finished = np.searchsorted(active[0], step, "right")
            steps, left, right, *left_sketches = active = [
                array[n_finished:] for array in active
            ]
            if not len(left):
                break
            matches, distance = self._method.close(
                left_sketches, [part[step:][right] for part in sketches]
            )
            if len(matches):
                yield order[left[matches]], order[right[matches] + step], distance
                match_counts[left[matches]] += 1
                at_limit = matches[
                    (match_counts[left[matches]] >= limit)
                    & (steps[matches] - step > _SHORT_RUN)
                ]
                if len(at_limit):
                    stopped[left[at_limit]] = True
                    active = [np.delete(array, at_limit, axis=0) for array in active]
        if stopped.any():
            unfinished = interval_mask(
                np.flatnonzero(stopped), run_end[stopped], len(key)
            )
            self.unfinished[order[unfinished]] = True


def _sort_with_indices(
    values: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted values and their original indices, packed into the low ``index_bits`` to sort."""
    packed = np.sort(values << index_bits | np.arange(len(values)))
    return packed >> index_bits, packed & (1 << index_bits) - 1


def _run_ends(*columns: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of each row's run of rows that are equal in all columns."""
    bounds = np.append(run_starts(*columns), len(columns[0]))
    return np.repeat(bounds[1:], np.diff(bounds))
