"""Remove exact and near-duplicate lines across a corpus.

Lines are normalized and exact duplicates merged. The distinct lines are linked by edit similarity,
and only the first occurrence in each connected component is kept.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ordermill.llm.batches import concat_ranges, text_batches
from ordermill.llm.components import connected_components, with_component_min
from ordermill.llm.documents import (
    DOC_KEY,
    DOC_KEY_TYPE,
    join_results,
    doc_key,
    prefilter_by_keys,
    unique_column_name,
    sanitized_text,
)
from ordermill.llm.line_parcels import CHUNK_SCHEMA, build_line_chunks
from ordermill.llm.similar_lines import LineSimilarity
from ordermill.operators.joins import find_hot_keys, skew_join
from ordermill.sources.workspace import materialize, materialize_small, scratch_folder

# Byte translation table: digits map to "0", and other non-letter ASCII maps to a space.
_NORMALIZE_TABLE = bytes(
    (
        byte
        if byte > 127 or chr(byte).isalpha()
        else ord("0" if chr(byte).isdigit() else " ")
    )
    for byte in range(256)
)
_NORMALIZE_TABLE_KEEP_NEWLINE = _NORMALIZE_TABLE[:10] + b"\n" + _NORMALIZE_TABLE[11:]
_LOCATIONS_SCHEMA = f"places array<struct<place: struct<{DOC_KEY}: {DOC_KEY_TYPE}, line: int>, digest: binary>>"
# Batches of this size produce chunks that are large enough to compress well.
_CHUNK_BATCH_BYTES = 1 << 20


def normalize_line(line: str) -> bytes:
    """Lowercase, map digits to 0, and collapse ASCII punctuation and whitespace to one space."""
    return b" ".join(line.lower().encode().translate(_NORMALIZE_TABLE).split())


def find_duplicate_lines(
    docs: DataFrame,
    *,
    min_similarity: float = 0.8,
    recall: float = 0.99,
    tile_size: int = 250_000,
) -> DataFrame:
    """Return ``doc`` and the zero-based ``removed_lines`` for each document with lines to remove.

    Text is split on line feeds. Two lines are linked if ``1 - edit distance / longer length`` is
    at least ``min_similarity``; see ``LineSimilarity`` for the recall guarantees. Each connected
    component keeps the occurrence with the smallest ID and line number; null IDs sort first, and
    a hash of the text breaks ties between rows with the same ID. Lines without a letter or digit
    are always kept.
    """
    with scratch_folder(docs.sparkSession, "lines") as scratch:
        split = partial(_split_lines, min_similarity)
        schema = f"{CHUNK_SCHEMA}, {_LOCATIONS_SCHEMA}"
        chunks = docs.select(doc_key(), sanitized_text()).mapInArrow(split, schema)
        matcher = LineSimilarity(min_similarity, recall, tile_size)
        grouped = _with_canonical_lines(materialize(chunks, scratch), matcher, scratch)
        duplicates = (
            grouped.filter("place <> keeper").select("place.*").groupBy(DOC_KEY)
        )
        line_numbers = F.sort_array(F.collect_set("line")).alias("removed_lines")
        return materialize_small(duplicates.agg(line_numbers))


def mark_duplicate_lines(docs: DataFrame, **kwargs: float) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``removed_lines`` and the remaining ``text`` for each row.

    Keyword arguments are passed to ``find_duplicate_lines``. Long lines are not truncated. Null
    text stays null and, like empty text, has no lines. Duplicate rows count as one document and get
    the same result. Other columns are ignored, and empty input returns no rows.
    """
    marked = join_results(
        docs.select("doc_id", "text"), find_duplicate_lines(docs, **kwargs)
    )
    num_newlines = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    n_lines = F.when(F.col("text") != "", num_newlines + 1).otherwise(0)
    return marked.select(
        "doc_id",
        n_lines.cast("long").alias("n_lines"),
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
        _remove_lines(F.col("removed_lines")).alias("text"),
    )


def drop_duplicate_lines(docs: DataFrame, **kwargs: float) -> DataFrame:
    """Remove duplicate lines and drop rows left blank as a result, preserving other columns."""
    removed_col = unique_column_name(docs, "removed_lines")
    duplicates = find_duplicate_lines(docs, **kwargs).withColumnRenamed(
        "removed_lines", removed_col
    )
    deduped = join_results(docs, duplicates).withColumn(
        "text", _remove_lines(F.col(removed_col))
    )
    return deduped.filter(F.isnull(removed_col) | F.col("text").rlike(r"\S")).drop(
        removed_col
    )


def _with_canonical_lines(
    chunks: DataFrame, matcher: LineSimilarity, scratch: str
) -> DataFrame:
    """Return each ``place`` in a duplicate group, with the group's first location as ``keeper``."""
    occurrences = chunks.select(F.inline("places"))
    distinct_lines = occurrences.groupBy("digest").agg(F.min("place"), F.count("*"))
    with_ids = distinct_lines.select("*", F.monotonically_increasing_id())
    nodes = materialize(with_ids.toDF("digest", "first", "copies", "node"), scratch)
    edges = _to_node_edges(materialize_small(matcher.links(chunks), scratch), nodes)
    roots = connected_components(materialize_small(edges, scratch), scratch)
    candidates = nodes.filter("copies > 1").union(
        prefilter_by_keys(nodes.filter("copies = 1"), roots, "node")
    )
    grouped = with_component_min(candidates, roots, "first")
    canonical = materialize_small(
        grouped.select("digest", F.col("least").alias("keeper")), scratch
    )
    locations = prefilter_by_keys(occurrences, canonical, "digest")
    hot_keys = find_hot_keys(occurrences, "digest")
    return skew_join(
        locations, canonical, "digest", hot=hot_keys, deal_by="place"
    ).drop("digest")


def _to_node_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Convert materialized edges between digests to (node, partner) ID pairs."""
    node_ids = nodes.select("digest", "node")
    partner_ids = prefilter_by_keys(node_ids.toDF("other", "partner"), edges, "other")
    joined = edges.join(prefilter_by_keys(node_ids, edges, "digest"), "digest").join(
        partner_ids, "other"
    )
    return joined.select("node", "partner")


def _remove_lines(removed_lines: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    # Wrapping in a one-element array splits the text once rather than once per line.
    rewritten = F.transform(F.array(F.split("text", "\n")), join_remaining)[0]
    return F.when(removed_lines.isNull(), F.col("text")).otherwise(rewritten)


def _normalize_lines(texts: list[str]) -> list[bytes]:
    """Apply a vectorized equivalent of ``normalize_line`` to every line of ``texts``."""
    joined = b"\n".join([b"", *(text.lower().encode() for text in texts)])
    normalized = np.frombuffer(
        joined.translate(_NORMALIZE_TABLE_KEEP_NEWLINE), np.uint8
    )
    keep_mask = (normalized != ord(" ")) | (np.roll(normalized, -1) > ord(" "))
    return [line.lstrip() for line in normalized[keep_mask].tobytes().split(b"\n")[1:]]


def _split_lines(
    min_similarity: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, _CHUNK_BATCH_BYTES):
        texts = batch["text"].to_pylist()
        lines = _normalize_lines(texts)
        counts = np.array([t.count("\n") + 1 for t in texts])
        nonempty = np.fromiter(map(bool, lines), bool)
        if lines := list(filter(None, lines)):
            doc_keys = batch[DOC_KEY].take(
                np.repeat(np.arange(len(texts)), counts)[nonempty]
            )
            line_numbers = concat_ranges(np.zeros_like(counts), counts)[
                nonempty
            ].astype(np.int32)
            locations = pa.StructArray.from_arrays(
                [doc_keys, line_numbers], [DOC_KEY, "line"]
            )
            digests = pa.array(map(xxh3_128_digest, lines), pa.binary())
            occurrences = pa.StructArray.from_arrays(
                [locations, digests], ["place", "digest"]
            )
            yield build_line_chunks(lines, occurrences, min_similarity)
