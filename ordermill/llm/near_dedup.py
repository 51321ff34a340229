"""Group near-duplicate documents using HyperMinHash over word shingles.

Documents with identical shingle sets are deduplicated first. Sketches of the distinct sets are split
into LSH bands, sets that share a band are filtered by the collision-corrected Jaccard estimate, and
the remaining pairs are verified against their full sets.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ordermill.llm.batches import to_binary_array, run_starts, text_batches
from ordermill.llm.documents import (
    DOC_KEY,
    DOC_KEY_TYPE,
    join_results_deduplicated,
    doc_key,
    prefilter_by_keys,
    lookup_texts,
    sanitized_text,
)
from ordermill.llm.hyperminhash import (
    BUCKETS,
    REGISTER_TYPE,
    estimate_jaccard,
    build_sketches,
)
from ordermill.llm.linking import with_canonical_records
from ordermill.llm.words import WordSpans, as_bytes, ngram_hashes
from ordermill.operators.joins import find_hot_keys, salted_join
from ordermill.sources.workspace import materialize, materialize_small, scratch_folder

_SKETCH_SCHEMA = f"place {DOC_KEY_TYPE}, digest binary, sketch struct<registers: binary, n_shingles: long>"


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose shingle sets have a Jaccard index of at least ``threshold``.

    A pair exactly at the threshold shares a band with probability at least ``recall``, and may be
    underestimated by ``sigmas`` standard errors. More similar pairs are almost always found.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    recall: float = 0.999
    sigmas: float = 4
    tile_size: int = 1_000

    @property
    def band_width(self) -> int:
        """The maximum number of registers per band that meets the target recall."""
        widths = np.arange(1, BUCKETS + 1)
        miss_prob = (1 - float(self.threshold) ** widths) ** (BUCKETS // widths)
        return int(widths[miss_prob <= 1 - self.recall].max(initial=1))

    def unpack(self, sketches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        packed, sizes = sketches.flatten()
        registers = np.frombuffer(b"".join(packed.to_pylist()), REGISTER_TYPE)
        return registers.reshape(-1, BUCKETS), sizes.to_numpy()

    def keys(
        self, sketches: tuple[np.ndarray, ...], rows_per_tile: float
    ) -> list[np.ndarray]:
        return [np.zeros(len(sketches[0]), np.uint64)]

    def close(
        self, left: list[np.ndarray], right: list[np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        threshold = float(self.threshold)
        sizes = np.stack([left[1], right[1]])
        estimate, used_buckets = estimate_jaccard(*left, *right)
        # The buckets sample the union without replacement, so small sets have a lower error.
        unsampled_fraction = np.maximum(
            1 - used_buckets * (1 + threshold) / sizes.sum(axis=0), 0
        )
        std_error = np.sqrt(
            threshold * (1 - threshold) * unsampled_fraction / used_buckets
        )
        passes_estimate = (
            estimate + self.sigmas * std_error + 1 / used_buckets >= threshold
        )
        passes_size_filter = sizes.min(axis=0) + 1 > threshold * sizes.max(axis=0)
        pairs = np.flatnonzero(passes_estimate & passes_size_filter)
        return pairs, 1 - estimate[pairs]

    def prepare(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def confirms(self, first: set, second: set) -> bool:
        intersection_size = len(first & second)
        return intersection_size >= self.threshold * (
            len(first) + len(second) - intersection_size
        )


def find_near_duplicate_groups(
    docs: DataFrame, method: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return ``doc``, ``n_shingles`` and the group's canonical document (``keeper``) for each row.

    Only ASCII letters are lowercased. A text shorter than a shingle counts as one shingle, and long
    texts are not truncated. A text that is null or has no words has no shingles and matches nothing.
    The canonical document has the smallest id, with nulls first and ties broken by a hash of the
    text. Duplicate rows get the same result. Other columns are ignored, and empty input returns no
    rows.
    """

    def fetch_texts(nodes: DataFrame) -> DataFrame:
        node_keys = nodes.select("node", F.col("first").alias(DOC_KEY))
        return (
            lookup_texts(docs, node_keys)
            .join(node_keys, DOC_KEY)
            .select("node", "text")
        )

    with scratch_folder(docs.sparkSession, "near-duplicates") as scratch:
        sketch_batches = partial(_sketch_texts, method.shingle_words)
        sketched = docs.select(doc_key(), sanitized_text()).mapInArrow(
            sketch_batches, _SKETCH_SCHEMA
        )
        records = materialize(sketched, scratch)
        assign_buckets = partial(_build_lsh_buckets, method.band_width, scratch)
        grouped = with_canonical_records(
            records.filter("sketch.n_shingles > 0"),
            method,
            assign_buckets,
            fetch_texts,
            scratch,
        )
        shingle_counts = records.select("place", "sketch.n_shingles")
        joined = salted_join(shingle_counts, grouped.distinct(), "place", "left")
        canonical_key = F.coalesce("keeper", "place").alias("keeper")
        return materialize_small(
            joined.select(F.col("place").alias(DOC_KEY), "n_shingles", canonical_key)
        )


def drop_near_duplicates(
    docs: DataFrame, method: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep one row per group, that of the canonical document, with all columns unchanged.

    Among rows with the same id and text, keep the one whose other columns sort first as strings.
    """
    canonical_keys = find_near_duplicate_groups(docs, method).select(
        F.col("keeper").alias(DOC_KEY)
    )
    return join_results_deduplicated(docs, canonical_keys.distinct())


def _build_lsh_buckets(width: int, scratch: str, nodes: DataFrame) -> DataFrame:
    """Build buckets from bands with multiple labels, merging those with identical members."""
    band_bytes = width * REGISTER_TYPE.itemsize
    band_keys = [
        F.xxhash64(
            F.lit(band_index),
            F.substring("sketch.registers", band_index * band_bytes + 1, band_bytes),
        )
        for band_index in range(BUCKETS // width)
    ]
    bands = nodes.select(F.explode(F.array(*band_keys)).alias("band"), "node", "label")
    # Salt hot bands to avoid a skewed window partition. They become buckets regardless of labels.
    hot_keys = find_hot_keys(bands, "band")
    is_hot = hot_keys.is_hot if hot_keys else F.lit(False)
    band_window = Window.partitionBy(
        F.when(is_hot, F.xxhash64("band", "node")).otherwise(F.col("band"))
    )
    has_mixed_labels = F.min("label").over(band_window) < F.max("label").over(
        band_window
    )
    bucket = F.when(is_hot, F.col("band")).when(
        has_mixed_labels, F.bit_xor(F.xxhash64("node")).over(band_window)
    )
    members = bands.select(bucket.alias("bucket"), "node").dropna().distinct()
    members = materialize_small(members, scratch)
    return members.join(
        prefilter_by_keys(nodes.select("node", "label", "sketch"), members, "node"),
        "node",
    )


def _sketch_texts(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        words = WordSpans.of([text.lower() for text in as_bytes(batch["text"])])
        shingle_hashes = ngram_hashes(words.hashes(), words.room(), size)
        counts = np.maximum(words.counts() - size + 1, np.minimum(words.counts(), 1))
        sorted_hashes = (
            np.sort(shingle_hashes[start : start + count])
            for start, count in zip(words.bounds, counts)
        )
        shingle_sets = [hashes[run_starts(hashes)] for hashes in sorted_hashes]
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        registers = build_sketches(np.concatenate(shingle_sets), sizes).ravel()
        packed = to_binary_array(registers, np.arange(len(shingle_sets) + 1) * BUCKETS)
        yield pa.record_batch(
            {
                "place": batch[DOC_KEY],
                "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
                "sketch": pa.StructArray.from_arrays(
                    [packed, sizes], ["registers", "n_shingles"]
                ),
            }
        )
