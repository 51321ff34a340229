"""Select documents that resemble a target distribution using importance resampling.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Target
and raw text are each modelled as a bag of hashed unigrams and bigrams. A document's weight is the
ratio of its probabilities under the two models. Taking the top ``k`` by log weight plus Gumbel
noise samples without replacement in proportion to those weights.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import map_texts, text_batches
from ordermill.llm.documents import (
    DOC_KEY,
    MAX_BROADCAST_KEYS,
    join_results,
    doc_id,
    doc_key,
    resolve_labels,
    sanitized_text,
)
from ordermill.llm.words import WHITE_SPACE, WordSpans, as_bytes, ngram_hashes
from ordermill.operators.joins import skew_join
from ordermill.operators.split_window import SplitWindow
from ordermill.sources.workspace import materialize_small

# One in this many positive examples is held out of the target model and used to tune ``k``.
HOLDOUT_MODULUS = 4

# Punctuation runs are separate tokens and case is preserved: both help detect low-quality text.
_TOKEN_KINDS = bytes(
    0 if byte in WHITE_SPACE else 2 if chr(byte) in string.punctuation else 1
    for byte in range(256)
)
# Each task's counts are shuffled in this many blocks so that they can be summed in parallel.
_BLOCKS = 256


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target to raw probability for each hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, target: DataFrame, raw: DataFrame, bits: int = 18, prior: float = 20
    ) -> Self:
        """Fit the model by counting the n-grams of both DataFrames into ``2 ** bits`` buckets.

        ``prior`` is a pseudocount added to both a bucket's target count and its expected count
        under the raw model, so a bucket with little evidence, or an empty target, is neutral. Raw
        counts exclude the occurrence being scored; including it would penalize every rare word.
        """
        target_counts = count_features(target, bits)
        raw_counts = count_features(raw, bits)
        expected = np.maximum(raw_counts - 1, 0) * (
            target_counts.sum() / max(raw_counts.sum(), 1)
        )
        return cls(np.log((target_counts + prior) / (expected + prior)))

    def score(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return materialized ``doc``, ``log_weight`` and ``gumbel_key``, one row per document.

        The noise is a hash of the document and the seed, so retries and reruns are deterministic.
        """
        log_ratios_bc = docs.sparkSession.sparkContext.broadcast(self.log_ratios)
        bits = len(self.log_ratios).bit_length() - 1

        def compute_log_weights(texts: pa.Array) -> pa.Array:
            buckets, text_indices = _hash_features(texts, bits)
            sums = np.bincount(text_indices, log_ratios_bc.value[buckets], len(texts))
            return pa.array(sums, pa.float64())

        log_weight = map_texts(sanitized_text(), compute_log_weights, "double")
        weighted = docs.select(doc_key(), log_weight.alias("log_weight"))
        uniform = (
            F.shiftrightunsigned(F.xxhash64(DOC_KEY, F.lit(seed)), 12) + 0.5
        ) / 2**52
        gumbel_key = F.col("log_weight") - F.log(-F.log(uniform))
        return materialize_small(
            weighted.distinct().withColumn("gumbel_key", gumbel_key)
        )


def gumbel_top_k(scored: DataFrame, k: int) -> DataFrame:
    """Add each document's ``rank`` and a ``kept`` flag for the top ``k``, breaking ties by ID."""
    window = SplitWindow([], [F.desc("gumbel_key"), DOC_KEY], materialize_small)
    ranked = window.row_number(scored, "rank")
    return ranked.withColumn("kept", F.col("rank") <= k)


def resample_by_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int = 100_000, seed: int = 0
) -> DataFrame:
    """Return ``doc``, ``log_weight``, ``gumbel_key``, ``rank`` and ``kept`` for each document.

    The target is the documents of ``quality`` 1 that are not labelled ``toxic``, and the raw model
    covers all documents. ``k`` is the cutoff that best separates held-out positive examples from
    negative ones, using at most ``max_examples``; without negative examples everything is kept.

    Null or empty text has a log weight of 0, and long text is not truncated. Duplicate rows count
    as one document. Null labels are ignored, an ID with conflicting labels counts as negative, and
    a row with a null ID is scored as unlabelled. Other columns are ignored; empty input returns no
    rows.
    """
    quality = resolve_labels(labels, F.col("quality") > 0)
    non_toxic = F.coalesce(F.col("toxic") == 0, F.lit(True))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(seed)), HOLDOUT_MODULUS) == 0
    positives = resolve_labels(labels, (F.col("quality") > 0) & non_toxic).filter(
        F.col("good") & ~held_out
    )
    target_ids = materialize_small(positives.select("doc_id"))
    if target_ids.count() <= MAX_BROADCAST_KEYS:
        target_ids = F.broadcast(target_ids)
    target = docs.select(doc_id(), "text").join(target_ids, "doc_id", "left_semi")

    scored = ImportanceModel.fit(target, docs).score(docs, seed)
    keys = scored.select(DOC_KEY, f"{DOC_KEY}.doc_id", "gumbel_key")
    examples = skew_join(keys, quality.filter(held_out | ~F.col("good")), "doc_id")
    sample = (
        examples.orderBy(F.xxhash64(DOC_KEY))
        .select("gumbel_key", "good")
        .take(max_examples)
    )
    return gumbel_top_k(
        scored, scored.filter(F.col("gumbel_key") > _best_threshold(sample)).count()
    )


def filter_resampled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows selected by ``resample_by_labels``, with all columns unchanged."""
    return join_results(
        docs,
        resample_by_labels(docs, labels).filter("kept").select(DOC_KEY),
        "left_semi",
    )


def count_features(docs: DataFrame, bits: int) -> np.ndarray:
    """Count the hashed n-grams of all texts into ``2 ** bits`` buckets."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for batch in text_batches(batches):
            np.add.at(counts, _hash_features(batch["text"], bits)[0], 1)
        blocks = [block.tobytes() for block in np.array_split(counts, _BLOCKS)]
        yield pa.record_batch({"block": np.arange(_BLOCKS), "counts": blocks})

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for block, counts in zip(*batch.to_pydict().values()):
                totals[block] = totals.get(block, 0) + np.frombuffer(counts, np.int64)
        for block, total in totals.items():
            yield pa.record_batch({"block": [block], "counts": [total.tobytes()]})

    schema = "block long, counts binary"
    partial = docs.select(sanitized_text()).mapInArrow(count_partition, schema)
    totals = np.zeros(1 << bits, np.int64)
    blocks = np.array_split(totals, _BLOCKS)
    for block, counts in (
        partial.repartition("block").mapInArrow(merge_counts, schema).collect()
    ):
        blocks[block][:] = np.frombuffer(counts, np.int64)
    return totals


def _hash_features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of every unigram and bigram."""
    tokens = WordSpans.of(as_bytes(texts), _TOKEN_KINDS)
    hashes = tokens.hashes()
    remaining = tokens.room()
    text_indices = tokens.text_numbers()
    ngrams = np.concatenate(
        [
            ngram_hashes(hashes, remaining, 1),
            ngram_hashes(hashes, remaining, 2)[remaining > 1],
        ]
    )
    buckets = (ngrams >> (64 - bits)).view(np.int64)
    return buckets, np.concatenate([text_indices, text_indices[remaining > 1]])


def _best_threshold(examples: list[tuple[float, bool]]) -> float:
    """Return the inclusive rejection threshold with the lowest error, upweighting positives."""
    threshold, best_gain, gain = -np.inf, 0, 0
    for key, is_positive in sorted(examples):
        gain += -HOLDOUT_MODULUS if is_positive else 1
        if gain > best_gain:
            threshold, best_gain = key, gain
    return threshold
