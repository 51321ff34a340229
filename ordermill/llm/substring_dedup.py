"""Remove passages that appear verbatim in an earlier document, using sharded FM-indexes.

Streaming every document through every shard would be quadratic in the corpus size, so the data is
sharded by content, such that identical word windows always land in the same shard:

1. Each window has an anchor, the minimum hash of its shorter n-grams. Windows whose anchor occurs in
   only one document are pruned. Every other anchor is owned by the first document containing it.
2. A document's consecutive windows with the same owner form a passage, which is routed to the
   owner's shard. Copies of a text produce identical passages, which are sent only once. An owner
   that still has too many words gets several shards, with its windows hash-partitioned across them.
3. Each shard builds an FM-index of its distinct passages and streams them through it. It emits the
   intervals whose matching statistics against earlier documents reach the window length.
4. The intervals are joined back to the documents containing the passage. The join is salted (the
   ``lane`` column) if there may be very many of them.

Hashes only determine where a window is looked up; duplicates are decided on the actual words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.batches import (
    lengths_to_offsets,
    interval_mask,
    concat_ranges,
    run_starts,
    text_batches,
    rebatch_by_key,
)
from ordermill.llm.documents import DOC_KEY, DOC_KEY_TYPE, doc_key, sanitized_text
from ordermill.llm.fm_index import SEPARATOR, FMIndex
from ordermill.llm.words import WordSpans, as_bytes, ngram_hashes, mix64
from ordermill.operators.frames import is_broadcastable
from ordermill.operators.joins import (
    DEFAULT_SAMPLE,
    SAMPLE_SETTING,
    find_hot_keys,
    salted_join,
    skew_join,
)
from ordermill.sources.workspace import materialize, materialize_small

Batches = Iterable[pa.RecordBatch]

_RUNS_SCHEMA = "doc_id long, text_hash long, start int, windows int"
_INTERVALS_SCHEMA = (
    "digest binary, lanes array<long>, first long, later boolean, low long, high long"
)
# Small shards share an index until it holds this much text.
_INDEX_BYTES = 1 << 19


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, shard_words: int = 1_500_000
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the removed ``spans`` and the remaining ``text`` for each row.

    A word is removed if it lies in a ``window`` of words that also occurs in a document with a
    smaller id. All windows are matched against the original input. Spans are half-open ranges of
    word indices, and the surrounding whitespace is preserved. ``shard_words`` limits how much a task
    indexes at once and does not affect the result.

    Texts are never truncated, and null text is treated as empty. Rows with the same id, including
    duplicate rows, are not deduplicated against each other, and rows with a null id are excluded
    from matching. Other columns are ignored, and empty input returns no rows.
    """
    steps = _Steps(window)
    texts = docs.select(doc_key(), sanitized_text())
    routes = _route_candidate_runs(
        texts.filter(F.isnotnull(f"{DOC_KEY}.doc_id")), steps, shard_words
    )

    # The rest is a single query plan, so that its joins reuse one shuffle of the texts.
    schema = (
        f"{DOC_KEY} {DOC_KEY_TYPE}, start long, shard long, lanes long, passage binary"
    )
    passages = texts.join(routes, DOC_KEY).mapInArrow(steps.cut_passages, schema)
    passages = passages.withColumn(
        "lane", F.pmod(F.xxhash64(DOC_KEY, "start"), F.col("lanes"))
    )
    doc_id = F.col(f"{DOC_KEY}.doc_id")
    digest = F.unhex(F.sha2("passage", 256)).alias("digest")
    intervals = (
        passages.groupBy("shard", "passage", "lane")
        .agg(F.min(doc_id).alias("first"), F.max(doc_id).alias("last"))
        .repartition("shard")
        .groupBy("shard", "passage")
        .agg(F.min("first"), F.max("last"), F.collect_list("lane"))
        .toDF("shard", "passage", "first", "last", "lanes")
        .sortWithinPartitions("shard")
        .select("*", digest, F.length("passage").alias("bytes"))
        .mapInArrow(steps.search, _INTERVALS_SCHEMA)
        .withColumn("lane", F.explode("lanes"))
    )
    span = F.struct(
        *((F.col("start") + F.col(bound)).alias(bound) for bound in ("low", "high"))
    )
    repeats = (
        skew_join(
            passages.select(DOC_KEY, "start", "lane", digest),
            intervals,
            ["digest", "lane"],
        )
        .filter((doc_id > F.col("first")) == F.col("later"))
        .groupBy(DOC_KEY)
        .agg(F.collect_set(span).alias("repeats"))
    )
    schema = "doc_id long, n_words long, spans array<struct<start: long, end: long>>, text string"
    return texts.join(repeats, DOC_KEY, "left").mapInArrow(steps.cut_out, schema)


def _route_candidate_runs(
    texts: DataFrame, steps: "_Steps", shard_words: int
) -> DataFrame:
    """Return each document's runs of candidate windows, with their owners' shard and salt counts."""

    def compute_anchors(df: DataFrame) -> DataFrame:
        return df.mapInArrow(steps.find_anchors, f"{_RUNS_SCHEMA}, anchor long")

    # A hot anchor would fill a shard on its own, so salt it and take its owner from a sample.
    fraction = float(texts.sparkSession.conf.get(SAMPLE_SETTING, DEFAULT_SAMPLE))
    sample = compute_anchors(texts.sample(fraction, 0))
    is_hot = F.count("*") > fraction * shard_words / steps.window
    owners = sample.groupBy("anchor").agg(
        F.when(is_hot, F.min("doc_id")).alias("owner")
    )
    hot_anchors = materialize(owners.dropna())
    hot_keys = (
        None if is_broadcastable(hot_anchors) else find_hot_keys(sample, "anchor")
    )
    anchors = skew_join(
        compute_anchors(texts), hot_anchors, "anchor", "left", hot_keys, "doc_id"
    )
    salted = anchors.withColumn(
        "salt", F.when(F.isnotnull("owner"), F.spark_partition_id())
    )
    by_anchor = Window.partitionBy("anchor", "salt")
    min_doc_id = F.min("doc_id").over(by_anchor)
    max_doc_id = F.max("doc_id").over(by_anchor)
    owner = F.coalesce("owner", F.when(min_doc_id < max_doc_id, min_doc_id))
    candidates = (
        salted.withColumn("owner", owner).filter(F.isnotnull("owner")).distinct()
    )
    sorted_runs = candidates.drop("anchor", "salt").repartition("doc_id", "text_hash")
    sorted_runs = sorted_runs.sortWithinPartitions("doc_id", "text_hash", "start")
    runs = materialize_small(
        sorted_runs.mapInArrow(steps.merge_runs, f"{_RUNS_SCHEMA}, owner long")
    )

    skewed_owners = materialize(_find_skewed_owners(runs, steps.window, shard_words))
    route = F.struct("start", "windows", "owner", "shards", "lanes")
    return (
        salted_join(runs, skewed_owners, "owner", "left", ["doc_id", "start"])
        .fillna(1, ["shards", "lanes"])
        .groupBy(F.struct("doc_id", "text_hash").alias(DOC_KEY))
        .agg(F.collect_list(route).alias("routes"))
    )


def _find_skewed_owners(runs: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Find owners that need several ``shards`` (many words) or salt ``lanes`` (many documents)."""
    distinct_runs = runs.groupBy("owner", "text_hash", "start", "windows").count()
    n_words = F.sum(F.col("windows") + window - 1)
    n_shards = F.when(
        n_words > shard_words, F.ceil(n_words * window / shard_words)
    ).otherwise(1)
    n_salts = F.ceil(F.sum("count") * window / shard_words)
    fanout = distinct_runs.groupBy("owner").agg(
        n_shards.alias("shards"), n_salts.alias("lanes")
    )
    return fanout.filter("shards > 1 OR lanes > 1")


@dataclass(frozen=True)
class _Steps:
    """The ``mapInArrow`` functions, in execution order."""

    window: int

    def find_anchors(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Emit one row per run of windows with the same anchor."""
        gram_size = max(self.window // 2, 1)
        for batch in text_batches(batches):
            words = WordSpans.of(as_bytes(batch["text"]))
            remaining_words = words.room()
            gram_hashes = ngram_hashes(words.hashes(), remaining_words, gram_size)
            windows = np.flatnonzero(remaining_words >= self.window)
            window_grams = (
                gram_hashes[windows + i] for i in range(self.window - gram_size + 1)
            )
            anchors = reduce(np.minimum, window_grams)
            rows = words.text_numbers()[windows]
            runs = run_starts(rows, anchors)
            doc_ids, text_hashes = batch[DOC_KEY].take(rows[runs]).flatten()
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "text_hash": text_hashes,
                    "start": (windows[runs] - words.bounds[rows[runs]]).astype(
                        np.int32
                    ),
                    "windows": np.diff(runs, append=len(windows)).astype(np.int32),
                    # Anchor collisions only cost a little extra work, so 48 bits are enough.
                    "anchor": anchors[runs].view(np.int64) & (1 << 48) - 1,
                }
            )

    def merge_runs(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Merge a document's adjacent runs that have the same owner."""
        for batch in filter(len, batches):
            start = batch["start"].to_numpy()
            n_windows = batch["windows"].to_numpy()
            cumulative_gaps = start - lengths_to_offsets(n_windows)[:-1]
            group_keys = (
                batch[name].to_numpy() for name in ("doc_id", "text_hash", "owner")
            )
            runs = run_starts(cumulative_gaps, *group_keys)
            merged_counts = pa.array(np.add.reduceat(n_windows, runs), pa.int32())
            column_idx = batch.column_names.index("windows")
            yield batch.take(runs).set_column(column_idx, "windows", merged_counts)

    def cut_passages(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Extract each route's passage, splitting it where its windows map to different shards."""
        for batch in text_batches(batches):
            words = WordSpans.of(as_bytes(batch["text"]))
            route_rows = np.repeat(
                np.arange(len(batch)), batch["routes"].value_lengths()
            )
            routes = batch["routes"].flatten()
            start, n_windows, owner, n_shards, n_salts = map(
                np.asarray, routes.flatten()
            )
            windows = concat_ranges(words.bounds[route_rows] + start, n_windows)
            route_idx = np.repeat(np.arange(len(route_rows)), n_windows)
            shard = mix64(owner).view(np.int64)[route_idx]
            if (n_shards > 1).any():
                hashes = ngram_hashes(words.hashes(), words.room(), self.window).view(
                    np.int64
                )
                shard += hashes[windows] % n_shards[route_idx]
            runs = run_starts(route_idx, shard)
            first_word = windows[runs]
            rows = route_rows[route_idx[runs]]
            last_word = (
                first_word + np.diff(runs, append=len(windows)) + self.window - 2
            )
            byte_ranges = zip(
                words.starts[first_word].tolist(), words.ends[last_word].tolist()
            )
            yield pa.record_batch(
                {
                    DOC_KEY: batch[DOC_KEY].take(rows),
                    "start": first_word - words.bounds[rows],
                    "shard": shard[runs],
                    "lanes": n_salts[route_idx[runs]],
                    "passage": [words.data[begin:end] for begin, end in byte_ranges],
                }
            )

    def search(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Find each passage's repeated intervals, for its ``first`` document and ``later`` ones."""
        for shard in rebatch_by_key(batches, "shard", _INDEX_BYTES, "bytes"):
            words = WordSpans.of(shard["passage"].to_pylist())
            symbols = np.insert(words.symbols() + 1, words.bounds[1:], SEPARATOR)
            sizes = words.counts() + 1
            first_ids = shard["first"].to_numpy()
            doc_ranks = np.unique(first_ids, return_inverse=True)[1]
            index = FMIndex(symbols, np.repeat(doc_ranks, sizes), self.window)

            queries = np.append(
                np.arange(len(shard)), np.flatnonzero(first_ids < shard["last"])
            )
            is_later = np.arange(len(queries)) >= len(shard)
            stream = symbols[
                concat_ranges(lengths_to_offsets(sizes)[queries], sizes[queries])
            ]
            repeated = self._repeated(
                index, stream, sizes[queries], doc_ranks[queries] + is_later
            )

            boundaries = np.flatnonzero(np.diff(repeated, prepend=False))
            offsets = lengths_to_offsets(sizes[queries])
            query_idx = np.searchsorted(offsets, boundaries[::2], "right") - 1
            yield pa.record_batch(
                {
                    "digest": shard["digest"].take(queries[query_idx]),
                    "lanes": shard["lanes"].take(queries[query_idx]),
                    "first": first_ids[queries[query_idx]],
                    "later": is_later[query_idx],
                    "low": boundaries[::2] - offsets[query_idx],
                    "high": boundaries[1::2] - offsets[query_idx],
                }
            )

    def cut_out(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Merge each document's repeated intervals into spans and remove them from its text."""
        span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        for batch in text_batches(batches):
            texts = as_bytes(batch["text"])
            words, offsets = WordSpans.of(texts), lengths_to_offsets(
                [len(text) + 1 for text in texts]
            )
            spans = [
                _merge_spans(repeats or []) for repeats in batch["repeats"].to_pylist()
            ]
            for row in np.flatnonzero([len(doc_spans) for doc_spans in spans]):
                low, high = (np.array(spans[row]) + words.bounds[row]).T
                keep_starts = [offsets[row], *words.ends[high - 1]]
                keep_ends = [*words.starts[low], offsets[row + 1] - 1]
                texts[row] = b"".join(
                    words.data[begin:end] for begin, end in zip(keep_starts, keep_ends)
                )
            yield pa.record_batch(
                {
                    "doc_id": batch[DOC_KEY].field("doc_id"),
                    "n_words": words.counts(),
                    "spans": pa.array(spans, span_type),
                    "text": pa.array(texts, pa.binary()).view(pa.string()),
                }
            )

    def _repeated(
        self,
        index: FMIndex,
        stream: np.ndarray,
        sizes: np.ndarray,
        rank_limits: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the symbols covered by a window that occurs in an earlier document.

        Non-overlapping aligned windows are searched first. The rest are searched only if they could
        cover a word not yet matched, so a long duplicate costs one step per word.
        """
        windows = concat_ranges(lengths_to_offsets(sizes)[:-1], sizes - self.window)
        rank_limits = np.repeat(rank_limits, sizes)

        def mark_matches(starts: np.ndarray) -> np.ndarray:
            lengths = index.matching_statistics(
                stream, starts + self.window - 1, rank_limits[starts]
            )
            matches = starts[lengths >= self.window]
            return interval_mask(matches, matches + self.window, len(stream))

        is_aligned = windows % self.window == 0
        repeated = mark_matches(windows[is_aligned])
        rest = windows[~is_aligned]
        cum_unmatched = lengths_to_offsets(~repeated)
        return repeated | mark_matches(
            rest[cum_unmatched[rest] < cum_unmatched[rest + self.window]]
        )


def _merge_spans(repeats: list[dict]) -> list[tuple[int, int]]:
    spans = []
    for low, high in sorted((repeat["low"], repeat["high"]) for repeat in repeats):
        if spans and low <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(high, spans[-1][1])
        else:
            spans.append((low, high))
    return spans
