"""Link lines by edit similarity, using MinHash LSH calibrated to the threshold.

Two lines are co-located, with their texts, in the length class of the longer one. They are compared
if the MinHash sketches of their character n-grams match in a band. Bands are sized for a hard case:
a pair exactly at the threshold, with single-character edits at random positions. Word-level edits
change fewer n-grams, so those pairs are almost always found.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice, pairwise
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from ordermill.llm.batches import lengths_to_offsets, concat_ranges, run_starts
from ordermill.llm.components import union_sets
from ordermill.llm.edit_distance import (
    MIN_VECTORIZED_PAIRS,
    pairs_within_edits,
    within_edits,
)
from ordermill.llm.line_parcels import (
    CLASSES_PER_DOUBLING,
    partition_into_tiles,
    length_classes,
    read_tiles,
)
from ordermill.llm.line_sketches import KINDS, SegmentedLines
from ordermill.llm.words import mix64

# Use the widest bands for which this many reach the target recall on an average hard-case pair.
BANDS = 640
# N-gram size by minimum line length. Longer lines share more short n-grams by chance.
GRAM_SIZES = {0: 2, 23: 3, 46: 4, 91: 6, 128: 7, 512: 8}
BITMAP_GRAM_SIZES = {0: 2, 23: 3, 128: 4, 362: 5, 1024: 6}

# Only one sketch per line is held in memory at a time.
_SKETCHES, _REGISTERS = 2, 96
_MAX_BANDS = 3 * BANDS // _SKETCHES
_MIN_SEGMENT_LENGTH = 16
# Up to this length, character counts alone filter out most unrelated pairs.
_COUNTED_LENGTH = 128
# Measured on lines with typos: the fraction of intact n-grams that stay in their segment, and the
# variance of their count relative to independent draws.
_STAYING, _DISPERSION = 0.97, 0.6
_CHARACTERS_PER_BATCH = 1 << 16
_KEYS_PER_BATCH = 1 << 18
_WORDS_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 3_000
_CHARACTERS_PER_PAIR_BATCH = 1 << 21
_MAX_PENDING_PAIRS = 20_000
_LONG_RUN = 200
# Pair count at which a row becomes hot, and the cap on hot rows. Their bit matrix takes 32 MB.
_CROWDED_FROM, _CROWDED_ROWS = 64, 1 << 14
_MULTIPLIER = np.uint32(0x9E3779B1)

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchPlan:
    """Search parameters for one length class. ``bands`` holds each band's registers, per sketch."""

    parts: int
    gram_size: int
    bands: np.ndarray
    bitmap_gram_size: int
    bitmap_words: int
    min_overlap: float


@dataclass(frozen=True)
class LineSimilarity:
    """Match lines for which 1 - edit distance / longer length is at least ``min_similarity``.

    A hard-case pair shares a band with theoretical probability ``recall``, and its bitmap overlap
    may fall short by ``sigmas`` standard errors. ``tile_size`` controls how the search is
    partitioned and never affects recall.
    """

    min_similarity: float
    recall: float
    tile_size: int
    sigmas: float = 3

    def links(self, parcels: DataFrame) -> DataFrame:
        """Return enough (digest, other) edges to connect each group of lines in stored parcels."""
        tiles = partition_into_tiles(parcels, self.tile_size)
        return tiles.mapInArrow(self._link_tiles, "digest binary, other binary")

    def allowed_edits(self, lengths: np.ndarray) -> np.ndarray:
        return ((1 - self.min_similarity) * lengths + 1e-9).astype(np.int32)

    def calibrate(self, length: int) -> SearchPlan:
        """Build the search plan for the length class that starts at ``length``."""
        similarity = self.min_similarity
        widths = np.arange(1, 9)
        for gram_size in range(_gram_size_for_length(GRAM_SIZES, length), 0, -1):
            jaccard = _jaccard_from_overlap(similarity**gram_size)
            if width := widths[(1 - jaccard**widths) ** BANDS <= 1 - self.recall].max(
                initial=0
            ):
                break
        # Edits at both ends shift the whole line. This must not lose more n-grams than the hard case.
        shift = (1 - similarity) / 2
        max_loss = 1 - similarity**gram_size
        feasible = (
            n
            for n in (4, 2)
            if n * _MIN_SEGMENT_LENGTH <= length and n * shift <= max_loss
        )
        n_segments = next(feasible, 1)

        n_bands = self._bands_per_sketch(gram_size, width, length)
        bands = _sample_bands(n_bands, width, n_segments)

        bitmap_gram_size = min(
            gram_size, _gram_size_for_length(BITMAP_GRAM_SIZES, length)
        )
        n_words = max(8, min(16, length // 20), length // 32)
        intact = similarity**bitmap_gram_size
        std_error = sqrt(
            _DISPERSION * intact * (1 - intact) / length + 1 / (64 * n_words)
        )
        # Long lines repeat n-grams, so their overlap varies more than chance alone predicts.
        min_overlap = min(_STAYING * intact - self.sigmas * std_error, 0.55 * intact)
        return SearchPlan(
            n_segments, gram_size, bands, bitmap_gram_size, n_words, min_overlap
        )

    def _bands_per_sketch(self, gram_size: int, width: int, length: int) -> int:
        """Return the band count needed for ``recall``, allowing for variance in register matches."""
        jaccard = _jaccard_from_overlap(_STAYING * self.min_similarity**gram_size)
        # One edit changes many long n-grams at once, so their count varies more.
        dispersion = _DISPERSION * max(1, gram_size / 5)
        var_scale = 1 / (_SKETCHES * _REGISTERS) + dispersion / max(
            length, 4 * _MIN_SEGMENT_LENGTH
        )
        z_scores = np.linspace(-4, 4, 33)
        band_counts = np.arange(1, _MAX_BANDS)
        match_probs = np.clip(
            jaccard + z_scores * sqrt(jaccard * (1 - jaccard) * var_scale), 0, 1
        )
        miss_probs = (1 - match_probs**width) ** (_SKETCHES * band_counts[:, None])
        miss_rates = np.average(miss_probs, axis=1, weights=np.exp(-(z_scores**2) / 2))
        return int(band_counts[miss_rates <= 1 - self.recall].min(initial=_MAX_BANDS))

    def _link_tiles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Link each group as a path in digest order, so that task retries emit the same edges."""
        for length_class, texts in read_tiles(batches):
            if len(texts) > 1:
                groups = _TileSearch(texts, length_class, self).groups()
                lines = texts.cast(pa.large_binary())
                paths = (
                    sorted(xxh3_128_digest(lines[i].as_py()) for i in g) for g in groups
                )
                if edges := [edge for path in paths for edge in pairwise(path)]:
                    yield pa.record_batch(
                        list(map(list, zip(*edges))), ["digest", "other"]
                    )


class _SeenPairCache:
    """Lossy cache of the row pairs already seen in a tile. Evicted pairs are simply retested.

    Lines that quote the same passage all collide with each other in many bands. That many pairs
    would thrash a hash table, so pairs of these hot rows are tracked in a bit matrix.
    """

    def __init__(self, n_rows: int):
        self._recent = np.full(1 << 20, -1)
        self._pairs_of = np.zeros(n_rows, np.int64)
        # Each row's index in the bit matrix. Non-hot rows share index 0, whose bits are never set.
        self._seats = np.zeros(n_rows, np.int32)
        self._taken = 0
        matrix_size = min(n_rows, _CROWDED_ROWS) + 1
        self._bits = np.zeros((matrix_size, ceil(matrix_size / 8)), np.uint8)

    def in_crowd(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return whether each pair was seen after both rows became hot. The arrays may broadcast."""
        return self._bits.take(self._byte(a, b)) & self._bit(b) > 0

    def add(self, longer: np.ndarray, shorter: np.ndarray) -> Pairs:
        """Add pairs to the cache and return those that were not already in it."""
        pair_ids = (longer * len(self._seats) + shorter)[
            ~self.in_crowd(longer, shorter)
        ]
        slots = mix64(pair_ids) % len(self._recent)
        unseen = np.divmod(
            np.unique(pair_ids[self._recent[slots] != pair_ids]), len(self._seats)
        )
        self._recent[slots] = pair_ids
        self._seat(np.concatenate(unseen))
        endpoints = np.stack(np.divmod(pair_ids, len(self._seats)))
        endpoints = endpoints[:, self._seats[endpoints].all(axis=0)]
        for a, b in endpoints, endpoints[::-1]:
            np.bitwise_or.at(self._bits.ravel(), self._byte(a, b), self._bit(b))
        return unseen

    def _seat(self, rows: np.ndarray) -> None:
        np.add.at(self._pairs_of, rows, 1)
        new_hot = np.unique(
            rows[(self._pairs_of[rows] >= _CROWDED_FROM) & (self._seats[rows] == 0)]
        )
        new_hot = new_hot[: _CROWDED_ROWS - self._taken]
        self._seats[new_hot] = self._taken + 1 + np.arange(len(new_hot))
        self._taken += len(new_hot)

    def _byte(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self._seats[a] * self._bits.shape[1] + (self._seats[b] >> 3)

    def _bit(self, rows: np.ndarray) -> np.ndarray:
        return (1 << (self._seats[rows] & 7)).astype(np.uint8)


class _TileSearch:
    """Similarity search within one tile. Rows index the tile's lines by ascending length."""

    def __init__(self, texts: pa.Array, length_class: int, matcher: LineSimilarity):
        lengths = pc.utf8_length(texts).to_numpy()
        self._texts = texts
        self._order = np.argsort(lengths)
        self._lengths = lengths = lengths[self._order]
        self._allowed = matcher.allowed_edits(lengths)
        self._first_partner = np.searchsorted(lengths, lengths - self._allowed).astype(
            np.int32
        )
        # Skip pairs whose lines are both from lower length classes, as they are compared there.
        self._first_partner[length_classes(lengths) < length_class] = len(lengths)
        self._search = plan = matcher.calibrate(
            ceil(2 ** (length_class / CLASSES_PER_DOUBLING))
        )
        self._bitmaps = np.empty((len(texts), plan.bitmap_words), np.uint64)
        self._bits_set = np.empty(len(texts), np.float32)
        self._registers = np.empty((_REGISTERS, len(texts)), np.uint16)
        self._counts = np.empty(
            (len(texts), KINDS * (lengths[-1] <= _COUNTED_LENGTH)), np.uint8
        )
        for rows, lines in self._parted():
            if self._counts.size:
                self._counts[rows] = lines.character_counts()
            self._bitmaps[rows] = lines.bitmaps(
                plan.bitmap_gram_size, plan.bitmap_words
            )
            self._bits_set[rows] = _count_bits(self._bitmaps[rows])
            self._registers[:, rows] = lines.minima(plan.gram_size, _REGISTERS, 0)
        self._root = np.arange(len(texts), dtype=np.int32)
        self._met = _SeenPairCache(len(texts))

    def groups(self) -> Iterable[list[int]]:
        """Return each group of two or more lines as indices into the input texts."""
        # The first bands find most edges, and confirming them early prunes later candidates.
        band_keys, n_extra = self._band_keys(), 0
        for keys in band_keys:
            key_batches = chain([keys], islice(band_keys, n_extra))
            for longer, shorter in _rebatch_pairs(
                self._candidates(key_batches), _MAX_PENDING_PAIRS
            ):
                self._confirm(longer, shorter)
            n_extra = 3 * n_extra + 2
        groups, order = {}, self._order
        rows = np.flatnonzero(self._root != np.arange(len(order)))
        for line, root in zip(order[rows].tolist(), order[self._root[rows]].tolist()):
            groups.setdefault(root, [root]).append(line)
        return groups.values()

    def _lines(self, rows: np.ndarray | slice) -> list[str]:
        return (
            self._texts.take(self._order[rows]).to_numpy(zero_copy_only=False).tolist()
        )

    def _parted(self) -> Iterator[tuple[slice, SegmentedLines]]:
        starts = run_starts(np.cumsum(self._lengths) // _CHARACTERS_PER_BATCH)
        for rows in map(slice, starts, [*starts[1:], None]):
            lines = self._texts.take(self._order[rows])
            yield rows, SegmentedLines(lines, self._lengths[rows], self._search.parts)

    def _band_keys(self) -> Iterator[np.ndarray]:
        """Yield the LSH keys of all rows, band by band. Small tiles batch several bands together."""
        registers = self._registers
        batch_size = max(1, _KEYS_PER_BATCH // len(self._order))
        salts = mix64(np.arange(batch_size)).astype(np.uint32)[:, None] | 1
        for seed, bands in enumerate(self._search.bands):
            for rows, lines in self._parted() if seed else ():
                registers[:, rows] = lines.minima(
                    self._search.gram_size, _REGISTERS, seed
                )
            for batch in np.split(bands, range(batch_size, len(bands), batch_size)):
                keys = registers[batch[:, 0]] * salts[: len(batch)]
                for register_ids in batch.T[1:]:
                    keys += registers[register_ids]
                    keys *= _MULTIPLIER
                yield keys

    def _candidates(self, band_keys: Iterable[np.ndarray]) -> Iterator[Pairs]:
        """Yield the (longer, shorter) pairs that pass the band, length and bitmap filters."""
        popcounts = self._bits_set
        min_overlap = self._search.min_overlap
        for keys in band_keys:
            for a, b in _rebatch_pairs(self._open_pairs(keys), _WORDS_PER_BATCH // 2):
                bits_a = popcounts.take(a)
                bits_b = popcounts.take(b)
                baseline = bits_a * bits_b / (64 * self._search.bitmap_words)
                threshold = baseline + min_overlap * (
                    np.minimum(bits_a, bits_b) - baseline
                )
                candidates = np.flatnonzero(self._shared_bits(a, b) >= threshold)
                if self._counts.size:
                    candidates = candidates[
                        self._counts_allow(a[candidates], b[candidates])
                    ]
                if len(
                    candidates := candidates[
                        self._root[a[candidates]] != self._root[b[candidates]]
                    ]
                ):
                    yield self._met.add(a[candidates], b[candidates])

    def _counts_allow(self, longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Apply a lossless count filter: each surplus character in the longer line needs an edit."""
        shared = _row_sums(
            np.minimum(self._counts.take(longer, 0), self._counts.take(shorter, 0))
        )
        return self._lengths[longer] - shared <= self._allowed[longer]

    def _shared_bits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        shared = np.empty(len(a), np.float32)
        batch_size = max(1, _WORDS_PER_BATCH // self._search.bitmap_words)
        for start in range(0, len(a), batch_size):
            intersection = self._bitmaps.take(a[start : start + batch_size], 0)
            intersection &= self._bitmaps.take(b[start : start + batch_size], 0)
            shared[start : start + batch_size] = _count_bits(intersection)
        return shared

    def _open_pairs(self, keys: np.ndarray) -> Iterator[Pairs]:
        """Yield length-compatible pairs that share a key, skipping most already connected ones."""
        rows, run_keys = _find_duplicate_keys(keys)
        long_run_idx = np.flatnonzero(run_keys[_LONG_RUN:] == run_keys[:-_LONG_RUN])
        same_as_prev = np.append(False, run_keys[1:] == run_keys[:-1])
        for start in long_run_idx[run_starts(run_keys[long_run_idx])]:
            run = slice(start, np.searchsorted(run_keys, run_keys[start], "right"))
            same_as_prev[run] = False
            yield from self._pairs_of_long_run(rows[run])
        packed = run_keys + rows
        probes = np.flatnonzero(same_as_prev)
        lower_bounds = run_keys.take(probes) + self._first_partner.take(
            rows.take(probes)
        )
        in_range = np.flatnonzero(packed.take(probes - 1) >= lower_bounds)
        probes = probes.take(in_range)
        lower_bounds = lower_bounds.take(in_range)
        starts = probes - 1
        multi_match = np.flatnonzero(packed.take(probes - 2) >= lower_bounds)
        starts[multi_match] = np.searchsorted(packed, lower_bounds.take(multi_match))
        # A row's candidate range excludes the immediately preceding rows of its own group.
        longer = rows.take(probes)
        connected = self._root.take(longer) == self._root.take(rows.take(probes - 1))
        continues_group = connected & (np.diff(probes, prepend=-1) == 1)
        ends = np.maximum.accumulate(np.where(continues_group, 0, probes - connected))
        counts = np.maximum(ends - starts, 0)
        batch_starts = run_starts(np.cumsum(counts) // _WORDS_PER_BATCH)
        for batch in map(slice, batch_starts, [*batch_starts[1:], None]):
            yield longer[batch].repeat(counts[batch]), rows.take(
                concat_ranges(starts[batch], counts[batch])
            )

    def _pairs_of_long_run(self, rows: np.ndarray) -> Iterator[Pairs]:
        """Repeatedly pair pivot rows from outside the run's main group with the rest, then drop them.

        Stops once the remaining rows form one group, so many similar lines need few iterations.
        """
        while len(rows) > 1:
            roots = self._root[rows]
            non_main = np.flatnonzero(roots != np.sort(roots)[len(roots) // 2])
            if not len(pivot_idx := non_main[: max(1, _WORDS_PER_BATCH // len(rows))]):
                return
            rank = np.full(len(rows), len(pivot_idx))
            rank[pivot_idx] = np.arange(len(pivot_idx))
            pivots, min_rows = rows[pivot_idx, None], self._first_partner[rows]
            mask = np.where(
                rows < pivots, rows >= min_rows[pivot_idx, None], pivots >= min_rows
            )
            mask &= (rank > rank[pivot_idx, None]) & ~self._met.in_crowd(pivots, rows)
            left, right = (
                np.broadcast_to(side, mask.shape)[mask] for side in (pivots, rows)
            )
            yield np.maximum(left, right), np.minimum(left, right)
            rows = np.delete(rows, pivot_idx)

    def _confirm(self, longer: np.ndarray, shorter: np.ndarray) -> None:
        """Union the groups of pairs that are within the allowed edit distance.

        One pair per line is verified first. Among similar lines, that connects most other pairs.
        """
        root = self._root
        is_first = np.zeros(len(longer), bool)
        is_first[
            np.unique(np.maximum(root[longer], root[shorter]), return_index=True)[1]
        ] = True
        batch_size = min(
            _PAIRS_PER_BATCH, ceil(_CHARACTERS_PER_PAIR_BATCH / self._lengths[-1])
        )
        for pending in np.flatnonzero(is_first), np.flatnonzero(~is_first):
            pending = pending[np.argsort(longer[pending])]
            while len(
                pending := pending[root[longer[pending]] != root[shorter[pending]]]
            ):
                batch = pending[:batch_size]
                pending = pending[batch_size:]
                batch = batch[self._are_similar(longer[batch], shorter[batch])]
                union_sets(root, longer[batch], shorter[batch])

    def _are_similar(self, longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        max_edits = self._allowed[longer]
        if len(longer) < MIN_VECTORIZED_PAIRS:
            results = map(
                within_edits,
                self._lines(longer),
                self._lines(shorter),
                max_edits.tolist(),
            )
            return np.fromiter(results, bool)
        rows, inverse = np.unique(
            np.concatenate([longer, shorter]), return_inverse=True
        )
        return pairs_within_edits(self._lines(rows), *inverse.reshape(2, -1), max_edits)


def _gram_size_for_length(sizes: dict[int, int], length: int) -> int:
    return max(size for min_length, size in sizes.items() if min_length <= length)


def _jaccard_from_overlap(overlap: float) -> float:
    return overlap / (2 - overlap)


def _sample_bands(n_bands: int, width: int, n_segments: int) -> np.ndarray:
    """Sample registers for ``n_bands`` bands per sketch, across as many segments as possible.

    One common word can determine several registers of its segment, so unrelated lines match on two
    registers far more often within a segment than across segments. Similar lines match throughout.
    """
    draws = mix64(
        np.arange(_SKETCHES * n_bands * (n_segments + _REGISTERS // n_segments))
    )
    segments, registers = map(
        np.argsort,
        np.split(draws.reshape(_SKETCHES, n_bands, -1), [n_segments], axis=2),
    )
    return (
        registers[:, :, :width] * n_segments
        + segments[:, :, np.arange(width) % n_segments]
    )


def _count_bits(rows: np.ndarray) -> np.ndarray:
    return _row_sums(np.bitwise_count(rows))


def _row_sums(rows: np.ndarray) -> np.ndarray:
    return rows.astype(np.float32) @ np.ones(rows.shape[1], np.float32)


def _rebatch_pairs(pairs: Iterable[Pairs], size: int) -> Iterator[Pairs]:
    """Regroup pairs into batches of ``size`` to ``2 * size``. The last batch may be smaller."""
    buffer, count = [], 0
    for batch in pairs:
        if len(batch[0]):
            buffer.append(batch)
            count += len(batch[0])
        if count >= size:
            sides = (
                np.array_split(np.concatenate(side), count // size)
                for side in zip(*buffer)
            )
            yield from zip(*sides)
            buffer, count = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _find_duplicate_keys(keys: np.ndarray) -> Pairs:
    """Return (rows, keys << 32) for all duplicate 32-bit keys, sorted by key and then by row."""
    packed = np.empty(keys.shape, np.int64)
    same_as_prev = np.zeros(keys.size + 1, bool)
    for start in range(0, keys.shape[1], _WORDS_PER_BATCH):
        batch = packed[:, start : start + _WORDS_PER_BATCH]
        batch[:] = keys[:, start : start + _WORDS_PER_BATCH]
        batch <<= 32
        batch |= np.arange(start, start + batch.shape[1])
    (packed := packed.ravel()).sort()
    for start in range(0, len(packed), _WORDS_PER_BATCH):
        batch = packed[start : start + _WORDS_PER_BATCH + 1] >> 32
        np.equal(
            batch[1:], batch[:-1], out=same_as_prev[start + 1 : start + len(batch)]
        )
    packed = packed.take(np.flatnonzero(same_as_prev[1:] | same_as_prev[:-1]))
    rows = packed & 0xFFFFFFFF
    return rows, packed - rows
