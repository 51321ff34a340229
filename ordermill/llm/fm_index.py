"""An FM-index (Ferragina and Manzini, 2000) over one shard's words, with vectorized search.

Neither the text nor its suffix array is stored. The Burrows-Wheeler transform and each suffix's
document ID are stored in wavelet trees, which take two bits per symbol per level.
"""

import numpy as np

from ordermill.llm.batches import lengths_to_offsets

SEPARATOR = 0

_SEARCH_BATCH_SIZE = 8_192


class WaveletTree:
    """A sequence of small integers stored as one bit vector per level (wavelet matrix layout).

    Each level is stored in 64-bit blocks: the low 32 bits hold the data, and the high 32 bits hold
    the number of set bits in all preceding blocks.
    """

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(values.max()).bit_length())):
            is_one = (values >> bit & 1).astype(bool)
            padded = np.pad(is_one, (0, 32 - len(values) % 32))
            words = np.packbits(padded, bitorder="little").view("<u4")
            ones = lengths_to_offsets(np.bitwise_count(words))
            self._levels.append((bit, ones[:-1] << 32 | words, len(values) - ones[-1]))
            values = np.concatenate([values[~is_one], values[is_one]])

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each value's rank (occurrences before its position) plus a per-value offset."""
        for bit, blocks, num_zeros in self._levels:
            rank1 = _rank1(blocks, positions)
            positions = np.where(
                values >> bit & 1, num_zeros + rank1, positions - rank1
            )
        return positions

    def minimum(self, bounds: np.ndarray) -> np.ndarray:
        """Return the minimum of each range. ``bounds`` is a row of starts and a row of ends."""
        minima = np.zeros(bounds.shape[1], np.int64)
        for _, blocks, num_zeros in self._levels:
            rank1 = _rank1(blocks, bounds)
            rank0 = bounds - rank1
            all_ones = rank0[0] == rank0[1]
            bounds = np.where(all_ones, num_zeros + rank1, rank0)
            minima = 2 * minima + all_ones
        return minima


class FMIndex:
    """Finds substrings of up to ``depth`` symbols and the first document that contains them.

    ``symbols`` are positive, with a ``SEPARATOR`` after each passage; ``doc_ids`` holds each
    symbol's document ID. Suffixes only need to be sorted up to the search depth.
    """

    def __init__(self, symbols: np.ndarray, doc_ids: np.ndarray, depth: int):
        ranks, sorted_depth = symbols, 1
        while sorted_depth < depth:
            pairs = ranks * (ranks.max() + 1) + np.roll(ranks, -sorted_depth)
            ranks = np.unique(pairs, return_inverse=True)[1]
            sorted_depth = 2 * sorted_depth
        suffix_array = np.argsort(ranks)
        self._size, self._depth = len(symbols), depth
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        self._documents = WaveletTree(doc_ids[suffix_array])
        symbol_offsets = lengths_to_offsets(np.bincount(symbols))[:-1]
        alphabet = np.arange(len(symbol_offsets))
        self._shifts = symbol_offsets - self._preceding.descend(
            alphabet, np.zeros_like(alphabet)
        )

    def matching_statistics(
        self, query: np.ndarray, ends: np.ndarray, doc_id_limits: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match ending at each of ``ends`` in ``query``.

        Only documents with IDs below ``doc_id_limits`` count, and lengths are capped at the index
        depth. The query must use the index's alphabet and end with a separator.
        """
        lengths = np.zeros(len(ends), np.int64)
        for active in np.array_split(
            np.arange(len(ends)), 1 + len(ends) // _SEARCH_BATCH_SIZE
        ):
            bounds = np.repeat([[0], [self._size]], len(active), axis=1)
            for match_length in range(self._depth):
                symbol = query[ends[active] - match_length]
                bounds = self._shifts[symbol] + self._preceding.descend(symbol, bounds)
                found = (symbol != SEPARATOR) & (bounds[0] < bounds[1])
                found &= self._documents.minimum(bounds) < doc_id_limits[active]
                active = active[found]
                bounds = bounds.compress(found, axis=1)
                lengths[active] += 1
        return lengths


def _rank1(blocks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    block = blocks[positions >> 5]
    return (block >> 32) + np.bitwise_count(block & (1 << (positions & 31)) - 1)
