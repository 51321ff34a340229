"""64-bit SimHash fingerprints (Charikar, 2002) and the pigeonhole blocks used as join keys.

When split into ``n`` blocks, two fingerprints within Hamming distance ``d`` match in at least
``n - d`` blocks (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007).
"""

from collections.abc import Sequence
from itertools import batched, combinations

import numpy as np

from ordermill.llm.batches import run_starts
from ordermill.llm.words import sliding_uint64, mix64

BITS = 64
GRAM_BYTES = 5

# Sized so that the n-grams of a batch of typical lines fit in the CPU cache.
_LINE_BATCH_SIZE = 100
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def compute_simhashes(lines: Sequence[bytes]) -> np.ndarray:
    """Return the bitwise majority of the distinct n-gram hashes of each line, padded at both ends."""
    return np.concatenate(
        [_simhash_batch(batch) for batch in batched(lines, _LINE_BATCH_SIZE)]
    )


def _simhash_batch(lines: Sequence[bytes]) -> np.ndarray:
    padding = bytes(GRAM_BYTES - 1)
    gram_mask = np.uint64((1 << 8 * GRAM_BYTES) - 1)
    line_tags = np.arange(len(lines), dtype=np.uint64) << 8 * GRAM_BYTES
    tagged_grams = sliding_uint64(padding.join([b"", *lines])) & gram_mask
    tagged_grams |= np.repeat(line_tags, [len(padding) + len(line) for line in lines])
    tagged_grams.sort()
    distinct_grams = tagged_grams[run_starts(tagged_grams)]
    hashes = mix64(distinct_grams & gram_mask)
    line_starts = np.searchsorted(distinct_grams, line_tags)

    # Count eight bit positions at once, one per byte lane. Chunks of up to 255 n-grams avoid overflow.
    chunk_starts = np.union1d(line_starts, np.arange(0, len(hashes), 255))
    lanes = [
        np.add.reduceat(hashes >> bit & _LOW_BIT_OF_EACH_BYTE, chunk_starts)
        for bit in range(8)
    ]
    chunk_counts = np.column_stack(lanes).view(np.uint8).astype(np.int32)
    bit_counts = np.add.reduceat(
        chunk_counts, np.searchsorted(chunk_starts, line_starts)
    )
    majority = 2 * bit_counts > np.diff(line_starts, append=len(hashes))[:, None]
    return np.packbits(majority).view(np.int64)


def pigeonhole_masks(
    max_distance: int, key_bits: float, interleaved: bool = False
) -> np.ndarray:
    """Return bit masks such that fingerprints within ``max_distance`` match under at least one.

    Uses the fewest masks that each cover ``key_bits``, capped at half the fingerprint width.
    Interleaved blocks cut across contiguous ones, so the two layouts can be applied in sequence.
    """
    n_blocks = max_distance + 1
    while BITS * (n_blocks - max_distance) / n_blocks < min(key_bits, BITS / 2):
        n_blocks += 1
    blocks = [0] * n_blocks
    for bit in range(BITS):
        blocks[bit % n_blocks if interleaved else bit * n_blocks // BITS] |= 1 << bit
    return np.array(
        [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)],
        np.uint64,
    )
