"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2020).

A set's hashes are bucketed by their leading bits. Each bucket stores its minimum hash in
floating-point form: the number of leading zeros, and the next few bits. That takes 16 bits where
MinHash takes 64, at the cost of rare collisions, which the estimate corrects for.
"""

import numpy as np

from ordermill.llm.batches import run_starts
from ordermill.llm.words import mix64

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
MAX_RANK = 31
REGISTER_TYPE = np.dtype("<u2")

# Marks a register whose own bucket was empty.
_DENSIFIED_FLAG = 1 << 15
_FRACTION_BITS = 52


def build_sketches(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one row of registers per set. Hashes must be grouped by set, ascending within each."""
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    bucket = (hashes >> 64 - BUCKET_BITS).view(np.int64)
    min_idx = run_starts(set_ids, bucket)
    fraction = (
        hashes[min_idx] << BUCKET_BITS >> 64 - _FRACTION_BITS | 1
    ) / 2.0**_FRACTION_BITS
    significand, exponent = np.frexp(fraction)
    rank = np.minimum(1 - exponent, MAX_RANK)
    mantissa = ((2 * significand - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((len(sizes), BUCKETS), REGISTER_TYPE)
    registers[set_ids[min_idx], bucket[min_idx]] = rank << MANTISSA_BITS | mantissa
    return _densify(registers, sizes > 0)


def estimate_jaccard(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard estimate and the number of buckets used, per pair of non-empty sets."""
    left_occupied = left < _DENSIFIED_FLAG
    matches = np.count_nonzero(left_occupied & (left == right), axis=1)
    num_occupied = np.count_nonzero(left_occupied | (right < _DENSIFIED_FLAG), axis=1)
    return (
        matches - expected_collisions(left_sizes, right_sizes)
    ) / num_occupied, num_occupied


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum is exponentially distributed, and two minima collide if they fall into the
    same mantissa interval, whose width halves with every leading zero.
    """
    left = left_sizes / BUCKETS
    right = right_sizes / BUCKETS
    edges = 0.5 ** np.arange(MAX_RANK + 1)
    per_rank = np.diff(np.exp(-np.outer(left + right, edges)), axis=1) @ edges[1:]
    return BUCKETS * left * right / (left + right) * per_rank / 2**MANTISSA_BITS


def _densify(registers: np.ndarray, is_nonempty: np.ndarray) -> np.ndarray:
    """Fill empty registers from other buckets, using the same probe sequence for all sets.

    Otherwise, LSH bands of small sets would match just because they are empty (Shrivastava, 2017).
    """
    hashes = mix64(np.arange(2 * BUCKETS)).reshape(2, BUCKETS)
    permutation = np.argsort(hashes[0])
    stride = (hashes[1] % BUCKETS | 1).view(np.int64)
    dense = registers.copy()
    row, bucket = np.nonzero((registers == 0) & is_nonempty[:, None])
    probe = bucket
    while len(row):
        probe = (probe + stride[bucket]) % BUCKETS
        candidates = registers[row, permutation[probe]]
        found = candidates > 0
        dense[row[found], bucket[found]] = candidates[found] | _DENSIFIED_FLAG
        row = row[~found]
        bucket = bucket[~found]
        probe = probe[~found]
    return dense
