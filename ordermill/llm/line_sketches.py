"""Sketches of the character n-grams in each segment of a line.

A few edits shift an n-gram only slightly, so similar lines share n-grams in corresponding segments.
Unrelated lines share n-grams at arbitrary positions, so far fewer fall in the same segment.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from ordermill.llm.batches import lengths_to_offsets
from ordermill.llm.words import mix64

KINDS = 32

_MULTIPLIER = np.uint32(0x9E3779B1)
_PADDING_LENGTH = 12
# UTF-8 continuation bytes are the smallest values when read as signed integers.
_MAX_CONTINUATION_BYTE = 0xBF - 256


class SegmentedLines:
    """A batch of similar-length lines, each padded at both ends and split into equal segments.

    A character is represented by its last UTF-8 byte, so equal n-grams always have equal hashes.
    N-grams can be up to eight characters long.
    """

    def __init__(self, lines: pa.Array, lengths: np.ndarray, num_segments: int):
        padding = pa.scalar("\0" * _PADDING_LENGTH, lines.type)
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(lines)], lines), padding
        )[0]
        padded = b"".join(
            [
                bytes(_PADDING_LENGTH),
                joined.as_buffer(),
                bytes(lengths.max() + _PADDING_LENGTH),
            ]
        )
        data = np.frombuffer(padded, np.int8)
        self._symbols = data[:-1][data[1:] > _MAX_CONTINUATION_BYTE]
        self._lengths = lengths
        self._parts = num_segments

    def minima(self, ngram_size: int, num_registers: int, seed: int) -> np.ndarray:
        """Return a column of 16-bit MinHash registers per line, interleaved by segment."""
        ngrams = self._grams(ngram_size)
        num_perms = num_registers // self._parts // 2
        multipliers = (
            mix64(np.arange(num_perms) + seed * num_perms).astype(np.uint32) | 1
        )
        if len(ngrams) > 8 * ngrams.shape[1]:
            # NumPy reduces a few long columns faster if each is contiguous in memory.
            ngrams = np.asfortranarray(ngrams)
        # Each permutation yields two registers: its minimum and its maximum.
        extrema = np.empty((num_perms, 2, ngrams.shape[1]), np.uint32)
        permuted = np.empty_like(ngrams)
        for multiplier, (mins, maxes) in zip(multipliers, extrema):
            np.minimum.reduce(np.multiply(ngrams, multiplier, out=permuted), out=mins)
            np.maximum.reduce(permuted, out=maxes)
        by_segment = (
            extrema.astype(np.uint16)
            .reshape(2 * num_perms, -1, self._parts)
            .transpose(0, 2, 1)
        )
        return by_segment.reshape(num_registers, -1)

    def bitmaps(self, ngram_size: int, num_words: int) -> np.ndarray:
        """Return a row of 64-bit words per line, with a bit set for each n-gram of each segment."""
        ngrams = self._grams(ngram_size)
        bits = 64 * num_words // self._parts
        flags = np.zeros(ngrams.shape[1] * bits, bool)
        flags[
            ngrams // np.uint32(2**32 // bits + 1) + np.arange(0, len(flags), bits)
        ] = True
        return np.packbits(flags).view(np.uint64).reshape(-1, num_words)

    def character_counts(self) -> np.ndarray:
        """Return a character histogram with ``KINDS`` buckets for each line, one row per line."""
        padded_lengths = self._lengths + _PADDING_LENGTH
        offsets = np.repeat(np.arange(len(padded_lengths)) * KINDS, padded_lengths)
        counts = np.bincount(
            offsets + self._symbols[: len(offsets)] % KINDS,
            None,
            len(padded_lengths) * KINDS,
        )
        counts[::KINDS] -= _PADDING_LENGTH
        return counts.reshape(-1, KINDS)

    def _grams(self, ngram_size: int) -> np.ndarray:
        """Return a column of n-gram hashes per segment, padded by repeating its first hash."""
        # An n-gram that is mostly padding would be shared by all lines that start or end alike.
        pad_width = np.maximum(1, ngram_size - self._lengths)
        starts = (
            lengths_to_offsets(self._lengths + _PADDING_LENGTH)[:-1]
            + _PADDING_LENGTH
            - pad_width
        )
        counts = self._lengths + 2 * pad_width - ngram_size + 1
        bounds = (
            starts[:, None]
            + counts[:, None] * np.arange(self._parts + 1) // self._parts
        )
        sizes = np.maximum(bounds[:, 1:] - bounds[:, :-1], 1).ravel()
        min_size, max_size = sizes.min(), sizes.max()
        windows = sliding_window_view(self._symbols, max_size + max(ngram_size, 4) - 1)
        ngrams = _hash_byte_ngrams(windows[bounds[:, :-1].ravel()], ngram_size)
        ngrams[min_size:] = np.where(
            np.arange(min_size, max_size)[:, None] < sizes, ngrams[min_size:], ngrams[0]
        )
        return ngrams


def _hash_byte_ngrams(windows: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every ``ngram_size`` consecutive bytes, returning one column per input row."""
    count, length = windows.shape
    four_grams = np.ndarray(
        (length - 3, count), "<u4", windows, strides=(1, length)
    ).copy()
    if ngram_size > 4:
        hashes = four_grams[: 4 - ngram_size] * _MULTIPLIER
        hashes += four_grams[ngram_size - 4 :]
    else:
        hashes = np.bitwise_and(four_grams, 256**ngram_size - 1, out=four_grams)
    hashes *= _MULTIPLIER
    hashes ^= hashes >> 16
    return hashes
