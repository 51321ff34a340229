"""Vectorized word splitting and n-gram hashing for batches of texts.

Words are delimited by spaces and the ASCII control characters from tab to carriage return.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from ordermill.llm.batches import lengths_to_offsets, concat_ranges, run_starts

WHITE_SPACE = b" \t\n\v\f\r"
# Maps each byte value to a character class. A word is a run of bytes of the same nonzero class.
NON_WHITE_SPACE_TABLE = bytes(byte not in WHITE_SPACE for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit integers bijectively to pseudorandom unsigned integers using SplitMix64."""
    mixed = values.view(np.uint64) + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian integer."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


@dataclass(frozen=True)
class WordSpans:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` starts at word index ``bounds[t]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], class_table: bytes = NON_WHITE_SPACE_TABLE) -> Self:
        data = b" ".join([*texts, b""])
        byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
        run_offsets = run_starts(byte_classes)
        word_runs = np.flatnonzero(byte_classes[run_offsets])
        starts = run_offsets[word_runs]
        bounds = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        return cls(data, starts, run_offsets[word_runs + 1], bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def room(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self))

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the words. The codes are only comparable within this batch."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        words = gaps_and_words.take(np.arange(1, 2 * len(self), 2))
        return words.dictionary_encode().indices.to_numpy().astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        lengths = self.ends - self.starts
        block_counts = (lengths + 7) // 8
        block_indices = concat_ranges(np.zeros_like(block_counts), block_counts)
        offsets = np.repeat(self.starts, block_counts) + 8 * block_indices
        excess_bytes = np.maximum(offsets + 8 - np.repeat(self.ends, block_counts), 0)
        values = sliding_uint64(self.data)[offsets] << (8 * excess_bytes).view(
            np.uint64
        )
        mixed = mix64(values + block_indices.view(np.uint64) * _GOLDEN_GAMMA)
        return np.add.reduceat(
            mixed, lengths_to_offsets(block_counts)[:-1]
        ) + lengths.view(np.uint64)


def ngram_hashes(
    word_hashes: np.ndarray, remaining_words: np.ndarray, n: int
) -> np.ndarray:
    """Hash the n-gram starting at each word, truncated at the end of its text."""
    combined = word_hashes.copy()
    for offset in range(1, n):
        combined *= _GOLDEN_GAMMA
        combined[:-offset] += word_hashes[offset:] * (
            remaining_words[:-offset] > offset
        )
    return mix64(combined)
