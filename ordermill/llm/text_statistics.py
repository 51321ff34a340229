"""Exact counts over whole texts, and the derived ratios used by quality rules."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.llm.batches import interval_mask, map_texts, segment_sums
from ordermill.llm.words import WHITE_SPACE, WordSpans, as_bytes

REPEAT_WINDOW = 3

_UTF8_CONTINUATION = bytes(range(0x80, 0xC0))
# Maps each character-count statistic to the leading UTF-8 bytes of the characters it counts.
_CHARACTER_CLASSES = {
    "word_chars": bytes(range(256)).translate(None, WHITE_SPACE + _UTF8_CONTINUATION),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
COUNTS = (
    "n_words",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echoes",
)

# Maps each ratio to its (numerator, denominator) columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "echo_share": ("n_echoes", "n_words"),
}


def text_counts(text: Column) -> Column:
    """Return a struct of ``COUNTS`` for a non-null text column.

    ``word_chars`` counts code points in words. Lines are split on line feeds and blank ones are
    ignored; a duplicate line equals an earlier one. ``n_repeat_words`` counts words in trigrams that
    occur more than once in the text, and ``n_echoes`` counts words equal to the previous word.
    """
    return map_texts(
        text, _compute_counts, ", ".join(f"{name} long" for name in COUNTS)
    )


def ratio_columns() -> dict[str, Column]:
    """Return expressions that compute ``RATIOS`` from the count columns, treating 0 / 0 as 0."""
    one = F.lit(1)
    return {
        name: F.col(num) / F.greatest(denom, one)
        for name, (num, denom) in RATIOS.items()
    }


def _compute_counts(texts: pa.Array) -> pa.Array:
    raw = as_bytes(texts)
    words = WordSpans.of(raw)
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in raw]
    )
    counts = {
        name: byte_counts[:, list(codes)].sum(axis=1)
        for name, codes in _CHARACTER_CLASSES.items()
    }
    counts["n_words"] = words.counts()

    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in raw
    ]
    counts["n_lines"] = [len(lines) for lines in lines_by_text]
    counts["n_dup_lines"] = [len(lines) - len(set(lines)) for lines in lines_by_text]

    symbols = words.symbols()
    remaining_words = words.room()
    counts["n_echoes"] = segment_sums(
        (symbols == np.roll(symbols, -1)) & (remaining_words > 1), words.bounds
    )
    repeat_starts = _find_repeated_windows(
        symbols, words.text_numbers(), remaining_words
    )
    in_repeat = interval_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words))
    counts["n_repeat_words"] = segment_sums(in_repeat, words.bounds)
    return pa.StructArray.from_arrays(
        [pa.array(counts[n], pa.int64()) for n in COUNTS], COUNTS
    )


def _find_repeated_windows(
    symbols: np.ndarray, text_indices: np.ndarray, remaining_words: np.ndarray
) -> np.ndarray:
    """Return the start positions of windows that occur more than once in their text.

    Windows are grouped by a prefix that grows one word at a time, and pruned once it is unique.
    """
    starts = np.flatnonzero(remaining_words >= REPEAT_WINDOW)
    group_ids = text_indices[starts]
    for offset in range(REPEAT_WINDOW):
        prefix_keys = group_ids * len(symbols) + symbols[starts + offset]
        _, group_ids, group_sizes = np.unique(
            prefix_keys, return_inverse=True, return_counts=True
        )
        is_duplicate = group_sizes[group_ids] > 1
        starts = starts[is_duplicate]
        group_ids = group_ids[is_duplicate]
    return starts
