"""Arrow and NumPy helpers that bound per-task memory regardless of partition size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Small enough that the intermediate arrays for one slice of text fit in the CPU cache.
MAX_TEXT_BYTES = 1 << 18
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Spark's default batches are up to twenty times larger, and each core holds several copies.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, "3m")


def text_slices(texts: pa.Array, max_bytes: int = MAX_TEXT_BYTES) -> Iterator[slice]:
    """Yield row slices with at most ``max_bytes`` of text. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_TEXT_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column, which must not contain nulls."""
    for batch in batches:
        yield from (batch[rows] for rows in text_slices(batch["text"], max_bytes))


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to slices of non-null text in an Arrow UDF. Other columns stay in the JVM."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[rows]) for rows in text_slices(texts)])

    return F.arrow_udf(apply, return_type)(text)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
    key: str,
    target_size: int = 1,
    weight_col: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` so that no key spans two batches.

    A batch ends at the first key boundary once it reaches ``target_size``, measured as the row
    count or, if given, the sum of ``weight_col``.
    """
    buffer, buffer_size, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        starts = run_starts(keys)[int(keys[0] == last_key) :]
        offsets = (
            lengths_to_offsets(batch[weight_col].to_numpy())
            if weight_col
            else np.arange(len(batch) + 1)
        )
        start_offsets, cursor = offsets[starts], 0
        while (
            i := np.searchsorted(
                start_offsets, offsets[cursor] + target_size - buffer_size
            )
        ) < len(starts):
            yield pa.concat_batches([*buffer, batch[cursor : starts[i]]])
            buffer, buffer_size, cursor = [], 0, starts[i]
        buffer.append(batch[cursor:])
        buffer_size = buffer_size + offsets[-1] - offsets[cursor]
        last_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values between consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the indices covered by any half-open interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the values between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
