"""Shuffle lines in compressed chunks to the tasks that compare them.

Two lines are compared in the length class of the longer one, so a line is sent to every class from
its own to that of its longest possible match. Lines with the same class range are chunked together:
one compressed row for hundreds of lines takes less than half the space of one row per line.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from math import ceil, comb
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_intdigest

from ordermill.llm.batches import lengths_to_offsets, run_starts

CHUNK_SCHEMA = "first_class long, last_class long, load double, lines binary"
CLASSES_PER_DOUBLING = 2

# Search memory per line: the overhead on top of its text, and the total for a typical line.
_SKETCH_BYTES = 344
_TYPICAL_LINE_BYTES = 864


def length_classes(lengths: np.ndarray) -> np.ndarray:
    return np.floor(CLASSES_PER_DOUBLING * np.log2(lengths)).astype(np.int64)


def build_line_chunks(
    lines: list[bytes], occurrences: pa.Array, min_similarity: float
) -> pa.RecordBatch:
    """Compress non-empty UTF-8 lines into chunks, listing their occurrences in ``places``."""
    lengths = np.array([len(line.decode()) for line in lines])
    first_class = length_classes(lengths)
    last_class = length_classes(np.floor(lengths / max(min_similarity, 1e-9) + 1e-6))
    order = np.lexsort([last_class, first_class])
    starts = run_starts(first_class[order], last_class[order])
    groups = [
        dict.fromkeys(lines[i] for i in rows) for rows in np.split(order, starts[1:])
    ]
    memory_bytes = [
        sum(map(len, group)) + _SKETCH_BYTES * len(group) for group in groups
    ]
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.record_batch(
        {
            "first_class": first_class[order[starts]],
            "last_class": last_class[order[starts]],
            "load": np.array(memory_bytes) / _TYPICAL_LINE_BYTES,
            "lines": [compress(b"\n".join(group)) for group in groups],
            "places": pa.ListArray.from_arrays(
                [*starts, len(order)], occurrences.take(order)
            ),
        }
    )


def partition_into_tiles(chunks: DataFrame, block_size: int) -> DataFrame:
    """Return ``tile``, ``length_class`` and ``lines`` of materialized chunks, partitioned by tile.

    Each tile is one partition and holds two blocks of about ``block_size`` typical lines. A class
    that needs more blocks gets a tile per pair of blocks, so every pair of its lines shares a tile.
    """
    target_class = F.explode(F.sequence("first_class", "last_class"))
    exploded = chunks.select(target_class.alias("length_class"), "load", "lines")
    # There are only a few dozen classes to collect. Schedule the largest first to avoid stragglers.
    loads = exploded.groupBy("length_class").sum("load").collect()
    loads.sort(key=itemgetter(1), reverse=True)
    block_counts = [max(2, ceil(load / block_size)) for _, load in loads]
    *tile_offsets, num_tiles = accumulate(
        (comb(count, 2) for count in block_counts), initial=0
    )

    def lookup_by_class(values: list[int]) -> Column:
        arrays = (
            F.lit(items).cast("array<long>")
            for items in ([c for c, _ in loads], values)
        )
        return F.map_from_arrays(*arrays)[F.col("length_class")]

    num_blocks = lookup_by_class(block_counts)
    bucketed = exploded.withColumn("own", F.pmod(F.xxhash64("lines"), num_blocks))
    block_pairs = bucketed.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    low = F.least("own", "other")
    high = F.greatest("own", "other")
    tile = (lookup_by_class(tile_offsets) + high * (high - 1) / 2 + low).cast("int")
    tiled = block_pairs.filter("own <> other").select(
        tile.alias("tile"), "length_class", "lines"
    )
    return tiled.repartitionById(max(num_tiles, 1), "tile")


def read_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array]]:
    """Yield the length class and distinct lines of a partition's tile, if it has one."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for length_class, chunks in groupby(rows, itemgetter("length_class")):
        yield length_class, _distinct_lines(chunk["lines"] for chunk in chunks)


def _distinct_lines(chunks: Iterable[bytes]) -> pa.Array:
    seen, data, sizes = set(), bytearray(), []
    for chunk in chunks:
        lines = zstandard.decompress(chunk).split(b"\n")
        digests = list(map(xxh3_128_intdigest, lines))
        new_lines = [line for line, digest in zip(lines, digests) if digest not in seen]
        seen.update(digests)
        data += b"".join(new_lines)
        sizes.append(np.fromiter(map(len, new_lines), np.int64))
    offsets = lengths_to_offsets(np.concatenate(sizes))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
