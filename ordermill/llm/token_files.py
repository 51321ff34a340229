"""Read and write token ids as Arrow IPC stream files of fixed-length sequences.

Documents are concatenated in ascending ``doc_id`` order and may span sequences. Each row of a file
is one sequence:

* ``input_ids``: a fixed-size list of 16-bit token ids, or 32-bit ids for a larger vocabulary;
* ``attention_mask``: a fixed-size list of booleans, false only for padding at the end of a file;
* ``doc_ids`` and ``doc_ends``: the documents ending in the sequence and their exclusive end offsets.

The files are uncompressed and use a fixed batch size, so a trainer can memory-map them for
zero-copy random access. The Parquet table ``manifest`` lists the files in order. It is written
last, so a directory without it is incomplete.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm.batches import to_binary_array, text_batches
from ordermill.llm.documents import doc_id, sanitized_text
from ordermill.llm.packing import SEQUENCE_LENGTH
from ordermill.llm.tokens import BATCH_BYTES, ID_TYPE, Encoder
from ordermill.sources.workspace import exists

_MANIFEST_SCHEMA = "file string, n_documents long, n_sequences long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    encoder: Encoder,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_batch: int = 256,
) -> None:
    """Tokenize documents and write one file per ``doc_id`` range to a directory shared by executors.

    Null or empty text produces only the end token. Null ids sort first, ties are broken by text
    hash, and duplicate rows are preserved. Other columns are ignored. Empty input produces an empty
    manifest. Fails if the directory already contains a manifest.

    Each file is renamed into place once complete, and task retries are idempotent.
    """
    storage_dtype = np.dtype("<u2") if encoder.largest_id < 1 << 16 else ID_TYPE

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (batch["doc_id"], *encoder.encode(batch["text"]))
            for batch in text_batches(batches, BATCH_BYTES)
        )
        packed = _iter_sequence_batches(
            encoded, sequence_length, sequences_per_batch, storage_dtype
        )
        if (first := next(packed, None)) is not None:
            filename = f"tokens-{TaskContext.get().partitionId():08d}.arrows"
            stats = _write_file(
                f"{output_dir}/{filename}", first.schema, chain([first], packed)
            )
            yield pa.RecordBatch.from_pylist([{"file": filename, **stats}])

    # Including the source partition id lets many identical rows be split across range partitions.
    sort_keys = ["doc_id", "text_hash", "origin"]
    texts = docs.select(
        doc_id(),
        sanitized_text(),
        F.xxhash64("text").alias("text_hash"),
        F.spark_partition_id().alias("origin"),
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_texts.select("doc_id", "text").mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    ).write.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    if not exists(spark, f"{input_dir}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"{input_dir} holds no finished token files")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_system, path = _resolve_filesystem(f"{input_dir}/{entry['file']}")
            with file_system.open_input_stream(path) as source:
                yield from _documents(pa.ipc.open_stream(source), entry["start"])

    # The manifest has only one row per write task, so an unpartitioned window is safe.
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    preceding = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select(
        "file", F.zeroifnull(F.sum("n_tokens").over(preceding)).alias("start")
    )
    partitioned_files = files.repartition(max(manifest.count(), 1))
    return partitioned_files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random access to the sequences in a local token file, for use in a training data loader."""

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(path)))
        self._length = sum(map(len, self._batches))

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views of the memory-mapped file."""
        batch_index, row = divmod(range(self._length)[index], len(self._batches[0]))
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    if location.startswith("file:") or "://" not in location:
        return LocalFileSystem(), location.removeprefix("file:").replace("///", "/", 1)
    return FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _write_file(
    location: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> dict:
    file_system, path = _resolve_filesystem(location)
    temp_path = f"{path}.{uuid.uuid4().hex}.unfinished"
    stats = {"n_documents": 0, "n_sequences": 0, "n_tokens": 0}
    with file_system.open_output_stream(temp_path) as sink:
        with pa.ipc.new_stream(sink, schema) as writer:
            for batch in batches:
                writer.write_batch(batch)
                stats["n_documents"] += len(batch["doc_ids"].values)
                stats["n_sequences"] += len(batch)
                stats["n_tokens"] += batch["attention_mask"].values.true_count
    file_system.move(temp_path, path)
    return stats


def _iter_sequence_batches(
    encoded: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    sequence_length: int,
    sequences_per_batch: int,
    storage_dtype: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Pack tokenized documents into batches of sequences. Only the last batch may be partial."""
    batch_tokens = sequence_length * sequences_per_batch
    ids = np.empty(0, storage_dtype)
    ends = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for new_doc_ids, new_ids, offsets in encoded:
        ends = np.concatenate([ends, len(ids) + offsets[1:]])
        ids = np.concatenate([ids, new_ids.astype(storage_dtype)])
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
        while len(ids) >= batch_tokens:
            n_docs = np.searchsorted(ends, batch_tokens, "right")
            yield _build_sequence_batch(
                ids[:batch_tokens], ends[:n_docs], doc_ids[:n_docs], sequence_length
            )
            ids = ids[batch_tokens:]
            ends = ends[n_docs:] - batch_tokens
            doc_ids = doc_ids[n_docs:]
    if len(ids):
        yield _build_sequence_batch(ids, ends, doc_ids, sequence_length)


def _build_sequence_batch(
    ids: np.ndarray, ends: np.ndarray, doc_ids: pa.Array, sequence_length: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % sequence_length))
    mask = np.arange(len(padded)) < len(ids)
    offsets = np.searchsorted(
        ends, np.arange(0, len(padded) + 1, sequence_length), "right"
    ).astype(np.int32)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, sequence_length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, sequence_length),
            "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(
                offsets, ((ends - 1) % sequence_length + 1).astype(np.int32)
            ),
        }
    )


def _documents(
    batches: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    """Unpack a file's sequences into documents, beginning at global token offset ``start``."""
    remainder = np.empty(0, ID_TYPE)
    for batch in batches:
        sequences = batch["input_ids"]
        doc_ends = batch["doc_ends"]
        unpadded = sequences.flatten().filter(batch["attention_mask"].flatten())
        ids = np.concatenate([remainder, unpadded.to_numpy()])
        row_starts = (
            doc_ends.value_parent_indices().to_numpy() * sequences.type.list_size
        )
        offsets = np.append(
            0, len(remainder) + row_starts + doc_ends.flatten().to_numpy()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
        )
        remainder = ids[offsets[-1] :]
        start = start + offsets[-1]
