"""Tokenize full texts using a ``tokenizers`` file.

In DataFrames, token ids are stored as a binary column of little-endian unsigned 32-bit integers.
"""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ordermill.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    text_batches,
)
from ordermill.llm.documents import sanitized_text
from ordermill.llm.words import as_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
BATCH_BYTES = 8 << 20
# A task clears its token id cache once it exceeds this many distinct words.
MAX_CACHED_WORDS = 750_000

_PIECE_SCHEMA = "piece int, start long, length long, ids binary"


class Encoder:
    """Encodes texts without adding special tokens, then appends ``end_id`` to each.

    ``path`` defaults to the 50k byte-level vocabulary in the ``TOKENIZER_DIR`` directory.
    The tokenizer is loaded on the driver and broadcast to the executors.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, end_id: int = 0):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._token_bytes = spark.sparkContext.broadcast(_bytes_per_token(tokenizer))
        self._forget_words()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text."""
        use_cache = self._token_bytes.value is not None
        ids, offsets = (
            self._encode_words(texts) if use_cache else self._encode_texts(texts)
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(self._ids(text.as_py()), ID_TYPE) for text in texts]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each distinct word once. Matches ``_encode_texts`` but is several times faster."""
        words, text_offsets = _pretokenize(texts)
        cache_indices = self._learn_words(words)
        starts = self._word_bounds[cache_indices]
        lengths = np.diff(self._word_bounds)[cache_indices]
        chunks = (slice(i, i + 20_000) for i in range(0, len(words) + 1, 20_000))
        ids = np.concatenate(
            [
                self._word_ids[concat_ranges(starts[chunk], lengths[chunk])]
                for chunk in chunks
            ]
        )
        return ids, lengths_to_offsets(lengths)[text_offsets]

    def _learn_words(self, words: pa.Array) -> np.ndarray:
        """Encode and cache unseen words, and return the cache index of every input word."""
        if len(self._words) > MAX_CACHED_WORDS:
            self._forget_words()
        n_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words, new_words = dict_array.dictionary, dict_array.dictionary[n_cached:]
        word_batches = (
            new_words[i : i + 256].to_pylist() for i in range(0, len(new_words), 256)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, word_batches)), ID_TYPE)
        # Find each word's last token by aligning cumulative token and word byte lengths.
        word_ends = np.cumsum(pc.binary_length(new_words))
        token_ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes.value[ids]), word_ends
        )
        self._word_bounds = np.append(
            self._word_bounds, np.int32(len(self._word_ids) + token_ends)
        )
        self._word_ids = np.append(self._word_ids, ids)
        return dict_array.indices.to_numpy()[n_cached:]

    def _forget_words(self) -> None:
        self._words = pa.array([], pa.string())
        self._word_ids, self._word_bounds = np.empty(0, ID_TYPE), np.zeros(1, np.int32)

    def _ids(self, text: str | list[str]) -> list[int]:
        (encoding,) = self._tokenizer.value.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return encoding.ids


def tokenize_into_pieces(
    docs: DataFrame, encoder: Encoder, max_length: int
) -> DataFrame:
    """Replace ``text`` with its token ids, split into pieces of at most ``max_length`` tokens.

    Only longer documents are split. The first piece holds the remainder and all others are full.
    Each row has ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids``; these overwrite columns of the same name, and all other columns are passed through.
    Null or empty text produces only the end token. Duplicate rows and rows with a null id are
    encoded as usual, and empty input produces no rows.
    """
    piece_schema = StructType.fromDDL(_PIECE_SCHEMA)
    texts = docs.drop(*piece_schema.names).withColumn("text", sanitized_text())

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            full_pieces, first_end = np.divmod(np.diff(offsets) - 1, max_length)
            row_indices = np.repeat(np.arange(len(batch)), full_pieces + 1)
            piece_indices = concat_ranges(np.zeros_like(full_pieces), full_pieces + 1)
            end = first_end[row_indices] + 1 + piece_indices * max_length
            start = np.maximum(end - max_length, 0)
            passthrough = batch.drop_columns(["text"]).take(row_indices)
            yield pa.record_batch(
                {
                    **dict(zip(passthrough.column_names, passthrough.columns)),
                    "piece": piece_indices.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": to_binary_array(ids, lengths_to_offsets(end - start)),
                }
            )

    return texts.mapInArrow(
        tokenize_partition, StructType([*texts.drop("text").schema, *piece_schema])
    )


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, or None if words cannot safely be encoded independently."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )
    if not is_plain_byte_level:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int32
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at a subset of the boundaries that no byte-level token can span.

    Splits occur before a period or comma that follows a lowercase ASCII letter, and before a space
    or line feed that follows printable ASCII or U+00C0 to U+07FF, a range with no whitespace.
    """
    raw_texts = as_bytes(texts)
    text_offsets = lengths_to_offsets([len(text) for text in raw_texts])
    data = np.frombuffer(b"".join(raw_texts), np.uint8)
    is_printable = (data > 0x20) & (data < 0x7F)
    is_printable[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_printable[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    is_boundary[1:-1] |= (data[:-1] - ord("a") < 26) & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_offsets).view(pa.string()), np.searchsorted(
        word_offsets, text_offsets
    )
