"""Test tokenization and token file round trips."""

import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from ordermill.llm import queries
from ordermill.llm.token_files import TokenFile, read_token_files, write_token_files
from ordermill.llm.tokens import ID_TYPE, Encoder, tokenize_into_pieces
from tests.llm.corpus import create_test_df, null_first, edge_case_rows, generate_text
from tests.support import assert_same_rows, rows_of

TEXT_FRAGMENTS = [*"a1.'é漢🙂 \n\t\r \u0085 　\x1c", "  ", "'s", "the", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
    min_size=1,
    max_size=5,
)


def serialize_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


@settings(deadline=None, max_examples=500)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_other_tokenizers_fall_back_to_full_text_encoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids, _ = Encoder(spark, path, end_id=49407).encode(pa.array(["Two  Words"]))
    expected = (
        Tokenizer.from_file(path).encode("Two  Words", add_special_tokens=False).ids
    )
    assert ids.tolist() == [*expected, 49407]


def test_invalid_bytes_are_replaced(spark, encoder, plain_ids):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_docs = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert tokenize_into_pieces(
        malformed_docs, encoder, 8
    ).first().ids == serialize_token_ids(plain_ids("a�b"))


def test_token_files_round_trip_all_documents_in_order(
    spark, as_on_a_cluster, encoder, plain_ids, tmp_path
):
    rows = [
        (n * 37 % 101, generate_text(n, n % 40)) for n in range(101)
    ] + edge_case_rows()
    write_token_files(create_test_df(spark, rows), tmp_path.as_uri(), encoder, 16, 4)
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert_same_rows(
        [(row.doc_id, row.ids) for row in actual],
        [(doc_id, serialize_token_ids(plain_ids(text))) for doc_id, text in rows],
    )
    assert [row.doc_id for row in actual] == sorted(
        (doc_id for doc_id, _ in rows), key=null_first
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    files = [TokenFile(str(path)) for path in sorted(tmp_path.glob("*.arrows"))]
    allocated_before = pa.total_allocated_bytes()
    sequences = [file[index] for file in files for index in range(len(file))]
    assert pa.total_allocated_bytes() == allocated_before
    assert len(files) > 1 and {len(ids) for ids, _ in sequences} == {16}
    unmasked = np.concatenate([ids[np.asarray(mask)] for ids, mask in sequences])
    assert serialize_token_ids(unmasked) == b"".join(row.ids for row in actual)


def test_completed_output_is_not_overwritten(spark, encoder, tmp_path):
    write_token_files(create_test_df(spark, [(1, "first")]), str(tmp_path), encoder)
    with pytest.raises(AnalysisException):
        write_token_files(
            create_test_df(spark, [(2, "second")]), str(tmp_path), encoder
        )
    assert rows_of(read_token_files(spark, str(tmp_path)), "doc_id") == [(1,)]


def test_read_raises_after_failed_write(spark, encoder, tmp_path):
    with pytest.raises(Exception, match="ZeroDivisionError"):
        write_token_files(
            create_test_df(spark, [(1, "text")]),
            str(tmp_path),
            encoder,
            sequence_length=0,
        )
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))


def test_query_matches_reference_tokenizer(
    spark, sample_tables, sample_docs, plain_ids
):
    expected, start = [], 0
    for doc_id, text in sorted(sample_docs):
        ids = plain_ids(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(serialize_token_ids(ids))))
        start += len(ids)
    assert rows_of(queries.arrow_token_files(spark, sample_tables)) == expected


def test_handles_empty_input(spark, no_docs, encoder, tmp_path):
    write_token_files(no_docs, str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
