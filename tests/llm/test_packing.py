import random
import zlib
from itertools import accumulate, groupby
from math import ceil

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermill.llm import queries
from ordermill.llm.packing import best_fit, pack_pieces, build_sequences
from ordermill.llm.tokens import tokenize_into_pieces
from tests.llm.corpus import create_test_df, edge_case_rows, generate_text
from tests.llm.test_tokens import serialize_token_ids
from tests.support import assert_same_rows, rows_of

LENGTH_SCHEMA = "doc_id long, length long"


def count_valid_sequences(placements: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the count."""
    sorted_rows = sorted(
        placements, key=lambda row: (row.sequence_id, row.offset, row.length or 0)
    )
    groups = [
        list(group) for _, group in groupby(sorted_rows, lambda row: row.sequence_id)
    ]
    for group in groups:
        *offsets, total = 0, *accumulate(row.length or 0 for row in group)
        assert [row.offset for row in group] == offsets and total <= capacity
    return len(groups)


def generate_reference_chunks(rows: list[tuple], plain_ids, chunk_size: int):
    for doc_id, text in rows:
        ids = plain_ids(text)
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -chunk_size))):
            start = max(end - chunk_size, 0)
            yield doc_id, chunk_index, start, end - start, serialize_token_ids(
                ids[start:end]
            )


@given(st.lists(st.integers(1, 20)))
def test_best_fit_selects_fullest_bin_with_enough_capacity(lengths):
    bin_loads = {}
    for length, bin_id, offset in zip(lengths, *best_fit(lengths, 20)):
        assert offset == bin_loads.get(bin_id, 0)
        assert offset == max(
            (load for load in bin_loads.values() if load + length <= 20), default=0
        )
        bin_loads[bin_id] = offset + length


def test_merging_underfilled_bins_gives_near_optimal_packing(spark, as_on_a_cluster):
    rng = random.Random(0)
    rows = [(n, min(ceil(rng.expovariate(1 / 25)), 100)) for n in range(3_000)]
    pieces = spark.createDataFrame(rows, LENGTH_SCHEMA)
    lower_bound = sum(size for _, size in rows) / 100
    merged = pack_pieces(pieces, 100, leaf_items=50, fan_in=4).collect()
    unmerged = pack_pieces(pieces, 100, leaf_items=50, nearly_full=0).collect()
    assert_same_rows([row[:2] for row in merged], rows)
    assert (
        count_valid_sequences(merged, 100)
        < 1.02 * lower_bound
        < count_valid_sequences(unmerged, 100)
    )


def test_sequences_follow_the_given_order(spark):
    pieces = spark.range(1_000).selectExpr("id AS doc_id", "1 + id * 7 % 10 AS length")
    placements = pack_pieces(
        pieces, 20, order=F.col("doc_id"), leaf_items=100, nearly_full=0
    )
    assert all(abs(row.sequence_id - row.doc_id) <= 100 for row in placements.collect())


def test_edge_case_documents_round_trip_through_packing(spark, encoder, plain_ids):
    rows = [
        (n, "a" + " a" * (n - 2)) for n in (63, 64, 65, 128, 129)
    ] + edge_case_rows()
    rows += [(1_000 + n, generate_text(n, n)) for n in range(30)]
    placements = pack_pieces(
        tokenize_into_pieces(create_test_df(spark, rows), encoder, 64),
        64,
        leaf_items=2_000,
    )
    sequences = dict(build_sequences(placements).select("sequence_id", "ids").collect())
    columns = "doc_id", "piece", "start", "length", "sequence_id", "offset"
    actual = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in placements.select(*columns).collect()
    ]
    assert_same_rows(actual, generate_reference_chunks(rows, plain_ids, 64))
    assert count_valid_sequences(placements.collect(), 64) == len(sequences)
    assert rows_of(placements.select("row", "item", "bin").distinct()) == [
        ("extra",) * 3
    ]


def test_query_padding_overhead_is_below_one_percent(
    spark, sample_tables, sample_docs, plain_ids
):
    placements = queries.best_fit_packing(spark, sample_tables).collect()
    expected = [
        (*row, zlib.crc32(ids))
        for *row, ids in generate_reference_chunks(sample_docs, plain_ids, 2048)
    ]
    assert_same_rows([row[:5] for row in placements], expected)
    assert (
        count_valid_sequences(placements, 2048)
        < 1.01 * sum(row.length for row in placements) / 2048
    )


def test_accepts_null_and_zero_lengths_and_rejects_oversized_pieces(spark):
    placements = pack_pieces(
        spark.createDataFrame([(1, None), (2, 0), (3, 8)], LENGTH_SCHEMA), 8
    ).collect()
    assert len(placements) == 3 and count_valid_sequences(placements, 8) == 1
    with pytest.raises(ValueError, match="fits no sequence"):
        pack_pieces(spark.createDataFrame([(1, 9)], LENGTH_SCHEMA), 8)


def test_handles_empty_input(no_docs, encoder):
    assert pack_pieces(tokenize_into_pieces(no_docs, encoder, 64), 64).isEmpty()
