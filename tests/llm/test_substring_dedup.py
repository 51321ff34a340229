import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import queries
from ordermill.llm.fm_index import FMIndex, WaveletTree
from ordermill.llm.substring_dedup import remove_repeated_passages
from tests import support
from tests.llm.corpus import (
    edited,
    create_test_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, get_final_plan, measured, rows_of

PASSAGES = st.lists(
    st.lists(st.integers(1, 3), min_size=1, max_size=30), min_size=1, max_size=5
)


def brute_force_dedup(rows: list[tuple], window: int = 13) -> list[tuple]:
    """Return each row's ID, word count, removed word count and retained text."""
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]

    def enumerate_ngrams(doc_id, words):
        return (
            enumerate(zip(*(words[pos:] for pos in range(window))))
            if doc_id is not None
            else ()
        )

    min_doc_ids, results = {}, []
    for doc_id, words in tokenized_docs:
        for _, ngram in enumerate_ngrams(doc_id, words):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, words in tokenized_docs:
        starts = [
            pos
            for pos, ngram in enumerate_ngrams(doc_id, words)
            if min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {pos + offset for pos in starts for offset in range(window)}
        retained_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), retained_text))
    return results


def report(deduplicated) -> list[tuple]:
    return [
        (
            doc_id,
            n_words,
            sum(end - start for start, end in spans),
            " ".join(split_words(text)),
        )
        for doc_id, n_words, spans, text in deduplicated.collect()
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=100))
def test_wavelet_tree_rank_and_range_minimum_queries(values):
    array = np.array(values)
    positions = np.arange(len(values))
    tree = WaveletTree(array)
    ranks = tree.descend(array, positions + 1) - tree.descend(array, 0 * positions)
    assert ranks.tolist() == [
        values[: pos + 1].count(value) for pos, value in enumerate(values)
    ]
    minima = tree.minimum(np.stack([positions // 2, positions + 1]))
    assert minima.tolist() == [min(values[pos // 2 : pos + 1]) for pos in positions]


@settings(deadline=None)
@given(
    PASSAGES, st.lists(st.integers(1, 3), min_size=1, max_size=30), st.integers(0, 5)
)
def test_matching_statistics_match_brute_force(passages, query, query_doc_id):
    passages = [*passages, [3]]
    symbols = np.concatenate([[*passage, 0] for passage in passages])
    doc_ids = np.repeat(
        np.arange(len(passages)), [len(passage) + 1 for passage in passages]
    )
    ends = np.arange(len(query))
    match_lengths = FMIndex(symbols, doc_ids, 6).matching_statistics(
        np.array([*query, 0]), ends, np.full(len(ends), query_doc_id)
    )
    earlier_passages = b"\0".join(map(bytes, passages[:query_doc_id]))
    assert match_lengths.tolist() == [
        max(
            n
            for n in range(min(end + 1, 6) + 1)
            if bytes(query[end + 1 - n : end + 1]) in earlier_passages
        )
        for end in ends
    ]


@pytest.mark.parametrize(
    "shard_words", [1_500_000, 500], ids=["whole shards", "split shards"]
)
def test_substring_dedup_matches_brute_force(spark, as_on_a_cluster, shard_words):
    passage = generate_text(0, 70)
    rng = random.Random(0)
    rows = [
        (
            n,
            f"{generate_text(n, n % 20)}\n{edited(passage, n, n % 3)}\t{generate_text(-n, 9)}",
        )
        for n in range(150)
    ]
    rows += [(200 + n, " ".join(rng.choices("ab", k=60))) for n in range(60)]
    rows += edge_case_rows() + [
        (None, passage),
        (9100, edited(generate_text(9005, 70_000), 1, 500)),
    ]
    deduplicated = remove_repeated_passages(
        create_test_df(spark, rows), shard_words=shard_words
    )
    assert_same_rows(report(deduplicated), brute_force_dedup(rows))


def test_query_matches_brute_force(spark, sample_tables, sample_docs):
    expected = [
        (*row, sha256(retained_text.encode()).hexdigest())
        for *row, retained_text in brute_force_dedup(sample_docs)
    ]
    assert_same_rows(queries.substring_dedup(spark, sample_tables).collect(), expected)


def test_preserves_surrounding_text_and_repeats_within_a_document(spark):
    rows = [(1, "a b c a b c"), (2, "x\na  b\tc y A b c"), (3, "b c y"), (4, "a b")]
    deduplicated = remove_repeated_passages(create_test_df(spark, rows), window=3)
    assert rows_of(deduplicated, "doc_id", "spans", "text") == [
        (1, [], "a b c a b c"),
        (2, [(1, 4)], "x\n y A b c"),
        (3, [(0, 3)], ""),
        (4, [], "a b"),
    ]


def test_text_is_shuffled_once(spark, as_on_a_cluster, sample_tables):
    plan = get_final_plan(queries.substring_dedup(spark, sample_tables))
    assert plan.count("ReadSchema: struct<doc_id:bigint,text:string>") == 1


def test_large_duplicate_group_has_bounded_shuffle_and_skew(
    spark, as_on_a_cluster, tmp_path
):
    n_copies, n_words = 1_500, 150
    duplicate_text = generate_text(-1, n_words)
    rows = [
        (n, generate_text(n, 14) if n % 3 else duplicate_text)
        for n in range(3 * n_copies)
    ]
    docs = create_test_df(spark, rows)
    with support.settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        with measured(spark, tmp_path / "log") as metrics:
            actual = report(remove_repeated_passages(docs, shard_words=200))
    assert_same_rows(actual, brute_force_dedup(rows))
    assert max(metrics.shuffled.values()) < n_copies * n_words / 3
    assert metrics.largest_task_share(min_rows=n_copies) < 0.3


def test_handles_empty_input(no_docs):
    assert remove_repeated_passages(no_docs).isEmpty()
