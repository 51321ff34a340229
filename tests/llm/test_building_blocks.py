"""Test the utilities shared by several operators against reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm.batches import text_slices, rebatch_by_key
from ordermill.llm.components import connected_components
from ordermill.llm.tiles import SLICE, WHOLE, assign_tiles
from ordermill.llm.words import WordSpans, ngram_hashes
from ordermill.sources.workspace import materialize
from tests.llm.corpus import find_connected_components, split_words

TEXTS = st.lists(st.text("ab \t\n\x0b\x00\x1c é", max_size=40), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_word_spans_and_hashes_match_reference(texts):
    spans = WordSpans.of([text.encode() for text in texts])
    words_per_text = [split_words(text) for text in texts]
    expected = [word for words in words_per_text for word in words]
    assert [
        spans.data[start:end].decode() for start, end in zip(spans.starts, spans.ends)
    ] == expected
    assert spans.counts().tolist() == [len(words) for words in words_per_text]

    trigrams = [
        tuple(words[i : i + 3]) for words in words_per_text for i in range(len(words))
    ]
    trigram_hashes = ngram_hashes(spans.hashes(), spans.room(), 3)
    for ids, values in (
        (spans.symbols(), expected),
        (spans.hashes(), expected),
        (trigram_hashes, trigrams),
    ):
        assert len(set(ids)) == len(set(values)) == len(set(zip(ids, values)))


def test_text_slices_respect_size_limit_without_splitting_long_text():
    texts = pa.array(["ab", "cd", "x" * 9, "", "efg", "hi"])
    assert list(text_slices(texts, 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 9)), st.integers(1, 5), st.integers(1, 8))
def test_rebatching_keeps_each_key_in_one_batch(keys, batch_rows, target_rows):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(table.to_batches(batch_rows), "key", target_rows)
    ]
    assert sum(batches, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))
    assert all(len(batch) - batch.count(batch[-1]) < target_rows for batch in batches)


@pytest.mark.parametrize("links_per_task", [400, 100_000])
def test_connected_components_of_path_star_and_random_graphs(
    spark, scratch, links_per_task
):
    rng = random.Random(1)
    edges = [(node, node + 20) for node in range(600)]
    edges += [(-1, node) for node in range(1000, 1600)]
    edges += [
        (rng.randrange(2000, 3000), rng.randrange(2000, 3000)) for _ in range(600)
    ]
    edges_df = materialize(
        spark.createDataFrame(edges, "node long, partner long"), scratch
    )
    actual = defaultdict(set)
    for node, root in connected_components(edges_df, scratch, links_per_task).collect():
        actual[root].add(node)
    expected = find_connected_components(np.unique(edges).tolist(), edges)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )


@pytest.fixture
def members(spark):
    """Build three buckets: 0 is oversized and label-skewed, 1 has a single label, 2 is small."""
    rows = [(0, node, max(node, 299)) for node in range(330)]
    rows += [(1, node, 299) for node in range(100)] + [
        (2, node, node) for node in (400, 401)
    ]
    return spark.createDataFrame(rows, "bucket long, node long, label long")


def test_tiles_cover_each_cross_label_pair_exactly_once(members, scratch):
    rows = assign_tiles(members, 20, scratch).collect()
    pair_counts = Counter()
    for _, tile in groupby(rows, lambda row: row.tile):
        for a, b in combinations(tile, 2):
            if a.label != b.label and (a.side == WHOLE or a.side != b.side):
                pair_counts[min(a.node, b.node), max(a.node, b.node)] += 1
    expected = [(a, b) for a, b in combinations(range(330), 2) if b > 299] + [
        (400, 401)
    ]
    assert pair_counts == Counter(expected)
    assert max(Counter(row.tile for row in rows).values()) < 60
    assert len(rows) < 4 * 330


def test_tile_row_order_is_independent_of_input_order(members, scratch):
    reversed_members = members.sparkSession.createDataFrame(
        members.collect()[::-1], members.schema
    )
    assert (
        assign_tiles(reversed_members, 20, scratch).collect()
        == assign_tiles(members, 20, scratch).collect()
    )


def test_slices_are_flagged_and_do_not_replicate_rows(members, scratch):
    rows = assign_tiles(members, 20, scratch, complete=False).collect()
    assert Counter(row.side for row in rows) == {SLICE: 430, WHOLE: 2}
    assert max(Counter(row.tile for row in rows).values()) < 40
