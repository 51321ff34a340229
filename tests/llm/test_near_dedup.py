from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from ordermill.llm import documents, linking, queries
from ordermill.llm.hyperminhash import (
    BUCKETS,
    expected_collisions,
    estimate_jaccard,
    build_sketches,
)
from ordermill.llm.near_dedup import (
    JaccardSimilarity,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    edited,
    create_test_df,
    find_connected_components,
    null_first,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, rows_of

REPORT_COLUMNS = "doc.doc_id", "n_shingles", "keeper.doc_id"


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    """Return each row's ID, shingle count and canonical ID using exact Jaccard similarity."""
    sets, inverted_index = [], defaultdict(list)
    for row_index, (_, text) in enumerate(rows):
        words = [word.encode().lower() for word in split_words(text)]
        sets.append(
            {
                tuple(words[pos : pos + 5])
                for pos in range(max(len(words) - 4, bool(words)))
            }
        )
        for shingle in sets[-1]:
            inverted_index[shingle].append(row_index)
    intersection_sizes = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in intersection_sizes.items()
        if 4 * n >= 3 * (len(sets[a]) + len(sets[b]) - n)
    ]
    groups = find_connected_components(range(len(rows)), edges)
    canonical_ids = [
        min((rows[member][0] for member in group), key=null_first)
        for group in groups.values()
    ]
    return [
        (row[0], len(shingles), canonical_id)
        for row, shingles, canonical_id in zip(rows, sets, canonical_ids)
    ]


def sketches(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.full(len(sets), sets.shape[1])
    return build_sketches(np.sort(sets).ravel(), sizes), sizes


@pytest.mark.parametrize("size", [7, 70, 700, 7_000])
def test_jaccard_estimate_and_candidate_recall_at_threshold(size):
    hashes = np.random.default_rng(size).integers(
        0, 2**64, (500, size * 8 // 7), np.uint64
    )
    left = sketches(hashes[:, :size])
    right = sketches(hashes[:, -size:])
    method = JaccardSimilarity()
    assert estimate_jaccard(*left, *right)[0].mean() == pytest.approx(0.75, abs=0.01)
    bucket_matches = (left[0] == right[0])[:, : BUCKETS - BUCKETS % method.band_width]
    shares_band = (
        bucket_matches.reshape(500, -1, method.band_width).all(axis=2).any(axis=1)
    )
    assert shares_band[method.close(left, right)[0]].sum() >= 0.99 * 500


def test_random_collisions_match_expected_count():
    hashes = np.random.default_rng(0).integers(0, 2**64, (2, 8_000, 600), np.uint64)
    (left, sizes), (right, _) = map(sketches, hashes)
    estimate, used_buckets = estimate_jaccard(left, sizes, right, sizes)
    expected = expected_collisions(sizes, sizes)
    assert (estimate * used_buckets + expected).mean() == pytest.approx(
        expected[0], rel=0.2
    )


@pytest.mark.parametrize(
    "tile_size", [2_000, 15], ids=["whole buckets", "crowded buckets"]
)
def test_groups_match_brute_force(spark, as_on_a_cluster, monkeypatch, tile_size):
    monkeypatch.setattr(linking, "TEXT_BLOCK_BYTES", 2_000 * tile_size)
    monkeypatch.setattr(documents, "MAX_BROADCAST_KEYS", tile_size)
    rows = [(n, edited(generate_text(0, 150), n, n % 7)) for n in range(200)]
    rows += [
        (300 + n, " ".join(generate_text(1, 400).split()[8 * n :][:100]))
        for n in range(30)
    ]
    rows += [
        (400 + n, f"{generate_text(2, 60)} {generate_text(400 + n, 5 + n)}")
        for n in range(40)
    ]
    rows += [
        (500, "Two Words"),
        (501, "two\twords"),
        (502, "É"),
        (503, "é"),
        *edge_case_rows(),
    ]
    result = find_near_duplicate_groups(
        create_test_df(spark, rows), JaccardSimilarity(tile_size=tile_size)
    )
    assert_same_rows(rows_of(result, *REPORT_COLUMNS), brute_force_dedup(rows))


def test_query_matches_brute_force(spark, sample_tables, sample_docs):
    expected = [(*row, row[0] == row[2]) for row in brute_force_dedup(sample_docs)]
    assert_same_rows(
        queries.minhash_near_dedup(spark, sample_tables).collect(), expected
    )


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(3, 104).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:79])), (3, " ".join(words[26:]))]
    result = find_near_duplicate_groups(create_test_df(spark, rows))
    assert rows_of(result, *REPORT_COLUMNS) == [(1, 100, 1), (2, 75, 1), (3, 74, 3)]


@pytest.mark.parametrize("families", [1, 2])
def test_large_group_needs_at_most_two_comparisons_per_document(
    spark, monkeypatch, families
):
    original_confirm = linking._confirm
    pair_counts = []

    def count_and_confirm(candidates, *args):
        pair_counts.append(candidates.count())
        return original_confirm(candidates, *args)

    monkeypatch.setattr(linking, "_confirm", count_and_confirm)
    monkeypatch.delattr(linking, "_confirm_in_place")
    base_texts = [edited(generate_text(0, 400), -i, 2 * i) for i in range(families)]
    docs = create_test_df(
        spark, [(n, edited(base_texts[n % families], n, 1)) for n in range(1_500)]
    )
    result = find_near_duplicate_groups(docs, JaccardSimilarity(tile_size=200))
    assert rows_of(result.select("keeper.doc_id").distinct()) == [(0,)]
    assert sum(pair_counts) <= 2 * 1_500


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(4, 100)
    docs = create_test_df(
        spark, [(2, text), (2, text), (3, edited(text, 1, 1)), (4, "other"), (5, None)]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows_of(deduplicated, "doc_id", "keeper") == [
        (2, "extra"),
        (4, "extra"),
        (5, "extra"),
    ]


def test_handles_empty_input(no_docs):
    assert find_near_duplicate_groups(no_docs).isEmpty()
