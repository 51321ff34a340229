import random
from array import array
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import queries, similar_lines
from ordermill.llm.edit_distance import (
    edit_distance_lower_bounds,
    levenshtein,
    within_edits,
)
from ordermill.llm.line_dedup import (
    drop_duplicate_lines,
    mark_duplicate_lines,
    normalize_line,
)
from ordermill.llm.simhash import GRAM_BYTES, pigeonhole_masks, compute_simhashes
from ordermill.llm.words import mix64
from tests.llm.corpus import (
    edited,
    create_test_df,
    find_connected_components,
    null_first,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, measured, rows_of


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (a != b)))
    return row[-1]


def find_similar_pairs(lines: list[str]) -> list[tuple]:
    """Return all pairs of lines with an edit similarity of at least 0.8.

    Filtering candidates by shared n-gram count is safe because one edit changes at most
    n of a line's n-grams.
    """
    lines, inverted_index, pairs = (
        sorted(lines, key=len),
        defaultdict(lambda: array("i")),
        [],
    )
    for i, line in enumerate(lines):
        max_edits = len(line) // 5
        first_candidate = bisect_left(lines, len(line) - max_edits, key=len)
        is_candidate = np.arange(i) >= first_candidate
        for size in (3, 4):
            matches = array("i")
            ngrams = Counter(
                line[pos : pos + size] for pos in range(len(line) - size + 1)
            )
            for postings in (
                inverted_index[ngram, occurrence]
                for ngram in ngrams
                for occurrence in range(ngrams[ngram])
            ):
                matches += postings[bisect_left(postings, first_candidate) :]
                postings.append(i)
            is_candidate &= (
                np.bincount(matches, minlength=i) >= ngrams.total() - size * max_edits
            )
        candidates = (lines[j] for j in np.flatnonzero(is_candidate))
        pairs += [
            (line, other)
            for other in candidates
            if within_edits(line, other, max_edits)
        ]
    return pairs


def mistyped(line: str, seed: int, edits: int) -> str:
    """Return the line with synthetic typos: random substitutions, deletions and insertions."""
    rng, characters = random.Random(seed), list(line)
    for pos in rng.sample(range(len(line)), edits):
        characters[pos] = rng.choice(["x", "", characters[pos] + "w"])
    return "".join(characters)


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    """Compare all pairs of distinct lines and return each row's ID and deduplicated text."""
    occurrences = {}
    for doc_id, text in rows:
        for line_number, line in enumerate((text or "").split("\n")):
            occurrences.setdefault(normalize_line(line), []).append(
                (null_first(doc_id), line_number)
            )
    lines = [line for line in occurrences if line]
    edges = [
        (a.encode(), b.encode())
        for a, b in find_similar_pairs([line.decode() for line in lines])
    ]
    groups = find_connected_components(lines, edges)
    first_occurrence = {
        line: min(min(occurrences[other]) for other in groups[line]) for line in lines
    }

    def iter_retained_lines(doc_id, text):
        for line_number, line in enumerate(text.split("\n")):
            if not normalize_line(line) or first_occurrence[normalize_line(line)] == (
                null_first(doc_id),
                line_number,
            ):
                yield line

    return [
        (doc_id, text and "\n".join(iter_retained_lines(doc_id, text)))
        for doc_id, text in rows
    ]


@settings(deadline=None)
@given(
    st.text("abé", max_size=70), st.text("abé", max_size=70), st.text("ab", max_size=40)
)
def test_edit_distance_matches_reference(left, right, shared):
    left = left[:9] + shared + left[9:]
    right = right[:5] + shared + right[5:]
    distance = reference_edit_distance(left, right)
    assert levenshtein(left, right) == distance
    assert within_edits(left, right, distance) and not within_edits(
        left, right, distance - 1
    )


def test_simhash_hamming_distance_matches_reference():
    lines = [
        generate_text(seed, n_words).encode()
        for seed in (1, 2)
        for n_words in (1, 30, 31, 400)
    ]

    def compute_majority_bits(line: bytes) -> np.ndarray:
        line = bytes(GRAM_BYTES - 1) + line
        ngrams = {
            int.from_bytes(line[pos : pos + GRAM_BYTES], "little")
            for pos in range(len(line))
        }
        bits = np.unpackbits(mix64(np.array(list(ngrams))).view(np.uint8)).reshape(
            -1, 64
        )
        return bits.mean(axis=0) > 0.5

    for (a, a_hash), (b, b_hash) in combinations(
        zip(lines, compute_simhashes(lines).view(np.uint64)), 2
    ):
        assert (
            np.bitwise_count(a_hash ^ b_hash)
            == (compute_majority_bits(a) != compute_majority_bits(b)).sum()
        )


@pytest.mark.parametrize("key_bits", [1, 16, 25])
@pytest.mark.parametrize("interleaved", [False, True])
def test_pigeonhole_masks_tolerate_six_bit_flips(key_bits, interleaved):
    masks = pigeonhole_masks(6, key_bits, interleaved).tolist()
    rng = random.Random(0)
    for _ in range(500):
        flipped = sum(1 << bit for bit in rng.sample(range(64), 6))
        assert any(not mask & flipped for mask in masks)


@pytest.mark.parametrize(
    "tile_size", [250_000, 60], ids=["whole buckets", "crowded buckets"]
)
def test_line_dedup_matches_brute_force(spark, as_on_a_cluster, tile_size):
    base_line = generate_text(0, 60)
    rows = [
        (n, f"{generate_text(n, 20)}\n{edited(base_line, n, n % 4)}\n\nPage {n % 9}!")
        for n in range(1, 240)
    ]
    rows += edge_case_rows() + [(9100, edited(generate_text(9005, 70_000), 1, 1))]
    marked = mark_duplicate_lines(create_test_df(spark, rows), tile_size=tile_size)
    assert_same_rows(rows_of(marked, "doc_id", "text"), brute_force_dedup(rows))


def test_query_matches_brute_force(spark, sample_tables, sample_docs):
    result = queries.fuzzy_line_dedup(spark, sample_tables)
    assert_same_rows(rows_of(result, "doc_id", "text"), brute_force_dedup(sample_docs))


def test_detects_most_paragraphs_with_one_changed_word(spark):
    rows = [
        (n, f"{generate_text(n, 80)}\n{edited(generate_text(n, 80), n, 1)}")
        for n in range(200)
    ]
    removed = [
        row.removed_lines
        for row in mark_duplicate_lines(create_test_df(spark, rows)).collect()
    ]
    assert removed.count([1]) > 160 and removed.count([1]) + removed.count([]) == 200


@pytest.mark.parametrize("min_similarity", [0.7, 0.8, 0.9])
def test_recall_at_threshold_across_line_lengths(spark, min_similarity):
    def mutate_to_threshold(mutate, line: str, seed: int, max_edits: int) -> str:
        for n_edits in range(max_edits, -1, -1):
            variant = normalize_line(mutate(line, seed, n_edits)).decode()
            if levenshtein(line, variant) <= (1 - min_similarity) * max(
                len(line), len(variant)
            ):
                return variant

    word_counts, pairs = (2, 5, 12, 32, 80), []
    for n_words in word_counts:
        lines = [(n, generate_text(1000 * n_words + n, n_words)) for n in range(100)]
        pairs += [
            (line, mutate_to_threshold(edited, line, n, n_words // 2))
            for n, line in lines[:50]
        ]
        pairs += [
            (line, mutate_to_threshold(mistyped, line, n, len(line) // 3))
            for n, line in lines[50:]
        ]
    docs = create_test_df(spark, list(enumerate(map("\n".join, pairs))))
    marked = (
        mark_duplicate_lines(docs, min_similarity=min_similarity)
        .orderBy("doc_id")
        .collect()
    )
    detected = np.reshape(
        [1 in row.removed_lines for row in marked], (len(word_counts), 2, 50)
    )
    word_edit_recall, typo_recall = detected.mean(axis=2).T
    assert word_edit_recall.min() == 1 and typo_recall.min() >= 0.95


def test_similar_simhashes_alone_do_not_mark_duplicates(spark):
    first = generate_text(1, 300)
    second = generate_text(2, 300)
    swapped = [f"{first} {second}", f"{second} {first}"]
    simhashes = compute_simhashes([normalize_line(line) for line in swapped]).view(
        np.uint64
    )
    assert np.bitwise_count(simhashes[0] ^ simhashes[1]) <= 6
    marked = mark_duplicate_lines(create_test_df(spark, list(enumerate(swapped))))
    assert rows_of(marked, "doc_id", "n_lines", "removed_lines") == [
        (0, 1, []),
        (1, 1, []),
    ]


def test_dedup_preserves_columns_and_drops_only_emptied_documents(spark):
    docs = create_test_df(
        spark, [(1, "Hello, World\n--\nhello world"), (2, "HELLO WORLD\n "), (3, None)]
    )
    deduplicated = drop_duplicate_lines(docs)
    assert deduplicated.columns == docs.columns
    assert rows_of(deduplicated, "doc_id", "text", "removed_lines", "doc") == [
        (1, "Hello, World\n--", "extra", "extra"),
        (3, None, "extra", "extra"),
    ]


def test_handles_empty_input(no_docs):
    assert mark_duplicate_lines(no_docs).isEmpty()


def test_shuffle_size_is_smaller_than_input_text(spark, tmp_path):
    rows = [
        (n, "\n".join(generate_text(10 * n + line, 80) for line in range(10)))
        for n in range(300)
    ]
    docs = create_test_df(spark, rows)
    with measured(spark, tmp_path / "events") as metrics:
        deduplicated = drop_duplicate_lines(docs)
    assert metrics.shuffled_bytes < sum(len(text) for _, text in rows)
    assert rows_of(deduplicated, "doc_id", "text") == rows


def test_edit_distance_lower_bound_is_valid_and_prunes_unrelated_lines():
    lines = [generate_text(n, 1 + n % 40) for n in range(120)]
    variants = [mistyped(line, n, len(line) // 5) for n, line in enumerate(lines)]
    assert all(
        edit_distance_lower_bounds(lines, variants, 60)
        <= list(map(levenshtein, lines, variants))
    )
    line, padding = generate_text(0, 40), "x" * 30
    for pair in [(padding + line, line + padding), (line + padding, padding + line)]:
        assert edit_distance_lower_bounds(*([side] for side in pair), 60) == [
            len(padding)
        ]
    left, right = ([generate_text(seed + n, 30) for n in range(50)] for seed in (0, 50))
    assert all(
        edit_distance_lower_bounds(left, right, 60) > [len(line) // 5 for line in left]
    )


def test_large_duplicate_group_avoids_all_pairs_comparison(monkeypatch):
    comparisons = []
    base_line = generate_text(0, 50)[:300]
    monkeypatch.setattr(
        similar_lines,
        "within_edits",
        lambda *args: comparisons.append(args) or within_edits(*args),
    )
    variants = list({mistyped(base_line, n, 4) for n in range(3_000)})
    lines = pa.array(variants + [generate_text(n, 50)[:300] for n in range(1, 1_000)])
    search = similar_lines._TileSearch(
        lines, 16, similar_lines.LineSimilarity(0.8, 0.99, 250_000)
    )
    assert [sorted(group) for group in search.groups()] == [list(range(len(variants)))]
    assert len(comparisons) < 2 * len(variants)
