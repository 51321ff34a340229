"""Tests for exact, batched edit-distance checks on candidate lines. All text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import edit_distance, similar_lines
from tests.llm.corpus import generate_text
from tests.llm.test_line_dedup import mistyped

LARGE_ALPHABET = "".join(map(chr, range(0x4E00, 0x4E00 + 300)))


@pytest.mark.parametrize("letters", ["ab", "abcdé ", LARGE_ALPHABET], ids=len)
@pytest.mark.parametrize("longest", [3, 70, 400])
def test_pairs_within_edits_is_exact_at_the_threshold(letters, longest):
    rng, strings = random.Random(longest), []
    for seed in range(150):
        line = "".join(rng.choices(letters, k=rng.randint(1, longest)))
        variant = mistyped(line, seed, rng.randint(0, len(line) // 2))
        rotation = rng.choice([0, 0, 5, 40])
        strings += sorted(
            [line, variant[rotation:] + variant[:rotation]], key=len, reverse=True
        )
    longer_indices, shorter_indices = np.arange(len(strings)).reshape(-1, 2).T
    distances = np.array(
        list(map(edit_distance.levenshtein, strings[::2], strings[1::2]))
    )
    for max_edits in (
        distances,
        np.maximum(distances - 1, 0),
        distances * 0,
        distances * 0 + 9,
    ):
        is_match = edit_distance.pairs_within_edits(
            strings, longer_indices, shorter_indices, max_edits
        )
        assert is_match.tolist() == (distances <= max_edits).tolist()


def test_candidate_pairs_are_verified_in_batches(monkeypatch):
    scalar_calls = []
    levenshtein = edit_distance.levenshtein
    monkeypatch.setattr(
        edit_distance,
        "levenshtein",
        lambda *pair: scalar_calls.append(pair) or levenshtein(*pair),
    )
    lines = [generate_text(n, 80)[:300] for n in range(1_000)]
    lines += [mistyped(line, n, 12) for n, line in enumerate(lines)]
    tile_search = similar_lines._TileSearch(
        pa.array(lines), 16, similar_lines.LineSimilarity(0.8, 0.99, 250_000)
    )
    assert sorted(map(sorted, tile_search.groups())) == [
        [n, n + 1_000] for n in range(1_000)
    ]
    assert len(scalar_calls) < 100
