"""Test the search cost for dissimilar lines that share a passage. All texts are synthetic."""

from math import comb

import pyarrow as pa

from ordermill.llm.similar_lines import LineSimilarity, _TileSearch
from tests.llm.corpus import generate_text


def test_shared_passage_causes_few_redundant_comparisons(monkeypatch):
    pair_counts = []
    original_confirm = _TileSearch._confirm
    monkeypatch.setattr(
        _TileSearch,
        "_confirm",
        lambda search, a, b: pair_counts.append(len(a))
        or original_confirm(search, a, b),
    )
    passage = generate_text(0, 50)[:150]
    lines = [generate_text(n, 50)[:150] + passage for n in range(1, 500)]
    search = _TileSearch(
        pa.array([*lines, f"x{lines[0]}"]), 16, LineSimilarity(0.8, 0.99, 250_000)
    )
    assert [sorted(group) for group in search.groups()] == [[0, 499]]
    assert sum(pair_counts) < 1.1 * comb(500, 2)
