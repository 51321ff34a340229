"""Test that the similarity search does little work on unrelated lines. All texts are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import edit_distance
from ordermill.llm.similar_lines import LineSimilarity, _TileSearch
from tests.llm.corpus import generate_text
from tests.llm.test_line_dedup import mistyped

METHOD = LineSimilarity(0.8, 0.99, 250_000)


def count_comparisons_by_step(monkeypatch, length: int, length_class: int) -> Counter:
    """Count the bitmap and text comparisons made when searching 10,000 unrelated lines."""
    pair_counts = Counter()

    def make_counting_wrapper(step: str):
        original_method = getattr(_TileSearch, step)
        return lambda search, a, b: pair_counts.update(
            {step: len(a)}
        ) or original_method(search, a, b)

    for step in "_shared_bits", "_confirm":
        monkeypatch.setattr(_TileSearch, step, make_counting_wrapper(step))
    lines = [generate_text(n, length // 3)[:length] for n in range(10_000)]
    assert not _TileSearch(pa.array(lines), length_class, METHOD).groups()
    return pair_counts


def test_unrelated_long_lines_have_few_band_collisions(monkeypatch):
    assert count_comparisons_by_step(monkeypatch, 520, 18)["_shared_bits"] < 100_000


def test_unrelated_short_lines_need_few_text_comparisons(monkeypatch):
    assert count_comparisons_by_step(monkeypatch, 50, 11)["_confirm"] < 25_000


@pytest.mark.parametrize("first_letter", [0, 0x400, 0x4E00, 0x1F600], ids=hex)
@pytest.mark.parametrize(
    "length, length_class", [(55, 11), (110, 13), (150, 14), (600, 18)]
)
def test_recall_at_threshold_across_unicode_scripts(length, length_class, first_letter):
    lines = [generate_text(n, length // 3)[:length] for n in range(1_000)]
    lines += [mistyped(line, n, length // 5) for n, line in enumerate(lines)]
    code_points = range(first_letter, first_letter + 256)
    search = _TileSearch(
        pa.array([line.translate(code_points) for line in lines]), length_class, METHOD
    )
    groups = list(map(sorted, search.groups()))
    assert len(groups) >= 990 and all(
        group == [group[0], group[0] + 1_000] for group in groups
    )


def test_edit_distance_stops_batching_when_one_pair_remains(monkeypatch):
    batch_sizes = []
    original_steps_below = edit_distance._steps_below
    monkeypatch.setattr(
        edit_distance,
        "_steps_below",
        lambda *args: batch_sizes.append(args[0].shape[1])
        or original_steps_below(*args),
    )
    strings = [generate_text(n, 400)[:1_000] for n in range(100)]
    strings[1] = mistyped(strings[0], 0, 150)[:1_000]
    pairs = np.arange(100).reshape(-1, 2).T
    is_match = edit_distance.pairs_within_edits(strings, *pairs, np.full(50, 200))
    assert is_match.tolist() == [True] + [False] * 49 and min(batch_sizes) > 1
