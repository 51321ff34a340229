"""Detect license notices using conditional compression.

Text that contains a template compresses better when that template is the compression dictionary.
The text around each cue word is compressed with every template as a raw Zstandard dictionary, and
the templates are ranked by bytes saved. Candidates are then diffed word by word, which separates
similar templates, such as two versions of a license, and reports any changed wording.

Each template adds one more cue word than a notice may omit, so every match contains at least one.

The scan is a single pass with no shuffle. Texts without a cue cost only one regex search.
"""

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping, Sequence
from difflib import SequenceMatcher
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.llm.documents import doc_id, sanitized_text
from ordermill.llm.license_templates import CUE_PATTERN, DECISIVE_WORDS, TEMPLATES

# Captures a version number or a word, skipping list item numbers such as in "2. Redistributions".
_WORD_PATTERN = re.compile(
    r"^[ \t#*/]*[0-9]\.(?= )|([0-9]+(?:\.[0-9]+)+|\w+)", re.MULTILINE
)
_FINDINGS_SCHEMA = (
    "doc_id long, findings array<struct<license: string, start: long, end: long, "
    "bytes_saved: long, missing: array<string>, added: array<string>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    cues: str = CUE_PATTERN,
    min_saving_ratio: float = 0.4,
    max_diff_ratio: float = 0.15,
) -> DataFrame:
    """Return ``doc_id``, the sorted distinct ``licenses`` and the ``findings`` for each row.

    A finding has its ``license``, its ``start`` and ``end`` in code points, the ``bytes_saved``,
    and the words that are ``missing`` from or ``added`` to the template. A template is a candidate
    if it saves at least ``min_saving_ratio`` of the bytes it saves on its own text. It is confirmed
    if at most ``max_diff_ratio`` of its words differ, none of them numbers or ``DECISIVE_WORDS``.
    Case, punctuation and line breaks are ignored. If several templates are confirmed, the one with
    the most matching words is chosen, with ties broken by bytes saved.

    Texts are scanned in full, and null or empty text has no findings. Duplicate rows and rows with
    a null ID are scanned like any other. Other columns are ignored; empty input returns no rows.
    """
    for name, variants in templates.items():
        if not all(re.search(cues, variant.lower()) for variant in variants):
            raise ValueError(f"A template of {name} holds no cue of those given")
    schema = StructType.fromDDL(_FINDINGS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [
            _Template(name, text) for name in templates for text in templates[name]
        ]
        template_cues = {
            word for tmpl in compiled for word in tmpl.cue_words(cues, max_diff_ratio)
        }
        all_cues = "|".join([cues, *map(re.escape, sorted(template_cues))])
        for batch in batches:
            findings = [[]] * len(batch)
            has_cue = pc.match_substring_regex(
                batch["text"], all_cues, ignore_case=True
            )
            for row in np.flatnonzero(has_cue):
                text = batch["text"][row].as_py()
                findings[row] = list(
                    _find_license_notices(
                        text, compiled, all_cues, min_saving_ratio, max_diff_ratio
                    )
                )
            yield pa.record_batch([batch["doc_id"], findings], schema=arrow_schema)

    scanned = docs.select(doc_id(), sanitized_text()).mapInArrow(scan_partition, schema)
    licenses = F.array_sort(F.array_distinct("findings.license")).alias("licenses")
    return scanned.select("doc_id", licenses, "findings")


class _Match(NamedTuple):
    """The word span of a template match and its differences from the template."""

    agreeing: int
    first: int
    stop: int
    missing: list[str]
    added: list[str]


class _Template:
    def __init__(self, name: str, text: str):
        self.name = name
        self.words = [word.lower() for word in _WORD_PATTERN.findall(text) if word]
        content = " ".join(self.words).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        # These settings leave literals uncompressed, so savings come only from template matches.
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=4
        )
        self._plain = zstandard.ZstdCompressor(compression_params=params)
        self._primed = zstandard.ZstdCompressor(
            compression_params=params, dict_data=dictionary
        )
        self.own_saving = self.saving(self.words)

    def cue_words(self, cues: str, max_diff_ratio: float) -> list[str]:
        """Select one more word than a match may omit: existing cues first, then the longest."""
        ranked = sorted(
            self.words, key=lambda word: (not re.search(cues, word), -len(word))
        )
        return ranked[: int(max_diff_ratio * len(self.words)) + 1]

    def block_around(self, cue_idx: int, min_start: int) -> slice:
        """Return the window of words that covers any match containing the word at ``cue_idx``."""
        radius = len(self.words) + len(self.words) // 4
        return slice(max(cue_idx - radius, min_start), cue_idx + radius + 1)

    def saving(self, words: list[str]) -> int:
        block = " ".join(words).encode()
        return len(self._plain.compress(block)) - len(self._primed.compress(block))

    def confirm(
        self, words: list[str], cue_idx: int, min_start: int, max_diff_ratio: float
    ) -> _Match | None:
        """Return the best alignment around a cue with only minor differences, or ``None``."""
        window = self.block_around(cue_idx, min_start)
        max_diffs = int(max_diff_ratio * len(self.words))
        before = words[window.start : cue_idx][::-1]
        after = words[cue_idx + 1 : window.stop]
        matches = []
        for anchor in (
            i for i, word in enumerate(self.words) if word == words[cue_idx]
        ):
            num_before, missing, added = _diff_words(self.words[:anchor][::-1], before)
            num_after, missing_after, added_after = _diff_words(
                self.words[anchor + 1 :], after
            )
            missing = missing[::-1] + missing_after
            added = added[::-1] + added_after
            changed = missing + added
            is_minor = not any(
                word in DECISIVE_WORDS or word[0].isdigit() for word in changed
            )
            is_negated = before[num_before : num_before + 1] in (["not"], ["never"])
            if (
                is_minor
                and not is_negated
                and max(len(missing), len(added)) <= max_diffs
            ):
                num_matched = len(self.words) - len(missing)
                matches.append(
                    _Match(
                        num_matched,
                        cue_idx - num_before,
                        cue_idx + 1 + num_after,
                        missing,
                        added,
                    )
                )
        return max(matches, default=None)


def _diff_words(
    expected: list[str], actual: list[str]
) -> tuple[int, list[str], list[str]]:
    """Diff ``expected`` against a prefix of ``actual``, returning (prefix length, missing, added).

    The prefix ends after whichever matching block leaves the fewest differences.
    """
    missing = []
    added = []
    candidates = [(0, expected, [])]
    matcher = SequenceMatcher(
        None, expected, actual[: 2 * len(expected)], autojunk=False
    )
    for tag, start, stop, actual_start, actual_stop in matcher.get_opcodes():
        if tag == "equal":
            candidates.append((actual_stop, missing + expected[stop:], added))
        else:
            missing = missing + expected[start:stop]
            added = added + actual[actual_start:actual_stop]
    return min(reversed(candidates), key=lambda diff: len(diff[1]) + len(diff[2]))


def _find_license_notices(
    text: str,
    templates: list[_Template],
    cues: str,
    min_saving_ratio: float,
    max_diff_ratio: float,
) -> Iterator[tuple]:
    """Yield the non-overlapping findings in one text, from left to right."""
    tokens = [match for match in _WORD_PATTERN.finditer(text) if match[1]]
    words = [match[1].lower() for match in tokens]
    word_ends = list(accumulate(len(word) + 1 for word in words))
    min_start = 0
    for cue_match in re.finditer(cues, " ".join(words)):
        if (cue_idx := bisect_right(word_ends, cue_match.start())) < min_start:
            continue
        savings = [
            (tmpl.saving(words[tmpl.block_around(cue_idx, min_start)]), tmpl)
            for tmpl in templates
        ]
        confirmed = [
            (match, saving, tmpl.name)
            for saving, tmpl in sorted(savings, key=lambda pair: -pair[0])
            if saving >= min_saving_ratio * tmpl.own_saving
            and (match := tmpl.confirm(words, cue_idx, min_start, max_diff_ratio))
        ]
        if confirmed:
            match, saving, name = max(
                confirmed, key=lambda candidate: candidate[0].agreeing
            )
            start = tokens[match.first].start()
            end = tokens[match.stop - 1].end()
            yield name, start, end, saving, match.missing, match.added
            min_start = match.stop
