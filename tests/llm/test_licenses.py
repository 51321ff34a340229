"""Tests for license detection. All notices are embedded in synthetic documents."""

import textwrap

import pytest

from ordermill.llm import queries
from ordermill.llm.license_templates import TEMPLATES
from ordermill.llm.licenses import scan_licenses
from tests.llm.corpus import create_test_df, edge_case_rows, generate_text
from tests.support import get_final_plan, rows_of

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
LICENSE_TEXTS = [
    (name, template) for name, templates in TEMPLATES.items() for template in templates
]


def scan_texts(spark, texts: list[str], **kwargs) -> list:
    docs = create_test_df(spark, list(enumerate(texts)))
    return scan_licenses(docs, **kwargs).orderBy("doc_id").collect()


@pytest.mark.parametrize(
    "layout",
    [str, str.upper, lambda text: textwrap.fill(text, 30, subsequent_indent=" * ")],
    ids=["plain", "capitals", "comment"],
)
def test_each_template_matches_only_its_own_license(spark, layout):
    cases = [
        (name, template, padding_words)
        for name, template in LICENSE_TEXTS
        for padding_words in (0, 3, 200)
    ]
    texts = [
        f"{generate_text(n, padding_words)}\n{layout(template)}\n{generate_text(-n, padding_words)}"
        for n, (_, template, padding_words) in enumerate(cases)
    ]
    assert [row.licenses for row in scan_texts(spark, texts)] == [
        [name] for name, *_ in cases
    ]


def test_modified_notice_reports_offsets_and_word_diff(spark):
    notice = TEMPLATES["MIT"][-1].replace("any person", "anyone").replace("merge, ", "")
    ((finding,),) = (
        row.findings for row in scan_texts(spark, [f"İ🙂 {notice}, subject to"])
    )
    assert (finding.license, finding.start, finding.end) == ("MIT", 3, 3 + len(notice))
    assert (finding.missing, finding.added) == (["any", "person", "merge"], ["anyone"])
    assert finding.bytes_saved > 100


def test_detects_notice_with_modified_cue_words(spark):
    # The modified notices are synthetic.
    cases = [
        ("MIT", "sublicense", "sub-license", ["sub", "license"]),
        ("MIT", "sublicense", "", []),
        ("MPL-2.0", "License", "Licence", ["licence"]),
        ("ISC", "copyright", "authorship", ["authorship"]),
        ("Unlicense", "public", "", []),
    ]
    texts = [TEMPLATES[name][-1].replace(old, new) for name, old, new, _ in cases]
    rows = scan_texts(
        spark,
        [f"{generate_text(1, 50)} {text} {generate_text(2, 50)}" for text in texts],
    )
    actual = [
        [(finding.license, finding.missing, finding.added) for finding in row.findings]
        for row in rows
    ]
    assert actual == [[(name, [old.lower()], added)] for name, old, _, added in cases]


def test_ignores_mentions_negations_and_other_versions(spark):
    texts = [
        "Someone lost a driving license under the bridge.",
        "This file is not licensed under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
        "Licensed under CC BY-NC 3.0.",
        "Some rights reserved.",
        TEMPLATES["ISC"][0].replace("is hereby", "is not hereby"),
    ]
    assert [row.findings for row in scan_texts(spark, texts)] == [[]] * len(texts)


def test_detects_multiple_notices_in_long_text(spark):
    text = f"All rights reserved. {TEMPLATES['MIT'][1]} {generate_text(0, 70_000)} All rights reserved"
    (row,) = scan_texts(spark, [text])
    assert [finding.license for finding in row.findings] == [
        ALL_RIGHTS_RESERVED,
        "MIT",
        ALL_RIGHTS_RESERVED,
    ]
    assert row.licenses == [ALL_RIGHTS_RESERVED, "MIT"] and row.findings[-1].end == len(
        text
    )


def test_custom_templates_require_a_cue_word(spark):
    custom_templates = {
        "Internal": ["For use inside the company only, and never for training."]
    }
    with pytest.raises(ValueError, match="no cue"):
        scan_texts(spark, [], templates=custom_templates)
    assert scan_texts(
        spark, custom_templates["Internal"], templates=custom_templates, cues="company"
    )[0].licenses == ["Internal"]


def test_license_scan_query_finds_all_substring_matches(spark, large_tables):
    phrases = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "licensed under the GNU General Public License, version 3.",
        "MIT": "Released under the MIT License.",
        ALL_RIGHTS_RESERVED: "All rights reserved.",
    }
    scan_results = queries.license_scan(spark, large_tables)
    detected = dict(rows_of(scan_results.filter("n_notices > 0"), "doc_id", "license"))
    docs = rows_of(
        queries.read_table(spark, large_tables, "documents"), "doc_id", "text"
    )
    substring_matches = {
        doc_id: name
        for doc_id, text in docs
        for name in phrases
        if phrases[name] in text
    }
    assert substring_matches.items() <= detected.items() and len(detected) < 1.1 * len(
        substring_matches
    )
    assert "Exchange" not in get_final_plan(scan_results)


def test_handles_edge_case_rows_and_empty_input(spark, no_docs):
    assert rows_of(
        scan_licenses(create_test_df(spark, edge_case_rows())), "licenses"
    ) == [([],)] * len(edge_case_rows())
    assert scan_licenses(no_docs).isEmpty()
