"""Test quality rules and importance resampling against held-out labels."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm import queries
from ordermill.llm.decision_list import first_match, learn_rules
from ordermill.llm.importance import (
    ImportanceModel,
    count_features,
    gumbel_top_k,
    filter_resampled,
    resample_by_labels,
)
from ordermill.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tests.llm.corpus import create_test_df, edge_case_rows, generate_text, split_words
from tests.support import assert_same_rows, get_final_plan, rows_of

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def compute_reference_statistics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


@pytest.fixture(scope="module")
def halves(spark, large_tables):
    """Return all documents, the training labels and the held-out labels."""
    docs, labels = (
        queries.read_table(spark, large_tables, name)
        for name in ("documents", "labels")
    )
    return docs, labels.filter("doc_id % 2 = 0"), labels.filter("doc_id % 2 = 1")


@pytest.fixture(scope="module")
def odd_corpus(spark):
    """Return documents and labels, with synthetic low-quality text in every fifth document.

    The labels include nulls, unmatched document IDs and conflicting values.
    """
    rows = [
        (n, generate_text(n, 80).replace(" ", " " if n % 5 else "$$ "))
        for n in range(300)
    ]
    labels = [(n, int(n % 5 > 0), None) for n in range(200)]
    labels += [
        (5, 1, 0),
        (6, 1, 0),
        (7, None, 0),
        (None, 0, 0),
        (777, 0, 1),
        (9001, None, None),
    ]
    return create_test_df(spark, rows + edge_case_rows()), create_test_df(
        spark, labels, LABEL_SCHEMA
    )


def compute_retention_by_quality(predictions, test_labels) -> dict[int, float]:
    joined = predictions.join(test_labels, "doc_id")
    return dict(
        joined.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )


def test_statistics_match_reference(spark):
    rows = [
        (1, "a b c a b c a\nx\n \nx\n \nx \n<#>"),
        (2, "a b c"),
        (3, "z z z z"),
        *edge_case_rows(),
    ]
    rows += [
        (
            4,
            f"{generate_text(1, 15)} {generate_text(1, 15)} {generate_text(2, n_words)}",
        )
        for n_words in (29, 30)
    ]
    result = apply_quality_rules(create_test_df(spark, rows), [])
    assert_same_rows(
        rows_of(result, *BASE_COLUMNS),
        [compute_reference_statistics(*row) for row in rows],
    )
    assert result.filter("kept = base_failed").isEmpty()


def test_rules_query_matches_reference_without_shuffle(
    spark, sample_tables, sample_docs
):
    result = queries.quality_rules(spark, sample_tables)
    assert_same_rows(
        rows_of(result, *BASE_COLUMNS),
        [compute_reference_statistics(*row) for row in sample_docs],
    )
    plan = get_final_plan(result)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_learns_decision_list_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    x, y, z = features = rng.random((3, 6_000))
    true_labels = (x > 0.7) & (y <= 0.4) | (z > 0.95)
    noisy_labels = true_labels ^ (rng.random(6_000) < 0.01)
    rules = learn_rules(dict(zip("xyz", features[:, :4_000])), noisy_labels[:4_000])
    assert len(rules) <= 4 and any(" AND " in rule for rule in rules)
    test_features = spark.createDataFrame(
        features[:, 4_000:].T.tolist(), "x double, y double, z double"
    )
    predictions = [
        row[0] is not None for row in test_features.select(first_match(rules)).collect()
    ]
    assert (predictions == true_labels[4_000:]).mean() > 0.98


@pytest.mark.parametrize("positive", [[], [False] * 9, [True] * 9, [True, False] * 9])
def test_constant_features_produce_no_rules(positive):
    assert learn_rules({"x": np.ones(len(positive))}, np.array(positive, bool)) == []


def test_rules_generalize_to_held_out_labels(halves):
    docs, train_labels, test_labels = halves
    result = apply_quality_rules(
        docs, learn_quality_rules(docs, train_labels, max_examples=1_000)
    )
    retention = compute_retention_by_quality(
        result.filter("NOT base_failed"), test_labels
    )
    assert retention[1] > 0.99 and retention[0] < 0.03


def test_resampling_generalizes_to_held_out_labels(halves):
    docs, train_labels, test_labels = halves
    retention = compute_retention_by_quality(
        resample_by_labels(docs, train_labels).select("doc.doc_id", "kept"), test_labels
    )
    assert retention[1] > 0.98 and retention[0] < 0.1


def test_counts_all_unigrams_and_bigrams(spark):
    counts = count_features(
        create_test_df(spark, [(1, "a b, a b"), (2, "a"), (3, None)]), 18
    )
    assert sorted(counts[counts > 0]) == [1, 1, 1, 2, 2, 3]


def test_gumbel_top_k_samples_in_proportion_to_weights(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'word', '') AS text"
    )
    scored = ImportanceModel(np.full(256, np.log(3))).score(docs)
    sample = gumbel_top_k(scored, 1_000).filter("kept")
    assert sample.count() == 1_000
    assert sample.filter("log_weight > 0").count() == pytest.approx(750, abs=45)


def test_learns_rules_from_dirty_labels(odd_corpus):
    result = apply_quality_rules(odd_corpus[0], learn_quality_rules(*odd_corpus))
    assert result.filter(
        "doc_id BETWEEN 0 AND 299 AND kept = (doc_id % 5 = 0)"
    ).isEmpty()


def test_resampling_edge_cases_preserves_columns_and_is_deterministic(odd_corpus):
    docs, labels = odd_corpus
    resampled = filter_resampled(docs, labels)
    assert resampled.columns == docs.columns
    retained_ids = {
        doc_id
        for (doc_id,) in rows_of(resampled.filter("doc_id BETWEEN 0 AND 299"), "doc_id")
    }
    assert retained_ids >= {n for n in range(300) if n % 5} and len(retained_ids) < 245
    assert rows_of(filter_resampled(docs.repartition(5), labels), "doc_id") == rows_of(
        resampled, "doc_id"
    )


def test_empty_labels_retain_all_documents(odd_corpus, no_labels):
    docs, _ = odd_corpus
    assert learn_quality_rules(docs, no_labels) == []
    assert filter_resampled(docs, no_labels).count() == docs.count()


def test_handles_empty_input(no_docs, no_labels):
    assert apply_quality_rules(
        no_docs, learn_quality_rules(no_docs, no_labels)
    ).isEmpty()
    assert resample_by_labels(no_docs, no_labels).isEmpty()
