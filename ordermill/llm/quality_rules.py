"""Filter documents with interpretable rules: two fixed rules, then a learned decision list.

Applying the rules takes a single pass over the texts with no shuffle.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.decision_list import first_match, learn_rules
from ordermill.llm.documents import doc_id, resolve_labels, sanitized_text
from ordermill.llm.text_statistics import COUNTS, RATIOS, ratio_columns, text_counts

BASE_RULES = ("n_words < 50", "100 * n_repeat_words > 50 * n_words")
FEATURES = ("n_words", *RATIOS)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[str]:
    """Learn ordered SQL predicates over ``FEATURES`` that identify documents with ``quality`` 0.

    Rules are fitted on at most ``max_examples`` labelled documents, sampled by a hash of the id, and
    only their features are collected to the driver. Null labels and labels without a document are
    ignored, and an id with conflicting labels counts as low quality. Returns no rules if there are
    no low-quality examples.
    """
    resolved_labels = resolve_labels(labels, F.col("quality") > 0)
    matched_labels = resolved_labels.join(
        docs.select(doc_id()).distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    features = _compute_features(
        docs.select(doc_id(), "text").join(F.broadcast(sampled_labels), "doc_id")
    )
    sample = features.select("doc_id", "good", *FEATURES).distinct()
    rows = sample.orderBy(F.xxhash64("doc_id", *FEATURES)).take(max_examples)
    examples = {name: np.array([row[name] for row in rows], float) for name in FEATURES}
    return learn_rules(examples, np.array([not row.good for row in rows], bool))


def apply_quality_rules(docs: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Return ``doc_id``, text counts, ``base_failed``, ``kept`` and ``rejected_by`` for each row.

    ``rejected_by`` is the first rule that matches the full text, with base rules evaluated first.
    Null or empty text has zero counts and fails the base rules. Duplicate rows and rows with a null
    id are evaluated like any other. Other columns are ignored, and empty input returns no rows.
    """
    rejected_by = first_match([*BASE_RULES, *rules])
    return _compute_features(docs.select(doc_id(), "text")).select(
        "doc_id",
        *COUNTS,
        first_match(BASE_RULES).isNotNull().alias("base_failed"),
        rejected_by.isNull().alias("kept"),
        rejected_by.alias("rejected_by"),
    )


def _compute_features(texts: DataFrame) -> DataFrame:
    with_counts = texts.withColumn("counts", text_counts(sanitized_text()))
    return (
        with_counts.select("*", "counts.*")
        .drop("text", "counts")
        .withColumns(ratio_columns())
    )
