from collections import Counter

import pytest

from ordermill.llm import queries
from ordermill.llm.curriculum import (
    apply_training_order,
    compute_document_sizes,
    plan_curriculum,
    assign_schedules_round_robin,
)
from tests.llm.corpus import create_test_df, edge_case_rows, generate_text, split_words
from tests.support import assert_same_rows, rows_of

SCHEMA = "doc_id long, text string, source string"
SCHEDULE_SCHEMA = "source string, weights array<double>"


def compute_reference_targets(source_sizes: Counter) -> dict:
    """Allocate targets by weight, cap them at three epochs and redistribute until all fit the cap."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = (source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            over_cap := [
                source
                for source in weights
                if words_per_weight * weights[source] > 3 * source_sizes[source]
            ]
        ):
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_meets_targets(plan, rows: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    ]
    source_sizes, sampled_words = Counter(), Counter()
    for _, source, size in doc_sizes:
        source_sizes[source] += size
    targets = compute_reference_targets(source_sizes)
    expected = [
        (*row, source_sizes[row[1]], float(targets[row[1]])) for row in doc_sizes
    ]
    assert_same_rows(
        rows_of(plan, "doc_id", "source", "size", "source_size", "target"), expected
    )
    for source, size, num_words in rows_of(plan, "source", "size", "taken"):
        assert num_words in {0, size, 2 * size, 3 * size}
        sampled_words[source] += num_words
    for source, target in targets.items():
        assert (
            abs(sampled_words[source] - target)
            <= max(row[2] for row in doc_sizes if row[1] == source) / 2
        )


def test_targets_are_capped_and_excess_is_redistributed(spark, as_on_a_cluster):
    sources = ["big"] * 12 + ["Z", "a", "a", "b", "b", "b", "é", "￿", "🙂", None, None]
    rows = [
        (n, generate_text(n, 20 + n % 50), sources[n % len(sources)])
        for n in range(900)
    ]
    rows += [(doc_id, text, "big") for doc_id, text in edge_case_rows()] + [
        (1, None, "wordless")
    ]
    doc_sizes = compute_document_sizes(create_test_df(spark, rows, SCHEMA))
    plan = plan_curriculum(doc_sizes, assign_schedules_round_robin(doc_sizes))
    assert_meets_targets(plan.select("*", "doc.doc_id"), rows)
    repartitioned_plan = plan_curriculum(
        doc_sizes.repartition(7), assign_schedules_round_robin(doc_sizes)
    )
    assert rows_of(repartitioned_plan, "doc.doc_id", "positions") == rows_of(
        plan, "doc.doc_id", "positions"
    )


def test_curriculum_mix_query_meets_targets(spark, sample_tables):
    docs = queries.read_table(spark, sample_tables, "documents")
    plan = queries.curriculum_mix(spark, sample_tables).join(docs, "doc_id")
    assert_meets_targets(plan, rows_of(docs, "doc_id", "text", "source"))


def test_training_order_follows_schedules(spark):
    source_names = ["ends", "middle", "unscheduled"]
    docs = create_test_df(
        spark,
        [(n, generate_text(n, 10), source_names[n % 3]) for n in range(1_200)],
        SCHEMA,
    )
    schedules = [("ends", [1.0, 0.0, 0.0, 1.0]), ("middle", [0.0, 1.0, 1.0, 0.0])]
    plan = plan_curriculum(
        compute_document_sizes(docs), spark.createDataFrame(schedules, SCHEDULE_SCHEMA)
    )
    positions = sorted(position for row in plan.collect() for position in row.positions)
    assert all(
        abs(position - 10 * rank) <= 20 for rank, position in enumerate(positions)
    )

    ordered_docs = apply_training_order(docs, plan)
    assert ordered_docs.columns == docs.columns
    sources = [row.source for row in ordered_docs.collect()]
    middle_counts = [
        sources[start : start + 200].count("middle") for start in range(0, 1_200, 200)
    ]
    assert middle_counts == pytest.approx([50, 150, 200, 200, 150, 50], abs=2)
    assert Counter(sources) == {"ends": 400, "middle": 800}


def test_oversized_budget_repeats_every_document_for_max_epochs(spark):
    docs = create_test_df(
        spark, [(1, "a b", "x"), (1, "a b", "x"), (2, "c", None)], SCHEMA
    )
    plan = plan_curriculum(
        compute_document_sizes(docs),
        assign_schedules_round_robin(docs),
        budget=10,
        max_epochs=2,
    )
    assert (
        rows_of(apply_training_order(docs, plan), "doc_id") == [(1,)] * 4 + [(2,)] * 2
    )


def test_empty_input_returns_empty_plan(no_docs):
    assert plan_curriculum(
        compute_document_sizes(no_docs), assign_schedules_round_robin(no_docs)
    ).isEmpty()
