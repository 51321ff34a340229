"""Test that the jobs match reference SQL, recover from lost shuffle output and run from the CLI."""

from itertools import islice

import pytest

from ordermill.llm import queries, sql
from ordermill.llm.__main__ import main
from tests.support import assert_matches_sql, assert_same_rows
from tests.test_recovery import simulate_executor_loss

EXPECTED = {
    queries.substring_dedup: sql.WORDS_IN_REPEATED_PASSAGES,
    queries.minhash_near_dedup: sql.NEAR_DUPLICATE_GROUPS,
    queries.embedding_near_dedup: sql.EMBEDDING_GROUPS,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_matches_sql(spark, sample_tables, query):
    assert_matches_sql(query(spark, sample_tables), sample_tables, EXPECTED[query])


@pytest.mark.parametrize(
    "query", [queries.substring_dedup, queries.curriculum_mix, queries.best_fit_packing]
)
def test_results_are_consistent_after_executor_loss(
    spark, as_on_a_cluster, sample_tables, query
):
    result = query(spark, sample_tables)
    expected = result.select("*").collect()
    rows = result.toLocalIterator()
    rows_before_loss = list(islice(rows, len(expected) // 3))
    simulate_executor_loss(spark)
    assert_same_rows([*rows_before_loss, *rows], expected)


def test_cli_writes_results_and_token_files(spark, sample_tables, tmp_path):
    main(["arrow_token_files", "--tables", sample_tables, "--output", str(tmp_path)])
    results = spark.read.parquet(f"{tmp_path}/results/arrow_token_files")
    assert (
        results.count() == queries.read_table(spark, sample_tables, "documents").count()
    )
    assert list(tmp_path.glob("tokens/*.arrows"))
