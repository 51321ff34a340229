"""Test that recomputing shuffle output mid-query neither drops nor duplicates rows."""

from itertools import islice

import pytest

from ordermill import Shop
from ordermill.plans import sql, summaries
from tests.support import assert_same_rows, run_sql


def simulate_executor_loss(spark) -> None:
    """Unregister all shuffle map output, as Spark does when the hosts storing it are lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    host = spark_env.blockManager().blockManagerId().host()
    spark_env.mapOutputTracker().removeOutputsOnHost(host)


@pytest.mark.parametrize(
    ("compute", "statement"),
    [
        (lambda shop: shop.lines, sql.ENRICHED_ORDERS),
        (summaries.lifetime_rankings, sql.CUSTOMER_LIFETIME_RANKINGS),
    ],
    ids=["salted joins", "sliced window"],
)
def test_results_are_consistent_after_executor_loss(
    spark, as_on_a_cluster, sample_tables, compute, statement
):
    expected = run_sql(sample_tables, statement)
    row_iterator = compute(Shop.from_tables(spark, sample_tables)).toLocalIterator()
    rows_before_loss = list(islice(row_iterator, len(expected) // 3))
    simulate_executor_loss(spark)
    assert_same_rows([*rows_before_loss, *row_iterator], expected)
