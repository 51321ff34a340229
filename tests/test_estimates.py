"""Test that sketches stay within their error bounds and that sampling is unbiased."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermill import Shop
from ordermill.audits import queries as audits
from ordermill.operators.sampling import sample_per_group
from ordermill.plans import sql as batch_sql
from ordermill.reports import estimates, queries, sql
from tests.support import rows_of, run_sql


@pytest.fixture(params=["large_tables", "awkward_tables", "empty_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated: list[int], exact: list[int]) -> None:
    relative_errors = [
        (
            abs(estimate - exact_count) / exact_count
            if abs(estimate - exact_count) > 2
            else 0
        )
        for estimate, exact_count in zip(estimated, exact, strict=True)
    ]
    assert [estimate == 0 for estimate in estimated] == [
        exact_count == 0 for exact_count in exact
    ]
    assert max(relative_errors, default=0) <= 0.1
    assert sum(error > 0.05 for error in relative_errors) <= 0.05 * len(relative_errors)


def index_by_key(rows: list[tuple]) -> dict[tuple, tuple]:
    by_key = {row[:2]: row[2:] for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def test_category_buyers(spark, tables):
    estimated = index_by_key(rows_of(queries.approx_category_buyers(spark, tables)))
    exact = index_by_key(run_sql(tables, sql.EXACT_CATEGORY_BUYERS))
    assert estimated.keys() == exact.keys()
    for column in range(3):
        assert_close_counts(
            *([result[key][column] for key in exact] for result in (estimated, exact))
        )


def test_stored_sketches_roll_up_to_yearly_counts(spark, sample_tables, tmp_path):
    sketches_df = estimates.category_sketches(Shop.from_tables(spark, sample_tables))
    stored_df = estimates.CATEGORY_SKETCHES.publish(sketches_df, str(tmp_path))
    yearly_df = estimates.category_reach(stored_df.filter("order_year = 2024")).filter(
        "period = 'all'"
    )
    exact = run_sql(
        sample_tables,
        f"""{batch_sql.SHOP_CTES} SELECT count(DISTINCT customer_id) FROM lines
        WHERE order_year = 2024 GROUP BY category ORDER BY category""",
    )
    estimated = rows_of(yearly_df, "category", "approx_buyers")
    assert_close_counts(
        [buyers for _, buyers in estimated], [buyers for (buyers,) in exact]
    )


def test_rolling_active_customers(spark, tables):
    estimated = index_by_key(
        rows_of(queries.approx_rolling_active_customers(spark, tables))
    )
    exact = index_by_key(run_sql(tables, sql.EXACT_ROLLING_ACTIVE_CUSTOMERS))
    assert {key: row[0] for key, row in estimated.items()} == {
        k: v[0] for k, v in exact.items()
    }
    assert_close_counts(
        *([result[key][1] for key in exact] for result in (estimated, exact))
    )


def test_order_value_quantiles(spark, tables):
    estimated = index_by_key(
        rows_of(queries.approx_order_value_quantiles(spark, tables))
    )
    exact = index_by_key(run_sql(tables, sql.SORTED_ORDER_VALUES))
    assert estimated.keys() == exact.keys()
    for key, (values,) in exact.items():
        count, *quantiles, max_value = estimated[key]
        assert (count, max_value) == (len(values), values[-1])
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_hot_keys(spark, tables):
    result_rows = rows_of(audits.approx_hot_keys(spark, tables))
    for feed, columns in audits.JOIN_KEYS.items():
        for column in columns:
            table = f"raw_{feed.name}"
            statement = (
                f"SELECT {column} FROM {table} WHERE NOT {batch_sql.blank(column)}"
            )
            counts = Counter(value for (value,) in run_sql(tables, statement))
            total = counts.total()
            hot_keys = {
                row[2]: row[3:] for row in result_rows if row[:2] == (table, column)
            }
            assert {value for value, n in counts.items() if n >= 0.01 * total} <= set(
                hot_keys
            )
            for value, (estimate, total_rows) in hot_keys.items():
                assert total_rows == total and counts[value] >= 0.005 * total
                assert abs(estimate - counts[value]) <= 0.005 * total


def test_audit_samples_up_to_twenty_rejected_rows_per_reason(spark, tables):
    rejected_rows = Counter(run_sql(tables, batch_sql.REJECTED_ORDERS))
    counts_by_reason = Counter(row[-1] for row in rejected_rows.elements())
    sample = rows_of(audits.rejected_orders_audit_sample(spark, tables))
    assert [row[:3] for row in sample] == [
        (reason, row_number, count)
        for reason, count in sorted(counts_by_reason.items())
        for row_number in range(1, min(count, 20) + 1)
    ]
    assert Counter((*row[3:], row[0]) for row in sample) <= rejected_rows


def test_sample_depends_on_seed_but_not_partitioning(spark):
    input_df = spark.range(3000).selectExpr("id % 3 AS kind", "id % 700 AS value")

    def collect_sample(df, seed: int) -> list[tuple]:
        return rows_of(sample_per_group(df, ["kind"], 20, seed, "number"))

    assert (
        collect_sample(input_df, 1)
        == collect_sample(input_df.repartition(7), 1)
        != collect_sample(input_df, 2)
    )


def test_duplicate_rows_are_sampled_with_equal_probability(spark):
    num_groups, group_size = 2000, 30
    df = spark.range(num_groups * group_size).select(
        F.floor(F.col("id") / group_size).alias("group"),
        F.least(F.col("id") % group_size, F.lit(10)).alias("value"),
    )
    sample_counts = dict(
        rows_of(sample_per_group(df, ["group"], 6, 0, "n").groupBy("value").count())
    )
    probability = 6 / group_size
    assert sample_counts.pop(10) == pytest.approx(
        num_groups * 20 * probability, rel=0.02
    )
    assert list(sample_counts.values()) == pytest.approx(
        [num_groups * probability] * 10, rel=0.15
    )
