"""Test that jobs avoid shuffling unaffected rows and keep shuffle and write sizes small."""

from pathlib import Path

import pytest

from ordermill import Shop
from ordermill.audits.integrity import find_unmatched_references, find_key_conflicts
from ordermill.incremental import upkeep
from ordermill.operators import joins
from ordermill.plans.feeds import ORDER_ITEMS
from ordermill.plans.outputs import LINE_TABLE
from ordermill.sources.workspace import materialize
from ordermill.streaming.intake import LineRouter
from ordermill.streaming.summaries import StreamingRollingOrders
from tests.support import (
    assert_same_rows,
    customer,
    measured,
    order,
    rows_of,
    write_tables,
)

LINE_ITEM_COUNT = 3_000


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Build 30 orders of 100 items, a negative-total order and an orphaned item with two prices."""
    line_items = [
        (f"L{n}", f"O{n % 30}", "P1", "1", "5", "toys") for n in range(LINE_ITEM_COUNT)
    ]
    line_items += [("N", "negative", "P1", "1", "5", "toys")]
    line_items += [("X", "lost", "P1", "1", price, "toys") for price in "56"]
    tables_dir = write_tables(
        tmp_path_factory.mktemp("tables"),
        raw_orders=[
            *(order(f"O{n}", f"C{n}") for n in range(30)),
            order("negative", total="-1"),
        ],
        raw_customers=[customer(f"C{n}") for n in range(30)],
        raw_order_items=line_items,
    )
    return Shop.from_tables(spark, tables_dir)


@pytest.fixture
def measure(spark, as_on_a_cluster, tmp_path):
    return measured(spark, tmp_path / "events")


def count_large_shuffles(metrics) -> int:
    return sum(
        row_count > LINE_ITEM_COUNT / 2 for row_count in metrics.shuffled.values()
    )


@pytest.mark.parametrize(
    "words", [joins.SIEVE_WORDS, 1], ids=["roomy sieve", "full sieve"]
)
def test_bloom_filter_joins_match_standard_joins(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    left_df = spark.range(900).selectExpr(
        "string(nullif(id % 300, 6)) AS key", "id % 600 AS value"
    )
    right_df = left_df.filter("value % 3 = 0").select("key")
    semi_rows, anti_rows = (
        left_df.join(right_df, "key", how).collect()
        for how in ("left_semi", "left_anti")
    )
    assert_same_rows(
        joins.bloom_semi_join(left_df, right_df, "key").collect(), semi_rows
    )
    assert_same_rows(
        joins.bloom_anti_join(left_df, right_df, "key").collect(), anti_rows
    )
    assert_same_rows(
        joins.find_rare_unmatched(left_df, right_df, "key").collect(),
        [r for r in anti_rows if r.key],
    )


def test_salting_adds_little_shuffle_overhead_for_unskewed_keys(
    spark, as_on_a_cluster, tmp_path
):
    left_df, right_df = (
        spark.range(n).selectExpr("string(id) AS key") for n in (50_000, 40_000)
    )
    with measured(spark, tmp_path / "plain") as baseline_metrics:
        left_df.join(right_df, "key").count()
    with measured(spark, tmp_path / "laned") as salted_metrics:
        joins.skew_join(left_df, right_df, "key").count()
    assert salted_metrics.shuffled_bytes < 1.25 * baseline_metrics.shuffled_bytes


def test_materialized_tables_are_smaller_than_default_parquet(spark, measure, tmp_path):
    df = spark.range(50_000, numPartitions=1).selectExpr(
        "format_string('O%09d', 7 * id) AS id"
    )
    df.write.parquet(str(tmp_path / "default"))
    with measure as metrics:
        materialize(df)
    assert (
        metrics.written_bytes
        < 0.7 * next(tmp_path.glob("default/part-*")).stat().st_size
    )


def test_negative_line_items_are_filtered_before_shuffle(shop, measure):
    with measure as metrics:
        assert rows_of(shop.negative_lines, "item_id") == [("N",)]
    assert count_large_shuffles(metrics) == 0


def test_unmatched_reference_check_shuffles_only_distinct_keys(shop, measure):
    with measure as metrics:
        assert rows_of(find_unmatched_references(shop, ORDER_ITEMS)) == [
            ("lost", 2, "never_delivered")
        ]
    assert count_large_shuffles(metrics) == 0


def test_conflict_check_shuffles_only_keys_for_unique_rows(shop, measure):
    with measure as metrics:
        assert rows_of(find_key_conflicts(shop, ORDER_ITEMS)) == [
            ("X", 2, 2, "unit_price")
        ]
    assert count_large_shuffles(metrics) == 1


def test_line_router_shuffles_once_by_order_and_once_by_month(shop, measure, tmp_path):
    router = LineRouter(shop.orders_with_customers, str(tmp_path))
    lines_df = materialize(shop.order_items)
    with measure as metrics:
        router.handle(lines_df, 0)
    sinks = router.published, router.negative, router.orphans
    assert [table.read().count() for table in sinks] == [LINE_ITEM_COUNT, 1, 2]
    assert count_large_shuffles(metrics) == 2


def test_order_upsert_shuffles_affected_partition_once(spark, shop, measure, tmp_path):
    table = LINE_TABLE.table(spark, str(tmp_path))
    lines_df = materialize(shop.lines)
    table.write(lines_df)
    with measure as metrics:
        table.replace_keys("order_id", *[lines_df.filter("item_id = 'L0'")] * 2)
    assert table.read().count() == LINE_ITEM_COUNT - 99
    # One of the two shuffles contains only IDs and month partition columns.
    assert count_large_shuffles(metrics) == 2


def test_customer_erasure_shuffles_affected_partition_once(
    spark, shop, measure, tmp_path
):
    LINE_TABLE.write(shop.lines, str(tmp_path))
    with measure as metrics:
        upkeep.erase_customers(str(tmp_path), spark.sql("SELECT 'C3' AS customer_id"))
    counts = upkeep.summarize_pii(LINE_TABLE.read(spark, str(tmp_path))).first()
    assert (counts.row_count, counts.erased_rows) == (LINE_ITEM_COUNT, 100)
    assert count_large_shuffles(metrics) == 1


def test_rolling_counts_do_not_explode_orders_per_window_day(spark, measure, tmp_path):
    date_expr = "date_add(DATE '1969-12-01', int(id % 70)) AS order_date"
    orders_df = spark.range(LINE_ITEM_COUNT).selectExpr(
        "string(id) AS customer_id", date_expr, "'O' AS order_id"
    )
    rolling_counts = StreamingRollingOrders(spark, str(tmp_path))
    with measure as metrics:
        rolling_counts.handle(orders_df, 0)
    assert (
        rolling_counts.read().filter("rolling_7_day_order_count = 1").count()
        == LINE_ITEM_COUNT
    )
    assert max(metrics.shuffled.values()) <= 2 * LINE_ITEM_COUNT
