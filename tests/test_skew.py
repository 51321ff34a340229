"""Test that a hot key with a third of all rows is spread across tasks without changing results."""

from collections import Counter
from datetime import date
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermill import Shop
from ordermill.models.recommendations import recommend
from ordermill.operators.joins import (
    SALTS_PER_PARTITION,
    find_hot_keys,
    having_match,
    salted_join,
    skew_join,
    without_match,
)
from ordermill.operators.picking import top_per_group
from ordermill.operators.split_window import SLICE, SplitWindow, max_before, sum_before
from ordermill.plans import summaries
from ordermill.plans.enrichment import NEGATIVE_NET_FILTER
from ordermill.plans.feeds import ORDER_ITEMS, ORDERS, read_raw
from ordermill.streaming.monitors import RefundAlerts
from tests.support import (
    get_final_plan,
    measured,
    order,
    rows_of,
    settings,
    write_tables,
)

# By default, AQE only splits partitions of hundreds of MB. Lower the thresholds for test data.
SMALL_PARTITION_CONFIG = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture
def small_partitions(spark, as_on_a_cluster):
    with settings(spark, SMALL_PARTITION_CONFIG):
        yield


@pytest.fixture
def without_adaptive_help(spark, small_partitions):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def largest_task_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_salt_counts_by_key(df, key: str) -> dict:
    hot_keys = find_hot_keys(df, key)
    return dict(
        df.filter(hot_keys.is_hot).select(key, hot_keys.lane_count).distinct().collect()
    )


@pytest.fixture
def hot_rows(spark):
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) AS value"
    )


@pytest.fixture
def dated_rows(spark):
    return spark.range(3000).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id % 40) AS key",
        "pmod(xxhash64(id, 1), 50) AS member",
        "date_add(DATE '2024-02-01', CAST(nullif(pmod(xxhash64(id), 90), 5) AS int)) AS day",
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    small_partitions, hot_rows, how
):
    counts_df = hot_rows.groupBy("key").count()

    def aggregate(joined_df):
        return joined_df.groupBy("key", "count").agg(F.max("value"))

    skew_join_df = aggregate(skew_join(hot_rows, counts_df, "key", how))
    baseline_df = aggregate(hot_rows.join(counts_df, "key"))
    assert "skew=true" in get_final_plan(
        skew_join_df
    ) and "skew=true" not in get_final_plan(baseline_df)
    assert rows_of(skew_join_df) == rows_of(baseline_df)


@pytest.mark.parametrize(
    ("select", "count"), [(having_match, 20_008), (without_match, 39_992)]
)
def test_semi_and_anti_joins_split_hot_key(small_partitions, hot_rows, select, count):
    result_df = select(hot_rows, hot_rows.filter("key = 0"), "key")
    assert "skew=true" in get_final_plan(result_df)
    assert result_df.count() == count


def test_line_table_falls_back_to_aqe_when_sampling_misses_hot_key(
    spark, small_partitions, large_tables
):
    lines_df = Shop(
        partial(read_raw, spark, large_tables), hot_keys=lambda feed: None
    ).lines
    assert "skew=true" in get_final_plan(lines_df.agg(F.max("item_id"), F.max("email")))


def test_hot_keys_are_detected_only_in_large_skewed_tables(spark, hot_rows):
    assert find_hot_keys(hot_rows, "key") is None
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert get_salt_counts_by_key(hot_rows, "key").keys() == {0}
        assert find_hot_keys(hot_rows, "value") is None
        assert find_hot_keys(hot_rows.filter("value = 0"), "key") is None


def test_salt_count_is_proportional_to_key_frequency(spark, small_partitions):
    df = spark.range(2**14).selectExpr("if(id < 8192, 0, if(id < 9216, 1, id)) AS key")
    total_salts = 32 * SALTS_PER_PARTITION
    assert get_salt_counts_by_key(df, "key") == {
        0: total_salts / 2,
        1: total_salts / 16,
    }


def test_hot_key_count_scales_with_shuffle_partitions(spark, as_on_a_cluster):
    df = spark.range(60_000).selectExpr("id % 600 AS key")
    assert find_hot_keys(df, "key") is None
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert len(find_hot_keys(df, "key").lanes) == 600


def test_composite_hot_key_is_salted(without_adaptive_help, hot_rows):
    left_df = hot_rows.selectExpr(
        "id", "string(key % 50) AS chart", "key DIV 50 AS position"
    )
    join_keys = ["chart", "position"]
    salted_df = salted_join(
        left_df, left_df.select(*join_keys).distinct(), join_keys, deal_by="id"
    )
    assert salted_df.count() == 60_000
    assert largest_task_share(salted_df) < 0.1


def test_filter_is_pushed_down_through_salted_join(
    spark, without_adaptive_help, sample_tables
):
    negative_df = Shop.from_tables(spark, sample_tables).orders_with_customers.filter(
        NEGATIVE_NET_FILTER
    )
    plan_lines = get_final_plan(negative_df).splitlines()
    assert any("xxhash64(customer_id" in line for line in plan_lines)
    scan_idx = next(
        i
        for i, line in enumerate(plan_lines)
        if "FileScan" in line and "total_amount" in line
    )
    shuffle_idx = max(i for i in range(scan_idx) if "Exchange" in plan_lines[i])
    assert any(
        "Filter" in line and "< 0.0" in line
        for line in plan_lines[shuffle_idx:scan_idx]
    )


def test_salting_preserves_column_pruning(spark, without_adaptive_help, sample_tables):
    shop = Shop.from_tables(spark, sample_tables)
    items_df = shop.raw(ORDER_ITEMS)
    hot_keys = shop.hot_keys(ORDER_ITEMS)
    salted_df = having_match(
        items_df, shop.raw(ORDERS), "order_id", hot_keys, "item_id"
    )
    plan = get_final_plan(salted_df.select("order_id"))
    assert "ReadSchema: struct<item_id:string,order_id:string>" in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "first_key", [0, 1], ids=["hot key matched", "hot key unmatched"]
)
def test_salted_join_is_correct_and_balanced(
    spark, without_adaptive_help, hot_rows, how, first_key
):
    left_df = hot_rows.selectExpr("nullif(key, 7) AS key", "string(value) AS value")
    right_df = spark.range(first_key, 2500).selectExpr(
        "id AS key", "explode(array(1, 2)) AS version"
    )
    salted_df = skew_join(
        left_df, right_df, "key", how, find_hot_keys(left_df, "key"), "value"
    )
    assert Counter(salted_df.collect()) == Counter(
        left_df.join(right_df, "key", how).collect()
    )
    assert largest_task_share(salted_df) < 0.1


def test_salting_spreads_duplicate_rows_across_partitions(spark, without_adaptive_help):
    duplicates_df = spark.range(30_000, numPartitions=30).selectExpr(
        "string(id DIV 30000) AS key"
    )
    salted_df = having_match(
        duplicates_df, duplicates_df, "key", find_hot_keys(duplicates_df, "key")
    )
    assert salted_df.count() == 30_000
    assert largest_task_share(salted_df) < 0.25


@pytest.mark.parametrize("view", ["orders_with_customers", "order_grain", "lines"])
def test_views_are_balanced_despite_hot_customer_and_order_keys(
    spark, without_adaptive_help, large_tables, view
):
    assert (
        largest_task_share(getattr(Shop.from_tables(spark, large_tables), view)) < 0.05
    )


def test_recommendations_avoid_skew_on_top_products(
    spark, without_adaptive_help, tmp_path
):
    ids = [str(number) for number in range(3_000)]
    tables = write_tables(
        tmp_path,
        raw_orders=[order(id_, id_) for id_ in ids],
        raw_order_items=[(id_, id_, f"P{id_}", "1", "5", "toys") for id_ in ids],
    )
    with measured(spark, tmp_path / "events") as metrics:
        assert (
            recommend(Shop.from_tables(spark, tables), date(2025, 1, 1), 1).count()
            == 3_000
        )
    assert metrics.largest_task_share(3_000) < 0.2


def test_stored_refunds_are_salted_for_hot_order_key(
    spark, without_adaptive_help, tmp_path
):
    def make_batch(count: int, return_id_expr: str):
        amounts = "9D AS refund_amount", "5D AS net_amount"
        ids = (
            "'O1' AS order_id",
            "'C1' AS customer_id",
            f"string({return_id_expr}) AS return_id",
        )
        return spark.range(count).selectExpr(*ids, *amounts)

    monitor = RefundAlerts(spark, str(tmp_path))
    monitor.handle(make_batch(20_000, "id"), 0)
    with measured(spark, tmp_path / "events") as metrics:
        monitor.handle(make_batch(1, "NULL"), 1)
    assert monitor.alerts.read().count() == 20_000
    assert metrics.largest_task_share(20_000) < 0.1


def test_split_window_matches_standard_window_without_skew(as_on_a_cluster, hot_rows):
    df = hot_rows.withColumn("key", F.nullif(F.col("key") % 7, F.lit(3)))
    split_window = SplitWindow(["key"], [F.desc("value"), "id"])
    sliced_df = split_window.slice(df)
    actual_df = split_window.over(
        sliced_df, total=sum_before(F.col("id")), top=max_before(F.col("id"))
    )

    window = Window.partitionBy("key").orderBy(*split_window.order)
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "id", F.zeroifnull(F.sum("id").over(window)), F.max("id").over(window)
    )
    assert rows_of(actual_df, "id", "total", "top") == rows_of(expected_df)
    assert (
        max(size for _, size in sliced_df.groupBy(SLICE).count().collect())
        < df.count() / 5
    )


def test_top_per_group_applies_partial_limit_before_shuffle(hot_rows):
    plan = get_final_plan(top_per_group(hot_rows, ["key"], ["value"], 3, "rank"))
    assert "Partial" in plan.split("Exchange")[-1]


@pytest.mark.parametrize(
    "summary",
    [
        summaries.rolling_order_counts,
        summaries.category_shares,
        summaries.category_return_rates,
        summaries.tier_return_rates,
        summaries.top_refunded_customers,
        summaries.excessive_refunds,
    ],
)
def test_summary_plans_avoid_expensive_operators(
    spark, as_on_a_cluster, awkward_tables, summary
):
    plan = get_final_plan(summary(Shop.from_tables(spark, awkward_tables)))
    for operator in (
        "Broadcast",
        "Cartesian",
        "Python",
        "Expand",
        "SinglePartition",
        "rangepart",
    ):
        assert operator not in plan
