"""Test that a small micro-batch scans only a few pages of a large history, with minimal shuffle."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ordermill import Shop
from ordermill.operators.frames import union_all
from ordermill.sources.workspace import materialize
from ordermill.streaming.intake import LineRouter
from ordermill.streaming.monitors import RefundAlerts
from ordermill.streaming.summaries import (
    StreamingCategoryShares,
    StreamingRollingOrders,
    StreamingStatusTotals,
)
from tests.support import customer, item, measured, order, rows_of, write_tables

HISTORY_ORDER_COUNT = 200_000
TARGET_ORDER_IDS = [f"O{number:06}" for number in (17, 80_000, 80_001, 199_999)]


@pytest.fixture
def history(spark):
    """Return an order history with one order per customer."""
    return spark.range(HISTORY_ORDER_COUNT).selectExpr(
        "format_string('O%06d', id) AS order_id",
        "format_string('C%06d', id) AS customer_id",
    )


@pytest.fixture
def handle_cheaply(spark, as_on_a_cluster, tmp_path):
    def handle_and_check_metrics(stream, df, batch_id: int) -> None:
        batch_df = materialize(df.filter(F.col("order_id").isin(TARGET_ORDER_IDS)))
        with measured(spark, tmp_path / "events") as metrics:
            stream.handle(batch_df, batch_id)
        assert (
            0 < metrics.read.total() < HISTORY_ORDER_COUNT / 10
            and metrics.shuffled.total() < 500
        )

    return handle_and_check_metrics


@pytest.fixture
def orders_and_lines(spark, history, tmp_path):
    tables = write_tables(
        tmp_path / "tables",
        raw_orders=[order("pattern")],
        raw_customers=[customer("C1")],
        raw_order_items=[item(order_id) for order_id in TARGET_ORDER_IDS],
    )
    shop = Shop.from_tables(spark, tables)
    template_df = shop.orders_with_customers.drop(*history.columns)
    literal_columns = {
        field.name: F.lit(value).cast(field.dataType)
        for field, value in zip(template_df.schema, template_df.first())
    }
    return history.withColumns(literal_columns), shop.order_items


def test_line_routing(orders_and_lines, handle_cheaply, tmp_path):
    orders_df, lines_df = orders_and_lines
    router = LineRouter(orders_df, str(tmp_path))
    handle_cheaply(router, lines_df, 0)
    assert rows_of(router.published.read(), "order_id") == [
        (order_id,) for order_id in TARGET_ORDER_IDS
    ]


def test_category_shares(orders_and_lines, handle_cheaply, tmp_path):
    orders_df, lines_df = orders_and_lines
    shares = StreamingCategoryShares(orders_df, str(tmp_path))
    handle_cheaply(shares, lines_df, 0)
    assert rows_of(shares.read()) == [(2024, 1, "toys", 400.0, 400.0, 1.0)]


def test_rolling_counts(spark, history, handle_cheaply, tmp_path):
    counts = StreamingRollingOrders(spark, str(tmp_path))
    counts.handle(history.withColumn("order_date", F.lit(date(2024, 1, 9))), 0)
    handle_cheaply(counts, history.withColumn("order_date", F.lit(date(2024, 1, 5))), 1)
    assert counts.read().filter(
        "rolling_7_day_order_count = 1"
    ).count() == HISTORY_ORDER_COUNT + len(TARGET_ORDER_IDS)


def test_status_totals(spark, history, handle_cheaply, tmp_path):
    def make_updates(update_id: int, status: str):
        cdc_columns = (
            f"{update_id}L AS update_id",
            "TIMESTAMP_NTZ '2026-01-01' AS changed_at",
        )
        return history.selectExpr(
            "order_id", *cdc_columns, f"'{status}' AS status", "2D AS net_amount"
        )

    totals = StreamingStatusTotals(spark, str(tmp_path))
    totals.handle(make_updates(1, "paid"), 0)
    handle_cheaply(totals, make_updates(2, "sent"), 1)
    assert rows_of(totals.read()) == [
        ("paid", HISTORY_ORDER_COUNT - 4, 2.0 * HISTORY_ORDER_COUNT - 8),
        ("sent", 4, 8.0),
    ]


def test_refund_alerts(spark, history, handle_cheaply, tmp_path):
    def make_batch(net_amount: float, refund_amount: float):
        refunds_df = history.selectExpr(
            "order_id", "'R' AS return_id", f"{refund_amount}D AS refund_amount"
        )
        return union_all(
            [history.withColumn("net_amount", F.lit(net_amount)), refunds_df]
        )

    monitor = RefundAlerts(spark, str(tmp_path))
    monitor.handle(make_batch(10.0, 5.0), 0)
    handle_cheaply(monitor, make_batch(1.0, 20.0), 1)
    alert_counts_df = (
        monitor.alerts.read().groupBy("refund_amount", "net_amount").count()
    )
    assert rows_of(alert_counts_df) == [(5.0, 1.0, 4), (20.0, 1.0, 4), (20.0, 10.0, 4)]
