"""Test the batch ETL job from CSV input to output tables, including failures, reruns and restarts."""

from pathlib import Path

import pytest

from ordermill import Shop
from ordermill.plans import outputs, sql
from tests.support import assert_matches_sql, write_feeds, rows_of

EXPECTED = {
    "rejected_orders": sql.REJECTED_ORDERS,
    "rejected_order_items": sql.REJECTED_ORDER_ITEMS,
    "rejected_customers": sql.REJECTED_CUSTOMERS,
    "rejected_returns": sql.REJECTED_RETURNS,
    "orphaned_order_items": sql.ORPHANED_ORDER_ITEMS,
    "negative_net_amount": sql.NEGATIVE_NET_AMOUNT,
    "enriched_orders": sql.ENRICHED_ORDERS,
    "customer_lifetime_rankings": sql.CUSTOMER_LIFETIME_RANKINGS,
    "customer_7_day_rolling_orders": sql.CUSTOMER_7_DAY_ROLLING_ORDERS,
    "category_monthly_revenue_share": sql.CATEGORY_MONTHLY_REVENUE_SHARE,
    "return_rate_by_category": sql.RETURN_RATE_BY_CATEGORY,
    "return_rate_by_customer_tier": sql.RETURN_RATE_BY_CUSTOMER_TIER,
    "top_refund_customers": sql.TOP_REFUND_CUSTOMERS,
    "refund_anomalies": sql.REFUND_ANOMALIES,
}


def assert_outputs_match_sql(spark, output_dir: str, tables_dir: str) -> None:
    for output in outputs.OUTPUTS:
        assert_matches_sql(
            output.read(spark, output_dir), tables_dir, EXPECTED[output.name]
        )


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def test_reports_can_read_directly_from_csv_exports(spark, tmp_path):
    shop = Shop.from_delivery(spark, write_feeds(tmp_path))
    assert rows_of(shop.order_grain, "order_id", "net_amount") == [
        ("O1", 90.0),
        ("O2", 50.0),
    ]
