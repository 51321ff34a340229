"""Test that every report with an exact result matches its reference SQL query."""

import pytest

from ordermill.reports import queries, sql

EXPECTED = {
    queries.daily_revenue_for_period: sql.DAILY_REVENUE_FOR_PERIOD,
    queries.monthly_revenue_after_refunds: sql.MONTHLY_REVENUE_AFTER_REFUNDS,
    queries.category_net_revenue: sql.CATEGORY_NET_REVENUE,
    queries.revenue_and_returns_cube: sql.REVENUE_AND_RETURNS_CUBE,
    queries.customer_value_summary: sql.CUSTOMER_VALUE_SUMMARY,
    queries.signup_cohort_retention: sql.SIGNUP_COHORT_RETENTION,
    queries.customer_rfm_scores: sql.CUSTOMER_RFM_SCORES,
    queries.top_products_with_return_rates: sql.TOP_PRODUCTS_WITH_RETURN_RATES,
    queries.product_revenue_classes: sql.PRODUCT_REVENUE_CLASSES,
    queries.products_bought_together: sql.PRODUCTS_BOUGHT_TOGETHER,
    queries.return_lag_by_reason: sql.RETURN_LAG_BY_REASON,
    queries.category_revenue_bridge: sql.CATEGORY_REVENUE_BRIDGE,
    queries.refund_reserve: sql.REFUND_RESERVE,
    queries.order_fulfilment_funnel: sql.ORDER_FULFILMENT_FUNNEL,
    queries.sales_star_schema: sql.SALES_FACTS,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_matches_sql(comparisons, query):
    comparisons[query].result()
