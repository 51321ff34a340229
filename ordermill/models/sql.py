"""DuckDB reference queries for deterministic model output columns. Scores are tested by accuracy."""

from ordermill.plans.sql import (
    CATEGORY_MONTHLY_REVENUE_SHARE,
    RETURNED,
    SHOP_CTES,
    blank,
    rounded,
)

SCORED_ORDER_LABELS = f"""{SHOP_CTES}
SELECT order_id, {RETURNED} AS was_returned FROM grain WHERE order_date >= '2025-07-01'
"""

TRAINING_RETURN_RATE = f"""{SHOP_CTES}
SELECT avg(({RETURNED})::INTEGER) FROM grain WHERE order_date < '2025-07-01'
"""

CHURN_LABELS = f"""{SHOP_CTES}
SELECT customer_id, count(*) FILTER (order_date <= '2025-06-30') AS order_count,
    DATE '2025-06-30' - max(order_date) FILTER (order_date <= '2025-06-30') AS recency_days,
    count(*) FILTER (order_date BETWEEN '2025-07-01' AND '2025-12-31') = 0 AS churned
FROM grain GROUP BY customer_id HAVING order_count > 0
"""

BUYER_BEHAVIOUR = f"""{SHOP_CTES}
SELECT customer_id, count(*) AS order_count, {rounded("sum(net_amount)")} AS net_spend,
    avg(({RETURNED})::INTEGER) AS return_share
FROM grain WHERE isfinite(net_amount) GROUP BY customer_id
"""

PURCHASES = f"""{SHOP_CTES}
SELECT DISTINCT customer_id, product_id, order_date < '2025-07-01' AS in_training
FROM lines WHERE order_date IS NOT NULL AND NOT {blank("product_id")}
"""

FORECAST_ACTUALS = f"""
WITH revenue AS (
    SELECT category, make_date(order_year, order_month, 1) AS month_start,
        CASE WHEN isfinite(category_revenue) THEN category_revenue END AS figure
    FROM ({CATEGORY_MONTHLY_REVENUE_SHARE})),
wanted AS (
    SELECT category, coalesce(max(figure) FILTER (month_start = '2025-09-01'), 0) AS september,
        unnest([DATE '2025-10-01', DATE '2025-11-01', DATE '2025-12-01']) AS month_start
    FROM revenue WHERE revenue.month_start BETWEEN '2023-01-01' AND '2025-09-01' GROUP BY category)
SELECT category, month_start, coalesce(figure, 0) AS actual_revenue, september
FROM wanted LEFT JOIN revenue USING (category, month_start)
"""
