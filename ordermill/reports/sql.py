"""DuckDB reference queries that the tests use to verify the reports."""

from ordermill.incremental.sql import CUSTOMER_HISTORY
from ordermill.plans import sql as batch
from ordermill.plans.sql import (
    LINE_AMOUNT,
    RETURN_RATE,
    RETURNED,
    SHOP_CTES,
    blank,
    rounded,
    stripped,
)

DAILY_REVENUE_FOR_PERIOD = f"""{SHOP_CTES}
SELECT order_date, country, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    {rounded("sum(line_item_amount)")} AS line_revenue
FROM lines WHERE order_date BETWEEN '2025-10-15' AND '2025-12-31' GROUP BY order_date, country
"""

MONTHLY_REVENUE_AFTER_REFUNDS = f"""{SHOP_CTES},
bookings AS (
    SELECT country, order_date AS day, net_amount AS net, 0 AS refund FROM grain
    UNION ALL
    SELECT country, return_date, 0, coalesce(refund_amount, 0)
    FROM shop_returns JOIN grain USING (order_id)),
months AS (
    SELECT *, {rounded("net_revenue - refunds")} AS revenue_after_refunds FROM (
        SELECT country, date_trunc('month', day)::DATE AS month_start,
            {rounded("sum(net)")} AS net_revenue, {rounded("sum(refund)")} AS refunds
        FROM bookings GROUP BY country, month_start))
SELECT m.*,
    (SELECT {rounded("sum(revenue_after_refunds)")} FROM months
        WHERE country IS NOT DISTINCT FROM m.country AND month_start <= m.month_start)
        AS running_total,
    (SELECT revenue_after_refunds FROM months
        WHERE country IS NOT DISTINCT FROM m.country
            AND month_start = m.month_start - INTERVAL 1 MONTH) AS previous_month
FROM months m
"""

CATEGORY_NET_REVENUE = f"""{SHOP_CTES},
weights AS (
    SELECT order_id, category, sum(amount) / sum(sum(amount)) OVER (PARTITION BY order_id) AS weight
    FROM (SELECT *, {LINE_AMOUNT} AS amount FROM shop_items)
    WHERE isfinite(amount) AND amount > 0 GROUP BY order_id, category),
refunds AS (SELECT order_id, sum(refund_amount) AS refund FROM shop_returns GROUP BY order_id)
SELECT order_year, order_month, coalesce(category, 'unknown') AS category, count(*) AS order_count,
    sum(coalesce(weight, 1) * net_amount) AS allocated_net,
    sum(coalesce(weight, 1) * coalesce(refund, 0)) AS allocated_refunds
FROM grain LEFT JOIN weights USING (order_id) LEFT JOIN refunds USING (order_id) GROUP BY 1, 2, 3
"""

REVENUE_AND_RETURNS_CUBE = f"""{SHOP_CTES}
SELECT grouping(country, customer_tier, order_year)::INTEGER AS rolled_up,
    country, customer_tier, order_year, count(*) AS order_count,
    count(DISTINCT customer_id) AS customer_count, {rounded("sum(net_amount)")} AS net_revenue,
    count(*) FILTER (returned) AS returned_orders,
    {rounded("count(*) FILTER (returned) / count(*)", 6)} AS return_rate
FROM (SELECT *, {RETURNED} AS returned FROM grain)
GROUP BY CUBE (country, customer_tier, order_year) HAVING count(*) > 0
"""

CUSTOMER_VALUE_SUMMARY = f"""{SHOP_CTES},
totals AS (
    SELECT customer_id, count(*) AS orders, min(order_date) AS first_order_date,
        max(order_date) AS last_order_date, sum(net_amount) AS spend
    FROM grain GROUP BY customer_id),
refunds AS (
    SELECT customer_id, count(DISTINCT order_id) AS returned, sum(refund_amount) AS refunded
    FROM shop_returns JOIN grain USING (order_id) GROUP BY customer_id),
favourites AS (
    SELECT customer_id, category FROM grain JOIN shop_items USING (order_id)
    GROUP BY customer_id, category
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id ORDER BY count(DISTINCT order_id) DESC, category))
SELECT customer_id, coalesce(orders, 0) AS order_count, first_order_date, last_order_date,
    {rounded("coalesce(spend, 0)")} AS net_spend, coalesce(returned, 0) AS returned_orders,
    {rounded("coalesce(refunded, 0)")} AS refund_total, category AS favourite_category
FROM (SELECT DISTINCT customer_id FROM shop_customers)
LEFT JOIN totals USING (customer_id) LEFT JOIN refunds USING (customer_id)
LEFT JOIN favourites USING (customer_id)
"""

SIGNUP_COHORT_RETENTION = f"""{SHOP_CTES},
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM (
        SELECT customer_id, date_trunc('month', min(signup_date))::DATE AS cohort_month
        FROM shop_customers GROUP BY customer_id))
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since_signup,
    cohort_size, count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) / cohort_size AS retention,
    {rounded("sum(net_amount)")} AS net_revenue
FROM grain JOIN cohorts USING (customer_id) WHERE order_date >= cohort_month GROUP BY 1, 2, 3
"""

CUSTOMER_RFM_SCORES = f"""{SHOP_CTES},
buyers AS (
    SELECT customer_id, (DATE '2025-12-31' - max(order_date))::INTEGER AS recency_days,
        count(*) AS order_count, {rounded("sum(net_amount)")} AS net_spend
    FROM grain WHERE order_date <= '2025-12-31' GROUP BY customer_id)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER
        AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY net_spend) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM buyers
"""

TOP_PRODUCTS_WITH_RETURN_RATES = f"""{SHOP_CTES},
products AS (
    SELECT order_year, category, product_id, {rounded("sum(line_item_amount)")} AS revenue,
        {RETURN_RATE}
    FROM (SELECT *, {RETURNED} AS returned FROM lines WHERE NOT {blank("product_id")})
    GROUP BY order_year, category, product_id)
SELECT order_year, category,
    (row_number() OVER (PARTITION BY order_year, category
        ORDER BY revenue DESC NULLS LAST, product_id))::INTEGER AS product_rank,
    product_id, revenue, total_orders, returned_orders, return_rate
FROM products QUALIFY product_rank <= 10
"""

BASKETS = f"{SHOP_CTES} SELECT DISTINCT order_id, product_id FROM lines WHERE NOT {blank('product_id')}"

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH baskets AS ({BASKETS}),
counts AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
    SELECT a.product_id, b.product_id AS companion_id, count(*) AS together_orders
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT pairs.product_id,
    (row_number() OVER (PARTITION BY pairs.product_id
        ORDER BY together_orders DESC, companion_id))::INTEGER AS companion_rank,
    companion_id, together_orders, together_orders / a.n AS confidence,
    confidence / (b.n / (SELECT count(DISTINCT order_id) FROM baskets)) AS lift
FROM pairs JOIN counts a ON a.product_id = pairs.product_id
JOIN counts b ON b.product_id = companion_id
QUALIFY companion_rank <= 5
"""

RETURN_LAG_BY_REASON = f"""{SHOP_CTES},
lags AS (
    SELECT coalesce(nullif(lower({stripped("reason")}), ''), 'unknown') AS reason,
        (return_date - order_date)::INTEGER AS lag
    FROM shop_returns JOIN grain USING (order_id) WHERE return_date >= order_date)
SELECT reason, count(*) AS return_count, avg(lag) AS mean_days,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_days,
    list(lag ORDER BY lag)[(9 * count(*) + 9) // 10] AS p90_days
FROM lags GROUP BY reason
"""

# Exact results used to verify the sketch-based estimates.

EXACT_CATEGORY_BUYERS = f"""{SHOP_CTES}
SELECT category, period, count(DISTINCT customer_id), count(DISTINCT order_id),
    count(DISTINCT order_id) FILTER (returned)
FROM (
    SELECT *, {RETURNED} AS returned,
        unnest([coalesce(strftime(order_date, '%Y-%m'), 'undated'), 'all']) AS period
    FROM lines)
GROUP BY category, period
"""

EXACT_ROLLING_ACTIVE_CUSTOMERS = f"""{SHOP_CTES}
SELECT DISTINCT country, order_date, count(*) OVER (PARTITION BY country, order_date),
    count(DISTINCT customer_id) OVER (PARTITION BY country ORDER BY order_date
        RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
FROM grain WHERE order_date IS NOT NULL
"""

SORTED_ORDER_VALUES = f"""{SHOP_CTES}
SELECT country, customer_tier, list(net_amount ORDER BY net_amount)
FROM grain WHERE isfinite(net_amount) GROUP BY country, customer_tier
"""

PRODUCT_REVENUE_CLASSES = f"""{SHOP_CTES},
products AS (
    SELECT category, product_id, {rounded("sum(line_item_amount)")} AS revenue,
        round(greatest(revenue, 0) * 100) AS cents
    FROM lines WHERE isfinite(line_item_amount) AND NOT {blank("product_id")} GROUP BY 1, 2),
ranked AS (
    SELECT *, row_number() OVER best AS product_rank, sum(cents) OVER best AS reached,
        nullif(sum(cents) OVER (PARTITION BY category), 0) AS total
    FROM products WINDOW best AS (PARTITION BY category ORDER BY revenue DESC, product_id))
SELECT category, product_rank, product_id, revenue,
    {rounded("reached / total", 6)} AS cumulative_share,
    CASE WHEN cents = 0 THEN 'C' WHEN (reached - cents) / total < 0.8 THEN 'A'
        WHEN (reached - cents) / total < 0.95 THEN 'B' ELSE 'C' END AS revenue_class
FROM ranked
"""

_EFFECTS = {
    "price_effect": "sum(r1 - q1 * r0 / q0) FILTER (comparable)",
    "volume_effect": "sum((q1 - q0) * r0 / q0) FILTER (comparable)",
    "new_effect": "sum(r1) FILTER (product <> '' AND r0 IS NULL)",
    "lost_effect": "sum(-r0) FILTER (product <> '' AND r1 IS NULL)",
    "other_effect": """sum(coalesce(r1, 0) - coalesce(r0, 0))
        FILTER (product = '' OR r0 + r1 IS NOT NULL AND NOT comparable)""",
}

CATEGORY_REVENUE_BRIDGE = f"""{SHOP_CTES},
sales AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, category,
        if({blank("product_id")}, '', product_id) AS product,
        sum(quantity) AS q1, {rounded("sum(line_item_amount)")} AS r1
    FROM lines WHERE order_date IS NOT NULL AND isfinite(line_item_amount) GROUP BY 1, 2, 3),
earlier AS (
    SELECT (month_start + INTERVAL 1 YEAR)::DATE AS month_start, category, product,
        q1 AS q0, r1 AS r0
    FROM sales)
SELECT month_start, category, {rounded("coalesce(sum(r0), 0)")} AS revenue_before,
    {rounded("coalesce(sum(r1), 0)")} AS revenue_after,
    {", ".join(f"{rounded(f'coalesce({sql}, 0)', 6)} AS {name}" for name, sql in _EFFECTS.items())}
FROM (SELECT *, product <> '' AND q0 > 0 AND q1 > 0 AS comparable
    FROM sales FULL JOIN earlier USING (month_start, category, product))
WHERE month_start IN (SELECT month_start FROM sales INTERSECT SELECT month_start FROM earlier)
GROUP BY month_start, category
"""

REFUND_RESERVE = f"""{SHOP_CTES},
booked AS (
    SELECT country, date_trunc('month', order_date)::DATE AS month_start,
        date_diff('month', order_date, DATE '2025-12-31')::INTEGER AS age_months,
        date_diff('month', order_date, return_date) AS lag, refund_amount
    FROM grain LEFT JOIN shop_returns r ON r.order_id = grain.order_id
        AND isfinite(refund_amount) AND return_date BETWEEN order_date AND '2025-12-31'
    WHERE order_date <= '2025-12-31'),
pools AS (
    SELECT country AS pooled, k, {rounded("sum(refund_amount) FILTER (lag < k)")} AS low,
        {rounded("sum(refund_amount) FILTER (lag <= k)")} AS high
    FROM booked JOIN range(1, 5) lags (k) ON age_months >= k GROUP BY country, k),
months AS (
    SELECT country, month_start, age_months,
        {rounded("coalesce(sum(refund_amount), 0)")} AS refunds_to_date
    FROM booked GROUP BY 1, 2, 3)
SELECT months.*, coalesce(product(high / low), 1) AS growth_factor,
    refunds_to_date * (growth_factor - 1) AS reserve
FROM months LEFT JOIN pools
    ON pooled IS NOT DISTINCT FROM country AND k > age_months AND low > 0 AND high > 0
GROUP BY 1, 2, 3, 4
"""

ORDER_FULFILMENT_FUNNEL = f"""WITH RECURSIVE
steps (step_no, step_name) AS (
    VALUES (1, 'placed'), (2, 'paid'), (3, 'dispatched'), (4, 'delivered')),
changes AS (
    SELECT order_id, step_no, changed_at FROM ({batch.cleaned_orders("order_updates")})
    JOIN steps ON step_name = lower({stripped("status")})),
reached AS (
    SELECT order_id, step_no, min(changed_at) AS reached_at, reached_at::DATE AS placed_date,
        NULL::BIGINT AS seconds
    FROM changes WHERE step_no = 1 GROUP BY order_id, step_no
    UNION ALL
    SELECT order_id, c.step_no, min(changed_at), placed_date,
        min(epoch_us(changed_at) - epoch_us(reached_at)) // 1000000
    FROM reached r JOIN changes c USING (order_id)
    WHERE c.step_no = r.step_no + 1 AND changed_at >= reached_at
    GROUP BY order_id, c.step_no, placed_date),
days AS (SELECT placed_date, count(*) AS placed FROM reached WHERE step_no = 1 GROUP BY 1)
SELECT placed_date, step_no, step_name, count(order_id) AS order_count,
    order_count / placed AS conversion, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM (FROM days, steps) LEFT JOIN reached USING (placed_date, step_no)
GROUP BY placed_date, step_no, step_name, placed
"""

SALES_FACTS = f"""{SHOP_CTES},
versions AS (
    SELECT *, row_number() OVER (ORDER BY customer_id, version_no) AS customer_key
    FROM ({CUSTOMER_HISTORY})),
products AS (
    SELECT product_id, row_number() OVER (ORDER BY product_id) AS product_key
    FROM shop_items WHERE NOT {blank("product_id")} GROUP BY product_id),
keyed AS (
    SELECT order_id, order_date, customer_key
    FROM grain LEFT JOIN versions v ON v.customer_id = grain.customer_id
        AND if(order_date IS NULL, is_current,
            coalesce(valid_from <= order_date, true) AND coalesce(valid_to > order_date, true)))
SELECT order_id, item_id, coalesce(strftime(order_date, '%Y%m%d')::INTEGER, 0) AS date_key,
    coalesce(customer_key, 0) AS customer_key, coalesce(product_key, 0) AS product_key,
    category, quantity, {LINE_AMOUNT} AS line_item_amount
FROM shop_items JOIN keyed USING (order_id) LEFT JOIN products USING (product_id)
"""
