"""DuckDB reference queries that compute the streaming jobs' expected results over full tables."""

from ordermill.plans import sql as batch
from ordermill.plans.sql import NET_AMOUNT, SHOP_CTES, rounded, stripped

CLEANED_FILE_ORDERS = batch.cleaned_orders(
    f"(SELECT {batch.ORDER_FIELDS} FROM ({batch.ORDER_FILE_RECORDS}))"
)

DAILY_ORDER_COUNTS = f"""
SELECT DISTINCT customer_id, order_date,
    count(DISTINCT order_id) OVER (PARTITION BY customer_id, order_date) AS orders_that_day,
    count(DISTINCT order_id) OVER (PARTITION BY customer_id ORDER BY order_date
        RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW) AS rolling_7_day_order_count
FROM ({batch.ORDERS_CLEANED}) WHERE order_date IS NOT NULL
"""

REFUND_ALERTS = f"""{SHOP_CTES}
SELECT DISTINCT return_id, order_id, customer_id, refund_amount, net_amount
FROM shop_returns JOIN priced USING (order_id) WHERE net_amount >= 0 AND refund_amount > net_amount
"""

STATUS_TOTALS = f"""
SELECT coalesce(nullif(lower({stripped("status")}), ''), 'unknown') AS status,
    count(*) AS order_count, {rounded("sum(net_amount)")} AS net_total
FROM (
    SELECT *, {NET_AMOUNT} AS net_amount FROM ({batch.cleaned_orders("order_updates")})
    QUALIFY 1 = row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC))
GROUP BY 1
"""

REJECT_RATE_WINDOWS = f"""
SELECT window_start, window_start + INTERVAL 6 HOURS AS window_end, count(*) AS message_count,
    count(rejection_reason) AS rejected_count, count(rejection_reason) / count(*) AS reject_rate
FROM (
    SELECT rejection_reason, date_trunc('hour', changed_at) - to_hours(unnest(range(6)))
        AS window_start
    FROM ({batch.validated_orders("(SELECT DISTINCT * FROM order_updates)")}))
GROUP BY window_start
"""

LATE_MESSAGES = """
SELECT *, (epoch_us(newest_seen) - epoch_us(changed_at)) // 1000000 AS seconds_behind
FROM (
    SELECT update_id, order_id, changed_at, max(changed_at) OVER (
        ORDER BY update_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
    FROM (SELECT DISTINCT * FROM order_updates))
WHERE changed_at < newest_seen - INTERVAL 24 HOURS
"""
