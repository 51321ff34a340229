"""DuckDB reference queries that compute the incremental jobs' expected results from scratch."""

from ordermill.plans import sql as batch
from ordermill.plans.sql import RETURN_RATE, RETURNED, SHOP_CTES, rounded, shop


def _upsert_sql(base_sql: str, changes_sql: str, key: str) -> str:
    return f"""
    WITH winners AS (
        SELECT * EXCLUDE (changed_at) FROM ({changes_sql})
        QUALIFY 1 = row_number() OVER (PARTITION BY {key} ORDER BY changed_at DESC, update_id DESC))
    SELECT * FROM ({base_sql}) ANTI JOIN winners USING ({key})
    UNION ALL BY NAME SELECT * FROM winners"""


_ORDER_CHANGES = batch.cleaned_orders("order_updates")
_PROFILE_CHANGES = batch.cleaned_customers("customer_updates")

ORDERS_UPSERT = _upsert_sql(batch.ORDERS_CLEANED, _ORDER_CHANGES, "order_id")
CUSTOMERS_UPSERT = _upsert_sql(batch.CUSTOMERS_CLEANED, _PROFILE_CHANGES, "customer_id")

_UPDATED_SHOP = shop(ORDERS_UPSERT, CUSTOMERS_UPSERT)

CUSTOMER_HISTORY = f"""
WITH states AS (
    SELECT customer_id, country, customer_tier, NULL::TIMESTAMP AS valid_from
    FROM ({batch.CUSTOMERS_CLEANED})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id ORDER BY country NULLS FIRST, customer_tier NULLS FIRST)
    UNION ALL
    SELECT customer_id, country, customer_tier, changed_at FROM ({_PROFILE_CHANGES})
    QUALIFY 1 = row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC)),
changes AS (
    SELECT * FROM states
    QUALIFY [country, customer_tier] IS DISTINCT FROM
        lag([country, customer_tier]) OVER (
            PARTITION BY customer_id ORDER BY valid_from NULLS FIRST))
SELECT customer_id, (row_number() OVER timeline)::INTEGER AS version_no, country, customer_tier,
    valid_from, lead(valid_from) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
"""

RETURN_RATE_BY_TIER_AT_ORDER_TIME = f"""{SHOP_CTES}
SELECT order_year, h.customer_tier AS tier_at_order, {RETURN_RATE},
    {rounded("sum(net_amount)")} AS net_revenue
FROM (SELECT *, {RETURNED} AS returned FROM grain WHERE order_date IS NOT NULL) o
LEFT JOIN ({CUSTOMER_HISTORY}) h ON h.customer_id = o.customer_id
    AND coalesce(valid_from <= order_date, true) AND coalesce(valid_to > order_date, true)
GROUP BY 1, 2
"""

ENRICHED_ORDERS_REFRESH = f"""
SELECT order_year, order_month, count(*) FILTER (NOT after) AS lines_before,
    count(*) FILTER (after) AS lines_after, count(DISTINCT order_id) FILTER (after) AS orders_after,
    {rounded("sum(line_item_amount) FILTER (after)")} AS revenue_after
FROM (({SHOP_CTES} SELECT *, false AS after FROM lines)
    UNION ALL ({shop(orders=ORDERS_UPSERT)} SELECT *, true FROM lines))
GROUP BY order_year, order_month
"""

LIFETIME_RANKINGS_REFRESH = f"""
SELECT customer_id,
    a.country AS old_country, a.lifetime_net_spend AS old_spend, a.country_rank AS old_rank,
    b.country AS new_country, b.lifetime_net_spend AS new_spend, b.country_rank AS new_rank
FROM ({SHOP_CTES} {batch.RANKED_SPEND}) a
FULL JOIN ({_UPDATED_SHOP} {batch.RANKED_SPEND}) b USING (customer_id)
"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in [
        *("customer_id", "order_date", "status", "total_amount", "discount_pct"),
        *("country", "customer_tier", "signup_date", "email"),
    ]
)

PUBLISHED_ORDER_CHANGES = f"""
SELECT * FROM (
    SELECT order_id,
        CASE WHEN a.customer_id IS NULL THEN 'added' WHEN b.customer_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
        CASE WHEN change_type = 'changed' THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns,
        a.net_amount AS old_net_amount, b.net_amount AS new_net_amount
    FROM ({SHOP_CTES} FROM grain) a FULL JOIN ({_UPDATED_SHOP} FROM grain) b USING (order_id))
WHERE changed_columns IS DISTINCT FROM ''
"""

GATE_VIOLATIONS = f"""{shop(customers=CUSTOMERS_UPSERT)}
SELECT order_id, item_id, customer_id, line_item_amount,
    concat_ws(',', CASE WHEN country IS NULL THEN 'country' END,
        CASE WHEN customer_tier IS NULL THEN 'customer_tier' END,
        CASE WHEN email IS NULL THEN 'email' END) AS missing_fields,
    customer_id IN (SELECT customer_id FROM shop_customers) AS customer_known
FROM lines WHERE {batch.MISSING_PROFILE}
"""

_MAINTAINED_OUTPUTS = batch.QUARANTINE_QUERIES | batch.GATED_QUERIES
_MAINTAINED_OUTPUTS["gate_violations"] = (
    f"FROM joined WHERE net_amount >= 0 AND {batch.MISSING_PROFILE}"
)
_CONTROL_COLUMNS = {
    "orphaned_order_items": "unit_price",
    "customer_lifetime_rankings": "lifetime_net_spend",
    "customer_7_day_rolling_orders": "rolling_7_day_order_count",
    "category_monthly_revenue_share": "category_revenue",
    "return_rate_by_category": "return_rate",
    "return_rate_by_customer_tier": "return_rate",
    "top_refund_customers": "total_refund_amount",
    "refund_anomalies": "net_amount",
}
_CONTROL_TOTALS = " UNION ALL ".join(
    f"""SELECT '{name}' AS output_name, count(*) AS row_count,
        coalesce(sum(x) FILTER (isfinite(x)), 0) AS control_total
    FROM (SELECT {_CONTROL_COLUMNS.get(name, "line_item_amount")}::DOUBLE AS x FROM ({query}))"""
    for name, query in _MAINTAINED_OUTPUTS.items()
)

ETL_INCREMENTAL_RUN = (
    shop(ORDERS_UPSERT, CUSTOMERS_UPSERT, only=f"NOT {batch.MISSING_PROFILE}")
    + _CONTROL_TOTALS
)


def _erasure_summary_sql(name: str, query: str, has_profile_columns: bool) -> str:
    pii_counts = f"""count(*) FILTER (NOT asked AND contains(email, '@')) AS email_rows,
        count(*) FILTER (NOT asked AND NOT {batch.blank("signup_date::VARCHAR")}) AS signup_rows"""
    return f"""
    SELECT '{name}' AS output_name, count(*) AS row_count,
        count(*) FILTER (id = 'erased') AS erased_rows, count(DISTINCT id) AS customer_count,
        {pii_counts if has_profile_columns else "NULL::BIGINT AS email_rows, NULL::BIGINT AS signup_rows"}
    FROM (SELECT *, if(asked, 'erased', customer_id) AS id
        FROM (SELECT *, coalesce(customer_id IN (FROM requests), false) AS asked FROM ({query})))"""


_PII_OUTPUTS = [
    ("rejected_orders", batch.REJECTED_ORDERS, False),
    ("rejected_customers", batch.REJECTED_CUSTOMERS, True),
    *(
        (name, _MAINTAINED_OUTPUTS[name], True)
        for name in ("negative_net_amount", "enriched_orders")
    ),
    *(
        (name, query, False)
        for name, query in batch.GATED_QUERIES.items()
        if name.startswith("customer")
    ),
    *(
        (name, query, False)
        for name, query in batch.GATED_QUERIES.items()
        if "refund" in name
    ),
]

CUSTOMER_ERASURE = f"""{SHOP_CTES},
requests AS (
    SELECT customer_id FROM ({CUSTOMERS_UPSERT}) WHERE update_id IS NOT NULL AND email IS NULL)
{" UNION ALL ".join(_erasure_summary_sql(*output) for output in _PII_OUTPUTS)}
"""
