"""DuckDB reference queries that the tests use to verify the batch job's output.

The queries read the raw tables as views of the same names. They are written for clarity, not for
scale, and share no code with the Spark jobs.
"""


def rounded(expr: str, places: int = 2) -> str:
    """Build SQL that rounds a double's shortest decimal representation half away from zero."""
    return f"""list_transform([({expr})::DOUBLE], lambda x: CASE
        WHEN abs(x) < 1e-9 THEN 0
        WHEN abs(x) < 1e15 THEN round(x::VARCHAR::DECIMAL(38, 20), {places})::VARCHAR::DOUBLE
        ELSE x END)[1]"""


def stripped(expr: str) -> str:
    return f"trim({expr}, ' ')"


def blank(expr: str) -> str:
    return f"coalesce({stripped(expr)} = '', true)"


def iso_date(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d')
        THEN try_strptime({expr}, '%Y-%m-%d')::DATE END"""


def day_first_date(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\d\d/\d\d/\d{{4}}')
        THEN try_strptime({expr}, '%d/%m/%Y')::DATE END"""


def date(expr: str) -> str:
    return f"coalesce({iso_date(expr)}, {day_first_date(expr)})"


def number(expr: str) -> str:
    pattern = (
        r"^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity)[\s\v]*$"
    )
    return f"try_cast(regexp_extract({expr}, '{pattern}', 1) AS DOUBLE)"


def quantity(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '[\s\v]*[+-]?\.\d+[\s\v]*') THEN 0
        ELSE try_cast(regexp_extract({expr}, '^[\s\v]*([+-]?\d+)(\.\d*)?[\s\v]*$', 1) AS INTEGER)
        END"""


def _with_rejection_reason(source: str, columns: str, rules: dict[str, str]) -> str:
    """Build a query that nulls empty strings and adds ``rejection_reason`` (null if valid)."""
    normalized = ", ".join(
        f"nullif({name}, '') AS {name}" for name in columns.split(", ")
    )
    reasons = ", ".join(
        f"CASE WHEN {cond} THEN '{reason}' END" for reason, cond in rules.items()
    )
    return f"""SELECT *, nullif(concat_ws('; ', {reasons}), '') AS rejection_reason
        FROM (SELECT * REPLACE ({normalized}) FROM {source})"""


def _is_unparseable(raw_expr: str, parsed_expr: str) -> str:
    return f"NOT {blank(raw_expr)} AND {parsed_expr} IS NULL"


ORDER_FIELDS = "order_id, customer_id, order_date, status, total_amount, discount_pct"
ITEM_FIELDS = "item_id, order_id, product_id, quantity, unit_price, category"
CUSTOMER_FIELDS = "customer_id, signup_date, country, customer_tier, email"
RETURN_FIELDS = "return_id, order_id, return_date, reason, refund_amount"

ORDER_REJECTION_RULES = {
    "missing_required_order_id": blank("order_id"),
    "missing_required_customer_id": blank("customer_id"),
    "invalid_order_date": _is_unparseable("order_date", date("order_date")),
    "invalid_numeric_total_amount": _is_unparseable(
        "total_amount", number("total_amount")
    ),
    "invalid_numeric_discount_pct": _is_unparseable(
        "discount_pct", number("discount_pct")
    ),
    "missing_total_amount": blank("total_amount"),
}
ITEM_REJECTION_RULES = {
    "missing_required_item_id": blank("item_id"),
    "missing_required_order_id": blank("order_id"),
    "invalid_numeric_quantity": _is_unparseable("quantity", quantity("quantity")),
    "invalid_numeric_unit_price": _is_unparseable("unit_price", number("unit_price")),
}
CUSTOMER_REJECTION_RULES = {
    "missing_required_customer_id": blank("customer_id"),
    "invalid_signup_date": _is_unparseable("signup_date", date("signup_date")),
}
RETURN_REJECTION_RULES = {
    "missing_required_return_id": blank("return_id"),
    "missing_required_order_id": blank("order_id"),
    "invalid_return_date": _is_unparseable("return_date", date("return_date")),
    "invalid_numeric_refund_amount": _is_unparseable(
        "refund_amount", number("refund_amount")
    ),
}


def validated_orders(source: str = "raw_orders") -> str:
    return _with_rejection_reason(source, ORDER_FIELDS, ORDER_REJECTION_RULES)


def validated_items(source: str = "raw_order_items") -> str:
    return _with_rejection_reason(source, ITEM_FIELDS, ITEM_REJECTION_RULES)


def validated_customers(source: str = "raw_customers") -> str:
    return _with_rejection_reason(source, CUSTOMER_FIELDS, CUSTOMER_REJECTION_RULES)


def validated_returns(source: str = "raw_returns") -> str:
    return _with_rejection_reason(source, RETURN_FIELDS, RETURN_REJECTION_RULES)


def accepted(validated: str) -> str:
    return f"SELECT * EXCLUDE (rejection_reason) FROM ({validated}) WHERE rejection_reason IS NULL"


def rejected(validated: str) -> str:
    return f"SELECT * FROM ({validated}) WHERE rejection_reason IS NOT NULL"


def cleaned_orders(source: str) -> str:
    return f"""
    SELECT * REPLACE (
            {date("order_date")} AS order_date, coalesce(discount_pct, 0) AS discount_pct),
        total_amount < 0 AS is_negative_amount
    FROM (SELECT DISTINCT * REPLACE (
            {number("total_amount")} AS total_amount, {number("discount_pct")} AS discount_pct)
        FROM ({accepted(validated_orders(source))}))"""


def cleaned_customers(source: str) -> str:
    return f"""
    SELECT * REPLACE (
        {date("signup_date")} AS signup_date, lower({stripped("customer_tier")}) AS customer_tier)
    FROM (SELECT DISTINCT * FROM ({accepted(validated_customers(source))}))"""


# Rejected rows, excluding the source row id because its values depend on how files are split.
REJECTED_ORDERS = rejected(validated_orders())
REJECTED_ORDER_ITEMS = rejected(validated_items())
REJECTED_CUSTOMERS = rejected(validated_customers())
REJECTED_RETURNS = rejected(validated_returns())

ORDERS_CLEANED = cleaned_orders("raw_orders")
CUSTOMERS_CLEANED = cleaned_customers("raw_customers")

ORDER_ITEMS_CLEANED = f"""
SELECT * REPLACE (coalesce(lower({stripped("category")}), 'unknown') AS category)
FROM (SELECT DISTINCT * REPLACE (
        {quantity("quantity")} AS quantity, {number("unit_price")} AS unit_price)
    FROM ({accepted(validated_items())}))
"""

RETURNS_CLEANED = f"""
SELECT * REPLACE ({date("return_date")} AS return_date)
FROM (SELECT DISTINCT * REPLACE ({number("refund_amount")} AS refund_amount)
    FROM ({accepted(validated_returns())}))
"""

NET_AMOUNT = rounded("total_amount * (1 - discount_pct / 100)")
LINE_AMOUNT = rounded("quantity * unit_price")
RETURNED = "order_id IN (SELECT order_id FROM shop_returns)"


def shop(
    orders: str = ORDERS_CLEANED, customers: str = CUSTOMERS_CLEANED, only: str = "true"
) -> str:
    """Build a WITH clause defining the cleaned tables, the published lines and the order grain."""
    return f"""WITH
    shop_orders AS ({orders}),
    shop_items AS ({ORDER_ITEMS_CLEANED}),
    shop_customers AS ({customers}),
    shop_returns AS ({RETURNS_CLEANED}),
    priced AS (
        SELECT order_id, customer_id, order_date,
            year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month,
            status, total_amount, discount_pct, {NET_AMOUNT} AS net_amount, is_negative_amount,
            country, customer_tier, signup_date, email
        FROM shop_orders LEFT JOIN shop_customers USING (customer_id)),
    joined AS (
        SELECT priced.*, item_id, product_id, quantity, unit_price,
            {LINE_AMOUNT} AS line_item_amount, category
        FROM priced JOIN shop_items USING (order_id)),
    lines AS (SELECT * FROM joined WHERE net_amount >= 0 AND {only}),
    grain AS (
        SELECT * EXCLUDE (item_id, product_id, quantity, unit_price, line_item_amount, category)
        FROM lines
        QUALIFY 1 = row_number() OVER (PARTITION BY order_id ORDER BY
            customer_id, order_date NULLS FIRST, status NULLS FIRST, total_amount, discount_pct,
            country NULLS FIRST, customer_tier NULLS FIRST, signup_date NULLS FIRST,
            email NULLS FIRST))
    """


SHOP_CTES = shop()

_ORPHANS = """
SELECT order_id, item_id, product_id, quantity, unit_price, category
FROM shop_items ANTI JOIN shop_orders USING (order_id)
"""

_NEGATIVE_LINES = "SELECT * FROM joined WHERE net_amount < 0"

RANKED_SPEND = f"""
SELECT *, (row_number() OVER (
    PARTITION BY country ORDER BY lifetime_net_spend DESC, customer_id))::INTEGER AS country_rank
FROM (SELECT country, customer_id, customer_tier, {rounded("sum(net_amount)")} AS lifetime_net_spend
    FROM grain GROUP BY country, customer_id, customer_tier)
"""

_ROLLING_ORDERS = """
SELECT customer_id, order_id, order_date, count(*) OVER (
    PARTITION BY customer_id ORDER BY order_date
    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW) AS rolling_7_day_order_count
FROM grain
"""

_CATEGORY_SHARES = f"""
SELECT *,
    {rounded("category_revenue / nullif(monthly_total_revenue, 0)", 6)} AS category_revenue_share
FROM (
    SELECT *, {rounded("sum(category_revenue) OVER (PARTITION BY order_year, order_month)")}
        AS monthly_total_revenue
    FROM (
        SELECT order_year, order_month, category,
            {rounded("sum(line_item_amount)")} AS category_revenue
        FROM lines GROUP BY order_year, order_month, category))
"""

RETURN_RATE = f"""
count(DISTINCT order_id) AS total_orders,
count(DISTINCT order_id) FILTER (returned) AS returned_orders,
{rounded("count(DISTINCT order_id) FILTER (returned) / count(DISTINCT order_id)", 6)} AS return_rate
"""

_CATEGORY_RATES = f"""
SELECT category, {RETURN_RATE} FROM (SELECT *, {RETURNED} AS returned FROM lines) GROUP BY category
"""

_TIER_RATES = f"""
SELECT customer_tier, {RETURN_RATE}
FROM (SELECT *, {RETURNED} AS returned FROM grain) GROUP BY customer_tier
"""

_TOP_REFUNDS = f"""
SELECT customer_id, country, customer_tier,
    {rounded("sum(refund_amount)")} AS total_refund_amount, count(*) AS refund_count
FROM shop_returns JOIN grain USING (order_id)
GROUP BY customer_id, country, customer_tier
ORDER BY total_refund_amount DESC NULLS LAST, customer_id LIMIT 10
"""

_REFUND_ANOMALIES = """
SELECT return_id, order_id, customer_id, refund_amount, net_amount,
    true AS refund_exceeds_order, reason, return_date
FROM shop_returns JOIN grain USING (order_id) WHERE refund_amount > net_amount
"""

ORDERS_WITH_CUSTOMERS = f"{SHOP_CTES} SELECT * FROM priced"
ORPHANED_ORDER_ITEMS = SHOP_CTES + _ORPHANS
NEGATIVE_NET_AMOUNT = SHOP_CTES + _NEGATIVE_LINES
ENRICHED_ORDERS = f"{SHOP_CTES} SELECT * FROM lines"
ORDER_GRAIN = f"{SHOP_CTES} SELECT * FROM grain"
CUSTOMER_LIFETIME_RANKINGS = SHOP_CTES + RANKED_SPEND
CUSTOMER_7_DAY_ROLLING_ORDERS = SHOP_CTES + _ROLLING_ORDERS
CATEGORY_MONTHLY_REVENUE_SHARE = SHOP_CTES + _CATEGORY_SHARES
RETURN_RATE_BY_CATEGORY = SHOP_CTES + _CATEGORY_RATES
RETURN_RATE_BY_CUSTOMER_TIER = SHOP_CTES + _TIER_RATES
TOP_REFUND_CUSTOMERS = SHOP_CTES + _TOP_REFUNDS
REFUND_ANOMALIES = SHOP_CTES + _REFUND_ANOMALIES

MISSING_PROFILE = "(country IS NULL OR customer_tier IS NULL OR email IS NULL)"

QUALITY_GATE_REPORT = f"""{SHOP_CTES},
staged AS (
    SELECT 'joined' AS stage, * FROM joined WHERE net_amount IS NOT NULL
    UNION ALL SELECT 'published', * FROM lines),
counted AS (
    SELECT stage, count(order_id) AS checked_rows, unnest([1, 2, 3]) AS rule_no,
        unnest(['missing_customer_info', 'null_net_amount', 'negative_net_amount']) AS rule_name,
        unnest([count(order_id) FILTER ({MISSING_PROFILE}),
                count(order_id) FILTER (net_amount IS NULL),
                count(order_id) FILTER (net_amount < 0)]) AS violating_rows
    FROM (VALUES ('joined'), ('published')) stages (stage) LEFT JOIN staged USING (stage)
    GROUP BY stage)
SELECT stage, rule_name, checked_rows, violating_rows, violating_rows = 0 AS passed,
    rule_no IS NOT DISTINCT FROM
        min(rule_no) FILTER (violating_rows > 0) OVER (PARTITION BY stage) AS is_first_failure
FROM counted
"""

# Queries over the CTEs from ``shop``, keyed by output name.
QUARANTINE_QUERIES = {
    "orphaned_order_items": _ORPHANS,
    "negative_net_amount": _NEGATIVE_LINES,
}
GATED_QUERIES = {
    "enriched_orders": "SELECT * FROM lines",
    "customer_lifetime_rankings": RANKED_SPEND,
    "customer_7_day_rolling_orders": _ROLLING_ORDERS,
    "category_monthly_revenue_share": _CATEGORY_SHARES,
    "return_rate_by_category": _CATEGORY_RATES,
    "return_rate_by_customer_tier": _TIER_RATES,
    "top_refund_customers": _TOP_REFUNDS,
    "refund_anomalies": _REFUND_ANOMALIES,
}


def job_outputs(orders: str = "raw_orders", customers: str = "raw_customers") -> str:
    """Build a query for the outputs and row counts of one run into an empty directory."""
    ungated_queries = {
        "rejected_orders": rejected(validated_orders(orders)),
        "rejected_order_items": REJECTED_ORDER_ITEMS,
        "rejected_customers": rejected(validated_customers(customers)),
        "rejected_returns": REJECTED_RETURNS,
        **QUARANTINE_QUERIES,
    }
    counts = " UNION ALL ".join(
        f"SELECT '{name}' AS output_name, {name in GATED_QUERIES} AS gated, count(*) AS n FROM ({query})"
        for name, query in (ungated_queries | GATED_QUERIES).items()
    )
    return f"""{shop(cleaned_orders(orders), cleaned_customers(customers))}
    SELECT output_name, written, CASE WHEN written THEN n END AS row_count
    FROM (SELECT *, NOT gated OR NOT EXISTS (FROM lines WHERE {MISSING_PROFILE}) AS written
        FROM ({counts}))"""


ETL_FULL_RUN = job_outputs()

ETL_RESTART_AFTER_STOP = f"""
SELECT output_name,
    written AND (output_name LIKE 'rejected%' OR output_name IN (
        'orphaned_order_items', 'negative_net_amount', 'enriched_orders')) AS present_at_stop,
    row_count
FROM ({ETL_FULL_RUN})
"""

# Records parsed from the archived order files, also excluding the source row id.
ORDER_FILE_RECORDS = rf"""
SELECT file_name, f[1] AS order_id, f[2] AS customer_id, f[3] AS order_date, f[4] AS status,
    f[5] AS total_amount, f[6] AS discount_pct
FROM (
    SELECT file_name, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
        lambda field: nullif(CASE WHEN starts_with(field, '"')
            THEN replace(field[2:-2], '\"', '"') ELSE field END, '')) AS f
    FROM order_file_lines WHERE NOT {blank("line_text")}
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) > 1)
"""

CSV_TYPED_SCAN = f"""
SELECT order_id, customer_id, order_date, status,
    {number("total_amount")} AS total_amount, {number("discount_pct")} AS discount_pct
FROM ({ORDER_FILE_RECORDS})
"""

CSV_VALIDATED_INGEST = f"""
WITH judged AS (
    SELECT file_name, rejection_reason IS NULL AS ok, {number("total_amount")} AS total
    FROM ({validated_orders(f"({ORDER_FILE_RECORDS})")}))
SELECT file_name, count(ok) AS record_count,
    count(*) FILTER (ok) AS accepted_count, count(*) FILTER (NOT ok) AS rejected_count,
    {rounded("coalesce(sum(total) FILTER (ok AND isfinite(total)), 0)")} AS accepted_total
FROM (SELECT DISTINCT file_name FROM order_file_lines) LEFT JOIN judged USING (file_name)
GROUP BY file_name
"""
