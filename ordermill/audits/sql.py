"""The audits stated in plain DuckDB SQL, which the tests compare them with."""

from ordermill.plans import sql as batch
from ordermill.plans.sql import SHOP_CTES, accepted, blank, number, rounded, stripped

# Per raw table: its fields, its judged rows and the name of its cleaned rows in SHOP.
_TABLES = {
    "raw_orders": (
        batch.ORDER_FIELDS.split(", "),
        batch.validated_orders(),
        "shop_orders",
    ),
    "raw_order_items": (
        batch.ITEM_FIELDS.split(", "),
        batch.validated_items(),
        "shop_items",
    ),
    "raw_customers": (
        batch.CUSTOMER_FIELDS.split(", "),
        batch.validated_customers(),
        "shop_customers",
    ),
    "raw_returns": (
        batch.RETURN_FIELDS.split(", "),
        batch.validated_returns(),
        "shop_returns",
    ),
}

_REJECTION_REASONS = {
    "raw_orders": list(batch.ORDER_REJECTION_RULES),
    "raw_order_items": list(batch.ITEM_REJECTION_RULES),
    "raw_customers": list(batch.CUSTOMER_REJECTION_RULES),
    "raw_returns": list(batch.RETURN_REJECTION_RULES),
}

REJECTION_REASON_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, rule AS reason,
        count(*) FILTER (list_contains(string_split(rejection_reason, '; '), rule))
            AS rejected_rows,
        count(*) FILTER (rejection_reason = rule) AS sole_reason_rows,
        rejected_rows / nullif((SELECT count(*) FROM {table}), 0) AS reject_rate
    FROM unnest({_REJECTION_REASONS[table]}) rules (rule) LEFT JOIN ({judged}) ON true GROUP BY rule"""
    for table, (_, judged, _) in _TABLES.items()
)


def _row_reconciliation_sql(table: str, judged: str, cleaned: str) -> str:
    key = "customer_id" if table == "raw_customers" else "order_id"
    return f"""
    SELECT '{table}' AS source_table,
        (SELECT count(*) FROM {table}) AS raw_rows,
        (SELECT count(rejection_reason) FROM ({judged})) AS rejected_rows,
        (SELECT count(*) FROM ({accepted(judged)})) - (SELECT count(*) FROM {cleaned})
            AS duplicate_rows,
        (SELECT count(*) FROM {cleaned} SEMI JOIN lines USING ({key})) AS used_rows,
        (SELECT count(*) FROM {cleaned} ANTI JOIN lines USING ({key})) AS unused_rows"""


ROW_RECONCILIATION = SHOP_CTES + " UNION ALL ".join(
    _row_reconciliation_sql(table, judged, cleaned)
    for table, (_, judged, cleaned) in _TABLES.items()
)

RAW_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count(v) AS null_count,
        count(*) FILTER ({stripped("v")} = '') AS spaces_only_count,
        count(*) FILTER (NOT {blank("v")} AND (v LIKE ' %' OR v LIKE '% ')) AS padded_count,
        count(DISTINCT v) AS distinct_count, max(length(v))::INTEGER AS max_length,
        CASE WHEN {column.endswith("_date")} THEN count({batch.iso_date("v")}) END AS iso_dates,
        CASE WHEN {column.endswith("_date")} THEN count({batch.day_first_date("v")}) END
            AS day_first_dates
    FROM (SELECT nullif({column}, '') AS v FROM {table})"""
    for table, (columns, _, _) in _TABLES.items()
    for column in columns
)


def _key_conflicts_sql(table: str, columns: list[str], cleaned: str) -> str:
    key, *others = columns
    differing = ", ".join(
        f"CASE WHEN count(DISTINCT [{c}]) > 1 THEN '{c}' END" for c in others
    )
    return f"""
    SELECT '{table}' AS source_table, {key} AS record_id, count(*) AS row_count,
        count(DISTINCT ({", ".join(columns)})) AS version_count,
        concat_ws(',', {differing}) AS differing_columns
    FROM {cleaned} GROUP BY {key} HAVING count(*) > 1"""


CONFLICTING_KEYS = SHOP_CTES + " UNION ALL ".join(
    _key_conflicts_sql(table, columns, cleaned)
    for table, (columns, _, cleaned) in _TABLES.items()
)

UNMATCHED_REFERENCES = SHOP_CTES + " UNION ALL ".join(
    f"""
    SELECT '{link}' AS link, parent_id, child_rows, CASE
        WHEN parent_id IN (SELECT {key} FROM ({rejected})) THEN 'parent_rejected'
        WHEN lower({stripped("parent_id")}) IN (SELECT lower({stripped(key)}) FROM {parents})
            THEN 'spelling'
        ELSE 'never_delivered' END AS cause
    FROM (SELECT {key} AS parent_id, count(*) AS child_rows
        FROM {children} ANTI JOIN {parents} USING ({key}) GROUP BY {key})"""
    for link, children, parents, key, rejected in [
        ("item_order", "shop_items", "shop_orders", "order_id", batch.REJECTED_ORDERS),
        (
            "return_order",
            "shop_returns",
            "shop_orders",
            "order_id",
            batch.REJECTED_ORDERS,
        ),
        (
            "order_customer",
            "shop_orders",
            "shop_customers",
            "customer_id",
            batch.REJECTED_CUSTOMERS,
        ),
    ]
)

ORDER_TOTAL_MISMATCHES = f"""{SHOP_CTES}
SELECT * FROM (
    SELECT order_id, total_amount, lines_amount,
        {rounded("total_amount - lines_amount")} AS difference, line_count, unpriced_lines
    FROM grain JOIN (
        SELECT order_id, count(*) AS line_count, count(*) - count(amount) AS unpriced_lines,
            {rounded("coalesce(sum(amount), 0)")} AS lines_amount
        FROM (SELECT order_id, {batch.LINE_AMOUNT} AS amount FROM shop_items) GROUP BY order_id
    ) USING (order_id))
WHERE difference <> 0
"""

CUMULATIVE_REFUND_OVERRUNS = f"""{SHOP_CTES}
SELECT * EXCLUDE (seen_singly), {rounded("total_refund_amount - net_amount")} AS excess_amount,
    seen_singly
FROM (
    SELECT order_id, customer_id, net_amount, count(*) AS return_count,
        {rounded("sum(refund_amount)")} AS total_refund_amount,
        bool_or(refund_amount > net_amount) AS seen_singly
    FROM grain JOIN shop_returns USING (order_id) GROUP BY order_id, customer_id, net_amount)
WHERE total_refund_amount > net_amount
"""

DATE_SEQUENCE_VIOLATIONS = f"""{SHOP_CTES}
SELECT *, (earliest_allowed - record_date)::INTEGER AS days_early FROM (
    SELECT 'order_before_signup' AS check_name, order_id AS record_id, order_id,
        order_date AS record_date, signup_date AS earliest_allowed
    FROM grain
    UNION ALL
    SELECT 'return_before_order', return_id, order_id, return_date, order_date
    FROM shop_returns JOIN grain USING (order_id))
WHERE record_date < earliest_allowed
"""

CATEGORY_BACKFILL = f"""{SHOP_CTES},
verdicts AS (
    SELECT product_id, category, count(*) AS votes,
        sum(count(*)) OVER (PARTITION BY product_id)::BIGINT AS all_votes
    FROM shop_items WHERE category NOT IN ('unknown', '') AND NOT {blank("product_id")}
    GROUP BY product_id, category
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, category) = 1)
SELECT item_id, order_id, product_id, coalesce(verdicts.category, 'unknown') AS filled_category,
    coalesce(votes, 0) AS supporting_lines, coalesce(all_votes, 0) AS evidence_lines
FROM shop_items LEFT JOIN verdicts USING (product_id)
WHERE shop_items.category IN ('unknown', '')
"""

_REPAIRED_ORDERS = rf"""(
SELECT order_id, customer_id,
    CASE WHEN rejection_reason LIKE '%invalid_order_date%' AND day IS NOT NULL
        THEN strftime(day, '%Y-%m-%d') ELSE order_date END AS order_date,
    status,
    CASE WHEN rejection_reason LIKE '%numeric_total%' AND {number("total")} IS NOT NULL
        THEN total ELSE total_amount END AS total_amount,
    CASE WHEN rejection_reason LIKE '%numeric_discount%' AND {number("discount")} IS NOT NULL
        THEN discount ELSE discount_pct END AS discount_pct
FROM (
    SELECT *, regexp_replace({stripped("order_date")}, ' 00:00:00$', '') AS day_text,
        CASE WHEN regexp_full_match(day_text, '\d{{4}}[-/]\d\d?[-/]\d\d?')
                THEN try_strptime(day_text, ['%Y-%m-%d', '%Y/%m/%d'])
            WHEN regexp_full_match(day_text, '\d\d?/\d\d?/\d{{4}}')
                THEN try_strptime(day_text, '%d/%m/%Y') END AS day,
        regexp_replace(regexp_replace({stripped("total_amount")}, '^\$', ''), ',(\d\d)$', '.\1')
            AS total,
        regexp_replace({stripped("discount_pct")}, '%$', '') AS discount
    FROM ({batch.REJECTED_ORDERS})))
"""

REJECTED_ORDERS_REPLAY = f"""
SELECT {batch.ORDER_FIELDS}, rejection_reason IS NULL AS recovered,
    rejection_reason AS remaining_reason
FROM ({batch.validated_orders(_REPAIRED_ORDERS)})
"""

CUSTOMER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE
used AS (
    SELECT DISTINCT customer_id, CASE WHEN email LIKE '%@%' THEN lower({stripped("email")}) END
        AS address
    FROM ({accepted(batch.validated_customers())}
        UNION ALL BY NAME {accepted(batch.validated_customers("customer_updates"))})),
stars AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY address) AS b
    FROM used WHERE address IS NOT NULL),
links AS (SELECT a, b FROM stars UNION SELECT b, a FROM stars),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM used
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT customer_id, min(origin) AS cluster_id FROM reached GROUP BY customer_id)
"""

UNPUBLISHED_ORDERS = f"""{SHOP_CTES},
delivered_lines AS (
    SELECT order_id, count(*) - count(rejection_reason) AS ok, count(rejection_reason) AS bad
    FROM ({batch.validated_items()}) GROUP BY order_id)
SELECT order_id, net_amount, coalesce(ok, 0) AS accepted_lines, coalesce(bad, 0) AS rejected_lines,
    CASE WHEN ok IS NULL THEN 'no_lines' WHEN ok = 0 THEN 'lines_rejected' ELSE 'negative_net' END
        AS cause
FROM (SELECT order_id, max(net_amount) AS net_amount FROM priced GROUP BY order_id)
ANTI JOIN lines USING (order_id) LEFT JOIN delivered_lines USING (order_id)
"""

DAILY_ORDER_VOLUMES = f"""{SHOP_CTES},
counted AS (
    SELECT order_date, count(DISTINCT order_id) AS n FROM shop_orders GROUP BY order_date),
calendar AS (
    SELECT unnest(generate_series(min(order_date) - 49, max(order_date) + 49, INTERVAL 1 DAY))::DATE
        AS order_date
    FROM counted),
days AS (
    SELECT order_date, coalesce(n, 0) AS order_count,
        median(coalesce(n, 0)) OVER (weekdays ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)::BIGINT
            AS usual_count,
        count(n) OVER (weekdays ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) < 7 AS gaps,
        max(n) OVER (weekdays ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING EXCLUDE CURRENT ROW) AS near
    FROM calendar LEFT JOIN counted USING (order_date)
    WINDOW weekdays AS (PARTITION BY weekday(order_date) ORDER BY order_date))
SELECT * EXCLUDE (near, gaps), CASE WHEN near IS NULL THEN 'isolated'
    WHEN (order_count < 2 * near OR sqrt(order_count) - sqrt(near) <= 2) AND (usual_count = 0
        OR gaps AND order_count >= 2 * usual_count AND sqrt(order_count) - sqrt(usual_count) > 2)
        THEN 'no_history'
    WHEN abs(sqrt(order_count) - sqrt(usual_count)) <= 2 THEN 'usual'
    WHEN order_count >= 2 * usual_count THEN 'surge'
    WHEN 2 * order_count <= usual_count THEN 'drop' ELSE 'usual' END AS verdict
FROM days WHERE order_count > 0 OR usual_count > 0 AND order_date <= DATE '2025-12-31'
"""

ORPHANED_ITEMS_RELINK = f"""{SHOP_CTES},
spellings AS (
    SELECT lower({stripped("order_id")}) AS folded, min(order_id) AS matched_order_id
    FROM shop_orders GROUP BY folded HAVING count(DISTINCT order_id) = 1)
SELECT item_id, order_id, matched_order_id, {batch.LINE_AMOUNT} AS line_item_amount
FROM shop_items ANTI JOIN raw_orders USING (order_id)
JOIN spellings ON folded = lower({stripped("order_id")})
"""

_UNPIVOTED_COLUMNS = f"""unnest(['total_amount', 'discount_pct', 'status']) AS column_name,
    unnest([total_amount, discount_pct, 0]) AS x,
    unnest(['', '', coalesce(nullif(lower({stripped("status")}), ''), 'unknown')]) AS label"""

ORDER_FILE_DRIFT = f"""WITH
files AS (SELECT DISTINCT file_name FROM order_file_lines),
compared AS (
    SELECT file_name, true AS own, {_UNPIVOTED_COLUMNS}
    FROM ({batch.cleaned_orders(f"({batch.ORDER_FILE_RECORDS})")})
    UNION ALL SELECT file_name, false, {_UNPIVOTED_COLUMNS} FROM files, ({batch.ORDERS_CLEANED})),
counted AS (
    SELECT file_name, column_name, x, count(*) FILTER (own) AS a, count(*) FILTER (NOT own) AS b
    FROM compared WHERE isfinite(x) GROUP BY file_name, column_name, x, label),
gaps AS (
    SELECT file_name, column_name, sum(a) OVER whole AS n, sum(b) OVER whole AS m,
        abs(a / n - b / m) AS gap,
        abs(sum(a) OVER (whole ORDER BY x) / n - sum(b) OVER (whole ORDER BY x) / m) AS gap_so_far
    FROM counted WINDOW whole AS (PARTITION BY file_name, column_name))
SELECT file_name, column_name,
    coalesce(n, 0)::BIGINT AS file_values, coalesce(m, 0)::BIGINT AS baseline_values,
    CASE WHEN n * m > 0 THEN if(column_name = 'status', sum(gap) / 2, max(gap_so_far)) END
        AS distance
FROM (SELECT *, unnest(['total_amount', 'discount_pct', 'status']) AS column_name FROM files)
LEFT JOIN gaps USING (file_name, column_name) GROUP BY file_name, column_name, n, m
"""
