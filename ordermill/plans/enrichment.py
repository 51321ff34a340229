"""Join cleaned orders, customers and order lines into the line table and define its quality gate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import line_amount, net_amount
from ordermill.operators.gate import Gate, Rule
from ordermill.operators.joins import HotKeys, skew_join
from ordermill.operators.picking import min_row_per_key
from ordermill.plans.feeds import ORDERS

ORDER_TYPES = {
    "order_id": "string",
    "customer_id": "string",
    "order_date": "date",
    "order_year": "int",
    "order_month": "int",
    "status": "string",
    "total_amount": "double",
    "discount_pct": "double",
    "net_amount": "double",
    "is_negative_amount": "boolean",
}
PROFILE_TYPES = {
    "country": "string",
    "customer_tier": "string",
    "signup_date": "date",
    "email": "string",
}
ITEM_TYPES = {
    "item_id": "string",
    "product_id": "string",
    "quantity": "int",
    "unit_price": "double",
    "line_item_amount": "double",
    "category": "string",
}
LINE_TYPES = ORDER_TYPES | PROFILE_TYPES | ITEM_TYPES
LINE_SCHEMA = ", ".join(f"{name} {sql_type}" for name, sql_type in LINE_TYPES.items())
ORPHAN_COLUMNS = (
    "order_id",
    "item_id",
    "product_id",
    "quantity",
    "unit_price",
    "category",
)
ORPHAN_SCHEMA = ", ".join(f"{name} {LINE_TYPES[name]}" for name in ORPHAN_COLUMNS)
MONTH_COLUMNS = ("order_year", "order_month")

# Tie-breakers for rows of the same order, by precedence. The other order columns derive from these.
ORDER_ATTRIBUTES = (*ORDERS.columns[1:], *PROFILE_TYPES)

# Lines are routed by the rounded net amount, not the gross amount flag. NaN counts as publishable.
# Every cleaned order has a customer id, so it is null only for lines with no matching order.
PUBLISHABLE_FILTER = "net_amount >= 0"
NEGATIVE_NET_FILTER = "net_amount < 0"
ORPHAN_FILTER = "customer_id IS NULL"

REQUIRED_PROFILE = ("country", "customer_tier", "email")
PUBLICATION_GATE = Gate(
    (
        Rule(
            "missing_customer_info",
            " OR ".join(f"{name} IS NULL" for name in REQUIRED_PROFILE),
        ),
        Rule("null_net_amount", "net_amount IS NULL"),
        Rule("negative_net_amount", NEGATIVE_NET_FILTER),
    )
)


def with_month(orders: DataFrame) -> DataFrame:
    """Add the year and month of the order date; both are null if the date is null."""
    return orders.withColumns(
        {"order_year": F.year("order_date"), "order_month": F.month("order_date")}
    )


def with_net_amount(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        "net_amount", net_amount(F.col("total_amount"), F.col("discount_pct"))
    )


def with_line_amount(items: DataFrame) -> DataFrame:
    return items.withColumn(
        "line_item_amount", line_amount(F.col("quantity"), F.col("unit_price"))
    )


def attach_customers(
    orders: DataFrame,
    customers: DataFrame,
    hot: HotKeys | None = None,
    bucketed: bool = False,
) -> DataFrame:
    """Add the net amount, year and month to orders, then left join all matching customer rows."""
    enriched_df = with_month(with_net_amount(orders))
    if bucketed:
        joined_df = enriched_df.join(customers, "customer_id", "left")
    else:
        joined_df = skew_join(
            enriched_df, customers, "customer_id", "left", hot, "order_id"
        )
    return joined_df.selectExpr(*ORDER_TYPES, *PROFILE_TYPES)


def attach_orders(
    items: DataFrame,
    orders: DataFrame,
    hot: HotKeys | None = None,
    keep_orphans: bool = False,
    bucketed: bool = False,
) -> DataFrame:
    """Join order lines to the output of ``attach_customers``. Duplicate join keys cause fan-out."""
    how = "left" if keep_orphans else "inner"
    if bucketed:
        joined_df = items.join(orders, "order_id", how)
    else:
        joined_df = skew_join(items, orders, "order_id", how, hot, "item_id")
    return with_line_amount(joined_df).selectExpr(*orders.columns, *ITEM_TYPES)


def collapse_to_orders(lines: DataFrame) -> DataFrame:
    """Deduplicate a line table to one row per order, keeping the lowest by ``ORDER_ATTRIBUTES``."""
    return min_row_per_key(
        lines.select(*ORDER_TYPES, *PROFILE_TYPES), ["order_id"], ORDER_ATTRIBUTES
    )
