"""The seven summary tables published alongside the line table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.money import safe_ratio, sum_cents, round_to_cents
from ordermill.operators.split_window import SplitWindow
from ordermill.operators.trailing import trailing_count
from ordermill.plans.enrichment import MONTH_COLUMNS
from ordermill.plans.feeds import ORDERS
from ordermill.plans.shop import Shop

# The rolling window covers the order date and the seven preceding days: eight dates in total.
ROLLING_DAYS_BACK = 7


def lifetime_rankings(shop: Shop) -> DataFrame:
    """Rank buyers within each country by net spend before refunds, breaking ties by id.

    Ranks are unique. Ranking for a large country is split across multiple tasks.
    """
    spend = (
        shop.published_orders.groupBy("customer_id")
        .agg(sum_cents("net_amount").alias("lifetime_net_spend"))
        .join(shop.profiles, "customer_id", "left")
        .select("country", "customer_id", "customer_tier", "lifetime_net_spend")
    )
    window = SplitWindow(["country"], [F.desc("lifetime_net_spend"), "customer_id"])
    ranked = window.row_number(spend, "country_rank", shop.scratch)
    return ranked.withColumn("country_rank", F.col("country_rank").cast("int"))


def rolling_order_counts(shop: Shop) -> DataFrame:
    """For each published order, count the customer's orders in the trailing week."""
    orders = shop.published_orders.select("customer_id", "order_id", "order_date")
    output_col = "rolling_7_day_order_count"
    hot = shop.hot_keys(ORDERS)
    return trailing_count(
        orders, "customer_id", "order_date", ROLLING_DAYS_BACK, output_col, hot
    )


def category_revenue(lines: DataFrame) -> DataFrame:
    """Sum line amounts by month and category, before discounts and refunds."""
    return lines.groupBy(*MONTH_COLUMNS, "category").agg(
        sum_cents("line_item_amount").alias("category_revenue")
    )


def with_monthly_shares(revenue: DataFrame) -> DataFrame:
    """Add the monthly total and each category's share of it to ``category_revenue`` rows."""
    month_total = round_to_cents(
        F.sum("category_revenue").over(Window.partitionBy(*MONTH_COLUMNS))
    )
    return revenue.withColumn("monthly_total_revenue", month_total).withColumn(
        "category_revenue_share",
        safe_ratio("category_revenue", "monthly_total_revenue"),
    )


def category_shares(shop: Shop) -> DataFrame:
    """Compute monthly revenue and share per category. Undated orders fall under a null month."""
    return with_monthly_shares(category_revenue(shop.lines))


def order_counts() -> list[Column]:
    """Return aggregates counting total and returned orders. Expects one row per order per group."""
    return [
        F.count("*").alias("total_orders"),
        F.count_if("returned").alias("returned_orders"),
    ]


def summed_order_counts() -> list[Column]:
    """Return aggregates that roll ``order_counts`` up to a coarser grain."""
    return [F.sum(name).alias(name) for name in ("total_orders", "returned_orders")]


def with_return_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "return_rate", safe_ratio("returned_orders", "total_orders")
    )


def category_return_rates(shop: Shop) -> DataFrame:
    """Compute the return rate per category, counting an order once in each of its categories."""
    return with_return_rate(
        shop.categories_with_returned.groupBy("category").agg(*order_counts())
    )


def tier_return_rates(shop: Shop) -> DataFrame:
    """Compute the order return rate per customer tier."""
    buyers = shop.orders_with_returned.groupBy("customer_id").agg(*order_counts())
    by_tier = buyers.join(shop.profiles, "customer_id", "left").groupBy("customer_tier")
    return with_return_rate(by_tier.agg(*summed_order_counts()))


def top_refunded_customers(shop: Shop, count: int = 10) -> DataFrame:
    """Return the top ``count`` customers by descending total refunds, then ascending id."""
    returned_orders = shop.with_refunds(shop.possibly_returned_orders).filter(
        "return_count > 0"
    )
    refunds = returned_orders.groupBy("customer_id").agg(
        round_to_cents(F.sum("refunded")).alias("total_refund_amount"),
        F.sum("return_count").alias("refund_count"),
    )
    return (
        refunds.join(shop.profiles, "customer_id", "left")
        .select(
            "customer_id",
            "country",
            "customer_tier",
            "total_refund_amount",
            "refund_count",
        )
        .orderBy(F.desc_nulls_last("total_refund_amount"), "customer_id")
        .limit(count)
    )


def excessive_refunds(shop: Shop) -> DataFrame:
    """Find individual returns whose refund exceeds the order's net amount."""
    return shop.published_returns.filter("refund_amount > net_amount").select(
        "return_id",
        "order_id",
        "customer_id",
        "refund_amount",
        "net_amount",
        F.lit(True).alias("refund_exceeds_order"),
        "reason",
        "return_date",
    )
