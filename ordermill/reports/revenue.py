"""Revenue by day, month, category and market."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import month_index, month_start, months_in_range
from ordermill.functions.money import is_finite, safe_ratio, sum_cents, round_to_cents
from ordermill.functions.text import UNKNOWN
from ordermill.operators.frames import union_all
from ordermill.operators.joins import skew_join
from ordermill.plans.enrichment import MONTH_COLUMNS, with_line_amount
from ordermill.plans.shop import Shop
from ordermill.sources.partitioned import PartitionedTable


def daily_revenue(
    line_table: PartitionedTable, first_day: date, last_day: date
) -> DataFrame:
    """Aggregate lines, orders, buyers and revenue per day and country, with partition pruning."""
    return (
        line_table.read(months_in_range(first_day, last_day))
        .filter(F.col("order_date").between(first_day, last_day))
        .groupBy("order_date", "country")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            sum_cents("line_item_amount").alias("line_revenue"),
        )
    )


def monthly_close(shop: Shop) -> DataFrame:
    """Compute net revenue (by order date) minus refunds (by return date) per country and month."""
    transactions = union_all(
        [
            shop.published_orders.select(
                "customer_id",
                month_start("order_date").alias("month_start"),
                "net_amount",
            ),
            shop.published_returns.select(
                "customer_id",
                month_start("return_date").alias("month_start"),
                "refund_amount",
            ),
        ]
    )
    monthly_totals = (
        shop.with_profile(transactions)
        .groupBy("country", "month_start")
        .agg(
            F.zeroifnull(sum_cents("net_amount")).alias("net_revenue"),
            F.zeroifnull(round_to_cents(F.sum("refund_amount"))).alias("refunds"),
        )
        .withColumn(
            "revenue_after_refunds",
            round_to_cents(F.col("net_revenue") - F.col("refunds")),
        )
    )
    month_window = Window.partitionBy("country").orderBy(month_index("month_start"))
    dated_revenue_sum = F.sum(
        F.when(F.isnotnull("month_start"), F.col("revenue_after_refunds"))
    )
    return monthly_totals.select(
        "*",
        round_to_cents(dated_revenue_sum.over(month_window)).alias("running_total"),
        dated_revenue_sum.over(month_window.rangeBetween(-1, -1)).alias(
            "previous_month"
        ),
    )


def allocate_to_categories(shop: Shop) -> DataFrame:
    """Allocate each order's net amount and refunds to its categories, pro rata by line amount.

    Only finite, positive line amounts contribute to the weights. An order with none is allocated
    entirely to the unknown category, so the allocations reconcile with customer spend.
    """
    amount = F.col("line_item_amount")
    eligible_amount = F.when(is_finite(amount) & (amount > 0), amount)
    category_amounts = (
        with_line_amount(shop.order_items)
        .groupBy(
            "order_id",
            F.when(eligible_amount.isNotNull(), F.col("category"))
            .otherwise(UNKNOWN)
            .alias("category"),
        )
        .agg(F.sum(eligible_amount).alias("part"))
    )
    order_totals = category_amounts.groupBy("order_id").agg(
        F.sum("part").alias("whole")
    )
    orders = shop.with_refunds(shop.settled_orders.join(order_totals, "order_id"))
    weight = F.when(F.isnull("whole"), 1.0).otherwise(F.col("part") / F.col("whole"))
    return (
        skew_join(category_amounts, orders, "order_id")
        .filter(weight.isNotNull())
        .groupBy(*MONTH_COLUMNS, "category")
        .agg(
            F.count("*").alias("order_count"),
            F.sum(weight * F.col("net_amount")).alias("allocated_net"),
            F.sum(weight * F.zeroifnull("refunded")).alias("allocated_refunds"),
        )
    )


def market_cube(shop: Shop) -> DataFrame:
    """Build a cube of orders, buyers, revenue and return rate over country, tier and year.

    Orders are pre-aggregated per customer and year, so the cube expands fewer rows. ``rolled_up``
    is the grouping ID, which distinguishes subtotals from null dimension values.
    """
    yearly_totals = (
        shop.with_returned(shop.published_orders)
        .groupBy("customer_id", "order_year")
        .agg(
            F.count("*").alias("orders"),
            sum_cents("net_amount").alias("net"),
            F.count_if("returned").alias("returned"),
        )
    )
    dimensions = ["country", "customer_tier", "order_year"]
    measures = {
        "order_count": F.sum("orders"),
        "customer_count": F.count_distinct("customer_id"),
        "net_revenue": sum_cents("net"),
        "returned_orders": F.sum("returned"),
        "return_rate": safe_ratio(F.sum("returned"), F.sum("orders")),
    }
    return (
        skew_join(yearly_totals, shop.profiles, "customer_id", "left")
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("rolled_up", *dimensions, *measures)
    )
