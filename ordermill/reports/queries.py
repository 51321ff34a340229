"""Entry points that compute reports from a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.incremental.history import build_customer_history
from ordermill.plans.enrichment import MONTH_COLUMNS
from ordermill.plans.feeds import CUSTOMERS, ORDERS, read_messages
from ordermill.plans.outputs import LINE_TABLE
from ordermill.plans.shop import Shop
from ordermill.reports import (
    customers,
    estimates,
    finance,
    fulfilment,
    products,
    revenue,
    star,
)
from ordermill.sources.workspace import create_temp_dir, scratch_folder


def daily_revenue_for_period(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2025, 10, 15),
    last_day: date = date(2025, 12, 31),
) -> DataFrame:
    """Write the line table, then compute daily revenue per country from the period's partitions."""
    table = LINE_TABLE.table(spark, output_dir or create_temp_dir(spark, "outputs"))
    with scratch_folder(spark, "lines") as scratch:
        table.write(Shop.from_tables(spark, tables_dir).working_in(scratch).lines)
    return revenue.daily_revenue(table, first_day, last_day)


def monthly_revenue_after_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute monthly revenue per country before and after refunds, with a running total."""
    return revenue.monthly_close(Shop.from_tables(spark, tables_dir))


def category_net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocate net revenue and refunds by month and category, reconciling with customer spend."""
    return revenue.allocate_to_categories(Shop.from_tables(spark, tables_dir))


def category_revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down each category's year-over-year revenue change by price, volume and assortment."""
    return finance.revenue_bridge(Shop.from_tables(spark, tables_dir).lines)


def refund_reserve(
    spark: SparkSession,
    tables_dir: str,
    reporting_day: date = date(2025, 12, 31),
    mature_age: int = 4,
) -> DataFrame:
    """Estimate outstanding refunds for recent months from historical refund development."""
    return finance.refund_reserve(
        Shop.from_tables(spark, tables_dir), reporting_day, mature_age
    )


def order_fulfilment_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the payment, dispatch and delivery funnel per order placement date."""
    return fulfilment.funnel(read_messages(spark, tables_dir, ORDERS))


def sales_star_schema(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order line fact table and its customer (SCD Type 2), product and date dimensions."""
    shop = Shop.from_tables(spark, tables_dir)
    customer_history = build_customer_history(
        shop, read_messages(spark, tables_dir, CUSTOMERS)
    )
    return star.load_star_schema(
        shop, customer_history, output_dir or create_temp_dir(spark, "outputs")
    ).drop(*MONTH_COLUMNS)


def revenue_and_returns_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate revenue, buyers and return rate by country, tier and year, with all subtotals."""
    return revenue.market_cube(Shop.from_tables(spark, tables_dir))


def customer_value_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize orders, spend, returns, refunds and favourite category per known customer."""
    return customers.value_summary(Shop.from_tables(spark, tables_dir))


def signup_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute retention and revenue per monthly signup cohort and months since signup."""
    return customers.cohort_retention(Shop.from_tables(spark, tables_dir))


def customer_rfm_scores(
    spark: SparkSession, tables_dir: str, reporting_day: date = date(2025, 12, 31)
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend as of ``reporting_day``."""
    return customers.rfm_scores(Shop.from_tables(spark, tables_dir), reporting_day)


def top_products_with_return_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten products by revenue per year and category, with order return rates."""
    return products.best_sellers(Shop.from_tables(spark, tables_dir))


def product_revenue_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify products as A (top 80% of category revenue), B (next 15%) or C (the remainder)."""
    return products.revenue_classes(Shop.from_tables(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five most frequently co-purchased products for each product."""
    return products.bought_together(Shop.from_tables(spark, tables_dir))


def frequent_product_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the product itemsets with at least 0.1% support and at least five orders."""
    return products.bundle_candidates(Shop.from_tables(spark, tables_dir))


def return_lag_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the days between order and return for each return reason."""
    return products.return_lags(Shop.from_tables(spark, tables_dir))


def approx_category_buyers(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct buyers and orders per category."""
    sketches = estimates.category_sketches(Shop.from_tables(spark, tables_dir))
    return estimates.category_reach(
        estimates.CATEGORY_SKETCHES.publish(sketches, output_dir)
    )


def approx_rolling_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct buyers per country and day over a rolling 30-day window."""
    return estimates.rolling_active_customers(Shop.from_tables(spark, tables_dir))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of net order value per country and tier."""
    return estimates.order_value_quantiles(Shop.from_tables(spark, tables_dir))
