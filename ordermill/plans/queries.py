"""Entry points that run one or all stages of the batch job on a directory of raw tables.

Functions that write output take an ``output_dir`` and return the rows read back from storage. If it
is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.frames import create_small_df
from ordermill.operators.joins import skew_join
from ordermill.operators.validation import Feed, rejected_rows
from ordermill.plans import outputs
from ordermill.plans.enrichment import (
    NEGATIVE_NET_FILTER,
    PUBLICATION_GATE,
    PUBLISHABLE_FILTER,
)
from ordermill.plans.feeds import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    RETURNS,
    read_order_archive,
    read_raw,
    read_raw_tables,
)
from ordermill.plans.file_ingest import ingest_order_files
from ordermill.plans.shop import Shop
from ordermill.sources.csv import read_typed
from ordermill.sources.files import RestoredFiles, restore_files
from ordermill.sources.workspace import create_temp_dir, scratch_folder


def csv_raw_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the archived order files as strings, adding each record's file name and row id."""
    return _restore_order_files(spark, tables_dir).records(ORDERS)


def csv_typed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the archived order files with typed columns. Unparseable numbers become null."""
    return read_typed(spark, _restore_order_files(spark, tables_dir).folder, ORDERS)


def csv_validated_ingest(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split archived order files into accepted and rejected records and return a per-file audit."""
    output_dir = output_dir or create_temp_dir(spark, "ingest")
    return ingest_order_files(_restore_order_files(spark, tables_dir), output_dir)


def rejected_orders(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine orders with a blank id or total, or an unparseable date or number."""
    return _publish_rejected(spark, tables_dir, ORDERS, output_dir)


def rejected_order_items(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine order lines with a blank id, or an unparseable quantity or price."""
    return _publish_rejected(spark, tables_dir, ORDER_ITEMS, output_dir)


def rejected_customers(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine customers with a blank id or an unparseable signup date."""
    return _publish_rejected(spark, tables_dir, CUSTOMERS, output_dir)


def rejected_returns(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine returns with a blank id, or an unparseable date or refund amount."""
    return _publish_rejected(spark, tables_dir, RETURNS, output_dir)


def orders_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate accepted orders, parse dates, fill null discounts and flag negative totals."""
    return Shop.from_tables(spark, tables_dir).orders


def order_items_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate accepted order lines and normalize categories."""
    return Shop.from_tables(spark, tables_dir).order_items


def customers_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate accepted customers, parse signup dates and normalize tiers."""
    return Shop.from_tables(spark, tables_dir).customers


def returns_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate accepted returns and parse dates and refund amounts."""
    return Shop.from_tables(spark, tables_dir).returns


def orders_with_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich every cleaned order with its net amount, year, month and customer details."""
    return Shop.from_tables(spark, tables_dir).orders_with_customers


def orphaned_order_items(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine order lines with no matching cleaned order."""
    return outputs.ORPHANS.publish(
        Shop.from_tables(spark, tables_dir).orphaned_items, output_dir
    )


def negative_net_amount(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the joined lines of orders whose net amount is negative."""
    lines = Shop.from_tables(spark, tables_dir).negative_lines
    return outputs.NEGATIVE_LINES.publish(lines, output_dir)


def enriched_orders(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the line table partitioned by year and month, without running the quality gate."""
    with scratch_folder(spark, "lines") as scratch_dir:
        shop = Shop.from_tables(spark, tables_dir).working_in(scratch_dir)
        return outputs.LINE_TABLE.publish(shop.lines, output_dir)


def order_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one deterministic row per order in the line table, to avoid double-counting amounts."""
    return Shop.from_tables(spark, tables_dir).order_grain


def quality_gate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count lines failing each quality rule, before and after quarantining negative net amounts."""
    shop = Shop.from_tables(spark, tables_dir)
    # The rules only reference order-level columns, so each order row is weighted by its line count.
    line_counts = shop.order_items.groupBy("order_id").count()
    orders = skew_join(shop.orders_with_customers, line_counts, "order_id")
    stages = {
        "joined": F.expr(PUBLISHABLE_FILTER) | F.expr(NEGATIVE_NET_FILTER),
        "published": F.expr(PUBLISHABLE_FILTER),
    }
    return PUBLICATION_GATE.report(orders, stages, weight=F.col("count"))


def customer_lifetime_rankings(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the buyers in each country by lifetime net spend."""
    return _publish_summary(spark, tables_dir, outputs.RANKINGS, output_dir)


def customer_7_day_rolling_orders(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each order, count the customer's orders on that date and the preceding seven days."""
    return _publish_summary(spark, tables_dir, outputs.ROLLING_ORDERS, output_dir)


def category_monthly_revenue_share(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each category's monthly revenue and its share of the monthly total."""
    return _publish_summary(spark, tables_dir, outputs.CATEGORY_SHARES, output_dir)


def return_rate_by_category(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the fraction of orders with a return for each category."""
    return _publish_summary(
        spark, tables_dir, outputs.CATEGORY_RETURN_RATES, output_dir
    )


def return_rate_by_customer_tier(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the fraction of orders with a return for each customer tier."""
    return _publish_summary(spark, tables_dir, outputs.TIER_RETURN_RATES, output_dir)


def top_refund_customers(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the ten customers with the largest total refunds."""
    return _publish_summary(spark, tables_dir, outputs.TOP_REFUNDS, output_dir)


def refund_anomalies(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the returns whose refund is greater than their order's net amount."""
    return _publish_summary(spark, tables_dir, outputs.REFUND_ANOMALIES, output_dir)


def _restore_order_files(spark: SparkSession, tables_dir: str) -> RestoredFiles:
    return restore_files(
        read_order_archive(spark, tables_dir), create_temp_dir(spark, "order-files")
    )


def _publish_rejected(
    spark: SparkSession, tables_dir: str, feed: Feed, output_dir: str | None
) -> DataFrame:
    rejected_df = rejected_rows(read_raw(spark, tables_dir, feed), feed)
    return outputs.REJECTED[feed].publish(rejected_df, output_dir)


def _publish_summary(
    spark: SparkSession,
    tables_dir: str,
    summary: outputs.SummaryOutput,
    output_dir: str | None,
) -> DataFrame:
    return summary.publish(
        summary.compute(Shop.from_tables(spark, tables_dir)), output_dir
    )
