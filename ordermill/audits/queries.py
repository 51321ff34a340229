"""Entry points that audit a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.audits import delivery, drift, integrity, repairs
from ordermill.audits.delivery import union_by_source_table
from ordermill.operators.frames import union_all
from ordermill.operators.joins import having_match
from ordermill.operators.validation import ROW_ID, FeedValidator, clean, rejected_rows
from ordermill.plans.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    RETURNS,
    read_messages,
    read_order_archive,
    read_raw,
)
from ordermill.plans.outputs import REJECTED
from ordermill.plans.shop import Shop
from ordermill.sources.files import restore_files
from ordermill.sources.workspace import materialize, create_temp_dir

JOIN_KEYS = {
    ORDER_ITEMS: ["order_id", "product_id"],
    ORDERS: ["customer_id"],
    RETURNS: ["order_id"],
}

# Each relationship is a foreign key from the child feed to its parent.
CHILD_FEEDS_BY_RELATIONSHIP = {
    "item_order": ORDER_ITEMS,
    "return_order": RETURNS,
    "order_customer": ORDERS,
}


def rejection_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rows rejected by each validation rule in each of the four feeds."""
    return union_by_source_table(
        {
            feed: delivery.count_rejection_reasons(
                read_raw(spark, tables_dir, feed), feed
            )
            for feed in FEEDS
        }
    )


def row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile raw row counts as rejected, duplicate, used in the line table or unused."""
    shop = Shop.from_tables(spark, tables_dir)
    order_keys = shop.publishable_orders.select("order_id", "customer_id").distinct()
    published_keys = materialize(
        having_match(order_keys, shop.valid_text(ORDER_ITEMS), "order_id")
    )
    return union_by_source_table(
        {
            feed: delivery.reconcile_row_counts(
                shop.raw(feed),
                feed,
                published_keys.select(
                    "customer_id" if feed == CUSTOMERS else "order_id"
                ).distinct(),
            )
            for feed in FEEDS
        }
    )


def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile every raw column: nulls, whitespace, cardinality, maximum length and date formats."""
    return union_by_source_table(
        {
            feed: delivery.profile_columns(read_raw(spark, tables_dir, feed), feed)
            for feed in FEEDS
        }
    )


def approx_hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find hot keys that make up about 1% or more of a join column, such as a catch-all order id."""
    return union_by_source_table(
        {
            feed: delivery.find_frequent_values(
                read_raw(spark, tables_dir, feed), columns
            )
            for feed, columns in JOIN_KEYS.items()
        }
    )


def rejected_orders_audit_sample(
    spark: SparkSession, tables_dir: str, seed: int = 0
) -> DataFrame:
    """Randomly sample up to 20 rejected orders for each combination of rejection reasons."""
    return delivery.sample_rejected_rows(
        read_raw(spark, tables_dir, ORDERS), ORDERS, seed=seed
    )


def conflicting_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate keys left in the four tables after cleaning, and the columns that differ."""
    shop = Shop.from_tables(spark, tables_dir)
    return union_by_source_table(
        {feed: integrity.find_key_conflicts(shop, feed) for feed in FEEDS}
    )


def unmatched_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find unmatched foreign keys in order lines, returns and orders, with the likely cause."""
    shop = Shop.from_tables(spark, tables_dir)
    return union_all(
        integrity.find_unmatched_references(shop, child).select(
            F.lit(relationship).alias("link"), "*"
        )
        for relationship, child in CHILD_FEEDS_BY_RELATIONSHIP.items()
    )


def unpublished_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find accepted orders that are missing from the line table, each with the reason."""
    return integrity.find_unpublished_orders(Shop.from_tables(spark, tables_dir))


def order_file_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure drift in each order file's totals, discounts and statuses against stored orders."""
    files = restore_files(
        read_order_archive(spark, tables_dir), create_temp_dir(spark, "order-files")
    )
    incoming = clean(files.records(ORDERS).drop(ROW_ID), ORDERS)
    return drift.compute_file_drift(
        files.names(), incoming, Shop.from_tables(spark, tables_dir).orders
    )


def daily_order_volumes(
    spark: SparkSession, tables_dir: str, last_day: date = date(2025, 12, 31)
) -> DataFrame:
    """Compare daily order counts with a baseline to detect missing exports and placeholder dates."""
    return integrity.check_daily_volumes(Shop.from_tables(spark, tables_dir), last_day)


def order_total_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find published orders whose gross total differs from the sum of their line amounts."""
    return integrity.find_total_mismatches(Shop.from_tables(spark, tables_dir))


def cumulative_refund_overruns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find published orders whose total refunds exceed the net amount."""
    return integrity.find_refund_overruns(Shop.from_tables(spark, tables_dir))


def date_sequence_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find orders dated before the customer's signup, and returns dated before their order."""
    return integrity.find_date_sequence_violations(Shop.from_tables(spark, tables_dir))


def unit_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find order lines whose unit price is probably mistyped, with the product's typical price."""
    return integrity.find_price_outliers(
        Shop.from_tables(spark, tables_dir).order_items
    )


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster accounts linked by current or historical email addresses."""
    profile_history = read_messages(spark, tables_dir, CUSTOMERS).select(
        *CUSTOMERS.columns
    )
    profiles = read_raw(spark, tables_dir, CUSTOMERS).unionByName(profile_history)
    return integrity.cluster_accounts_by_email(
        FeedValidator(profiles, CUSTOMERS).accepted()
    )


def category_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Propose a category for each uncategorised line from the same product's other lines."""
    return repairs.backfill_categories(Shop.from_tables(spark, tables_dir))


def orphaned_items_relink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Propose an order for each orphaned line whose order id matches after normalisation."""
    return repairs.relink_orphans(Shop.from_tables(spark, tables_dir))


def rejected_orders_replay(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid orders, repair formatting errors and recover those that become valid."""
    output_dir = output_dir or create_temp_dir(spark, "replay")
    REJECTED[ORDERS].write(
        rejected_rows(read_raw(spark, tables_dir, ORDERS), ORDERS), output_dir
    )
    return repairs.replay_rejected_orders(spark, output_dir)
