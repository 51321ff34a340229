"""Rule-based repairs for formatting errors, missing categories and mismatched order ids."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.parsing import parse_date
from ordermill.functions.text import UNKNOWN, normalize_text, is_blank
from ordermill.operators.frames import union_all
from ordermill.operators.joins import find_hot_keys, skew_join
from ordermill.operators.picking import most_frequent
from ordermill.operators.validation import REASON, ROW_ID, FeedValidator
from ordermill.plans.enrichment import with_line_amount
from ordermill.plans.feeds import ORDER_ITEMS, ORDERS
from ordermill.plans.outputs import REJECTED, Output
from ordermill.plans.shop import Shop
from ordermill.session import run_concurrently

# Recovered orders use the raw feed schema, so they can be appended to the next batch unchanged.
RECOVERED = Output("recovered_orders", "replayed/recovered_orders", ORDERS.text_schema)
STILL_REJECTED = Output(
    "still_rejected_orders", "replayed/rejected_orders", ORDERS.rejected_schema
)


def mend_date(text: Column) -> Column:
    """Normalise a date: strip a midnight time, zero-pad single digits and accept yyyy/MM/dd."""
    date_text = F.regexp_replace(text, r" 00:00:00\z", "")
    padded = F.regexp_replace(date_text, r"(?<!\d)(\d)(?!\d)", "0$1")
    normalized = F.regexp_replace(padded, r"^(\d{4})/(\d\d)/(\d\d)\z", "$1-$2-$3")
    return parse_date(normalized).cast("string")


def mend_amount(text: Column) -> Column:
    """Strip a leading dollar sign and replace a decimal comma with a decimal point."""
    return F.regexp_replace(F.regexp_replace(text, r"^\$", ""), r",(\d\d)\z", ".$1")


def mend_percentage(text: Column) -> Column:
    """Strip a trailing percent sign."""
    return F.regexp_replace(text, r"%\z", "")


ORDER_REPAIRS: dict[str, Callable[[Column], Column]] = {
    "order_date": mend_date,
    "total_amount": mend_amount,
    "discount_pct": mend_percentage,
}


def repair_orders(orders: DataFrame) -> DataFrame:
    """Replace each unparseable date or number with its repaired value, if that value parses."""
    repaired_columns = {}
    for field in ORDERS.fields:
        if field.name in ORDER_REPAIRS:
            text = F.col(field.name)
            repaired = ORDER_REPAIRS[field.name](F.trim(text))
            is_repairable = (
                field.kind.parse(text).isNull() & field.kind.parse(repaired).isNotNull()
            )
            repaired_columns[field.name] = F.when(is_repairable, repaired).otherwise(
                text
            )
    return orders.withColumns(repaired_columns)


def replay_rejected_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """Repair and revalidate quarantined orders, then write the recovered and still-rejected rows."""
    quarantined = REJECTED[ORDERS].read(spark, output_dir).drop(REASON)
    validator = FeedValidator(repair_orders(quarantined), ORDERS)
    recovered = validator.rows.filter(~validator.is_rejected).select(*ORDERS.columns)
    published_dfs = run_concurrently(
        spark,
        [
            lambda: RECOVERED.publish(recovered, output_dir),
            lambda: STILL_REJECTED.publish(validator.rejected(), output_dir).drop(
                ROW_ID
            ),
        ],
    )
    return union_all(published_dfs).select(
        *ORDERS.columns,
        F.isnull(REASON).alias("recovered"),
        F.col(REASON).alias("remaining_reason"),
    )


def backfill_categories(shop: Shop) -> DataFrame:
    """Backfill each uncategorised line with its product's most frequent category."""
    items = shop.order_items
    hot_keys = find_hot_keys(shop.raw(ORDER_ITEMS), "product_id")
    is_missing_category = F.col("category").isin(UNKNOWN, "")
    category_groups = items.filter(
        ~is_missing_category & ~is_blank("product_id")
    ).groupBy("product_id", "category")
    top_categories = (
        category_groups.count()
        .groupBy("product_id")
        .agg(
            most_frequent("category").alias("filled_category"),
            F.max("count").alias("supporting_lines"),
            F.sum("count").alias("evidence_lines"),
        )
    )
    items_to_fill = items.filter(is_missing_category).select(
        "item_id", "order_id", "product_id"
    )
    return (
        skew_join(
            items_to_fill, top_categories, "product_id", "left", hot_keys, "item_id"
        )
        .select(
            *items_to_fill.columns,
            "filled_category",
            "supporting_lines",
            "evidence_lines",
        )
        .fillna(
            {"filled_category": UNKNOWN, "supporting_lines": 0, "evidence_lines": 0}
        )
    )


def relink_orphans(shop: Shop) -> DataFrame:
    """Match orphaned lines to cleaned orders by order id, ignoring case and surrounding spaces.

    A line is skipped if several orders match, or if an order with its exact id was rejected.
    """
    order_id_lookup = (
        shop.valid_text(ORDERS)
        .groupBy(normalize_text("order_id").alias("folded"))
        .agg(
            F.min("order_id").alias("matched_order_id"),
            F.max("order_id").alias("last_match"),
        )
        .filter("matched_order_id = last_match")
    )
    orphaned_items = shop.unmatched(ORDER_ITEMS, parents=shop.raw(ORDERS))
    lines = with_line_amount(orphaned_items).withColumn(
        "folded", normalize_text("order_id")
    )
    hot_keys = find_hot_keys(
        shop.raw(ORDER_ITEMS).withColumn("folded", normalize_text("order_id")), "folded"
    )
    return skew_join(
        lines, order_id_lookup, "folded", hot=hot_keys, deal_by="item_id"
    ).select("item_id", "order_id", "matched_order_id", "line_item_amount")
