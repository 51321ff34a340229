"""Approximate metrics from small mergeable sketches, which avoid shuffling every id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.money import is_finite
from ordermill.operators.joins import skew_join, with_match_flag
from ordermill.plans.enrichment import MONTH_COLUMNS, with_month
from ordermill.plans.feeds import RETURNS
from ordermill.plans.outputs import ParquetOutput
from ordermill.plans.shop import Shop

# 2**13 HyperLogLog registers: a standard error of about 1.2% in at most 8 KB.
SKETCH_PRECISION = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

_SKETCHES = ("buyers", "orders", "returned_orders")
CATEGORY_SKETCHES = ParquetOutput(
    "category_sketches",
    "sketches/category_months",
    "order_year int, order_month int, category string, "
    "buyers binary, orders binary, returned_orders binary",
)


def category_sketches(shop: Shop) -> DataFrame:
    """Build HyperLogLog sketches of buyers, orders and returned orders per month and category.

    Duplicates do not affect a sketch, so there is no need to build or deduplicate the line table.
    """
    orders = shop.publishable_orders.select(
        "order_id", "customer_id", "order_date"
    ).distinct()
    flagged = with_match_flag(
        with_month(orders), shop.valid_text(RETURNS), "order_id", "returned"
    )
    ids = ("customer_id", "order_id", F.when(F.col("returned"), F.col("order_id")))
    return (
        skew_join(shop.order_categories, flagged, "order_id")
        .groupBy(*MONTH_COLUMNS, "category")
        .agg(
            *(
                F.hll_sketch_agg(id_, SKETCH_PRECISION).alias(name)
                for name, id_ in zip(_SKETCHES, ids)
            )
        )
    )


def category_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per category, by month and across all months (period ``all``).

    Filter the sketches first to get a quarter or a year without rescanning the order lines.
    """
    month = F.when(F.isnull("order_year"), "undated").otherwise(
        F.format_string("%04d-%02d", *MONTH_COLUMNS)
    )
    periods = sketches.withColumn("period", F.explode(F.array(month, F.lit("all"))))
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in _SKETCHES
    )
    return periods.groupBy("category", "period").agg(*estimates)


def rolling_active_customers(shop: Shop, window_days: int = 30) -> DataFrame:
    """Estimate distinct buyers over the trailing ``window_days`` days, per country and day."""
    daily = (
        shop.order_grain.filter(F.isnotnull("order_date"))
        .groupBy("country", "order_date")
        .agg(
            F.count("*").alias("orders_that_day"),
            F.hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("buyers"),
        )
    )
    window = Window.partitionBy("country").orderBy(F.unix_date("order_date"))
    buyers = F.hll_union_agg("buyers").over(window.rangeBetween(1 - window_days, 0))
    return daily.withColumn(
        "approx_active_customers", F.hll_sketch_estimate(buyers)
    ).drop("buyers")


def order_value_quantiles(shop: Shop) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of net order value per country and tier."""
    quantiles = F.percentile_approx("net_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        shop.order_grain.filter(is_finite("net_amount"))
        .groupBy("country", "customer_tier")
        .agg(
            F.count("*").alias("order_count"),
            quantiles[0].alias("p50_net"),
            quantiles[1].alias("p90_net"),
            quantiles[2].alias("p99_net"),
            F.max("net_amount").alias("max_net"),
        )
    )
