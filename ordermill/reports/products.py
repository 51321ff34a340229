"""Product reports: sales rankings, ABC classification, market basket analysis and returns."""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.money import is_finite, safe_ratio, sum_cents
from ordermill.functions.text import is_blank, label_or_unknown
from ordermill.operators.cooccurrence import top_cooccurring_items
from ordermill.operators.itemsets import find_frequent_itemsets
from ordermill.operators.joins import find_hot_keys, having_match, skew_join
from ordermill.operators.picking import top_per_group
from ordermill.operators.split_window import SplitWindow, sum_before
from ordermill.plans.feeds import ORDER_ITEMS
from ordermill.plans.shop import Shop
from ordermill.plans.summaries import order_counts, with_return_rate
from ordermill.sources.workspace import materialize


def best_sellers(shop: Shop, top_n: int = 10) -> DataFrame:
    """Return the top products by revenue per year and category, with their order return rates."""
    group_cols = ["order_year", "category"]
    products = (
        shop.lines_with_returned.filter(~is_blank("product_id"))
        .groupBy(*group_cols, "product_id", "order_id", "returned")
        .agg(F.sum("line_item_amount").alias("amount"))
        .groupBy(*group_cols, "product_id")
        .agg(sum_cents("amount").alias("revenue"), *order_counts())
    )
    order_by = [F.desc_nulls_last("revenue"), "product_id"]
    ranked = top_per_group(products, group_cols, order_by, top_n, "product_rank")
    return with_return_rate(
        ranked.select(*group_cols, "product_rank", *products.columns[len(group_cols) :])
    )


def revenue_classes(
    shop: Shop, a_threshold: float = 0.8, b_threshold: float = 0.95
) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of category revenue.

    In descending revenue order, products are class A until the share reaches ``a_threshold``, then
    class B until it reaches ``b_threshold``. The rest, including products without positive revenue,
    are class C. Only finite amounts are included.
    """
    products = (
        shop.lines.filter(~is_blank("product_id") & is_finite("line_item_amount"))
        .groupBy("category", "product_id")
        .agg(sum_cents("line_item_amount").alias("revenue"))
    )
    cents = F.rint(F.greatest("revenue", F.lit(0.0)) * 100)
    revenue_window = SplitWindow(["category"], [F.desc("revenue"), "product_id"])
    sliced = revenue_window.slice(products)
    category_totals = sliced.groupBy("category").agg(F.sum(cents).alias("total"))
    running_totals = revenue_window.over(
        sliced, ahead=sum_before(cents), rank=sum_before(F.lit(1))
    )
    prior_share = F.when(cents > 0, F.col("ahead") / F.col("total"))
    revenue_class = (
        F.when(prior_share < a_threshold, "A")
        .when(prior_share < b_threshold, "B")
        .otherwise("C")
    )
    hot_keys = find_hot_keys(sliced, "category")
    return skew_join(
        running_totals, category_totals, "category", hot=hot_keys, deal_by="product_id"
    ).select(
        "category",
        (F.col("rank") + 1).alias("product_rank"),
        "product_id",
        "revenue",
        safe_ratio(F.col("ahead") + cents, "total").alias("cumulative_share"),
        revenue_class.alias("revenue_class"),
    )


def baskets(shop: Shop) -> DataFrame:
    """Return one (basket, item) row per distinct product in each published order."""
    items = shop.valid_text(ORDER_ITEMS).filter(~is_blank("product_id"))
    order_products = items.select("order_id", "product_id").distinct()
    hot_keys = shop.hot_keys(ORDER_ITEMS)
    published = having_match(
        order_products, shop.publishable_orders, "order_id", hot_keys, "product_id"
    )
    return published.toDF("basket", "item")


def bought_together(shop: Shop, top_n: int = 5, min_orders: int = 3) -> DataFrame:
    """Return the top co-purchased products for each product, with confidence and lift."""
    return top_cooccurring_items(baskets(shop), top_n, min_orders).toDF(
        "product_id",
        "companion_rank",
        "companion_id",
        "together_orders",
        "confidence",
        "lift",
    )


def bundle_candidates(
    shop: Shop, min_support: Fraction = Fraction(1, 1000), min_orders: int = 5
) -> DataFrame:
    """Find the frequent product itemsets that meet both ``min_support`` and ``min_orders``."""
    basket_items = materialize(baskets(shop))
    basket_count = basket_items.select("basket").distinct().count()
    return find_frequent_itemsets(
        basket_items, max(min_orders, ceil(basket_count * min_support))
    ).select(
        F.array_join("items", ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("order_count"),
        (F.col("baskets") / basket_count).alias("support"),
    )


def return_lags(shop: Shop) -> DataFrame:
    """Summarize days from order to return per reason, with the exact median and 90th percentile.

    Returns are pre-aggregated by lag, so each window partition has only one row per distinct lag.
    """
    lag_counts = (
        shop.published_returns.select(
            label_or_unknown("reason").alias("reason"),
            F.datediff("return_date", "order_date").alias("days"),
        )
        .filter("days >= 0")
        .groupBy("reason", "days")
        .count()
    )
    reason_window = Window.partitionBy("reason")
    cumulative_counts = lag_counts.select(
        "*",
        F.sum("count").over(reason_window.orderBy("days")).alias("reached"),
        F.sum("count").over(reason_window).alias("total"),
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("reached") >= percent * F.col("total"), F.col("days"))
        )

    return cumulative_counts.groupBy("reason").agg(
        F.sum("count").alias("return_count"),
        (F.sum(F.col("days") * F.col("count")) / F.sum("count")).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )
