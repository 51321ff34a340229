"""Recommend the products a customer is likely to order next.

The model assumes a customer picks a category by their own preferences, smoothed with a shop-wide
prior, then a product by its popularity in that category. Scores are proportional to that probability.

Candidate generation avoids scoring the whole catalogue. Products rank the same for all customers
within a category, so the best recommendations are among the top few unpurchased products in the
popularity rankings of the customer's own categories or in the overall ranking.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.text import is_blank
from ordermill.operators.joins import find_hot_keys, salted_join, skew_join
from ordermill.operators.picking import most_frequent, top_per_group
from ordermill.operators.split_window import SplitWindow, sum_before
from ordermill.plans.feeds import ORDER_ITEMS
from ordermill.plans.shop import Shop
from ordermill.sources.workspace import materialize

# Prior weight of the shop-wide category preferences, in purchases.
PRIOR_PURCHASES = 5
# Maximum number of rank positions collected into one row.
BLOCK_SIZE = 10_000

_OVERALL = "overall"


def recommend(shop: Shop, before: date, top_k: int = 10) -> DataFrame:
    """Return each customer's top unpurchased products, based on purchases before the given date."""
    orders = shop.publishable_orders.filter(F.col("order_date") < before)
    order_customers = orders.select("order_id", "customer_id").distinct()
    items = shop.valid_text(ORDER_ITEMS).filter(~is_blank("product_id"))
    purchases = materialize(
        skew_join(
            items,
            order_customers,
            "order_id",
            hot=shop.hot_keys(ORDER_ITEMS),
            deal_by="item_id",
        )
        .select("customer_id", "product_id", "category")
        .distinct()
    )
    customer_products = purchases.select("customer_id", "product_id").distinct()
    rankings = materialize(_rank_by_popularity(purchases, customer_products))

    hot_products = find_hot_keys(purchases, "product_id")
    purchased_ranks = skew_join(
        customer_products,
        rankings,
        "product_id",
        hot=hot_products,
        deal_by="customer_id",
    )
    # The join keys are skewed: nearly every customer's candidates are the same few top ranks.
    candidate_ranks = materialize(_find_unpurchased_ranks(purchased_ranks, top_k))
    join_keys = ["chart", "position"]
    rank_lookup = materialize(
        rankings.join(
            candidate_ranks.select(*join_keys).distinct(), join_keys, "left_semi"
        )
    )
    candidates = salted_join(
        candidate_ranks, rank_lookup, join_keys, deal_by="customer_id"
    )
    scored = candidates.select("customer_id", "product_id", _affinity().alias("score"))
    by_score = [F.desc("score"), "product_id"]
    # Each product appears in two rankings, so 2 * top_k candidates contain enough distinct products.
    shortlist = (
        top_per_group(scored, ["customer_id"], by_score, 2 * top_k, "offer")
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
    )
    recommendations = top_per_group(shortlist, ["customer_id"], by_score, top_k, "rank")
    return recommendations.select(
        "customer_id", F.col("rank").alias("recommendation_rank"), "product_id", "score"
    )


def _affinity() -> Column:
    """Return the affinity score. Candidates from the overall ranking get no personalization term."""
    preference = F.when(
        F.col("chart") != _OVERALL, F.col("bought") / F.col("chart_buyers")
    )
    return F.col("buyers") * (
        F.zeroifnull(preference) + PRIOR_PURCHASES / F.col("all_buyers")
    )


def _rank_by_popularity(
    purchases: DataFrame, customer_products: DataFrame
) -> DataFrame:
    """Rank products by customer count (zero-based), overall and in their most frequent category."""
    primary_categories = (
        purchases.groupBy("product_id", "category")
        .count()
        .groupBy("product_id")
        .agg(most_frequent("category").alias("category"))
    )
    ranking_keys = F.array(F.lit(_OVERALL), F.concat(F.lit("category "), "category"))
    popularity = (
        customer_products.groupBy("product_id")
        .agg(F.count("*").alias("buyers"))
        .join(primary_categories, "product_id")
        .select("product_id", "buyers", F.explode(ranking_keys).alias("chart"))
    )
    rank_window = SplitWindow(["chart"], [F.desc("buyers"), "product_id"])
    sliced = rank_window.slice(popularity)
    totals = sliced.groupBy("chart").agg(F.sum("buyers").alias("chart_buyers"))
    (overall_total,) = (
        sliced.filter(F.col("chart") == _OVERALL).agg(F.sum("buyers")).first()
    )
    ranked = rank_window.over(sliced, position=sum_before(F.lit(1)))
    hot_keys = find_hot_keys(sliced, "chart")
    with_totals = skew_join(ranked, totals, "chart", hot=hot_keys, deal_by="product_id")
    return with_totals.withColumn("all_buyers", F.lit(overall_total or 0))


def _find_unpurchased_ranks(purchased_ranks: DataFrame, top_k: int) -> DataFrame:
    """Return at least the first ``top_k`` unpurchased ranks in each ranking a customer bought from.

    Purchased ranks are collected in blocks to bound row size, even for an account that bought the
    whole catalogue. Each block yields unpurchased ranks up to the customer's next block.
    """
    block = F.col("position") - F.col("position") % BLOCK_SIZE
    blocks = purchased_ranks.groupBy("customer_id", "chart", block.alias("block")).agg(
        F.collect_list("position").alias("held")
    )
    window = Window.partitionBy("customer_id", "chart").orderBy("block")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spans = blocks.select(
        "*",
        F.sum(F.size("held")).over(unbounded_window).alias("bought"),
        F.when(F.row_number().over(window) > 1, F.col("block"))
        .otherwise(0)
        .alias("start"),
        F.lead("block").over(window).alias("next_block"),
    )
    end = F.least(
        "next_block", F.col("bought") + top_k, F.col("start") + F.size("held") + top_k
    )
    positions = F.slice(F.array_except(F.sequence("start", end - 1), "held"), 1, top_k)
    return spans.filter(F.col("start") < end).select(
        "customer_id", "chart", "bought", F.explode(positions).alias("position")
    )
