"""Predict which new orders are likely to be returned."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.models.logistic import fit_logistic_regression
from ordermill.operators.joins import find_hot_keys, salted_join, skew_join
from ordermill.plans.shop import Shop
from ordermill.session import run_concurrently
from ordermill.sources.workspace import materialize, scratch_folder

# Prior weights, in orders, that shrink small-sample return rates towards the shop-wide rate.
CUSTOMER_PRIOR_ORDERS = 10
CATEGORY_PRIOR_ORDERS = 50


def predict_returns(shop: Shop, first_scored_day: date) -> DataFrame:
    """Score orders placed on or after ``first_scored_day`` with a model trained on earlier orders.

    Features are the discount, the order size, and the historical return rates of the customer and
    the order's categories. Labels of scored orders are included in the output but never used.
    """
    is_training = F.col("order_date") < first_scored_day
    orders = _with_return_rate_features(shop, is_training)
    features = {
        "discount": F.greatest(F.lit(0), F.least("discount_pct", F.lit(100))) / 100,
        "value": F.log1p("net_amount"),
        "breadth": F.log("categories"),
        "buyer": F.col("buyer_lift"),
        "typical_category": F.col("mean_category_lift"),
        "riskiest_category": F.col("top_category_lift"),
    }
    probability = fit_logistic_regression(
        orders.filter(is_training), features, "returned"
    )
    return orders.filter(~is_training).select(
        "order_id",
        F.col("returned").alias("was_returned"),
        probability.alias("return_probability"),
    )


def _with_return_rate_features(shop: Shop, is_training: Column) -> DataFrame:
    """Return dated orders with the log lift of customer and category return rates over the base rate."""
    labeled_orders = shop.with_returned(
        shop.published_orders.filter(F.isnotnull("order_date"))
    )
    labeled_orders = labeled_orders.select(
        "order_id",
        "customer_id",
        "order_date",
        "discount_pct",
        "net_amount",
        "returned",
    )
    spark = labeled_orders.sparkSession
    with scratch_folder(spark, "return-risk") as scratch_dir:
        orders, order_categories = run_concurrently(
            spark,
            [
                lambda: materialize(labeled_orders, scratch_dir),
                lambda: materialize(shop.order_categories, scratch_dir),
            ],
        )
        train_df = orders.filter(is_training)
        count_aggs = [
            F.count("*").alias("seen"),
            F.count_if("returned").alias("came_back"),
        ]
        total_orders, total_returned = train_df.agg(*count_aggs).first()
        base_rate = (total_returned + 1) / (total_orders + 2)

        def log_lift(n_orders: Column, n_returned: Column, prior: int) -> Column:
            return F.zeroifnull(
                F.log((n_returned / base_rate + prior) / (n_orders + prior))
            )

        category_stats = (
            skew_join(order_categories, train_df, "order_id")
            .groupBy("category")
            .agg(*count_aggs)
        )
        category_lift = log_lift(
            F.col("seen"), F.col("came_back"), CATEGORY_PRIOR_ORDERS
        )
        category_features = (
            salted_join(
                order_categories, category_stats, "category", "left", "order_id"
            )
            .groupBy("order_id")
            .agg(
                F.count("*").alias("categories"),
                F.avg(category_lift).alias("mean_category_lift"),
                F.max(category_lift).alias("top_category_lift"),
            )
        )
        # Leave each training order out of its own customer's counts to avoid target leakage.
        customer_lift = log_lift(
            F.col("seen") - is_training.cast("int"),
            F.col("came_back") - (is_training & F.col("returned")).cast("int"),
            CUSTOMER_PRIOR_ORDERS,
        )
        customer_stats = train_df.groupBy("customer_id").agg(*count_aggs)
        enriched = orders.join(category_features, "order_id")
        hot_keys = find_hot_keys(orders, "customer_id")
        joined = skew_join(
            enriched, customer_stats, "customer_id", "left", hot_keys, "order_id"
        )
        return materialize(
            joined.withColumn("buyer_lift", customer_lift).drop("seen", "came_back")
        )
