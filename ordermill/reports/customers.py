"""Customer reports: lifetime value, cohort retention and RFM scores."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import month_index, month_start
from ordermill.functions.money import sum_cents, round_to_cents
from ordermill.operators.joins import skew_join
from ordermill.operators.picking import most_frequent
from ordermill.operators.quantiles import quantile_scores
from ordermill.plans.feeds import CUSTOMERS
from ordermill.plans.shop import Shop
from ordermill.sources.workspace import materialize


def value_summary(shop: Shop) -> DataFrame:
    """Summarize orders, spend, returns and favourite category for each known customer.

    Customers without orders are included.
    """
    totals = (
        shop.with_refunds(shop.published_orders)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            sum_cents("net_amount").alias("net_spend"),
            F.count_if(F.col("return_count") > 0).alias("returned_orders"),
            round_to_cents(F.sum("refunded")).alias("refund_total"),
        )
    )
    favourite_categories = (
        skew_join(shop.order_categories, shop.settled_orders, "order_id")
        .groupBy("customer_id", "category")
        .count()
        .groupBy("customer_id")
        .agg(most_frequent("category").alias("favourite_category"))
    )
    zero_fill_cols = ["order_count", "net_spend", "returned_orders", "refund_total"]
    return (
        shop.valid_text(CUSTOMERS)
        .select("customer_id")
        .distinct()
        .join(totals, "customer_id", "left")
        .join(favourite_categories, "customer_id", "left")
        .withColumns({name: F.zeroifnull(name) for name in zero_fill_cols})
    )


def cohort_retention(shop: Shop) -> DataFrame:
    """Compute monthly active customers, retention and net revenue per signup-month cohort."""
    cohorts = (
        shop.valid(CUSTOMERS)
        .filter(F.isnotnull("signup_date"))
        .groupBy("customer_id")
        .agg(month_start(F.min("signup_date")).alias("cohort_month"))
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    active_months = shop.published_orders.groupBy(
        "customer_id", month_index("order_date").alias("month")
    ).agg(sum_cents("net_amount").alias("net"))
    activity = (
        skew_join(active_months, cohorts, "customer_id")
        .withColumn("months_since_signup", F.col("month") - month_index("cohort_month"))
        .filter("months_since_signup >= 0")
        .groupBy("cohort_month", "months_since_signup")
        .agg(
            F.count("*").alias("active_customers"),
            sum_cents("net").alias("net_revenue"),
        )
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since_signup",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "net_revenue",
    )


def rfm_scores(shop: Shop, as_of_date: date) -> DataFrame:
    """Assign each buyer quintile scores (1 to 5) for recency, frequency and monetary value."""
    buyers = materialize(
        shop.published_orders.filter(F.col("order_date") <= as_of_date)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of_date), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("order_count"),
            sum_cents("net_amount").alias("net_spend"),
        )
    )
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "monetary_score": F.col("net_spend"),
    }
    return quantile_scores(buyers, metrics, levels=5)
