"""Customer churn prediction."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.models.logistic import fit_logistic_regression
from ordermill.plans.shop import Shop
from ordermill.sources.workspace import materialize

HORIZON_MONTHS = 6
# Train on the most recent complete horizon and on the same season one year earlier.
TRAINING_MONTHS_BACK = (HORIZON_MONTHS, 12)
RECENT_DAYS = (90, 180, 365)


def predict_churn(shop: Shop, cutoff: date) -> DataFrame:
    """Predict each customer's probability of placing no order in the six months after the cutoff.

    The model is trained on earlier snapshots whose labels were known by the cutoff, so orders after
    the cutoff are used only for the ``churned`` output column.
    """
    snapshots = materialize(_build_snapshots(shop.published_orders, cutoff))
    orders_per_day = F.col("order_count") / (
        F.col("tenure_days") - F.col("recency_days") + 90
    )
    features = {
        "silence": F.log1p("recency_days"),
        "years_silent": F.col("recency_days") / 365,
        "orders_missed": F.log1p(orders_per_day * F.col("recency_days")),
        "orders": F.log("order_count"),
        "tenure": F.log1p("tenure_days"),
        "same_season": (F.col("months_back") != HORIZON_MONTHS).cast("double"),
        **{f"last_{days}_days": F.log1p(f"orders_{days}") for days in RECENT_DAYS},
    }
    probability = fit_logistic_regression(
        snapshots.filter("months_back > 0"), features, "churned"
    )
    return snapshots.filter("months_back = 0").select(
        "customer_id",
        "order_count",
        "recency_days",
        "churned",
        probability.alias("churn_probability"),
    )


def _build_snapshots(orders: DataFrame, cutoff: date) -> DataFrame:
    """Build per-customer features and churn labels for the scoring and training cutoffs."""

    def shift_cutoff(months: Column) -> Column:
        return F.date_sub(F.add_months(F.date_add(F.lit(cutoff), 1), months), 1)

    order_age = F.datediff(shift_cutoff(-F.col("months_back")), "order_date")
    horizon_end = shift_cutoff(HORIZON_MONTHS - F.col("months_back"))
    past_order_age = F.when(order_age >= 0, order_age)
    return (
        orders.withColumn("months_back", F.explode(F.lit([0, *TRAINING_MONTHS_BACK])))
        .filter(F.col("order_date") <= horizon_end)
        .groupBy("customer_id", "months_back")
        .agg(
            F.count(past_order_age).alias("order_count"),
            F.min(past_order_age).alias("recency_days"),
            F.max(past_order_age).alias("tenure_days"),
            *(
                F.count_if(past_order_age < days).alias(f"orders_{days}")
                for days in RECENT_DAYS
            ),
            F.every(order_age >= 0).alias("churned"),
        )
        .filter("order_count > 0")
    )
