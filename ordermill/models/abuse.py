"""Score customers for anomalous return behaviour so they can be prioritized for review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import is_finite, sum_cents, round_to_cents
from ordermill.plans.shop import Shop
from ordermill.sources.workspace import materialize

# Maps each signal to its per-customer (event count, trial count) columns.
SIGNALS = {
    "frequent_returns": ("returned_orders", "order_count"),
    "repeated_claims": ("repeat_claim_orders", "returned_orders"),
    "excess_refunds": ("overrun_orders", "returned_orders"),
}


def compute_abuse_scores(shop: Shop) -> DataFrame:
    """Return one row per customer with return metrics, an ``abuse_score`` and its ``main_signal``.

    The score approximates the number of standard deviations by which the customer exceeds the
    shop-wide rates. It grows with sample size: returning one order out of one scores far below
    twenty out of twenty, and a high-volume account with typical rates scores near 0.
    """
    customer_stats = materialize(_summarize_return_history(shop))
    count_columns = sorted({name for pair in SIGNALS.values() for name in pair})
    totals = customer_stats.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns)
    ).first()
    deviances = {
        name: _binomial_deviance(
            F.col(events), F.col(trials), (totals[events] + 1) / (totals[trials] + 2)
        )
        for name, (events, trials) in SIGNALS.items()
    }
    top_signal = F.greatest(
        *(
            F.struct(F.col(name).alias("size"), F.lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    return customer_stats.withColumns(deviances).select(
        *customer_stats.columns,
        F.sqrt(sum(map(F.col, SIGNALS))).alias("abuse_score"),
        F.when(top_signal["size"] > 0, top_signal["name"]).alias("main_signal"),
    )


def _summarize_return_history(shop: Shop) -> DataFrame:
    """Aggregate returns per customer, ignoring non-finite amounts as data errors rather than abuse."""
    net, refunded = (
        F.when(is_finite(name), F.col(name)) for name in ("net_amount", "refunded")
    )
    return (
        shop.with_refunds(shop.published_orders)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("return_count") > 0).alias("returned_orders"),
            F.count_if(F.col("return_count") > 1).alias("repeat_claim_orders"),
            F.count_if(round_to_cents(refunded) > net).alias("overrun_orders"),
            F.zeroifnull(sum_cents(net)).alias("net_spend"),
            F.zeroifnull(round_to_cents(F.sum(refunded))).alias("refund_total"),
        )
    )


def _binomial_deviance(events: Column, trials: Column, base_rate: float) -> Column:
    """Return the binomial deviance if the event count exceeds its expected value, otherwise 0."""

    def term(observed: Column, rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (trials * rate))
        ).otherwise(0.0)

    deviance = 2 * (term(events, base_rate) + term(trials - events, 1 - base_rate))
    return F.greatest(F.when(events > trials * base_rate, deviance), F.lit(0.0))
