"""SCD Type 2 history of customer country and tier, and order metrics by tier at order time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import sum_cents
from ordermill.operators.frames import union_all
from ordermill.operators.picking import max_row_per_key
from ordermill.operators.validation import valid_rows
from ordermill.operators.versions import join_as_of_midnight, build_scd2_versions
from ordermill.plans.feeds import CUSTOMERS
from ordermill.plans.outputs import ParquetOutput
from ordermill.plans.shop import Shop
from ordermill.plans.summaries import (
    order_counts,
    summed_order_counts,
    with_return_rate,
)

TRACKED_COLUMNS = ("country", "customer_tier")
HISTORY = ParquetOutput(
    "customer_history",
    "customer_history",
    "customer_id string, version_no int, country string, customer_tier string, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
)


def build_customer_history(shop: Shop, messages: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from the initial profiles and later country or tier changes.

    Initial profiles have a null ``valid_from``, meaning their validity has no lower bound.
    """
    changes = valid_rows(messages, CUSTOMERS).select(
        "customer_id",
        *TRACKED_COLUMNS,
        F.col("changed_at").alias("valid_from"),
        "update_id"
    )
    deduplicated = max_row_per_key(
        changes, ["customer_id", "valid_from"], ["update_id"]
    )
    states = union_all(
        [
            deduplicated.drop("update_id"),
            shop.profiles.select("customer_id", *TRACKED_COLUMNS),
        ]
    )
    return build_scd2_versions(states, "customer_id", TRACKED_COLUMNS)


def return_rates_by_historical_tier(shop: Shop, versions: DataFrame) -> DataFrame:
    """Aggregate orders, returns and revenue by year and customer tier as of the order date.

    Later tier changes do not reclassify earlier orders.
    """
    daily_totals = (
        shop.with_returned(shop.published_orders.filter(F.isnotnull("order_date")))
        .groupBy("customer_id", "order_date")
        .agg(*order_counts(), sum_cents("net_amount").alias("net"))
    )
    tier_totals = (
        join_as_of_midnight(
            daily_totals, versions, "customer_id", "order_date", ["customer_tier"]
        )
        .groupBy(
            F.year("order_date").alias("order_year"),
            F.col("customer_tier").alias("tier_at_order"),
        )
        .agg(*summed_order_counts(), sum_cents("net").alias("net_revenue"))
    )
    return with_return_rate(tier_totals).select(
        *tier_totals.columns[:-1], "return_rate", "net_revenue"
    )
