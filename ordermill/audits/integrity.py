"""Cross-row and cross-table integrity checks for issues that row-level validation cannot detect."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import is_finite, sum_cents, round_to_cents
from ordermill.functions.text import normalize_text, is_blank, concat_matching_names
from ordermill.operators.components import find_connected_components
from ordermill.operators.joins import (
    BloomFilter,
    find_hot_keys,
    salted_join,
    skew_join,
    with_match_flag,
)
from ordermill.operators.outliers import find_sigma_outliers
from ordermill.operators.validation import Feed, FeedValidator
from ordermill.plans.enrichment import (
    NEGATIVE_NET_FILTER,
    with_line_amount,
    with_net_amount,
)
from ordermill.plans.feeds import ORDER_ITEMS, ORDERS, PARENTS
from ordermill.plans.shop import Shop
from ordermill.sources.workspace import materialize


def find_key_conflicts(shop: Shop, feed: Feed) -> DataFrame:
    """Find duplicate keys in cleaned rows, which cause join fan-out, and the columns that differ."""

    def has_conflict(name: str) -> Column:
        partly_null = F.count(name).between(1, F.count("*") - 1)
        return partly_null | (F.min(name) != F.max(name))

    def filter_to_duplicate_keys(df: DataFrame) -> DataFrame:
        key_counts = df.select(feed.key).dropna().groupBy(feed.key).count()
        duplicate_keys = materialize(
            key_counts.filter("count > 1").drop("count"), shop.scratch
        )
        return salted_join(
            BloomFilter(duplicate_keys, feed.key).passed(df),
            duplicate_keys,
            feed.key,
            "left_semi",
        )

    versions = (
        shop.cleaned_where(feed, filter_to_duplicate_keys)
        .groupBy(*feed.columns)
        .count()
    )
    return (
        versions.groupBy(F.col(feed.key).alias("record_id"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("version_count"),
            concat_matching_names(
                {name: has_conflict(name) for name in feed.columns[1:]}
            ).alias("differing_columns"),
        )
        .filter("row_count > 1")
    )


def find_unmatched_references(shop: Shop, child: Feed) -> DataFrame:
    """Find foreign keys in cleaned child rows with no cleaned parent, each with its likely cause."""
    parent = PARENTS[child]
    key = parent.key
    unmatched_keys = (
        shop.unmatched(child).groupBy(key).agg(F.count("*").alias("child_rows"))
    )
    keys_with_raw_flag = with_match_flag(
        unmatched_keys, shop.raw(parent), key, "delivered"
    )
    flagged = with_match_flag(
        keys_with_raw_flag.withColumn("folded", normalize_text(key)),
        shop.valid_text(parent).withColumn("folded", normalize_text(key)),
        "folded",
        "spelt_otherwise",
    )
    # A key that is in the raw table but has no cleaned row must have been rejected.
    cause = (
        F.when(F.col("delivered"), "parent_rejected")
        .when(F.col("spelt_otherwise"), "spelling")
        .otherwise("never_delivered")
    )
    return flagged.select(
        F.col(key).alias("parent_id"), "child_rows", cause.alias("cause")
    )


def find_unpublished_orders(shop: Shop) -> DataFrame:
    """Find cleaned orders that are missing from the line table, each with the reason.

    An order without an accepted line is in none of the batch job's outputs, so its revenue would
    otherwise be dropped silently. ``net_amount`` is the maximum across the order's rows.
    """
    validator = FeedValidator(shop.raw(ORDER_ITEMS), ORDER_ITEMS)
    line_counts = validator.rows.groupBy("order_id").agg(
        F.count_if(~validator.is_rejected).alias("accepted_lines"),
        F.count_if(validator.is_rejected).alias("rejected_lines"),
    )
    orders = (
        with_net_amount(shop.valid(ORDERS))
        .groupBy("order_id")
        .agg(F.max("net_amount").alias("net_amount"))
    )
    cause = (
        F.when(F.col("accepted_lines") + F.col("rejected_lines") == 0, "no_lines")
        .when(F.col("accepted_lines") == 0, "lines_rejected")
        .when(F.expr(NEGATIVE_NET_FILTER), "negative_net")
    )
    return (
        orders.join(line_counts, "order_id", "left")
        .fillna(0, ["accepted_lines", "rejected_lines"])
        .withColumn("cause", cause)
        .filter(F.isnotnull("cause"))
    )


def check_daily_volumes(
    shop: Shop, last_day: date, min_ratio: float = 2, sigmas: float = 4
) -> DataFrame:
    """Compare daily order counts with the same weekday's median over the previous seven weeks.

    A missing export or a wrong default date passes every row-level rule and shows only here. The
    result has a row for every day with orders, and for empty days where orders were expected, up
    to ``last_day``, the last date the input covers. The verdict is the first match among:

    * ``isolated``: no orders on that weekday within seven weeks either way, e.g. a placeholder date;
    * ``no_history``: empty weeks, e.g. before launch, lower the median but a nearby week is similar;
    * ``surge`` or ``drop``: off by a factor of at least ``min_ratio``, and by more than ``sigmas``
      standard deviations, which rules out noise at low volumes;
    * ``usual``.
    """
    window_weeks = 7
    order_dates = (
        shop.valid(ORDERS).select("order_id", "order_date").dropna().distinct()
    )
    week_offset = F.col("weeks_later")
    daily_counts = (
        order_dates.groupBy("order_date")
        .count()
        .withColumn(
            "weeks_later",
            F.explode(F.sequence(F.lit(-window_weeks), F.lit(window_weeks))),
        )
        .groupBy(F.date_add("order_date", 7 * week_offset).alias("order_date"))
        .agg(
            F.zeroifnull(F.sum(F.when(week_offset == 0, F.col("count")))).alias(
                "order_count"
            ),
            F.collect_list(F.when(week_offset > 0, F.col("count"))).alias("earlier"),
            F.max(F.when(week_offset != 0, F.col("count"))).alias("busiest_nearby"),
        )
    )
    median = F.zeroifnull(F.get(F.sort_array("earlier", asc=False), window_weeks // 2))
    actual = F.col("order_count")
    expected = F.col("usual_count")
    nearby_max = F.col("busiest_nearby")

    def significantly_exceeds(high: Column, low: Column) -> Column:
        # The square root of a Poisson count has a standard deviation of about 0.5.
        return (high >= low * min_ratio) & (2 * (F.sqrt(high) - F.sqrt(low)) > sigmas)

    is_baseline_unreliable = (expected == 0) | (
        F.size("earlier") < window_weeks
    ) & significantly_exceeds(actual, expected)
    volume_status = (
        F.when(nearby_max.isNull(), "isolated")
        .when(
            is_baseline_unreliable & ~significantly_exceeds(actual, nearby_max),
            "no_history",
        )
        .when(significantly_exceeds(actual, expected), "surge")
        .when(significantly_exceeds(expected, actual), "drop")
        .otherwise("usual")
    )
    return (
        daily_counts.withColumn("usual_count", median)
        .filter((actual > 0) | (expected > 0) & (F.col("order_date") <= last_day))
        .select("order_date", actual, expected, volume_status.alias("verdict"))
    )


def find_total_mismatches(shop: Shop) -> DataFrame:
    """Find published orders whose gross total differs from the sum of their line amounts."""
    line_totals = (
        with_line_amount(shop.order_items)
        .groupBy("order_id")
        .agg(
            F.zeroifnull(sum_cents("line_item_amount")).alias("lines_amount"),
            F.count("*").alias("line_count"),
            F.count_if(F.isnull("line_item_amount")).alias("unpriced_lines"),
        )
    )
    difference = round_to_cents(F.col("total_amount") - F.col("lines_amount")).alias(
        "difference"
    )
    return (
        shop.settled_orders.join(line_totals, "order_id")
        .select(
            "order_id",
            "total_amount",
            "lines_amount",
            difference,
            "line_count",
            "unpriced_lines",
        )
        .filter("difference <> 0")
    )


def find_refund_overruns(shop: Shop) -> DataFrame:
    """Find published orders whose total refunds exceed the net amount, even if no single one does."""
    orders_with_refunds = shop.with_refunds(shop.published_orders).withColumn(
        "total_refund_amount", round_to_cents(F.col("refunded"))
    )
    return orders_with_refunds.filter("total_refund_amount > net_amount").select(
        "order_id",
        "customer_id",
        "net_amount",
        "return_count",
        "total_refund_amount",
        round_to_cents(F.col("total_refund_amount") - F.col("net_amount")).alias(
            "excess_amount"
        ),
        (F.col("largest_refund") > F.col("net_amount")).alias("seen_singly"),
    )


def find_date_sequence_violations(shop: Shop) -> DataFrame:
    """Find orders dated before their customer's signup, and returns dated before their order."""

    def find_violations(
        check_name: str, df: DataFrame, id_col: str, date_col: str, min_date_col: str
    ) -> DataFrame:
        return df.filter(F.col(date_col) < F.col(min_date_col)).select(
            F.lit(check_name).alias("check_name"),
            F.col(id_col).alias("record_id"),
            "order_id",
            F.col(date_col).alias("record_date"),
            F.col(min_date_col).alias("earliest_allowed"),
            F.datediff(min_date_col, date_col).alias("days_early"),
        )

    order_violations = find_violations(
        "order_before_signup", shop.order_grain, "order_id", "order_date", "signup_date"
    )
    return_violations = find_violations(
        "return_before_order",
        shop.published_returns,
        "return_id",
        "return_date",
        "order_date",
    )
    return order_violations.unionByName(return_violations)


def find_price_outliers(
    items: DataFrame, sigmas: float = 4.0, tolerance: float = 0.01
) -> DataFrame:
    """Find order lines whose unit price is an outlier for their product.

    Outliers are removed iteratively, because one missing decimal point inflates the standard
    deviation enough to mask every smaller data entry error.
    """
    priced_items = materialize(
        items.filter(is_finite("unit_price") & ~is_blank("product_id")).select(
            "item_id", "product_id", "unit_price"
        )
    )
    outliers = find_sigma_outliers(
        priced_items, "product_id", "unit_price", sigmas, tolerance
    )
    return salted_join(
        priced_items, outliers, ["product_id", "unit_price"], deal_by="item_id"
    ).select(
        *priced_items.columns,
        F.col("removed_in_pass").alias("removed_in_round"),
        F.col("final_mean").alias("typical_price"),
    )


def cluster_accounts_by_email(profiles: DataFrame) -> DataFrame:
    """Cluster accounts that have ever shared an email address, directly or transitively.

    Each account is linked only to the lowest customer id using the same address, so the number of
    edges is linear rather than quadratic in the number of accounts that share it.
    """
    normalized_email = F.when(
        F.col("email").contains("@"), normalize_text("email")
    ).alias("address")
    account_emails = materialize(
        profiles.select("customer_id", normalized_email).distinct()
    )
    min_ids = account_emails.groupBy("address").agg(
        F.min("customer_id").alias("first_user")
    )
    linked_accounts = salted_join(
        account_emails, min_ids, "address", deal_by="customer_id"
    )
    edges = linked_accounts.select("customer_id", "first_user")
    components = find_connected_components(edges).toDF("customer_id", "cluster_id")

    cluster_sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clustered = (
        account_emails.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "customer_id"))
    )
    hot_keys = find_hot_keys(components, "cluster_id")
    return skew_join(
        clustered, cluster_sizes, "cluster_id", "left", hot_keys, "customer_id"
    ).select(
        "customer_id",
        "cluster_id",
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )
