"""Streaming aggregates that are updated after every micro-batch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.money import sum_cents
from ordermill.functions.text import label_or_unknown
from ordermill.incremental.messages import VERSION
from ordermill.operators.frames import union_all
from ordermill.operators.joins import find_hot_keys
from ordermill.operators.trailing import trailing_distinct_count
from ordermill.operators.validation import valid_rows
from ordermill.plans.enrichment import (
    MONTH_COLUMNS,
    PUBLISHABLE_FILTER,
    attach_orders,
    with_net_amount,
)
from ordermill.plans.feeds import MESSAGE_HEADER, ORDER_ITEMS, ORDERS
from ordermill.plans.outputs import CATEGORY_SHARES, ParquetOutput
from ordermill.plans.summaries import (
    ROLLING_DAYS_BACK,
    category_revenue,
    with_monthly_shares,
)
from ordermill.session import run_concurrently
from ordermill.sources.clustered import rows_named, rows_near, store_clustered
from ordermill.sources.workspace import materialize, scratch_folder
from ordermill.streaming.intake import clean_stream
from ordermill.streaming.runner import Job, foreach_batch
from ordermill.streaming.state import AppendOnlyTable, RunningTotals, first_arrivals

STATUS_TOTALS = ParquetOutput(
    "status_totals",
    "summaries/status_totals",
    "status string, order_count bigint, net_total double",
)


class StreamingCategoryShares:
    """Maintain monthly category revenue shares over all order items. Months are never finalized.

    ``orders`` holds the stored orders joined to their customers. They are clustered once, so each
    micro-batch looks up only the orders it references.
    """

    def __init__(self, orders: DataFrame, output_dir: str):
        self.spark = orders.sparkSession
        self.output_dir = output_dir
        order_months = orders.filter(PUBLISHABLE_FILTER).select(
            "order_id", *MONTH_COLUMNS
        )
        self.orders = store_clustered(order_months, *order_months.columns)
        self.revenue = RunningTotals(
            self.spark,
            f"{output_dir}/state/category_revenue",
            "order_year int, order_month int, category string, category_revenue double",
        )

    def job(self, raw_items: DataFrame) -> Job:
        cleaned_items = clean_stream(raw_items, ORDER_ITEMS)
        return [
            foreach_batch(
                cleaned_items, self.output_dir, "category_shares", self.handle
            )
        ]

    def handle(self, items: DataFrame, batch_id: int) -> None:
        orders = rows_near(self.orders, items, "order_id")
        revenue = (
            category_revenue(
                attach_orders(items, orders, find_hot_keys(items, "order_id"))
            )
            .unionByName(self.revenue.before(batch_id))
            .groupBy(*MONTH_COLUMNS, "category")
            .agg(sum_cents("category_revenue").alias("category_revenue"))
        )
        shares = with_monthly_shares(self.revenue.store(revenue, batch_id))
        CATEGORY_SHARES.write(shares, self.output_dir)

    def read(self) -> DataFrame:
        return CATEGORY_SHARES.read(self.spark, self.output_dir)


class StreamingRollingOrders:
    """Maintain daily and rolling 7-day distinct order counts per customer.

    A micro-batch recomputes counts only for its own customers, and only for the week starting on
    each of its order dates, so a late-arriving order also corrects the following days. Updated
    counts are appended and supersede earlier ones.
    """

    _DAY = ("customer_id", "order_date")
    _COUNTS = ("orders_that_day", "rolling_7_day_order_count")
    # Join on date buckets so that each order explodes into one or two rows instead of one per day.
    _SPAN_DAYS = 32

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark, self.output_dir = spark, output_dir
        self.counts = AppendOnlyTable(
            spark,
            f"{output_dir}/summaries/daily_order_counts",
            "customer_id string, order_date date, "
            "orders_that_day bigint, rolling_7_day_order_count bigint",
        )
        self.seen = AppendOnlyTable(
            spark,
            f"{output_dir}/state/dated_orders",
            "customer_id string, order_date date, order_id string",
            cluster_by=(*self._DAY, "order_id"),
        )

    def job(self, raw_orders: DataFrame) -> Job:
        dated_orders = (
            valid_rows(raw_orders, ORDERS).select(*self._DAY, "order_id").dropna()
        )
        return [
            foreach_batch(
                first_arrivals(dated_orders),
                self.output_dir,
                "rolling_orders",
                self.handle,
            )
        ]

    def handle(self, orders: DataFrame, batch_id: int) -> None:
        def to_date_bucket(date_col: Column) -> Column:
            return F.floor(F.unix_date(date_col) / self._SPAN_DAYS)

        def explode_date_buckets(start_date: Column) -> DataFrame:
            buckets = F.explode(
                F.sequence(to_date_bucket(start_date), to_date_bucket(window_end))
            )
            return customer_dates.withColumn("span", buckets)

        self.seen.append(orders, batch_id)
        order_date = F.col("order_date")
        new_order_date = F.col("ordered")
        customer_dates = orders.select("customer_id", order_date.alias("ordered"))
        window_start, window_end = (
            F.date_add(new_order_date, n)
            for n in (-ROLLING_DAYS_BACK, ROLLING_DAYS_BACK)
        )
        # Distinct dates are few enough to collect, and let the scan skip batches from other weeks.
        required_dates = (
            customer_dates.select("ordered")
            .distinct()
            .select(F.explode(F.sequence(window_start, window_end)))
        )
        epoch_days = [
            day
            for (day,) in required_dates.select(F.unix_date("col")).distinct().collect()
        ]
        date_filter = order_date.isin(
            [F.date_from_unix_date(F.lit(day)) for day in epoch_days]
        )
        order_history = (
            self.seen.read()
            .filter(date_filter)
            .withColumn("span", to_date_bucket(order_date))
        )
        candidate_orders = rows_near(
            order_history, explode_date_buckets(window_start), "customer_id", "span"
        )
        counts = trailing_distinct_count(
            candidate_orders, *self._DAY, "order_id", ROLLING_DAYS_BACK
        )
        affected_buckets = explode_date_buckets(new_order_date).groupBy(
            "customer_id", "span"
        )
        candidate_counts = counts.withColumn("span", to_date_bucket(order_date)).join(
            affected_buckets.agg(F.collect_set(new_order_date).alias("days")),
            ["customer_id", "span"],
        )
        is_affected = F.exists(
            "days",
            lambda day: F.datediff(order_date, day).between(0, ROLLING_DAYS_BACK),
        )
        updated_counts = candidate_counts.filter(is_affected).drop("span", "days")
        self.counts.append(updated_counts.toDF(*self._DAY, *self._COUNTS), batch_id)

    def read(self) -> DataFrame:
        return self.counts.read_latest(*self._DAY)


class StreamingStatusTotals:
    """Maintain the order count and net total per status from each order's latest valid message.

    A micro-batch looks up the previous state of its orders, retracts it from the totals and adds
    the new state. The state table is clustered by order ID, so the scan skips unrelated orders.
    """

    # NaN, infinite and extremely large values cannot be retracted from a sum. Orders beyond this
    # limit are therefore counted separately, grouped by their exact amount.
    _ORDINARY_LIMIT = 1e9

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark, self.output_dir = spark, output_dir
        self.states = AppendOnlyTable(
            spark,
            f"{output_dir}/state/order_states",
            f"order_id string, {MESSAGE_HEADER}, status string, net_amount double",
            cluster_by=["order_id"],
        )
        self.tallies = RunningTotals(
            spark,
            f"{output_dir}/state/status_tallies",
            "status string, outsized double, order_count bigint, ordinary_total double",
        )

    def job(self, messages: DataFrame) -> Job:
        changes = with_net_amount(valid_rows(messages, ORDERS)).select(
            "order_id",
            *VERSION,
            label_or_unknown("status").alias("status"),
            "net_amount",
        )
        return [foreach_batch(changes, self.output_dir, "status_totals", self.handle)]

    def handle(self, changes: DataFrame, batch_id: int) -> None:
        with scratch_folder(self.spark, "moves") as scratch:
            transitions = materialize(self._moves(changes, batch_id), scratch)
            run_concurrently(
                self.spark,
                [
                    lambda: self.states.append(
                        transitions.select("order_id", "new.*"), batch_id
                    ),
                    lambda: self._book(transitions, batch_id),
                ],
            )

    def read(self) -> DataFrame:
        return STATUS_TOTALS.read(self.spark, self.output_dir)

    def _moves(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Return the ``old`` and ``new`` state of orders whose latest message is in this batch."""
        previous_states = rows_named(
            self.states.read_before(batch_id), changes, "order_id"
        )
        state = F.struct(*VERSION, "status", "net_amount")
        return (
            union_all([changes, previous_states.withColumn("stored", state)])
            .groupBy("order_id")
            .agg(F.max("stored").alias("old"), F.max(state).alias("new"))
            .filter("NOT old <=> new")
        )

    def _book(self, transitions: DataFrame, batch_id: int) -> None:
        net_amount = F.col("state.net_amount")
        sign = F.col("sign")
        is_within_limit = F.abs(net_amount) < self._ORDINARY_LIMIT
        order_count = F.sum("order_count").alias("order_count")
        running_totals = (
            transitions.selectExpr("stack(2, new, 1, old, -1) AS (state, sign)")
            .filter(F.isnotnull("state"))
            .select(
                "state.status",
                F.when(~is_within_limit, net_amount).alias("outsized"),
                sign.alias("order_count"),
                F.when(is_within_limit, sign * net_amount).alias("ordinary_total"),
            )
            .unionByName(self.tallies.before(batch_id))
            .groupBy("status", "outsized")
            .agg(order_count, sum_cents("ordinary_total").alias("ordinary_total"))
            .filter("order_count > 0")
        )
        subtotal = F.coalesce(
            "ordinary_total", F.col("outsized") * F.col("order_count")
        )
        by_status = self.tallies.store(running_totals, batch_id).groupBy("status")
        totals = by_status.agg(order_count, sum_cents(subtotal).alias("net_total"))
        STATUS_TOTALS.write(totals, self.output_dir)
