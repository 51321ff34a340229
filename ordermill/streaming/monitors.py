"""Monitor streams for excessive refunds, high rejection rates and late messages."""

from collections.abc import Iterable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.frames import union_all
from ordermill.operators.joins import salted_join
from ordermill.operators.split_window import SplitWindow, max_before
from ordermill.operators.validation import FeedValidator, valid_rows
from ordermill.plans.enrichment import PUBLISHABLE_FILTER, with_net_amount
from ordermill.plans.feeds import ORDERS, RETURNS, message_schema
from ordermill.plans.outputs import ParquetOutput
from ordermill.session import run_concurrently
from ordermill.sources.clustered import rows_named
from ordermill.sources.workspace import scratch_folder
from ordermill.streaming.runner import Job, foreach_batch
from ordermill.streaming.state import AppendOnlyTable, RunningTotals, first_arrivals

_WINDOW_COUNTS = (
    "window_start timestamp_ntz, window_end timestamp_ntz, "
    "message_count bigint, rejected_count bigint"
)
REJECT_RATES = ParquetOutput(
    "reject_rates", "summaries/reject_rates", f"{_WINDOW_COUNTS}, reject_rate double"
)


class RefundAlerts:
    """Appends an alert for each refund above its order's net amount, regardless of arrival order.

    A stream-stream join would keep all returns for a hot order ID in one task's state. Instead,
    both sides are deduplicated and stored clustered by order, and each micro-batch looks up matches
    for its new rows. Each pair is emitted once, in the batch where its second side arrives.
    """

    _ORDER = ("order_id", "customer_id", "net_amount")
    _REFUND = ("order_id", "return_id", "refund_amount")
    _TYPES = {
        "return_id": "string",
        "order_id": "string",
        "customer_id": "string",
        "refund_amount": "double",
        "net_amount": "double",
    }

    def __init__(self, spark: SparkSession, output_dir: str):
        def make_table(
            subdir: str, columns: Iterable[str], **layout
        ) -> AppendOnlyTable:
            schema = ", ".join(f"{name} {self._TYPES[name]}" for name in columns)
            return AppendOnlyTable(spark, f"{output_dir}/{subdir}", schema, **layout)

        self.spark, self.output_dir = spark, output_dir
        self.orders = make_table(
            "state/alert_orders", self._ORDER, cluster_by=self._ORDER
        )
        self.refunds = make_table(
            "state/alert_refunds", self._REFUND, cluster_by=self._REFUND
        )
        self.alerts = make_table("alerts/refunds", self._TYPES)

    def job(self, raw_orders: DataFrame, raw_returns: DataFrame) -> Job:
        orders_df = with_net_amount(valid_rows(raw_orders, ORDERS))
        refunds_df = valid_rows(raw_returns, RETURNS).filter("refund_amount > 0")
        combined_df = union_all(
            [
                orders_df.filter(PUBLISHABLE_FILTER).select(*self._ORDER),
                refunds_df.select(*self._REFUND),
            ]
        )
        return [
            foreach_batch(
                first_arrivals(combined_df),
                self.output_dir,
                "refund_alerts",
                self.handle,
            )
        ]

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        orders_df = batch_df.filter(F.isnull("return_id")).select(*self._ORDER)
        refunds_df = batch_df.filter(F.isnotnull("return_id")).select(*self._REFUND)
        prior_orders_df = rows_named(
            self.orders.read_before(batch_id), refunds_df, "order_id"
        )
        prior_refunds_df = rows_named(
            self.refunds.read_before(batch_id), orders_df, "order_id"
        )
        # Each join samples its own refunds, so keys skewed only in earlier batches are salted too.
        joined_df = union_all(
            salted_join(left, right, "order_id", deal_by=self._REFUND)
            for left, right in [
                (refunds_df, prior_orders_df.unionByName(orders_df)),
                (prior_refunds_df, orders_df),
            ]
        )
        routes = {
            self.alerts: joined_df.filter("refund_amount > net_amount"),
            self.orders: orders_df,
            self.refunds: refunds_df,
        }
        append_actions = [
            partial(table.append, df, batch_id) for table, df in routes.items()
        ]
        run_concurrently(self.spark, append_actions)


class RejectRateMonitor:
    """Computes the rejection rate of order messages over sliding windows on ``changed_at``."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        length: str = "6 hours",
        step: str = "1 hour",
    ):
        self.spark, self.output_dir = spark, output_dir
        self.length, self.step = length, step
        self.counts = RunningTotals(
            spark, f"{output_dir}/state/window_counts", _WINDOW_COUNTS
        )

    def job(self, messages_df: DataFrame) -> Job:
        validator = FeedValidator(messages_df, ORDERS)
        flagged_df = validator.rows.select(
            "update_id", "changed_at", validator.is_rejected.alias("rejected")
        )
        return [
            foreach_batch(
                first_arrivals(flagged_df), self.output_dir, "reject_rates", self.handle
            )
        ]

    def handle(self, flagged_df: DataFrame, batch_id: int) -> None:
        prior_counts_df = self.counts.before(batch_id)
        counts_df = (
            flagged_df.withColumn(
                "window", F.window("changed_at", self.length, self.step)
            )
            .select(
                "window.start", "window.end", F.lit(1), F.col("rejected").cast("long")
            )
            .toDF(*prior_counts_df.columns)
            .unionByName(prior_counts_df)
            .groupBy("window_start", "window_end")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("message_count", "rejected_count")
                )
            )
        )
        rates_df = self.counts.store(counts_df, batch_id).withColumn(
            "reject_rate", F.col("rejected_count") / F.col("message_count")
        )
        REJECT_RATES.write(rates_df, self.output_dir)

    def read(self) -> DataFrame:
        return REJECT_RATES.read(self.spark, self.output_dir)


class LateMessageRouter:
    """Appends each order message to ``timely``, or to ``late`` if a watermark would drop it.

    A message is late if it is more than ``allowed_lateness`` behind the maximum ``changed_at`` of
    messages with smaller IDs. Messages are expected to arrive in ID order. Lateness is evaluated
    per row rather than per batch, so the result does not depend on micro-batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        allowed_lateness: timedelta = timedelta(days=1),
    ):
        self.spark = spark
        self.output_dir = output_dir
        self.allowed = allowed_lateness
        schema = message_schema(ORDERS)
        self.timely = AppendOnlyTable(spark, f"{output_dir}/messages/timely", schema)
        self.late = AppendOnlyTable(
            spark,
            f"{output_dir}/messages/late",
            f"{schema}, newest_seen timestamp_ntz, seconds_behind bigint",
        )
        self.newest = RunningTotals(
            spark, f"{output_dir}/state/newest", "changed_at timestamp_ntz"
        )

    def job(self, messages_df: DataFrame) -> Job:
        return [
            foreach_batch(
                first_arrivals(messages_df),
                self.output_dir,
                "late_messages",
                self.handle,
            )
        ]

    def handle(self, messages_df: DataFrame, batch_id: int) -> None:
        # Seed with the max event time of earlier batches: one row with a null ID, so it sorts first.
        seeded_df = union_all([messages_df, self.newest.before(batch_id)])
        max_event_time_df = seeded_df.agg(F.max("changed_at").alias("changed_at"))
        arrival_window = SplitWindow(["stream"], ["update_id"])
        lateness = F.col("newest_seen") - F.col("changed_at")
        is_late = F.coalesce(lateness > self.allowed, F.lit(False))

        with scratch_folder(self.spark, "arrivals") as scratch_dir:
            sliced = arrival_window.slice(
                seeded_df.withColumn("stream", F.lit(ORDERS.name)), scratch_dir
            )
            running_max_df = arrival_window.over(
                sliced, newest_seen=max_before(F.col("changed_at"))
            )
            running_max_df = running_max_df.filter(F.isnotnull("update_id"))
            on_time_df = running_max_df.filter(~is_late).select(*messages_df.columns)
            late_df = running_max_df.filter(is_late).select(
                *messages_df.columns,
                "newest_seen",
                lateness.cast("long").alias("seconds_behind"),
            )
            run_concurrently(
                self.spark,
                [
                    lambda: self.timely.append(on_time_df, batch_id),
                    lambda: self.late.append(late_df, batch_id),
                    lambda: self.newest.store(max_event_time_df, batch_id),
                ],
            )
