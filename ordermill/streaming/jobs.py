"""Registry of named streaming jobs that read from a landing zone."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.validation import Feed
from ordermill.plans.feeds import (
    MESSAGE_TABLES,
    ORDER_ITEMS,
    ORDERS,
    RETURNS,
    input_path,
    message_schema,
    table_path,
)
from ordermill.plans.shop import Shop
from ordermill.sources.csv import read_text_stream
from ordermill.sources.workspace import materialize
from ordermill.streaming.intake import LineRouter, OrderIntake
from ordermill.streaming.monitors import (
    LateMessageRouter,
    RefundAlerts,
    RejectRateMonitor,
)
from ordermill.streaming.runner import Job
from ordermill.streaming.summaries import (
    StreamingCategoryShares,
    StreamingRollingOrders,
    StreamingStatusTotals,
)


@dataclass(frozen=True)
class Inbox:
    """A directory of incoming files. Each micro-batch reads up to about ``batch_bytes`` per feed.

    Each feed's files land in a subdirectory such as ``orders.csv``, and order messages land as
    Parquet in ``order_updates.parquet``. Files must be fully written before they become visible.
    """

    spark: SparkSession
    folder: str
    batch_bytes: int = 64 * 2**30

    def watch(self, feed: Feed) -> DataFrame:
        path = input_path(self.folder, feed)
        return read_text_stream(
            self.spark, path, feed, maxBytesPerTrigger=str(self.batch_bytes)
        )

    def watch_order_messages(self) -> DataFrame:
        reader = self.spark.readStream.option("maxBytesPerTrigger", self.batch_bytes)
        path = table_path(self.folder, MESSAGE_TABLES[ORDERS])
        return reader.schema(message_schema(ORDERS)).parquet(path)

    def known_orders(self) -> DataFrame:
        """Snapshot the current orders with their customers. Restart a job to pick up later ones."""
        return materialize(
            Shop.from_delivery(self.spark, self.folder).orders_with_customers
        )


def orders(inbox: Inbox, output_dir: str) -> Job:
    """Validate incoming order files and append the deduplicated orders."""
    return OrderIntake(inbox.spark, output_dir).job(inbox.watch(ORDERS))


def lines(inbox: Inbox, output_dir: str) -> Job:
    """Route each incoming order line to the published, orphan, negative or rejected table."""
    return LineRouter(inbox.known_orders(), output_dir).job(inbox.watch(ORDER_ITEMS))


def category_shares(inbox: Inbox, output_dir: str) -> Job:
    """Incrementally update the monthly revenue share of each category."""
    return StreamingCategoryShares(inbox.known_orders(), output_dir).job(
        inbox.watch(ORDER_ITEMS)
    )


def rolling_orders(inbox: Inbox, output_dir: str) -> Job:
    """Incrementally update each customer's rolling 7-day order count."""
    return StreamingRollingOrders(inbox.spark, output_dir).job(inbox.watch(ORDERS))


def refund_alerts(inbox: Inbox, output_dir: str) -> Job:
    """Raise an alert for each refund that exceeds its order's net amount."""
    return RefundAlerts(inbox.spark, output_dir).job(
        inbox.watch(ORDERS), inbox.watch(RETURNS)
    )


def status_totals(inbox: Inbox, output_dir: str) -> Job:
    """Incrementally update the order count and net total for each status."""
    return StreamingStatusTotals(inbox.spark, output_dir).job(
        inbox.watch_order_messages()
    )


def reject_rates(inbox: Inbox, output_dir: str) -> Job:
    """Monitor the rejection rate of order messages over sliding windows."""
    return RejectRateMonitor(inbox.spark, output_dir).job(inbox.watch_order_messages())


def late_messages(inbox: Inbox, output_dir: str) -> Job:
    """Route order messages more than a day behind the latest event time to a separate table."""
    return LateMessageRouter(inbox.spark, output_dir).job(inbox.watch_order_messages())


JOBS: dict[str, Callable[[Inbox, str], Job]] = {
    job.__name__: job
    for job in (
        orders,
        lines,
        category_shares,
        rolling_orders,
        refund_alerts,
        status_totals,
        reject_rates,
        late_messages,
    )
}
