"""Validate, deduplicate and store streams of orders and order lines."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ordermill.operators.joins import BloomFilter, find_hot_keys, find_rare_unmatched
from ordermill.operators.validation import REASON, Feed, FeedValidator
from ordermill.plans import outputs
from ordermill.plans.enrichment import (
    MONTH_COLUMNS,
    NEGATIVE_NET_FILTER,
    ORPHAN_COLUMNS,
    PUBLISHABLE_FILTER,
    attach_orders,
)
from ordermill.plans.feeds import ORDER_ITEMS, ORDERS
from ordermill.session import run_concurrently
from ordermill.sources.clustered import rows_near, store_clustered
from ordermill.sources.workspace import materialize, scratch_folder
from ordermill.streaming.runner import Job, checkpoint_path, foreach_batch
from ordermill.streaming.state import AppendOnlyTable, first_arrivals


def clean_stream(raw_stream: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's cleaned rows, deduplicated across micro-batches."""
    return FeedValidator(raw_stream, feed).cleaned(first_arrivals)


@dataclass(frozen=True)
class QuarantineSink:
    """A stateless sink for rejected rows and their rejection reasons. Duplicates are retained."""

    spark: SparkSession
    feed: Feed
    output_dir: str

    def writer(self, raw_stream: DataFrame) -> DataStreamWriter:
        checkpoint = checkpoint_path(self.output_dir, f"rejected_{self.feed.name}")
        writer = (
            FeedValidator(raw_stream, self.feed)
            .rejected()
            .writeStream.format("parquet")
        )
        return writer.options(path=self._path, checkpointLocation=checkpoint)

    def read(self) -> DataFrame:
        schema = f"{self.feed.text_schema}, {REASON} string"
        return self.spark.read.schema(schema).parquet(self._path)

    @property
    def _path(self) -> str:
        return outputs.REJECTED[self.feed].path(self.output_dir)


class OrderIntake:
    """Appends valid incoming orders to ``orders`` and invalid ones to ``quarantine``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.output_dir = output_dir
        self.orders = AppendOnlyTable(
            spark, f"{output_dir}/cleaned/orders", ORDERS.cleaned_schema
        )
        self.quarantine = QuarantineSink(spark, ORDERS, output_dir)

    def job(self, raw_orders: DataFrame) -> Job:
        cleaned_df = clean_stream(raw_orders, ORDERS)
        return [
            foreach_batch(cleaned_df, self.output_dir, "orders", self.orders.append),
            self.quarantine.writer(raw_orders),
        ]


class LineRouter:
    """Joins incoming order lines to known orders and appends each to one of four tables.

    ``orders`` holds the stored orders joined to their customers. It is clustered once, so each
    micro-batch looks up only the orders it references.
    """

    def __init__(self, orders: DataFrame, output_dir: str):
        spark = orders.sparkSession

        def make_table(output: outputs.Output, *partition_by: str) -> AppendOnlyTable:
            return AppendOnlyTable(
                spark, output.path(output_dir), output.schema, partition_by
            )

        self.orders = store_clustered(orders, *ORDERS.columns)
        self.output_dir = output_dir
        self.published = make_table(outputs.LINE_TABLE, *MONTH_COLUMNS)
        self.orphans = make_table(outputs.ORPHANS)
        self.negative = make_table(outputs.NEGATIVE_LINES)
        self.quarantine = QuarantineSink(spark, ORDER_ITEMS, output_dir)

    def job(self, raw_items: DataFrame) -> Job:
        cleaned_df = clean_stream(raw_items, ORDER_ITEMS)
        return [
            foreach_batch(cleaned_df, self.output_dir, "lines", self.handle),
            self.quarantine.writer(raw_items),
        ]

    def handle(self, items_df: DataFrame, batch_id: int) -> None:
        spark = items_df.sparkSession
        hot_keys = find_hot_keys(items_df, "order_id")
        with scratch_folder(spark, "routing") as scratch_dir:
            orders_df = materialize(
                rows_near(self.orders, items_df, "order_id"), scratch_dir
            )
            orphans_df = find_rare_unmatched(
                items_df, orders_df, "order_id", hot_keys, "item_id"
            )
            negative_orders_df = orders_df.filter(NEGATIVE_NET_FILTER)
            candidate_items_df = BloomFilter(negative_orders_df, "order_id").passed(
                items_df
            )
            routes = {
                self.published: attach_orders(
                    items_df, orders_df.filter(PUBLISHABLE_FILTER), hot_keys
                ),
                self.negative: attach_orders(
                    candidate_items_df, negative_orders_df, hot_keys
                ),
                self.orphans: orphans_df.select(*ORPHAN_COLUMNS),
            }
            append_actions = [
                partial(table.append, df, batch_id) for table, df in routes.items()
            ]
            run_concurrently(spark, append_actions)
