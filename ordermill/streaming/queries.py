"""Entry points that backfill a streaming job from a directory of raw tables and return its output.

The input is replayed in several batches, and the job is stopped and restarted between them. Outputs
and checkpoints are written to a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans.feeds import (
    ORDER_ITEMS,
    ORDERS,
    RETURNS,
    read_messages,
    read_order_archive,
    read_raw,
)
from ordermill.plans.shop import Shop
from ordermill.sources.csv import read_text_stream
from ordermill.sources.files import restore_files
from ordermill.sources.workspace import materialize, create_temp_dir, scratch_folder
from ordermill.streaming.intake import LineRouter, OrderIntake
from ordermill.streaming.monitors import (
    LateMessageRouter,
    RefundAlerts,
    RejectRateMonitor,
)
from ordermill.streaming.runner import backfill, run_available_now
from ordermill.streaming.summaries import (
    StreamingCategoryShares,
    StreamingRollingOrders,
    StreamingStatusTotals,
)


def _materialize_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(Shop.from_tables(spark, tables_dir).orders_with_customers)
