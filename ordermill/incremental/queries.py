"""Entry points that build a table from a directory of raw tables and then apply change messages.

If ``output_dir`` is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.money import is_finite
from ordermill.incremental import history, refresh, upkeep
from ordermill.operators.frames import has_large_source, union_all
from ordermill.operators.validation import Feed, rejected_rows
from ordermill.plans.enrichment import MONTH_COLUMNS
from ordermill.plans.feeds import CUSTOMERS, ORDERS, read_messages
from ordermill.plans.outputs import LINE_TABLE, NEGATIVE_LINES, REJECTED, Output
from ordermill.plans.shop import Shop
from ordermill.session import run_concurrently
from ordermill.sources.workspace import materialize, create_temp_dir, scratch_folder


def customer_history(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each customer's country and tier."""
    shop = Shop.from_tables(spark, tables_dir)
    versions = history.build_customer_history(
        shop, read_messages(spark, tables_dir, CUSTOMERS)
    )
    return history.HISTORY.publish(versions, output_dir)


def return_rate_by_tier_at_order_time(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    """Compute revenue and return rate by customer tier at order time."""
    shop = Shop.from_tables(spark, tables_dir)
    versions = history.build_customer_history(
        shop, read_messages(spark, tables_dir, CUSTOMERS)
    )
    return history.return_rates_by_historical_tier(shop, versions)


def enriched_orders_refresh(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the line table, apply order changes, and compare each month before and after."""
    shop = Shop.from_tables(spark, tables_dir)
    output_dir = output_dir or create_temp_dir(spark, "outputs")
    table = LINE_TABLE.table(spark, output_dir)
    table.write(shop.lines)
    counts_before = materialize(table.read().groupBy(*MONTH_COLUMNS).count())
    refresh.refresh_line_table(
        shop, read_messages(spark, tables_dir, ORDERS), output_dir
    )
    return (
        union_all([counts_before, refresh.summarize_lines_by_month(table.read())])
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.zeroifnull(F.max("count")).alias("lines_before"),
            F.zeroifnull(F.max("lines")).alias("lines_after"),
            F.zeroifnull(F.max("orders")).alias("orders_after"),
            F.max("revenue").alias("revenue_after"),
        )
    )


def lifetime_rankings_refresh(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the spend rankings, apply order and profile changes, and return old and new ranks."""
    shop = Shop.from_tables(spark, tables_dir)
    output_dir = output_dir or create_temp_dir(spark, "outputs")
    refresh.store_rankings(shop, output_dir)
    return refresh.refresh_rankings(
        shop,
        read_messages(spark, tables_dir, ORDERS),
        read_messages(spark, tables_dir, CUSTOMERS),
        output_dir,
    )


def line_table_compaction(
    spark: SparkSession, tables_dir: str, target_bytes: int = upkeep.TARGET_FILE_BYTES
) -> DataFrame:
    """Append lines in one batch per weekday, compact small files, and return monthly statistics."""
    table = LINE_TABLE.table(spark, create_temp_dir(spark, "outputs"))
    with scratch_folder(spark, "loads") as scratch_dir:
        weekday = F.zeroifnull(F.dayofweek("order_date"))
        lines = Shop.from_tables(spark, tables_dir).lines.withColumn("load", weekday)
        partition_by_month = has_large_source(lines)
        staged_lines = materialize(
            lines, scratch_dir, *(MONTH_COLUMNS if partition_by_month else ["load"])
        )
        for load_id in range(8):
            table.append(
                staged_lines.filter(F.col("load") == load_id), staged=partition_by_month
            )
    file_stats_before = materialize(
        table.file_sizes().toDF(*MONTH_COLUMNS, "files_before", "bytes_before")
    )
    upkeep.compact(table, target_bytes)
    monthly_totals = refresh.summarize_lines_by_month(table.read())
    metrics = union_all(
        [
            monthly_totals.toDF(
                *MONTH_COLUMNS, "line_count", "order_count", "line_revenue"
            ),
            file_stats_before,
            table.file_sizes().select(
                *MONTH_COLUMNS, F.col("files").alias("files_after")
            ),
        ]
    )
    metric_columns = metrics.drop(*MONTH_COLUMNS).columns
    return metrics.groupBy(*MONTH_COLUMNS).agg(
        *(F.max(name).alias(name) for name in metric_columns)
    )
