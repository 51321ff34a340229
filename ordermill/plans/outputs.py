"""Paths, schemas, readers and writers for the batch job's fourteen outputs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans import summaries
from ordermill.plans.enrichment import LINE_SCHEMA, MONTH_COLUMNS, ORPHAN_SCHEMA
from ordermill.plans.feeds import FEEDS
from ordermill.plans.shop import Shop
from ordermill.sources.csv import read_output_csv, write_csv
from ordermill.sources.partitioned import PartitionedTable
from ordermill.sources.workspace import changed_at, create_temp_dir, parquet_writer


@dataclass(frozen=True)
class Output:
    """A CSV dataset with headers under the output directory. Every write is a full overwrite."""

    name: str
    folder: str
    schema: str

    def path(self, output_dir: str) -> str:
        return f"{output_dir}/{self.folder}"

    def write(self, df: DataFrame, output_dir: str) -> None:
        write_csv(df, self.path(output_dir))

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        return read_output_csv(spark, self.path(output_dir), self.schema)

    def completed_at(self, spark: SparkSession, output_dir: str) -> int | None:
        """Return the last write's commit time, or ``None`` if never written or interrupted."""
        return changed_at(spark, f"{self.path(output_dir)}/_SUCCESS")

    def is_complete(self, spark: SparkSession, output_dir: str) -> bool:
        return self.completed_at(spark, output_dir) is not None

    def publish(self, df: DataFrame, output_dir: str | None = None) -> DataFrame:
        """Write ``df`` and read it back. ``output_dir`` defaults to a new temporary directory."""
        output_dir = output_dir or create_temp_dir(df.sparkSession, self.name)
        self.write(df, output_dir)
        return self.read(df.sparkSession, output_dir)


class ParquetOutput(Output):
    """An unpartitioned Parquet table."""

    def write(self, df: DataFrame, output_dir: str) -> None:
        parquet_writer(df).parquet(self.path(output_dir), mode="overwrite")

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(output_dir))


class MonthlyOutput(Output):
    """Parquet partitioned by order year and month. Rows with a null date get their own partition."""

    def table(self, spark: SparkSession, output_dir: str) -> PartitionedTable:
        return PartitionedTable(
            spark, self.path(output_dir), self.schema, MONTH_COLUMNS
        )

    def write(self, df: DataFrame, output_dir: str) -> None:
        self.table(df.sparkSession, output_dir).write(df)

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        return self.table(spark, output_dir).read()


class QuarantineOutput(Output):
    """An output for quarantined rows. One bad input can route nearly an entire batch here."""

    def write(self, df: DataFrame, output_dir: str, compression: str = "none") -> None:
        write_csv(df, self.path(output_dir), compression)


@dataclass(frozen=True)
class SummaryOutput(Output):
    """An output computed from the shop's published data."""

    compute: Callable[[Shop], DataFrame]

    def refresh(self, shop: Shop, output_dir: str) -> None:
        self.write(self.compute(shop), output_dir)


REJECTED = {
    feed: QuarantineOutput(
        f"rejected_{feed.name}", f"rejected/{feed.name}", feed.rejected_schema
    )
    for feed in FEEDS
}
ORPHANS = QuarantineOutput(
    "orphaned_order_items", "orphaned_order_items", ORPHAN_SCHEMA
)
NEGATIVE_LINES = QuarantineOutput(
    "negative_net_amount", "rejected/negative_net_amount", LINE_SCHEMA
)
LINE_TABLE = MonthlyOutput("enriched_orders", "enriched_orders", LINE_SCHEMA)

_RETURN_RATE = "total_orders bigint, returned_orders bigint, return_rate double"

RANKINGS = SummaryOutput(
    "customer_lifetime_rankings",
    "summaries/customer_lifetime_rankings",
    "country string, customer_id string, customer_tier string, lifetime_net_spend double, "
    "country_rank int",
    summaries.lifetime_rankings,
)
ROLLING_ORDERS = SummaryOutput(
    "customer_7_day_rolling_orders",
    "summaries/customer_7_day_rolling_orders",
    "customer_id string, order_id string, order_date date, rolling_7_day_order_count bigint",
    summaries.rolling_order_counts,
)
CATEGORY_SHARES = SummaryOutput(
    "category_monthly_revenue_share",
    "summaries/category_monthly_revenue_share",
    "order_year int, order_month int, category string, category_revenue double, "
    "monthly_total_revenue double, category_revenue_share double",
    summaries.category_shares,
)
CATEGORY_RETURN_RATES = SummaryOutput(
    "return_rate_by_category",
    "summaries/return_rate_by_category",
    f"category string, {_RETURN_RATE}",
    summaries.category_return_rates,
)
TIER_RETURN_RATES = SummaryOutput(
    "return_rate_by_customer_tier",
    "summaries/return_rate_by_customer_tier",
    f"customer_tier string, {_RETURN_RATE}",
    summaries.tier_return_rates,
)
TOP_REFUNDS = SummaryOutput(
    "top_refund_customers",
    "summaries/top_10_refund_customers",
    "customer_id string, country string, customer_tier string, total_refund_amount double, "
    "refund_count bigint",
    summaries.top_refunded_customers,
)
REFUND_ANOMALIES = SummaryOutput(
    "refund_anomalies",
    "summaries/refund_anomalies",
    "return_id string, order_id string, customer_id string, refund_amount double, "
    "net_amount double, refund_exceeds_order boolean, reason string, return_date date",
    summaries.excessive_refunds,
)

SUMMARIES = (
    RANKINGS,
    ROLLING_ORDERS,
    CATEGORY_SHARES,
    CATEGORY_RETURN_RATES,
    TIER_RETURN_RATES,
    TOP_REFUNDS,
    REFUND_ANOMALIES,
)
QUARANTINES = (*REJECTED.values(), ORPHANS, NEGATIVE_LINES)
GATED_OUTPUTS = (LINE_TABLE, *SUMMARIES)
OUTPUTS = (*QUARANTINES, *GATED_OUTPUTS)
