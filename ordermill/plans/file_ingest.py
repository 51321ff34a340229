"""Ingest a directory of order files and build a per-file audit report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import is_finite, round_to_cents
from ordermill.operators.frames import union_all
from ordermill.operators.validation import ROW_ID, FeedValidator
from ordermill.plans.feeds import ORDERS
from ordermill.plans.outputs import Output, ParquetOutput
from ordermill.session import run_concurrently
from ordermill.sources.files import DeliveredFiles

ACCEPTED_RECORDS = ParquetOutput(
    "accepted_records",
    "accepted/order_records",
    f"file_name string, {ORDERS.typed_schema}",
)
REJECTED_RECORDS = Output(
    "rejected_records",
    "rejected/order_records",
    f"file_name string, {ORDERS.rejected_schema}",
)


def ingest_order_files(files: DeliveredFiles, output_dir: str) -> DataFrame:
    """Write accepted records as typed Parquet and rejected ones as CSV, and return an audit report.

    The report has one row per file, including files with no records. Counts are computed from the
    stored outputs, so they reflect what was written rather than what was read.
    """
    validator = FeedValidator(files.records(ORDERS), ORDERS)
    accepted_df, rejected_df = run_concurrently(
        files.spark,
        [
            lambda: ACCEPTED_RECORDS.publish(
                validator.accepted().drop(ROW_ID), output_dir
            ),
            lambda: REJECTED_RECORDS.publish(validator.rejected(), output_dir),
        ],
    )
    return _build_file_audit(files.names(), accepted_df, rejected_df)


def _build_file_audit(
    file_names_df: DataFrame, accepted_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    combined_df = union_all(
        [
            accepted_df.select(
                "file_name", F.lit(True).alias("accepted"), "total_amount"
            ),
            rejected_df.select("file_name", F.lit(False).alias("accepted")),
            file_names_df,
        ]
    )
    finite_total = F.sum(F.when(is_finite("total_amount"), F.col("total_amount")))
    return combined_df.groupBy("file_name").agg(
        F.count("accepted").alias("record_count"),
        F.count_if("accepted").alias("accepted_count"),
        F.count_if(~F.col("accepted")).alias("rejected_count"),
        round_to_cents(F.zeroifnull(finite_total)).alias("accepted_total"),
    )
