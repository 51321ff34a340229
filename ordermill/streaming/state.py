"""Streaming state, persisted between micro-batches so that retries are idempotent.

No watermarks are used: duplicates and corrections are handled no matter how late they arrive.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.frames import create_empty_df
from ordermill.operators.picking import max_row_per_key
from ordermill.sources.clustered import write_clustered
from ordermill.sources.partitioned import PartitionedTable
from ordermill.sources.workspace import parquet_writer

BATCH_ID = "batch_id"


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row only in the micro-batch where it first appears.

    Requires update output mode. Streaming ``dropDuplicates`` shuffles all duplicates of a row to
    one task, whereas an aggregation combines them map-side. A row is new if all its occurrences
    have the same batch timestamp, which Spark logs with the batch and reuses on retry.
    """
    timestamped_df = stream.withColumn("_batch_time", F.current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped_df.groupBy(*stream.columns)
        .agg(is_new.alias("_new"))
        .filter("_new")
        .drop("_new")
    )


@dataclass(frozen=True)
class AppendOnlyTable:
    """A Parquet table in which each batch overwrites its own directories, so retries are idempotent.

    It can optionally be partitioned for downstream reads or clustered for lookups by later batches.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()

    def append(self, df: DataFrame, batch_id: int) -> None:
        batch_dir = f"{self.path}/{BATCH_ID}={batch_id}"
        if self.partition_by:
            self._table.write_partitions(df.withColumn(BATCH_ID, F.lit(batch_id)))
        elif self.cluster_by:
            write_clustered(df, batch_dir, self.cluster_by)
        else:
            parquet_writer(df).parquet(batch_dir, mode="overwrite")

    def read(self) -> DataFrame:
        """Return all rows appended so far, or an empty DataFrame before the first batch."""
        return self._batches().drop(BATCH_ID)

    def read_before(self, batch_id: int) -> DataFrame:
        """Return the rows appended by batches before ``batch_id``."""
        return self._batches().filter(F.col(BATCH_ID) < batch_id).drop(BATCH_ID)

    def read_latest(self, *keys: str) -> DataFrame:
        """Return the latest row for each key, by batch ID."""
        return max_row_per_key(self._batches(), keys, [BATCH_ID]).drop(BATCH_ID)

    def _batches(self) -> DataFrame:
        table = self._table
        return (
            table.read()
            if table.exists()
            else create_empty_df(self.spark, table.schema)
        )

    @property
    def _table(self) -> PartitionedTable:
        schema = f"{self.schema}, {BATCH_ID} int"
        return PartitionedTable(
            self.spark, self.path, schema, [*self.partition_by, BATCH_ID]
        )


@dataclass(frozen=True)
class RunningTotals:
    """Running aggregates carried forward from one micro-batch to the next.

    Batches alternate between two directories, so a retried batch can still read the previous
    batch's totals, and the cost per batch does not grow with the age of the stream.
    """

    spark: SparkSession
    path: str
    schema: str

    def before(self, batch_id: int) -> DataFrame:
        return (
            self._read(batch_id - 1)
            if batch_id
            else create_empty_df(self.spark, self.schema)
        )

    def store(self, totals_df: DataFrame, batch_id: int) -> DataFrame:
        """Write the totals as of this batch and read them back."""
        totals_df.write.parquet(self._folder(batch_id), mode="overwrite")
        return self._read(batch_id)

    def _read(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{'odd' if batch_id % 2 else 'even'}"
