"""Bucketed intermediate tables that Spark can join and group by their key without a shuffle.

Parquet takes about a quarter of the space of the equivalent shuffle data and can be reused by any
number of downstream steps. Buckets are sized so that a task can sort one without spilling.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.frames import is_broadcastable, union_all
from ordermill.sources.workspace import create_temp_dir, parquet_writer

ROWS_PER_BUCKET = 750_000
# A task sorts its rows before a bucketed write. This many narrow rows fit in task memory.
ROWS_PER_PASS = 2_000_000
# Each task writes one file per bucket, so a shuffle is cheaper above this many buckets.
MAX_BUCKETS = 1_000


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing layout on ``key``, shared by a large table and the tables joined to it."""

    key: str
    count: int
    passes: int
    scratch: str | None

    @classmethod
    def fitting(
        cls,
        table: DataFrame,
        key: str,
        count_other_side: Callable[[], int],
        scratch: str | None,
    ) -> BucketSpec | None:
        """Return a spec sized for both sides of a join, or ``None`` if bucketing would not help."""
        if is_broadcastable(table) or (row_count := table.count()) <= ROWS_PER_BUCKET:
            return None
        if (
            min_buckets := ceil(max(row_count, count_other_side()) / ROWS_PER_BUCKET)
        ) > MAX_BUCKETS:
            return None
        # More buckets increase parallelism, but cap the count to avoid small files.
        parallelism = min(
            table.sparkSession.sparkContext.defaultParallelism,
            4 * min_buckets,
            MAX_BUCKETS,
        )
        passes = ceil(row_count / table.rdd.getNumPartitions() / ROWS_PER_PASS)
        return cls(
            key, max(min_buckets, parallelism), min(passes, min_buckets), scratch
        )

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a bucketed table. Rows with the same key share a partition."""
        spark = df.sparkSession
        name = f"buckets_{uuid.uuid4().hex}"
        path = f"{self.scratch or create_temp_dir(spark, 'table')}/{name}"
        # Delta encoding is more compact than dictionary encoding for sorted keys.
        encoding_options = {
            "parquet.writer.version": "v2",
            f"parquet.enable.dictionary#{self.key}": False,
        }
        writer = parquet_writer(df).bucketBy(self.count, self.key).sortBy(self.key)
        writer.saveAsTable(name, "parquet", path=path, **encoding_options)
        try:
            return spark.table(name)
        finally:
            # The table is external, so this removes the catalog entry and keeps the data files.
            spark.sql(f"DROP TABLE {name}")

    def store_scanned(self, df: DataFrame) -> DataFrame:
        """Like ``store``, for rows scanned directly from the table this spec was sized for.

        An input split too large to sort in memory is read by several tasks, each handling a subset
        of the buckets.
        """
        pass_index = F.pmod(F.hash(self.key), F.lit(self.count)) % self.passes
        return self.store(
            union_all(df.filter(pass_index == i) for i in range(self.passes))
        )

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition a smaller join side to match the buckets, without writing small files."""
        return df.repartition(self.count, self.key)
