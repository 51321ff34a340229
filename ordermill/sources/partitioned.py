"""A partitioned Parquet table that supports full and partition-level overwrites.

Writes use Spark's native overwrite, which commits only after all tasks succeed, so executor loss
cannot leave partial or duplicate rows. If the whole write fails, ``write_partitions`` leaves the
table unchanged, but ``write`` will already have deleted the existing rows.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.operators.frames import (
    is_broadcastable,
    create_empty_df,
    has_large_source,
    union_all,
)
from ordermill.operators.joins import (
    BloomFilter,
    find_hot_keys,
    with_match_flag,
    without_match,
)
from ordermill.sources.workspace import (
    exists,
    materialize,
    parquet_writer,
    scratch_folder,
)

Partition = tuple[int | None, ...]

# Each task sorts its rows before a partitioned write. This many rows fit in task memory.
ROWS_PER_TASK = 1_000_000
# Each partition coalesced by ``gathered`` adds a branch to the query plan.
MAX_GATHERED = 128

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table at ``path``, partitioned by low-cardinality, nullable integer columns."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str]

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions using partition pruning."""
        df = self._scan(self.schema).select(*self.columns)
        return (
            df
            if partitions is None
            else df.filter(_is_among(self.partition_by, partitions))
        )

    def write(self, df: DataFrame, staged: bool = False, balance: bool = True) -> None:
        """Overwrite the whole table, dropping any partitions not present in ``df``.

        Set ``staged`` if ``df`` is read directly from a table with the same partition columns.
        With ``balance=False``, each task writes one file per table partition it has rows for.
        """
        if balance:
            self._load(df, "overwrite", staged)
        else:
            self._save(df.select(*self.columns), "overwrite")

    def append(self, df: DataFrame, staged: bool = False) -> None:
        """Append ``df`` to the table as new files. See ``write`` for ``staged``."""
        self._load(df, "append", staged)

    def write_partitions(self, df: DataFrame, balance: bool = True) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        ``df`` may be derived from this table: old files remain until the new ones are complete.
        With ``balance=False``, rows are not repartitioned, so the caller controls the file layout.
        """
        output_df = self._balanced(df) if balance else df.select(*self.columns)
        self._save(output_df, "overwrite", "dynamic")

    def replace_keys(
        self, key: str, keys_df: DataFrame, updates_df: DataFrame
    ) -> set[Partition]:
        """Replace all rows for the given keys with ``updates_df``; return the affected partitions.

        The operation is idempotent and rewrites only partitions that lose or gain rows.
        ``keys_df`` and ``updates_df`` are read several times and must not depend on this table, so
        pass materialized DataFrames.
        """
        key_partitions_df = self.read().select(key, *self.partition_by)
        hot_keys = (
            None
            if is_broadcastable(keys_df.select(key))
            else find_hot_keys(self.read(), key)
        )
        flagged_df = with_match_flag(
            key_partitions_df, keys_df, key, "changes", hot_keys
        )
        incoming_df = updates_df.withColumns(
            {"changes": F.lit(True), "stays": F.lit(True)}
        )
        affected_df = (
            union_all([flagged_df.withColumn("stays", ~F.col("changes")), incoming_df])
            .groupBy(*self.partition_by)
            .agg(
                F.bool_or("changes").alias("changes"), F.bool_or("stays").alias("stays")
            )
            .filter("changes")
        )
        has_rows_by_partition = {
            row[: len(self.partition_by)]: row.stays for row in affected_df.collect()
        }
        existing_df = self.read(has_rows_by_partition)
        bloom = BloomFilter(
            keys_df.select(F.col(key).cast(existing_df.schema[key].dataType)), key
        )
        merged_df = without_match(
            bloom.passed(existing_df), keys_df, key, hot_keys
        ).unionByName(updates_df)
        if has_large_source(existing_df):
            # Most rows are unchanged and can be rewritten to their partition without a shuffle.
            unchanged_df = bloom.stopped(gathered(existing_df, self.partition_by))
            self.write_partitions(
                unchanged_df.unionByName(self._balanced(merged_df)), balance=False
            )
        else:
            self.write_partitions(bloom.stopped(existing_df).unionByName(merged_df))
        for partition, has_rows in has_rows_by_partition.items():
            if not has_rows:
                self._overwrite_with_nothing(partition)
        return set(has_rows_by_partition)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partition values in ``df``, just one small tuple per partition."""
        return {
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        }

    def file_sizes(self) -> DataFrame:
        """Return each partition's file count (``files``) and size (``bytes``) from the listing."""
        partition_ddl = ", ".join(f"{name} int" for name in self.partition_by)
        if self.read().isEmpty():
            return create_empty_df(
                self.spark, f"{partition_ddl}, files long, bytes long"
            )
        files_df = self.spark.read.load(
            self.path, "binaryFile", f"{_FILE_LISTING_SCHEMA}, {partition_ddl}"
        )
        agg_exprs = F.count("*").alias("files"), F.sum("length").alias("bytes")
        return files_df.groupBy(*self.partition_by).agg(*agg_exprs)

    def exists(self) -> bool:
        return exists(self.spark, self.path)

    def _scan(self, schema: StructType | str) -> DataFrame:
        reader = self.spark.read.schema(schema).option(
            "partitionOverwriteMode", "static"
        )
        return reader.parquet(self.path)

    def _load(self, df: DataFrame, mode: str, staged: bool) -> None:
        """Write ``df``. Large inputs use a staging table, less than half the size of a shuffle."""
        if staged:
            self._save(gathered(df.select(*self.columns), self.partition_by), mode)
        elif has_large_source(df):
            with scratch_folder(self.spark, "staging") as scratch_dir:
                staged_df = materialize(
                    df.select(*self.columns), scratch_dir, *self.partition_by
                )
                self._load(staged_df, mode, staged=True)
        else:
            self._save(self._balanced(df), mode)

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so small partitions get one file each and large ones are split across tasks."""
        return df.select(*self.columns).hint("rebalance", *self.partition_by)

    def _save(self, df: DataFrame, mode: str, overwrite_mode: str = "static") -> None:
        writer = parquet_writer(df).option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(self.path, mode=mode, partitionBy=list(self.partition_by))

    def _overwrite_with_nothing(self, partition: Partition) -> None:
        """Truncate a partition with ``INSERT OVERWRITE``, as a dynamic overwrite cannot empty one.

        A null partition value is accepted only for string columns, so the view declares the
        partition columns as strings.
        """
        empty_df = create_empty_df(self.spark, self.schema).drop(*self.partition_by)
        view_schema = empty_df.withColumns(
            {name: F.lit("") for name in self.partition_by}
        ).schema
        column_values = zip(self.partition_by, partition, strict=True)
        spec = ", ".join(
            f"{name} = {_to_sql_literal(value)}" for name, value in column_values
        )
        view = f"table_{uuid.uuid4().hex}"
        self._scan(view_schema).createTempView(view)
        try:
            statement = (
                f"INSERT OVERWRITE {view} PARTITION ({spec}) SELECT * FROM {{nothing}}"
            )
            self.spark.sql(statement, nothing=empty_df)
        finally:
            self.spark.catalog.dropTempView(view)


def gathered(
    df: DataFrame,
    partition_by: Sequence[str],
    rows_per_task: float = ROWS_PER_TASK,
    repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Coalesce a scan of a partitioned table so that each task reads a single table partition.

    Small files are combined without a shuffle, and large partitions still use multiple tasks. Only
    partitions outside the ``MAX_GATHERED`` largest are shuffled, using ``repartition_fn`` if given.
    """
    row_counts = (
        df.groupBy(*partition_by)
        .count()
        .orderBy(F.desc("count"), *partition_by)
        .take(MAX_GATHERED + 1)
    )
    task_counts = {
        row[:-1]: max(1, ceil(row[-1] / rows_per_task))
        for row in row_counts[:MAX_GATHERED]
    }
    coalesced_dfs = [
        df.filter(_is_among(partition_by, [part])).coalesce(count)
        for part, count in task_counts.items()
    ]
    remaining_df = df.filter(f"NOT {_is_among(partition_by, task_counts)}")
    if len(row_counts) > MAX_GATHERED:
        remaining_df = (
            repartition_fn(remaining_df)
            if repartition_fn
            else remaining_df.hint("rebalance", *partition_by)
        )
    # Include remaining_df even if empty: Spark would run a union of single-task inputs as one task.
    return union_all([*coalesced_dfs, remaining_df])


def _is_among(partition_by: Sequence[str], partitions: Collection[Partition]) -> str:
    """Build one null-safe ``IN`` predicate that stays flat for any number of partitions."""
    if not partitions:
        return "false"
    value_lists = (
        ", ".join(f"int({_to_sql_literal(value)})" for value in values)
        for values in partitions
    )
    in_list = ", ".join(f"array({values})" for values in value_lists)
    return f"array({', '.join(partition_by)}) IN ({in_list})"


def _to_sql_literal(value: int | None) -> str:
    return "NULL" if value is None else str(int(value))
