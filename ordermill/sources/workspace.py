"""Working tables in the folder that the cluster shares, named by ``spark.checkpoint.dir``.

A written table cuts the lineage, survives the loss of any executor, and gives Spark true sizes to
plan with. Every folder here is newly made under a random name, and only such folders are removed.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ordermill.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer using the fastest Zstandard level, for much smaller files than Snappy."""
    return rows.write.options(**_COMPRESSION)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    local_root = tempfile.mkdtemp(prefix="ordermill-")
    atexit.register(shutil.rmtree, local_root, ignore_errors=True)
    sc.setCheckpointDir(local_root)
    return sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the checkpoint root, deleted when the application exits."""
    temp_dir = f"{get_checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, temp_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return temp_dir


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new directory for large intermediate tables and delete it when the context exits."""
    temp_dir = create_temp_dir(spark, purpose)
    try:
        yield temp_dir
    finally:
        file_system, path = _resolve_hadoop_path(spark, temp_dir)
        file_system.delete(path, True)


def materialize(
    rows: DataFrame, scratch: str | None = None, *partition_by: str
) -> DataFrame:
    """Write ``rows`` to Parquet, under ``scratch`` if given, and read the result back."""
    spark = rows.sparkSession
    table_path = f"{scratch or create_temp_dir(spark, 'table')}/{uuid.uuid4().hex}"
    parquet_writer(rows).parquet(table_path, partitionBy=partition_by or None)
    return spark.read.schema(rows.schema).parquet(table_path)


def materialize_small(rows: DataFrame, scratch: str | None = None) -> DataFrame:
    """Materialize a result that is much smaller than its upstream shuffle, using fewer files.

    Upstream parallelism is unchanged; the result is repartitioned to about one file per core.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_files = max(spark.sparkContext.defaultParallelism, shuffle_partitions // 32)
    return materialize(rows.repartition(num_files), scratch)


@contextmanager
def successive_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[..., DataFrame]]:
    """Yield a ``materialize`` for loops that deletes the previous table after each write."""
    with ExitStack() as stack:

        def materialize_next(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return materialize(
                    rows, stack.enter_context(scratch_folder(spark, purpose))
                )

        yield materialize_next


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or directory exists, on any file system that Spark supports."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    return file_system.exists(path)


def changed_at(spark: SparkSession, uri: str) -> int | None:
    """Return a file's modification time in epoch milliseconds, or ``None`` if it is missing."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    if not file_system.exists(path):
        return None
    return file_system.getFileStatus(path).getModificationTime()


def _resolve_hadoop_path(spark: SparkSession, uri: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
