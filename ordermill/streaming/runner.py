"""Run streaming jobs and backfill them from stored data.

A job is a list of stream writers with checkpoint locations configured. ``run`` keeps it running;
``run_available_now`` processes the available data and stops, which suits scheduled runs. Both
resume from the job's checkpoints.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordermill.session import run_concurrently
from ordermill.sources.workspace import parquet_writer, scratch_folder

Job = Sequence[DataStreamWriter]

# State never expires, so it must be kept off-heap. Session settings override these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


def foreach_batch(
    stream: DataFrame,
    output_dir: str,
    name: str,
    handler: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch to ``handler``, which must be idempotent.

    Each batch is first staged in the shared directory. It can then be read repeatedly without
    accessing the state store again, and it is planned as a regular table with adaptive query
    execution (AQE) and skew handling, which are disabled for stateful streams.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(spark, "batch") as scratch_dir:
            parquet_writer(batch_df).parquet(f"{scratch_dir}/rows")
            handler(
                spark.read.schema(batch_df.schema).parquet(f"{scratch_dir}/rows"),
                batch_id,
            )

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", checkpoint_path(output_dir, name))


def checkpoint_path(output_dir: str, name: str) -> str:
    return f"{output_dir}/checkpoints/{name}"


def start(spark: SparkSession, job: Job, **trigger) -> list[StreamingQuery]:
    """Start a job with a trigger such as ``processingTime="1 minute"``."""
    with _QUERY_START_LOCK, _temporary_defaults(spark, STATE_SETTINGS):
        return [writer.trigger(**trigger).start() for writer in job]


def run(spark: SparkSession, job: Job, **trigger) -> None:
    """Start a job and await termination. If one of its queries fails, the others are stopped."""
    active_queries = start(spark, job, **trigger)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def run_available_now(spark: SparkSession, job: Job) -> None:
    """Process all available data, then stop."""
    run(spark, job, availableNow=True)


def backfill(
    spark: SparkSession, build_job: Callable[..., Job], *sources: Sequence[DataFrame]
) -> None:
    """Replay each source's batches through a job in order, using one file stream per source.

    The job is stopped after each batch and resumed from its checkpoint for the next.
    """
    with scratch_folder(spark, "inbox") as scratch_dir:
        input_dirs = [f"{scratch_dir}/{index}" for index in range(len(sources))]
        for batches in zip(*sources, strict=True):
            inputs = list(zip(batches, input_dirs))
            run_concurrently(
                spark, [_make_append_action(df, path) for df, path in inputs]
            )
            streams = [
                spark.readStream.schema(df.schema).parquet(path) for df, path in inputs
            ]
            run_available_now(spark, build_job(*streams))


def _make_append_action(df: DataFrame, path: str) -> Callable[[], None]:
    return lambda: parquet_writer(df).parquet(path, mode="append")


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    A query copies the session configuration at startup, so they are only needed until then.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
