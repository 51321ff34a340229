"""Spark session helpers. The jobs run on any session; these settings only tune performance."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default of 5 misses a hot key with 10% of the rows in a shuffle of a few dozen tasks.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Above 2,000 partitions Spark reports average shuffle block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # Prefer shuffled hash join to sort-merge join when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Many jobs and batches start with the same stages, so reuse their code from the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Cluster sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("ordermill").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # By default a streaming query would keep 200 state stores open, even in local mode.
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave executors idle.

    Waits for all actions to finish, then returns their results or raises the first error in
    submission order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
