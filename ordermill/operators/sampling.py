"""Reproducible random sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.picking import top_per_group

_RESOLUTION = 2**52


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], sample_size: int, seed: int, rank_col: str
) -> DataFrame:
    """Sample ``sample_size`` rows from each group without replacement, numbered in ``rank_col``.

    Each row gets an exponentially distributed arrival time from a hash of its values, and the
    earliest rows are selected. The sample depends only on the seed and the data, not on row order
    or partitioning.

    Each duplicate of a row has its own chance of selection. Duplicates are counted rather than
    enumerated: with k of them remaining, the next inter-arrival time is an exponential variate
    divided by k, so at most ``sample_size`` arrival times are generated per distinct row.
    """
    columns = df.columns
    row_counts = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    candidates = row_counts.withColumn(
        "_copy",
        F.explode(F.sequence(F.lit(0), F.least("_copies", F.lit(sample_size)) - 1)),
    )
    row_hash = F.pmod(
        F.xxhash64(F.lit(seed), "_copy", F.to_json(F.struct(*columns))), _RESOLUTION
    )
    interarrival_time = -F.log((row_hash + 0.5) / _RESOLUTION) / (
        F.col("_copies") - F.col("_copy")
    )
    arrivals = candidates.withColumn(
        "_time",
        F.sum(interarrival_time).over(Window.partitionBy(*columns).orderBy("_copy")),
    )
    return top_per_group(arrivals, group_cols, ["_time"], sample_size, rank_col).select(
        *columns, rank_col
    )
