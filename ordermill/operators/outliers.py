"""Iterative sigma clipping: remove outliers from each group until it converges."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.frames import union_all
from ordermill.operators.joins import find_hot_keys, skew_join
from ordermill.sources.workspace import materialize, scratch_folder

# Dividing by this lets trillions of values be summed without overflow.
_SCALE_HEADROOM = 2.0**80


def find_sigma_outliers(
    df: DataFrame, group_col: str, value_col: str, sigmas: float, tolerance: float
) -> DataFrame:
    """Return the distinct (group, value) pairs removed by sigma clipping. Values must be finite.

    Each pass removes values further from their group's mean than ``sigmas`` population standard
    deviations plus ``tolerance``. The result includes ``removed_in_pass`` and the group's
    ``final_mean``.

    Passes operate on counts per distinct value. A group has converged once a pass removes nothing
    from it and is then skipped, so later passes process little data.
    """
    with scratch_folder(df.sparkSession, "clipping") as scratch:
        weights = df.groupBy(group_col, value_col).agg(F.count("*").alias("weight"))
        remaining, passes = materialize(weights, scratch), []
        for pass_number in count(1):
            flagged = materialize(
                _flag_outliers(remaining, group_col, value_col, sigmas, tolerance),
                scratch,
            )
            passes.append(flagged.withColumn("removed_in_pass", F.lit(pass_number)))
            if flagged.filter("removed").isEmpty():
                break
            remaining = flagged.filter("NOT settled AND NOT removed").select(
                group_col, value_col, "weight"
            )

        history = union_all(passes)
        final_means = (
            history.filter("settled")
            .groupBy(group_col)
            .agg(F.min("mean").alias("final_mean"))
        )
        outliers = history.filter("removed").select(
            group_col, value_col, "removed_in_pass"
        )
        return materialize(skew_join(outliers, final_means, group_col))


def _flag_outliers(
    counts: DataFrame, group_col: str, value_col: str, sigmas: float, tolerance: float
) -> DataFrame:
    """Run one clipping pass, computing variance around the mean to avoid catastrophic cancellation.

    Deviations are scaled by a power of two near the group's largest magnitude. This loses no
    precision and keeps the square of an extreme value from overflowing and masking every outlier.
    """

    def weighted_mean(term: Column) -> Column:
        return F.sum(term * F.col("weight")) / F.sum("weight")

    hot = find_hot_keys(counts, group_col)
    value = F.col(value_col)
    scale = F.col("unit")
    max_abs = F.greatest(F.max(F.abs(value)), F.lit(2.0))
    mean = F.when(
        max_abs > _SCALE_HEADROOM,
        weighted_mean(value / _SCALE_HEADROOM) * _SCALE_HEADROOM,
    )
    means = counts.groupBy(group_col).agg(
        mean.otherwise(weighted_mean(value)).alias("mean"),
        F.pow(2.0, F.floor(F.log2(max_abs)) - 1).alias("unit"),
    )
    deviation = F.abs(value / scale - F.col("mean") / scale)
    thresholds = (
        skew_join(counts, means, group_col, hot=hot, deal_by=value_col)
        .groupBy(group_col, "mean", "unit")
        .agg(
            (
                sigmas * F.sqrt(weighted_mean(deviation * deviation))
                + tolerance / scale
            ).alias("reach"),
            F.max(deviation).alias("furthest"),
        )
    )
    return skew_join(counts, thresholds, group_col, hot=hot, deal_by=value_col).select(
        *counts.columns,
        "mean",
        (deviation > F.col("reach")).alias("removed"),
        (F.col("furthest") <= F.col("reach")).alias("settled"),
    )
