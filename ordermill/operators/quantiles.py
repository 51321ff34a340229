"""Exact quantile scores over a whole table, without a single-partition sort."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.split_window import SplitWindow, sum_before


def quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add a score from 1 to ``levels`` for each non-null metric. Higher values score higher.

    The score is ``1 + floor(levels * worse / n)``, where ``worse`` is the number of rows with a
    strictly smaller value, so ties get the same score. Only the lower bound of each score is
    collected to the driver, up to ``levels`` values per metric. ``df`` is read several times.
    """
    frequencies = (
        df.select(
            *(metric.cast("double").alias(name) for name, metric in metrics.items())
        )
        .unpivot([], list(metrics), "name", "merit")
        .groupBy("name", "merit")
        .count()
    )
    ranked = SplitWindow(["name"], ["merit"]).apply(
        frequencies, worse=sum_before(F.col("count"))
    )
    score = F.expr(f"1 + {levels} * worse DIV {df.count()}").alias("score")
    cutoffs = (
        ranked.groupBy("name", score).agg(F.min("merit").alias("begins_at")).collect()
    )

    scores = dict.fromkeys(metrics, F.lit(1))
    for cutoff in cutoffs:
        candidate_score = F.when(metrics[cutoff.name] >= cutoff.begins_at, cutoff.score)
        scores[cutoff.name] = F.greatest(scores[cutoff.name], candidate_score)
    return df.withColumns(scores)
