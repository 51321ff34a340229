"""Select whole rows per key. Selection runs map-side first, so a hot key shuffles few rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key in ascending ``order_by`` order, nulls first."""
    return _select_row_per_key(df, keys, order_by, F.min)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key in descending ``order_by`` order, nulls last."""
    return _select_row_per_key(df, keys, order_by, F.max)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Select one row per key, breaking ties on the other columns so the result is deterministic."""
    tiebreakers = [name for name in df.columns if name not in {*keys, *order_by}]
    selected = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *tiebreakers)).alias("_row")
    )
    return selected.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def most_frequent(value_col: str) -> Column:
    """Return an aggregate for the value with the highest ``count``. Ties go to the smallest."""
    return F.min_by(value_col, F.struct(-F.col("count"), value_col))


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    top_n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark plans this filter as a window group limit before the shuffle, for ``top_n`` up to 1,000 by
    default. To number a whole group, use ``SplitWindow.row_number``.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= top_n)
