"""Ordered window functions over groups that are too large for one task.

``Window.partitionBy("country")`` sorts all of a country's rows in a single task. This module
instead range-partitions rows by (group, order) into equal-sized slices, regardless of group size.
The window is evaluated within each slice, then merged with the carry-over from the group's earlier
slices, which comes from a small table of per-slice aggregates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.sources.workspace import materialize

SLICE = "_slice"
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate over the rows preceding the current row in its group."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Return a running sum over preceding rows, which is 0 for a group's first row."""
    return RunningAggregate(
        value, F.sum, lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry)
    )


def max_before(value: Column) -> RunningAggregate:
    """Return a running maximum over preceding rows, which is null for a group's first row."""
    return RunningAggregate(value, F.max, F.greatest)


@dataclass(frozen=True)
class SplitWindow:
    """A window partitioned by ``groups`` and sorted by ``order``, which must be unique per group.

    ``store`` writes the sliced rows and reads them back. It may use any file layout.
    """

    groups: Sequence[str]
    order: Sequence[Column | str]
    store: Callable[[DataFrame, str | None], DataFrame] = materialize

    def row_number(
        self, df: DataFrame, output_col: str, scratch: str | None = None
    ) -> DataFrame:
        """Number the rows of each group from 1."""
        indexed = self.over(
            self.slice(df, scratch), **{output_col: sum_before(F.lit(1))}
        )
        return indexed.withColumn(output_col, F.col(output_col) + 1).drop(SLICE)

    def apply(self, df: DataFrame, **measures: RunningAggregate) -> DataFrame:
        """Add one column per measure."""
        return self.over(self.slice(df), **measures).drop(SLICE)

    def slice(self, df: DataFrame, scratch: str | None = None) -> DataFrame:
        """Range-partition the rows and add each row's slice id.

        Range boundaries are sampled and could change on recomputation, so the result is
        materialized to give all downstream stages, including retries, the same slices.
        """
        partitioned = df.repartitionByRange(*self.groups, *self.order)
        return self.store(
            partitioned.withColumn(SLICE, F.spark_partition_id()), scratch
        )

    def over(self, sliced: DataFrame, **measures: RunningAggregate) -> DataFrame:
        """Add one column per measure to the output of ``slice``, or to any subset of its rows."""
        keyed = sliced.withColumn("_part", F.struct(SLICE, *self.groups))
        slice_window = (
            Window.partitionBy(SLICE, *self.groups)
            .orderBy(*self.order)
            .rowsBetween(*_PRECEDING_ROWS)
        )
        # Broadcasts at most one row per slice: only its first group can continue an earlier slice.
        joined = keyed.join(
            F.broadcast(self._carried(sliced, measures)), "_part", "left"
        )
        merged = {
            name: measure.merge(
                measure.aggregate(measure.value).over(slice_window),
                F.col(f"_carried.{name}"),
            )
            for name, measure in measures.items()
        }
        return joined.withColumns(merged).drop("_part", "_carried")

    def _carried(
        self, sliced: DataFrame, measures: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute each slice's carry-over aggregates from earlier slices of the same group."""
        totals = sliced.groupBy(SLICE, *self.groups).agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
        preceding_slices = (
            Window.partitionBy(*self.groups)
            .orderBy(SLICE)
            .rowsBetween(*_PRECEDING_ROWS)
        )
        carry_cols = (
            measure.aggregate(F.col(name)).over(preceding_slices).alias(name)
            for name, measure in measures.items()
        )
        return (
            totals.select(
                F.struct(SLICE, *self.groups).alias("_part"),
                F.struct(*carry_cols).alias("_carried"),
                F.count(SLICE).over(preceding_slices).alias("_earlier_slices"),
            )
            .filter(F.col("_earlier_slices") > 0)
            .drop("_earlier_slices")
        )
