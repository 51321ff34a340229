"""Measure distribution drift between each incoming file and the stored orders.

A faulty export, such as one in cents instead of units, can pass every row-level rule. All distances
are exact, and cost one lookup per distinct value of a file rather than a copy of the baseline.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import is_finite
from ordermill.functions.text import label_or_unknown
from ordermill.operators.frames import union_all
from ordermill.operators.joins import find_hot_keys, skew_join
from ordermill.operators.split_window import SLICE, SplitWindow, sum_before
from ordermill.sources.workspace import materialize, scratch_folder

NUMERIC_COLUMNS = ("total_amount", "discount_pct")
CATEGORICAL_COLUMN = "status"

_SAMPLE_KEYS = ["file_name", "column_name"]
_VALUE_KEYS = ["column_name", "value"]


def compute_file_drift(
    file_names: DataFrame, incoming: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Compute the ``distance`` of cleaned orders from the baseline, per ``file_name`` and column.

    Numeric columns use the Kolmogorov-Smirnov statistic over finite values, and the status uses
    the total variation distance. The distance is null if either side has no values.
    """
    with scratch_folder(file_names.sparkSession, "drift") as scratch:
        file_window = SplitWindow(_SAMPLE_KEYS, ["value"])
        baseline_window = SplitWindow(["column_name"], ["value"])
        file_counts = file_window.slice(
            _unpivot_values(incoming).groupBy("file_name", *_VALUE_KEYS).count(),
            scratch,
        )
        # Evaluate the baseline at the files' values too, even where it has no rows.
        baseline_values = _unpivot_values(baseline).withColumn("stored", F.lit(True))
        baseline_counts = union_all([baseline_values, file_counts.select(*_VALUE_KEYS)])
        baseline_counts = baseline_window.slice(
            baseline_counts.groupBy(*_VALUE_KEYS).agg(F.count("stored").alias("usual")),
            scratch,
        )

        sample_sizes = (
            file_names.withColumn(
                "column_name", F.explode(F.lit([*NUMERIC_COLUMNS, CATEGORICAL_COLUMN]))
            )
            .join(
                file_counts.groupBy(*_SAMPLE_KEYS).agg(
                    F.sum("count").alias("file_values")
                ),
                _SAMPLE_KEYS,
                "left",
            )
            .transform(_with_baseline_sizes, baseline_counts)
        )
        sample_sizes = materialize(sample_sizes.fillna(0), scratch)
        cdf_steps = file_window.over(
            file_counts, below=sum_before(F.col("count"))
        ).drop(SLICE)
        baseline_cdf_steps = baseline_window.over(
            baseline_counts, usual_below=sum_before(F.col("usual"))
        ).drop(SLICE)
        for right_df, join_keys, salt_col in (
            (baseline_cdf_steps, _VALUE_KEYS, "file_name"),
            (sample_sizes, _SAMPLE_KEYS, "value"),
        ):
            cdf_steps = skew_join(
                cdf_steps,
                right_df,
                join_keys,
                hot=find_hot_keys(file_counts, join_keys),
                deal_by=salt_col,
            )

        # The gap between the two empirical CDFs peaks just before or at one of the file's steps.
        cdf_diff_before, pmf_diff = (
            F.col(file_col) / F.col("file_values")
            - F.try_divide(baseline_col, "baseline_values")
            for file_col, baseline_col in (("below", "usual_below"), ("count", "usual"))
        )
        ks_statistic = F.max(
            F.greatest(F.abs(cdf_diff_before), F.abs(cdf_diff_before + pmf_diff))
        )
        total_variation = F.sum(F.abs(pmf_diff) + pmf_diff) / 2
        distance = F.when(
            F.col("column_name") == CATEGORICAL_COLUMN, total_variation
        ).otherwise(ks_statistic)
        capped_distance = F.when(distance > 1, 1.0).otherwise(distance)
        distances = cdf_steps.groupBy(*_SAMPLE_KEYS).agg(
            capped_distance.alias("distance")
        )
        return materialize(sample_sizes.join(distances, _SAMPLE_KEYS, "left"))


def _with_baseline_sizes(samples: DataFrame, usual: DataFrame) -> DataFrame:
    """Add the baseline sample sizes. The broadcast side has only one row per compared column."""
    baseline_sizes = usual.groupBy("column_name").agg(
        F.sum("usual").alias("baseline_values")
    )
    return samples.join(F.broadcast(baseline_sizes), "column_name", "left")


def _unpivot_values(orders: DataFrame) -> DataFrame:
    """Unpivot to one row per order and compared column. ``value`` holds a number or a label."""
    pairs = {name: (F.col(name), F.lit("")) for name in NUMERIC_COLUMNS}
    pairs[CATEGORICAL_COLUMN] = F.lit(0.0), label_or_unknown(CATEGORICAL_COLUMN)
    values = [
        F.struct(number.alias("number"), label.alias("label"))
        for number, label in pairs.values()
    ]
    exploded = F.explode(F.map_from_arrays(F.lit(list(pairs)), F.array(*values)))
    return orders.select("*", exploded.alias(*_VALUE_KEYS)).filter(
        is_finite("value.number")
    )
