"""Data quality metrics for raw tables. Each audit scans its table once."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.parsing import parse_day_first_date, parse_iso_date
from ordermill.functions.text import empty_to_null, is_blank
from ordermill.operators.frames import union_all
from ordermill.operators.picking import top_per_group
from ordermill.operators.sampling import sample_per_group
from ordermill.operators.validation import DATE, REASON, Feed, FeedValidator
from ordermill.plans.feeds import raw_table_name


def union_by_source_table(reports: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the per-feed reports, adding a leading ``source_table`` column."""
    return union_all(
        report.select(F.lit(raw_table_name(feed)).alias("source_table"), "*")
        for feed, report in reports.items()
    )


def count_rejection_reasons(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Count the rows that fail each validation rule, and those that fail only that rule."""
    validator = FeedValidator(raw_df, feed)
    failures = validator.rows.select(
        *(failed.alias(name) for name, failed in validator.faults.items())
    )
    has_single_failure = sum(F.col(name).cast("int") for name in failures.columns) == 1
    rule_stats = (
        F.struct(
            F.lit(name).alias("reason"),
            F.count_if(name).alias("rejected_rows"),
            F.count_if(F.col(name) & has_single_failure).alias("sole_reason_rows"),
            F.try_divide(F.count_if(name), F.count("*")).alias("reject_rate"),
        )
        for name in failures.columns
    )
    return failures.agg(F.array(*rule_stats).alias("tallies")).select(
        F.inline("tallies")
    )


def reconcile_row_counts(
    raw_df: DataFrame, feed: Feed, used_ids: DataFrame
) -> DataFrame:
    """Return a one-row breakdown of a raw table into rejected, duplicate, used and unused counts.

    ``used_ids`` is a single column of distinct ids; a cleaned row is used if it has one of them.
    """
    (key,) = used_ids.columns
    validator = FeedValidator(raw_df, feed)
    counts_by_id = (
        validator.rows.groupBy(
            *validator.typed_columns, validator.is_rejected.alias("rejected")
        )
        .count()
        .groupBy(key)
        .agg(
            F.sum("count").alias("raw"),
            _sum_or_zero("count", F.col("rejected")).alias("rejected"),
            F.count_if(~F.col("rejected")).alias("cleaned"),
        )
    )
    return counts_by_id.join(used_ids.withColumn("used", F.lit(True)), key, "left").agg(
        _sum_or_zero("raw").alias("raw_rows"),
        _sum_or_zero("rejected").alias("rejected_rows"),
        (
            _sum_or_zero("raw") - _sum_or_zero("rejected") - _sum_or_zero("cleaned")
        ).alias("duplicate_rows"),
        _sum_or_zero("cleaned", F.isnotnull("used")).alias("used_rows"),
        _sum_or_zero("cleaned", F.isnull("used")).alias("unused_rows"),
    )


def profile_columns(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Profile each column's nulls, whitespace, cardinality, maximum length and date formats.

    Values are pre-aggregated, so each check runs once per distinct value rather than once per row.
    """
    unpivoted = raw_df.unpivot([], feed.columns, "column_name", "value").withColumn(
        "rows", F.lit(1)
    )
    column_names_df = raw_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(feed.columns)).alias("column_name")
    )
    value_counts = (
        union_all([unpivoted, column_names_df])
        .groupBy("column_name", empty_to_null("value").alias("value"))
        .agg(F.sum("rows").alias("rows"))
    )
    value, trimmed = F.col("value"), F.trim("value")
    is_date_column = F.col("column_name").isin(
        [f.name for f in feed.fields if f.kind == DATE]
    )

    def count_parsed_dates(parsed: Column) -> Column:
        return F.when(
            is_date_column, _sum_or_zero("rows", is_date_column & parsed.isNotNull())
        )

    return value_counts.groupBy("column_name").agg(
        _sum_or_zero("rows").alias("row_count"),
        _sum_or_zero("rows", value.isNull()).alias("null_count"),
        _sum_or_zero("rows", trimmed == "").alias("spaces_only_count"),
        _sum_or_zero("rows", (trimmed != "") & (trimmed != value)).alias(
            "padded_count"
        ),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        count_parsed_dates(parse_iso_date(value)).alias("iso_dates"),
        count_parsed_dates(parse_day_first_date(value)).alias("day_first_dates"),
    )


def find_frequent_values(
    raw_df: DataFrame, columns: list[str], support: float = 0.01
) -> DataFrame:
    """Estimate counts for values that make up at least ``support`` of a column's non-blank rows.

    Each partition is summarised in a frequent-items sketch, and only its top values are shuffled
    and summed. The estimation error is below ``0.25 * support`` and the cutoff is
    ``0.75 * support``, so every value reaching ``support`` is reported and none below half of it.
    """
    top_k = ceil(10 / support)
    max_tracked = ceil(30 / support)
    keys = raw_df.select(
        *(F.when(~is_blank(name), F.col(name)).alias(name) for name in columns)
    )

    def sketch_column(name: str) -> Column:
        """Return a partition's top values, plus its non-blank row count under a null item."""
        top = F.expr(
            f"filter(approx_top_k({name}, {top_k}, {max_tracked}), e -> e.item IS NOT NULL)"
        )
        total = F.struct(
            F.lit(None).cast("string").alias("item"), F.count(name).alias("count")
        )
        return F.struct(F.lit(name), F.concat(top, F.array(total)))

    approx_counts = (
        keys.groupBy(F.spark_partition_id())
        .agg(F.array(*map(sketch_column, columns)).alias("columns"))
        .select(F.inline("columns").alias("column_name", "counts"))
        .select("column_name", F.inline("counts").alias("key_value", "rows"))
        .groupBy("column_name", "key_value")
        .agg(F.sum("rows").alias("approx_rows"))
    )
    candidates = top_per_group(
        approx_counts, ["column_name"], [F.desc("approx_rows")], ceil(2 / support), "n"
    )
    total = F.max(F.when(F.isnull("key_value"), F.col("approx_rows")))
    return (
        candidates.withColumn(
            "total_rows", total.over(Window.partitionBy("column_name"))
        )
        .filter(F.isnotnull("key_value"))
        .filter(F.col("approx_rows") >= 0.75 * support * F.col("total_rows"))
        .drop("n")
    )


def sample_rejected_rows(
    raw_df: DataFrame, feed: Feed, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of rejected rows per reason combination, for manual review."""
    rejected = FeedValidator(raw_df, feed).rejected()
    group_sizes = rejected.groupBy(REASON).agg(F.count("*").alias("group_rows"))
    sampled = sample_per_group(rejected, [REASON], size, seed, "sample_no")
    return sampled.join(group_sizes, REASON).select(
        REASON, "sample_no", "group_rows", *feed.columns
    )


def _sum_or_zero(column: str, condition: Column | None = None) -> Column:
    return F.zeroifnull(
        F.sum(column if condition is None else F.when(condition, F.col(column)))
    )
