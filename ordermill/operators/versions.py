"""Slowly changing dimension (SCD Type 2) versioning and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.frames import union_all
from ordermill.operators.split_window import SplitWindow, max_before, sum_before


def build_scd2_versions(
    states_df: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build numbered versions without gaps or overlaps from one state per key and ``valid_from``.

    A null ``valid_from`` sorts first. A state equal to the previous one creates no new version. The
    windows are computed in slices, so a hot key is spread across tasks.
    """
    window = SplitWindow([key], ["valid_from"])
    state = F.struct(*tracked_columns)
    dated_state = F.struct("valid_from", state.alias("state"))
    with_previous_df = window.over(
        window.slice(states_df), previous=max_before(dated_state)
    )
    changes_df = with_previous_df.filter(
        ~state.eqNullSafe(F.col("previous.state"))
    ).drop("previous")
    numbered_df = window.over(changes_df, earlier=sum_before(F.lit(1)))

    # Each change opens a new version and closes the previous one.
    boundaries_df = numbered_df.select(
        key,
        dated_state.alias("change"),
        F.expr("stack(2, earlier + 1, true, earlier, false)").alias(
            "version_no", "opens"
        ),
    )
    version_groups = boundaries_df.filter("version_no > 0").groupBy(key, "version_no")
    return version_groups.agg(
        F.max(F.when(F.col("opens"), F.col("change"))).alias("opening"),
        F.max(F.when(~F.col("opens"), F.col("change.valid_from"))).alias("valid_to"),
    ).select(
        key,
        F.col("version_no").cast("int"),
        "opening.state.*",
        "opening.valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def join_as_of_midnight(
    daily_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    date_column: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Add the tracked values in effect at the start of the day to each (key, date) row.

    Joining on the key and filtering on time would pair all of a hot key's dates with all of its
    versions. Instead, ``valid_from`` is rounded up to midnight, the latest version per key and date
    is kept, and values are forward-filled within each key.
    """
    effective_date = F.date_add(
        F.expr("valid_from - INTERVAL 1 MICROSECOND").cast("date"), 1
    )
    effective_versions_df = versions_df.groupBy(
        key, effective_date.alias(date_column)
    ).agg(F.max_by(F.struct(*tracked_columns), "version_no").alias("_version"))
    is_daily_row = F.isnull("_version")
    window = Window.partitionBy(key).orderBy(date_column, is_daily_row)
    return (
        union_all([daily_df, effective_versions_df])
        .withColumn("_valid", F.last("_version", ignorenulls=True).over(window))
        .filter(is_daily_row)
        .select(*daily_df.columns, "_valid.*")
    )
