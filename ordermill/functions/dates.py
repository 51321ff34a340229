"""Date helpers. They use no timestamps, so results are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def months_in_range(start_date: date, end_date: date) -> list[tuple[int, int]]:
    """Return the (year, month) pairs that overlap an inclusive date range."""
    start_index, end_index = (
        day.year * 12 + day.month - 1 for day in (start_date, end_date)
    )
    return [
        (index // 12, index % 12 + 1) for index in range(start_index, end_index + 1)
    ]
