"""String cleaning expressions. "Space" means U+0020; tabs and non-breaking spaces are preserved."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or space-only strings. The result is never null."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null, matching how empty CSV fields are read."""
    return F.nullif(text, F.lit(""))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase a string so that variants of the same label compare equal."""
    return F.lower(F.trim(text))


def label_or_unknown(text: Column | str) -> Column:
    """Return the normalized label, or ``unknown`` if it is null or blank."""
    return F.coalesce(empty_to_null(normalize_text(text)), F.lit(UNKNOWN))


def concat_matching_names(
    conditions: Mapping[str, Column], separator: str = ","
) -> Column:
    """Concatenate the names of true conditions in mapping order; an empty string if none match."""
    return F.concat_ws(
        separator, *(F.when(condition, name) for name, condition in conditions.items())
    )
