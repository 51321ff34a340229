"""Parse dates and numbers from strings, returning null for invalid input.

Each parser validates the format with a regex before casting. This makes the result independent of
ANSI mode, time zone and date parser settings, and avoids the cost of one caught exception per value
when an entire source is malformed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dates must match yyyy-MM-dd or dd/MM/yyyy exactly; numbers may have surrounding whitespace.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
DAY_FIRST_DATE_PATTERN = r"^\d{2}/\d{2}/\d{4}\z"
NUMBER_PATTERN = (
    r"^\s*+(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|[+-]?Infinity)\s*+\z"
)
DECIMAL_PATTERN = r"^\s*+[+-]?\d++\.?\d*+\s*+\z"
LEADING_DOT_DECIMAL_PATTERN = r"^\s*+[+-]?\.\d++\s*+\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_day_first_date(text: Column) -> Column:
    """Parse a valid calendar date in ``dd/MM/yyyy`` format."""
    iso_text = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(text.rlike(DAY_FIRST_DATE_PATTERN), iso_text.try_cast("date"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` or ``dd/MM/yyyy`` format."""
    return F.coalesce(parse_iso_date(text), parse_day_first_date(text))


def parse_number(text: Column) -> Column:
    """Parse a double from a decimal with optional sign and exponent, ``NaN`` or ``Infinity``."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_quantity(text: Column) -> Column:
    """Parse a 32-bit integer, truncating fractions toward zero. Exponents are not allowed."""
    integer_part = F.substring_index(text, ".", 1).try_cast("int")
    # Fast path: nearly every quantity is a single digit, which needs no regex.
    is_digit = (F.octet_length(text) == 1) & text.between("0", "9")
    return (
        F.when(is_digit, text.try_cast("int"))
        .when(text.rlike(DECIMAL_PATTERN), integer_part)
        .when(text.rlike(LEADING_DOT_DECIMAL_PATTERN), 0)
    )
