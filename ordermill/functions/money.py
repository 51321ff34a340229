"""Money arithmetic. Amounts are doubles rounded to cents with HALF_UP (ties away from zero)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_cents(amount: Column) -> Column:
    """Round to two decimal places, leaving NaN and infinite values unchanged."""
    return F.round(amount, 2)


def net_amount(gross: Column, discount_pct: Column) -> Column:
    """Apply a percentage discount to a gross amount and round to cents."""
    return _fast_round_to_cents(gross * (1 - discount_pct / 100))


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """Return quantity times unit price, rounded to cents, or null if either input is null."""
    return _fast_round_to_cents(quantity * unit_price)


def _fast_round_to_cents(amount: Column) -> Column:
    """Round like ``round_to_cents``, with a fast path for per-row use on large tables.

    Spark rounds a double via its decimal string, which is slow and only matters near a half-cent
    tie. Other amounts of ordinary magnitude are rounded arithmetically, with the same result.
    Adding zero normalizes -0.0 to 0.0.
    """
    cents = amount * 100
    rounded_cents = F.rint(cents)
    can_use_fast_path = (F.abs(cents - rounded_cents) < 0.49) & (F.abs(cents) < 1e12)
    return F.when(can_use_fast_path, rounded_cents / 100 + 0.0).otherwise(
        round_to_cents(amount)
    )


def sum_cents(amount: Column | str) -> Column:
    """Sum amounts already rounded to cents without accumulating floating-point error.

    A plain sum of billions of doubles loses cents and depends on task completion order. This sums
    whole units and cents separately. Both are integers, which doubles add exactly up to 2**53, so
    the total is deterministic across retries and repartitioning. NaN and infinities propagate.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    units = F.rint(amount)
    cents = F.nanvl(F.rint((amount - units) * 100), F.lit(0.0))
    return round_to_cents(F.sum(units) + F.sum(cents) / 100)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide and round to six decimal places. Return null for a zero denominator or null input."""
    return F.round(F.try_divide(numerator, denominator), 6)


def is_finite(amount: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(amount) < float("inf")
