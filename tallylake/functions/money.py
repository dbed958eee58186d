"""Monetary amounts as integer cents, so that sums are exact and independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.functions.values import as_column

AMOUNT_LIMIT = 100_000_000


def cents(amount: Column | str) -> Column:
    """Convert a double or decimal amount to integer cents, rounding half away from zero.

    Return null if the amount is null, NaN, or at least ``AMOUNT_LIMIT`` in absolute value.
    """
    amount = as_column(amount)
    # trunc(2x) - trunc(x) rounds half away from zero and avoids the per-row BigDecimal allocation of round().
    rounded = (amount * 200).try_cast("long") - (amount * 100).try_cast("long")
    # Spark orders NaN above every number, so this comparison also excludes NaN.
    return F.when(F.abs(amount) < AMOUNT_LIMIT, rounded)


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))
