"""Numeric expressions with the rounding and null handling that the reports depend on."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    greatest,
    lit,
    log1p,
    rint,
    try_divide,
    when,
)

from creditloom.schemas import EXACT_DECIMAL


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero.

    Multiplying first leaves a single rounding step, which preserves exact halfway values.
    """
    return try_divide(numerator * 100.0, denominator)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return (
        when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def round_half_even(value: Column, decimals: int) -> Column:
    """Round a value for storage by applying half-even rounding to the scaled double.

    This operates on the binary value, so 1.015 becomes 1.01. Reports use ``F.round``, which
    operates on the decimal value and returns 1.02.
    """
    scale = 10.0**decimals
    return rint(value * scale) / scale


def sum_or_zero(value: Column) -> Column:
    """Sum ``value`` across rows, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def decimal_sum(value: Column) -> Column:
    """Sum ``value`` across rows as a decimal, so the result is independent of row order."""
    return sum_or_zero(value.cast(EXACT_DECIMAL))


def rounded_mean(total: Column, count: Column, decimals: int) -> Column:
    """Compute the mean from a ``decimal_sum``, rounding half away from zero; null if no values."""
    return F.round(try_divide(total, count), decimals).cast("double")


def sigmoid(log_odds: Column) -> Column:
    """Convert ``log_odds`` to a probability."""
    return 1 / (1 + exp(-log_odds))


def log_loss(label: Column, log_odds: Column) -> Column:
    """Compute the negative log-likelihood of a 0/1 label, staying finite for extreme log-odds."""
    neg_margin = log_odds * (1 - 2 * label)
    return greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))
