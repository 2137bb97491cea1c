"""Bucketing expressions for probabilities, amounts, ages and timestamps.

A null probability, amount or age falls into the last bucket: the highest risk tier, the largest
loan size or the oldest age group.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    date_from_unix_date,
    floor,
    lit,
    trunc,
    unix_seconds,
    when,
)

from creditloom import domain

LOAN_BUCKETS = ("Under 5k", "5k - 15k", "15k - 30k", "30k+")
SECONDS_PER_DAY = 86_400


def risk_category(
    probability: Column,
    medium_from: float = domain.MEDIUM_RISK_THRESHOLD,
    high_from: float = domain.HIGH_RISK_THRESHOLD,
) -> Column:
    """Map a default probability to its risk tier."""
    return (
        when(probability < medium_from, domain.LOW_RISK)
        .when(probability < high_from, domain.MEDIUM_RISK)
        .otherwise(domain.HIGH_RISK)
    )


def tier_order(tier: Column) -> Column:
    """Return 1, 2 or 3 for low, medium or high risk."""
    return array_position(lit(list(domain.TIERS)), tier).cast("int")


def predicted_default(probability: Column) -> Column:
    """Return the predicted class: 1 if the default probability exceeds 0.5, otherwise 0."""
    return (probability > 0.5).cast("int")


def loan_bucket(amount: Column) -> Column:
    """Map a loan amount to its size bucket. Lower bounds are inclusive."""
    small, medium, large, largest = LOAN_BUCKETS
    return (
        when(amount < 5_000, small)
        .when(amount < 15_000, medium)
        .when(amount < 30_000, large)
        .otherwise(largest)
    )


def age_group(age: Column) -> Column:
    """Map a borrower's age to an age group. Both bounds of the middle group are inclusive."""
    return when(age < 25, "Under 25").when(age <= 40, "25 - 40").otherwise("Over 40")


def reliability_band(score: Column) -> Column:
    """Bucket a 0-1 score into equal-width bands 0 to 9. Boundary values go to the upper band."""
    band = floor(score * 10 + 1e-9)
    return when(band > 9, 9).otherwise(band).cast("int")


def utc_month(instant: Column) -> Column:
    """Return the first day of a timestamp's UTC month, regardless of the session time zone."""
    epoch_days = floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    return trunc(date_from_unix_date(epoch_days), "month")
