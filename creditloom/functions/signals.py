"""Row-level features derived from a borrower's signals."""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, when

from creditloom.domain import GIG_WORKER
from creditloom.functions.numeric import clip, round_half_even


def savings_ratio() -> Column:
    """Compute the ratio of unscaled bank balance to monthly income."""
    return _income_ratio("avg_bank_balance")


def debt_to_income_ratio() -> Column:
    """Compute the ratio of existing debt to monthly income."""
    return _income_ratio("existing_debt")


def _income_ratio(amount_col: str) -> Column:
    """Divide by monthly income plus 1 to handle zero income. An income of -1 returns null."""
    return try_divide(amount_col, col("monthly_income") + 1)


def income_stability_score() -> Column:
    """Return 100 minus the income fluctuation percentage."""
    return 100 - col("income_fluctuation_pct")


def is_gig_worker() -> Column:
    """Return 1 for gig workers and 0 otherwise, including when the employment type is null."""
    return col("employment_type").eqNullSafe(GIG_WORKER).cast("int")


def payment_reliability_score() -> Column:
    """Compute a weighted reliability score from the *scaled* utility, rent and mobile signals."""
    return (
        0.5 * col("utility_on_time_pct")
        + 0.3 * (1 - col("rent_avg_days_late"))
        + 0.2 * (1 - col("mobile_disconnects"))
    )


def thin_file_propensity() -> Column:
    """Estimate the probability of having no bureau record, higher for under-25s and gig workers."""
    base_rate = when(col("age") < 25, 0.6).otherwise(0.2)
    return round_half_even(clip(base_rate + 0.3 * is_gig_worker(), 0, 1), 2)
