"""Column expressions for loan application fields and approval decisions."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, date_add, format_string, lit, when

from creditloom import domain
from creditloom.functions.draws import random_flag
from creditloom.functions.numeric import round_half_even
from creditloom.functions.predicates import is_approved
from creditloom.functions.text import translate

APPLICATION_PERIOD = timedelta(days=365)


def application_id(position: Column) -> Column:
    """Return 'APP_' plus ``position`` zero-padded to six digits. Unlike ``lpad``, never truncate."""
    return format_string("APP_%06d", position)


def application_date(as_of: date, day_offset: Column) -> Column:
    """Return the date ``day_offset`` days into the 365-day period before ``as_of``."""
    return date_add(lit(as_of - APPLICATION_PERIOD), day_offset)


def requested_amount(monthly_income: Column, income_multiple: Column) -> Column:
    """Compute the requested loan amount, rounded to the cent."""
    return round_half_even(monthly_income * income_multiple, 2)


def decision(
    key: Column,
    tier: Column,
    approval_rates: Mapping[str, float] = domain.APPROVAL_RATES,
    seed: int = domain.SEED,
) -> Column:
    """Approve keys deterministically at their tier's rate. A missing tier counts as high risk."""
    rate = coalesce(
        translate(tier, approval_rates), lit(approval_rates[domain.HIGH_RISK])
    )
    approved = random_flag(key, rate, "approval", seed)
    return when(approved, domain.APPROVED).otherwise(domain.DECLINED)


def granted_amount(status: Column, requested: Column) -> Column:
    """Return the requested amount if the application is approved, otherwise 0."""
    return when(status == domain.APPROVED, requested).otherwise(0.0)


def approved_amount() -> Column:
    """Return the recorded amount of an approved application, or null for any other status."""
    return when(is_approved(), col("approved_loan_amount"))
