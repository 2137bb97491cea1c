"""Human-readable risk explanations built from an array of ``struct<feature, contribution>``."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    sequence,
    sort_array,
    when,
)

from creditloom.functions.text import translate

INCREASES_RISK = 1
DECREASES_RISK = -1

# Borrower-facing feature descriptions. Unlisted features fall back to the feature name.
FEATURE_PHRASES = {
    "utility_on_time_pct": "on-time utility payments",
    "rent_avg_days_late": "rent payment lateness",
    "mobile_disconnects": "mobile service disconnects",
    "avg_bank_balance": "average bank balance",
    "overdraft_events": "bank overdraft frequency",
    "job_tenure_months": "job tenure",
    "savings_ratio": "savings-to-income ratio",
    "debt_to_income_ratio": "debt-to-income ratio",
    "income_stability_score": "income stability",
    "is_gig_worker": "gig-worker status",
    "payment_reliability_score": "overall payment reliability",
    "credit_score": "credit score",
    "traditional_payment_history_pct": "traditional payment history",
    "credit_inquiries": "recent credit inquiries",
}

# Line suffix for each direction, and the fallback text when a borrower has no risk drivers.
DIRECTION_PHRASES = {
    INCREASES_RISK: "increased the predicted risk",
    DECREASES_RISK: "decreased the predicted risk",
}
NO_REASONS = "No strong risk drivers identified."


def top_features(contributions: Column, direction: int, count: int = 3) -> list[Column]:
    """Return the names of the ``count`` features with the largest contributions in ``direction``.

    Ties are broken by name, and unfilled ranks are null. Higher-order functions would be shorter,
    but Spark has no codegen for them, which makes this several times slower. Sorting structs has
    no codegen either, so this sorts the numeric values and only sorts by name to break ties.
    """
    names = contributions["feature"]
    values = contributions["contribution"]
    sorted_values = sort_array(values, asc=direction == DECREASES_RISK)

    def get_feature_at(rank: int) -> Column:
        prev_value, value, next_value = (
            get(sorted_values, rank + step) for step in (-1, 0, 1)
        )
        first_match = get(names, array_position(values, value).cast("int") - 1)
        tie_break_name = get(_ranked(contributions, direction), rank)["name"]
        name = when(value.isin(prev_value, next_value), tie_break_name).otherwise(
            first_match
        )
        return when(value * direction > 0, name)

    return [get_feature_at(rank) for rank in range(count)]


def _ranked(contributions: Column, direction: int) -> Column:
    """Return ``effect``/``name`` structs, strongest in ``direction`` first, ties broken by name."""
    by_name = sort_array(contributions)
    tie_break = sequence(lit(0), (1 - array_size(contributions)) * direction)
    entries = arrays_zip(
        by_name["contribution"].alias("effect"),
        tie_break,
        by_name["feature"].alias("name"),
    )
    return sort_array(entries, asc=direction == DECREASES_RISK)


def explanation(
    contributions: Column, count: int = 3, phrases: Mapping[str, str] = FEATURE_PHRASES
) -> Column:
    """Format the top risk-increasing then risk-decreasing features, up to ``count`` lines each."""
    lines = (
        concat(lit("- "), coalesce(translate(name, phrases), name), lit(f" {suffix}"))
        for direction, suffix in DIRECTION_PHRASES.items()
        for name in top_features(contributions, direction, count)
    )
    has_drivers = array_size(array_remove(contributions["contribution"], 0.0)) > 0
    return concat_ws("\n", *lines, when(~has_drivers, NO_REASONS))
