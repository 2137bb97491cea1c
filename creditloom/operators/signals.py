"""Raw signal processing: clipping, rounding, masking, what-if scenarios and data quality checks."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from creditloom import domain, schemas
from creditloom.functions.draws import random_flag
from creditloom.functions.numeric import clip, round_half_even
from creditloom.functions.predicates import in_segment

# Inclusive valid range of each signal. Unlisted numeric signals must be non-negative.
VALID_RANGES = {
    "age": (18, 69),
    "credit_score": (300, 850),
    "traditional_payment_history_pct": (0, 100),
    "utility_on_time_pct": (0, 100),
    "rent_avg_days_late": (0, 60),
    "income_fluctuation_pct": (0, 50),
}
VALID_VALUES = {
    "location": domain.LOCATIONS,
    "employment_type": domain.EMPLOYMENT_TYPES,
    "borrower_type": domain.SEGMENTS,
    "is_default": (0, 1),
}

# Standard format for published signal files: columns to clip and decimal places to round to.
CLIPPED_SIGNALS = ("credit_score", "utility_on_time_pct", "rent_avg_days_late")
DECIMALS = {
    "avg_bank_balance": 2,
    "job_tenure_months": 0,
    "monthly_income": 2,
    "income_fluctuation_pct": 2,
    "existing_debt": 2,
}


class Adjustment(NamedTuple):
    """A rule that replaces ``signal`` with ``signal * factor + shift`` for one employment type."""

    employment_type: str
    signal: str
    factor: float = 1.0
    shift: float = 0.0


# Standard scenario: unemployed borrowers pay more bills late; salaried ones have steadier finances.
EMPLOYMENT_SCENARIO = (
    Adjustment(domain.UNEMPLOYED, "utility_on_time_pct", shift=-15),
    Adjustment(domain.SALARIED, "avg_bank_balance", factor=1.5),
    Adjustment(domain.SALARIED, "income_fluctuation_pct", factor=0.2),
)


def mask_columns(df: DataFrame, columns: Sequence[str], condition: Column) -> DataFrame:
    """Set ``columns`` to null in rows where ``condition`` is true."""
    return df.withColumns(
        {name: when(condition, None).otherwise(col(name)) for name in columns}
    )


def mask_bureau_data(signals: DataFrame) -> DataFrame:
    """Set bureau columns to null for thin-file borrowers, who by definition have no bureau data."""
    return mask_columns(signals, domain.BUREAU_COLUMNS, in_segment(domain.THIN_FILE))


def mask_rent(
    signals: DataFrame, fraction: float = 0.2, seed: int = domain.SEED
) -> DataFrame:
    """Set rent history to null for a deterministic borrower sample, flagged in ``rent_masked``."""
    flagged_df = signals.withColumn(
        "rent_masked", random_flag(col("borrower_id"), fraction, "rent", seed)
    )
    return mask_columns(flagged_df, ["rent_avg_days_late"], col("rent_masked"))


def conform(signals: DataFrame) -> DataFrame:
    """Clip and round signals to the standard format and mask thin-file bureau data. Idempotent."""
    clipped = {name: clip(col(name), *VALID_RANGES[name]) for name in CLIPPED_SIGNALS}
    rounded = {
        name: round_half_even(col(name), digits) for name, digits in DECIMALS.items()
    }
    return mask_bureau_data(signals.withColumns(clipped | rounded))


def apply_scenario(
    signals: DataFrame, scenario: Iterable[Adjustment] = EMPLOYMENT_SCENARIO
) -> DataFrame:
    """Apply the adjustments of a what-if scenario in order, without clipping."""
    for employment_type, signal, factor, shift in scenario:
        value = col(signal)
        is_affected = col("employment_type") == employment_type
        adjusted = when(is_affected, value * factor + shift).otherwise(value)
        signals = signals.withColumn(signal, adjusted)
    return signals


def quality_report(signals: DataFrame) -> DataFrame:
    """Count null and invalid values in every signal column in a single pass."""
    row_count = count("*")
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - count(name)).alias("null_count"),
            count_if(_is_invalid(name)).alias("invalid_count"),
        )
        for name in schemas.SIGNALS.names
        if name != "borrower_id"
    ]
    return signals.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def _is_invalid(name: str) -> Column:
    value = col(name)
    if name in VALID_VALUES:
        return ~value.isin(*VALID_VALUES[name])
    out_of_range = (
        ~value.between(*VALID_RANGES[name]) if name in VALID_RANGES else value < 0
    )
    if name in domain.BUREAU_COLUMNS:
        return out_of_range | (value.isNotNull() & in_segment(domain.THIN_FILE))
    return out_of_range


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first rows by borrower ID, so the result does not depend on file layout."""
    return df.orderBy("borrower_id").limit(num_rows)
