"""Filter predicates shared across jobs. String comparisons are case- and whitespace-sensitive."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from creditloom import domain


def in_segment(segment: str) -> Column:
    """Match borrowers in ``segment``."""
    return col("borrower_type") == segment


def in_any_segment() -> Column:
    """Match borrowers in any segment that has a model."""
    return col("borrower_type").isin(*domain.SEGMENTS)


def in_tier(tier: str) -> Column:
    """Match borrowers whose risk tier is ``tier``."""
    return col("risk_category") == tier


def has_borrower() -> Column:
    """Match rows with a non-null ``borrower_id``."""
    return col("borrower_id").isNotNull()


def is_labelled() -> Column:
    """Match rows with a non-null ``is_default`` label."""
    return col("is_default").isNotNull()


def has_defaulted() -> Column:
    """Match borrowers with a recorded default."""
    return col("is_default") == 1


def is_early_default(months: int = domain.EARLY_DEFAULT_MONTHS) -> Column:
    """Match borrowers with a recorded default within ``months`` months."""
    return has_defaulted() & (col("months_to_default") <= months)


def is_approved() -> Column:
    """Match approved applications."""
    return col("loan_status") == domain.APPROVED


def is_declined() -> Column:
    """Match declined applications."""
    return col("loan_status") == domain.DECLINED
