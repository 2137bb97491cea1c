"""Reports on the lending policy."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators import policy
from creditloom.sources.warehouse_store import open_warehouse


def expansion_tradeoff(spark: SparkSession, location: str) -> DataFrame:
    """Estimate volume and default rate changes from approving declined medium-risk thin files."""
    return policy.expansion_tradeoff(open_warehouse(spark, location))


def approval_policy_audit(spark: SparkSession, location: str) -> DataFrame:
    """Audit historical decisions against the approval policy.

    Shows whether thin-file borrowers have a lower approval rate at the same risk level.
    """
    return policy.approval_audit(open_warehouse(spark, location))


def pilot_cohort_review(
    spark: SparkSession, location: str, size: int = policy.PILOT_SIZE
) -> DataFrame:
    """Compare the medium-risk thin-file pilot with traditional borrowers and the pilot's limit."""
    return policy.pilot_review(open_warehouse(spark, location), size)


def default_timing_curve(spark: SparkSession, location: str) -> DataFrame:
    """Return cumulative defaults on approved loans by month and risk tier."""
    return policy.default_timing(open_warehouse(spark, location))
