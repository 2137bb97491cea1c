"""Standard analyst reports, ad hoc SQL queries and portfolio-wide summaries."""

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from creditloom import domain, schemas
from creditloom.operators import lending
from creditloom.operators.layout import control_totals
from creditloom.runtime import cached
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.warehouse_store import open_warehouse

# Maps each analyst report to the column summed for its control total.
ANALYST_REPORTS = {
    lending.approval_rate_by_segment: "approved_applications",
    lending.default_rate_by_tier: "defaulted_loans",
    lending.signals_by_outcome: "count",
    lending.loan_amounts_by_segment: "num_approved_loans",
    lending.default_rate_by_amount: "defaulted_loans",
    lending.medium_risk_expansion: "new_approvals_possible",
    lending.riskiest_cohorts: "avg_risk_probability",
    lending.early_defaults: "approved_loan_amount",
}

LOANS_BY_LOCATION = """
    WITH borrower_loans AS (
        SELECT borrower_id,
               count(*) AS loans,
               count(approved_loan_amount) AS known_amounts,
               sum(approved_loan_amount) AS volume,
               min(approved_loan_amount) AS smallest,
               max(approved_loan_amount) AS largest
        FROM fact_loan_applications
        WHERE loan_status = ? AND application_date BETWEEN ? AND ?
        GROUP BY borrower_id
    )
    SELECT location,
           borrower_type,
           sum(loans) AS loans,
           count(*) AS borrowers,
           sum(known_amounts) AS known_amounts,
           sum(volume) AS total_amount,
           try_divide(sum(volume), sum(known_amounts)) AS avg_amount,
           min(smallest) AS min_amount,
           max(largest) AS max_amount
    FROM borrower_loans JOIN dim_borrower_profiles USING (borrower_id)
    WHERE location <> ?
    GROUP BY location, borrower_type
"""
SECOND_HALF_OF_2023 = (
    domain.APPROVED,
    date(2023, 7, 1),
    date(2023, 12, 31),
    "Ferryman's Reach",
)


def approval_rate_by_segment(spark: SparkSession, location: str) -> DataFrame:
    """Compare the approval rates of thin-file and traditional applicants."""
    return lending.approval_rate_by_segment(open_warehouse(spark, location))


def default_rate_by_tier(spark: SparkSession, location: str) -> DataFrame:
    """Return the default rate of approved loans by risk tier."""
    return lending.default_rate_by_tier(open_warehouse(spark, location))


def signals_by_outcome(spark: SparkSession, location: str) -> DataFrame:
    """Compare mean signal values between defaulted and non-defaulted thin-file borrowers."""
    return lending.signals_by_outcome(open_warehouse(spark, location))


def loan_amounts_by_segment(spark: SparkSession, location: str) -> DataFrame:
    """Summarise approved loan counts and amounts by borrower type."""
    return lending.loan_amounts_by_segment(open_warehouse(spark, location))


def default_rate_by_amount(spark: SparkSession, location: str) -> DataFrame:
    """Return the default rate of approved loans by loan amount band."""
    return lending.default_rate_by_amount(open_warehouse(spark, location))


def medium_risk_expansion(spark: SparkSession, location: str) -> DataFrame:
    """Count the thin-file borrowers who could be approved if the policy accepted medium risk."""
    return lending.medium_risk_expansion(open_warehouse(spark, location))


def riskiest_cohorts(spark: SparkSession, location: str, count: int = 10) -> DataFrame:
    """Return the cohorts (employment type, location, age group) with the highest mean risk."""
    return lending.riskiest_cohorts(open_warehouse(spark, location), count)


def early_defaults(
    spark: SparkSession,
    location: str,
    months: int = domain.EARLY_DEFAULT_MONTHS,
    count: int = 10,
) -> DataFrame:
    """Return the ``count`` earliest defaults within the first ``months`` months of the loan."""
    return lending.early_defaults(open_warehouse(spark, location), months, count)


def analyst_report_pack(
    spark: SparkSession, location: str, output_dir: str | None = None
) -> DataFrame:
    """Write all eight reports from the same warehouse snapshot and return control totals."""
    warehouse = open_warehouse(spark, location)
    reports = {report.__name__: report(warehouse) for report in ANALYST_REPORTS}
    with cached(warehouse.applications):
        published = OutputFolder.at(spark, output_dir).publish_all(reports)
    return control_totals(
        published, dict(zip(reports, ANALYST_REPORTS.values())), "report"
    )


def parameterised_warehouse_query(
    spark: SparkSession,
    location: str,
    statement: str = LOANS_BY_LOCATION,
    parameters: Sequence[Any] = SECOND_HALF_OF_2023,
) -> DataFrame:
    """Run a SQL statement against the warehouse, binding ``parameters`` to ``?`` markers in order.

    Parameters are bound as literals, which prevents SQL injection. The default query aggregates
    loans approved in the second half of 2023 by location and borrower type.
    """
    warehouse = open_warehouse(spark, location)
    for name in schemas.WAREHOUSE_TABLES:
        spark.catalog.dropTempView(name)
    # Creating a view over source tables can trigger a scan, so register only those named in the
    # statement. The rest are registered if a table lookup fails.
    warehouse.register_views(
        name for name in schemas.WAREHOUSE_TABLES if name in statement.lower()
    )
    try:
        return spark.sql(statement, args=list(parameters))
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
    warehouse.register_views()
    return spark.sql(statement, args=list(parameters))


def borrower_overview(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per borrower with score, outcome and application totals, where available."""
    return lending.borrower_overview(open_warehouse(spark, location))


def portfolio_cube(
    spark: SparkSession, location: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cube of portfolio totals over five dimensions, including subtotals."""
    cube = lending.portfolio_cube(open_warehouse(spark, location))
    return OutputFolder.at(spark, output_dir).publish("portfolio_cube", cube)


def approx_distinct_applicants(spark: SparkSession, location: str) -> DataFrame:
    """Return approximate distinct applicant counts per segment, by month and overall."""
    return lending.distinct_applicants(open_warehouse(spark, location))
