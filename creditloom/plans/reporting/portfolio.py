"""Dashboard datasets for each saved filter selection.

Selections are read from ``selections_dir``, which defaults to the warehouse location.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from creditloom.operators import selections
from creditloom.operators.layout import control_totals
from creditloom.operators.portfolio import Portfolio
from creditloom.runtime import cached
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.tables import read_table
from creditloom.sources.warehouse_store import open_warehouse

# Maps each dashboard dataset to its builder and the column summed for its control total.
DATASETS = {
    "portfolio_kpis": (Portfolio.kpis, "total_borrowers"),
    "borrower_distribution": (Portfolio.borrower_distribution, "count"),
    "approved_default_rate": (Portfolio.approved_default_rate, "default_rate"),
    "default_rate_matrix": (Portfolio.default_rate_matrix, "thin_file"),
    "approval_rate_by_employment": (
        Portfolio.approval_rate_by_employment,
        "approval_rate",
    ),
    "safest_approved_thin_files": (
        Portfolio.safest_approved_thin_files,
        "approved_loan_amount",
    ),
    "selected_early_defaults": (Portfolio.early_defaults, "approved_loan_amount"),
}


def _portfolio(
    spark: SparkSession, location: str, selections_dir: str | None
) -> Portfolio:
    warehouse = open_warehouse(spark, location)
    return Portfolio(
        warehouse, read_table(spark, selections_dir or location, "saved_selections")
    )


def filter_options(spark: SparkSession, location: str) -> DataFrame:
    """Return the available values and age range for the dashboard filters."""
    return selections.filter_options(open_warehouse(spark, location))


def selected_borrowers(
    spark: SparkSession, location: str, selections_dir: str | None = None
) -> DataFrame:
    """Return the borrowers matching each selection's filters."""
    return _portfolio(spark, location, selections_dir).selected_borrowers()


def portfolio_kpis(
    spark: SparkSession, location: str, selections_dir: str | None = None
) -> DataFrame:
    """Return the portfolio KPIs for each selection."""
    return _portfolio(spark, location, selections_dir).kpis()


def borrower_distribution(
    spark: SparkSession, location: str, selections_dir: str | None = None
) -> DataFrame:
    """Count borrowers by type for each selection."""
    return _portfolio(spark, location, selections_dir).borrower_distribution()


def approved_default_rate(
    spark: SparkSession, location: str, selections_dir: str | None = None
) -> DataFrame:
    """Return the default rate of approved loans by borrower type for each selection."""
    return _portfolio(spark, location, selections_dir).approved_default_rate()


def default_rate_matrix(
    spark: SparkSession, location: str, selections_dir: str | None = None
) -> DataFrame:
    """Return the default rate of approved loans by risk tier and segment for each selection."""
    return _portfolio(spark, location, selections_dir).default_rate_matrix()


def approval_rate_by_employment(
    spark: SparkSession, location: str, selections_dir: str | None = None
) -> DataFrame:
    """Rank employment types by approval rate for each selection."""
    return _portfolio(spark, location, selections_dir).approval_rate_by_employment()


def safest_approved_thin_files(
    spark: SparkSession, location: str, selections_dir: str | None = None
) -> DataFrame:
    """Return the 50 lowest-risk approved thin-file loans for each selection."""
    return _portfolio(spark, location, selections_dir).safest_approved_thin_files()


def selected_early_defaults(
    spark: SparkSession, location: str, selections_dir: str | None = None
) -> DataFrame:
    """Return the 50 earliest defaults within the first six months for each selection."""
    return _portfolio(spark, location, selections_dir).early_defaults()


def dashboard_refresh(
    spark: SparkSession,
    location: str,
    output_dir: str | None = None,
    selections_dir: str | None = None,
) -> DataFrame:
    """Write the filter options and all seven datasets, and return control totals by selection."""
    portfolio = _portfolio(spark, location, selections_dir)
    datasets = {
        name: partial(build, portfolio) for name, (build, _) in DATASETS.items()
    }
    options = {
        "filter_options": partial(selections.filter_options, portfolio.warehouse)
    }
    with cached(portfolio.book):
        published = OutputFolder.at(spark, output_dir).publish_all(datasets | options)

    control_columns = {name: column for name, (_, column) in DATASETS.items()}
    totals = control_totals(published, control_columns, "dataset", by=["selection_id"])
    all_keys = portfolio.selection_ids().withColumn(
        "dataset", explode(lit(list(DATASETS)))
    )
    return all_keys.join(totals, ["selection_id", "dataset"], "left").fillna(0)


def read_dashboard_dataset(
    spark: SparkSession, output_dir: str, dataset: str, selection_id: int
) -> DataFrame:
    """Read a dataset written by ``dashboard_refresh``, filtered to ``selection_id``."""
    published = OutputFolder(spark, output_dir).read(dataset)
    return published.filter(col("selection_id") == selection_id)
