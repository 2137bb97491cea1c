"""Warehouse load stage and key integrity checks for the lending tables."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom import domain, schemas
from creditloom.operators import star_schema
from creditloom.operators.features import build_features
from creditloom.runtime import cached
from creditloom.sources.csv_files import CsvRecords
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.stage_files import ASSESSMENT_FILE, OUTCOME_FILE, REQUEST_FILE
from creditloom.sources.tables import read_signals, read_table, table_path
from creditloom.sources.warehouse_store import (
    WarehouseStore,
    choose_bucket_count,
    repartition_by_bucket,
    open_warehouse,
)

LENDING_SOURCES = (
    "borrower_signals",
    "risk_scores",
    "loan_outcomes",
    "loan_requests",
    "loan_applications",
)

ProgressCallback = Callable[[str], None]


def log_progress(step: str) -> None:
    """Log the start of a stage or table load."""
    logging.getLogger(__name__).info("Starting %s", step)


def run_load_stage(
    spark: SparkSession,
    assessments_path: str,
    outcomes_path: str,
    requests_path: str,
    location: str,
    as_of: date,
    model_version: str = domain.MODEL_VERSION,
    progress: ProgressCallback = log_progress,
    csv_records: CsvRecords = "multi-line",
) -> DataFrame:
    """Overwrite the six warehouse tables from the assessment, outcome and request files.

    Registers the tables as temporary views and returns them joined. The load is idempotent for the
    same inputs and date. If it fails, the previous tables remain readable.
    """
    assessments = ASSESSMENT_FILE.read(spark, assessments_path, csv_records)
    outcomes = OUTCOME_FILE.read(spark, outcomes_path, csv_records)
    requests = REQUEST_FILE.read(spark, requests_path, csv_records)
    store = WarehouseStore(spark, location)
    num_buckets = choose_bucket_count(spark, assessments_path)
    with cached(repartition_by_bucket(assessments, num_buckets)) as bucketed:

        def build_table(name: str) -> DataFrame:
            progress(name)
            return star_schema.build_warehouse_table(
                name, bucketed, outcomes, requests, as_of, model_version
            )

        store.replace_all(build_table, num_buckets)
    warehouse = store.tables()
    warehouse.register_views()
    return warehouse.joined()


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = domain.SNAPSHOT_DATE,
) -> DataFrame:
    """Build assessments from existing risk scores and load them into ``<output_dir>/warehouse``."""
    output = OutputFolder.at(spark, output_dir)
    assessments = star_schema.with_recorded_scores(
        build_features(read_signals(spark, data_dir)),
        read_table(spark, data_dir, "risk_scores"),
    )
    return run_load_stage(
        spark,
        ASSESSMENT_FILE.write(assessments, output, "parquet"),
        table_path(data_dir, "loan_outcomes"),
        table_path(data_dir, "loan_requests"),
        output.path("warehouse"),
        as_of,
    )


def build_loan_applications(
    spark: SparkSession, data_dir: str, as_of: date = domain.SNAPSHOT_DATE
) -> DataFrame:
    """Derive the application ID, date, amount and policy decision for each loan request."""
    assessments = star_schema.with_recorded_scores(
        read_signals(spark, data_dir), read_table(spark, data_dir, "risk_scores")
    )
    requests = read_table(spark, data_dir, "loan_requests")
    return star_schema.decided_applications(assessments, requests, as_of)


def warehouse_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and orphan keys in the source tables that feed the warehouse."""
    tables = {name: read_table(spark, data_dir, name) for name in LENDING_SOURCES}
    return star_schema.key_violations(tables, parent="borrower_signals")


def star_schema_key_violations(spark: SparkSession, location: str) -> DataFrame:
    """Count null, duplicate and orphan keys in the stored records of the six warehouse tables."""
    warehouse = open_warehouse(spark, location)
    tables = {name: warehouse.records(name) for name in schemas.WAREHOUSE_TABLES}
    return star_schema.key_violations(tables, parent=schemas.PROFILES)
