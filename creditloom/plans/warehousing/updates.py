"""Incremental updates of stored tables from the source feeds.

Each feed is processed in one batch per received month (UTC), and each table records metadata for its
processed batches. Later runs process only months that are new or have additional rows, and write
nothing if there are none.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creditloom import schemas
from creditloom.functions.predicates import has_borrower
from creditloom.operators import updates
from creditloom.operators.features import apply_statistics
from creditloom.operators.scoring import score
from creditloom.operators.warehouse import SourceWarehouse
from creditloom.plans.modelling.scoring import resolve_cached_scoring_artifacts
from creditloom.plans.reporting.lending import analyst_report_pack
from creditloom.runtime import run_concurrently, create_small_dataframe, spread
from creditloom.sources.application_store import ApplicationStore
from creditloom.sources.batch_tables import UpsertTable
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.tables import read_signals, read_table, table_path
from creditloom.sources.warehouse_store import (
    WarehouseStore,
    choose_bucket_count,
    repartition_by_bucket,
)

APPLIED_BATCHES_SCHEMA = schemas.schema_of(
    table_name=schemas.TEXT, received_month=schemas.DATE, delivered_rows=schemas.LONG
)


def update_warehouse(spark: SparkSession, location: str, data_dir: str) -> DataFrame:
    """Apply new applications and risk score updates to the existing reporting warehouse.

    Applications whose ID is already stored are treated as duplicates. Each batch is committed as a
    new version, so the previous version stays readable if the job is interrupted. The tables are
    then registered as views in this session. Returns the applied batches.
    """
    store = WarehouseStore(spark, location)
    feeds = {
        schemas.APPLICATIONS: ("loan_applications", store.add_applications),
        schemas.RISK_ASSESSMENT: (
            "risk_score_updates",
            lambda batch, metadata: store.upsert_scores(
                updates.as_scores(batch), metadata
            ),
        ),
    }
    applied_batches = []
    for table, (source, apply_batch) in feeds.items():
        feed = read_table(spark, data_dir, source)
        pending_batches = updates.find_pending_batches(
            feed, store.manifest.receipts.get(table, {})
        )
        for month, metadata in pending_batches.items():
            apply_batch(
                updates.filter_received_in_months(feed, [month]), {month: metadata}
            )
            applied_batches.append((table, date.fromisoformat(month), metadata["rows"]))
    store.tables().register_views()
    return create_small_dataframe(spark, applied_batches, APPLIED_BATCHES_SCHEMA)


def update_warehouse_and_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    opening_day: date = date(2024, 1, 1),
) -> DataFrame:
    """Publish the analyst reports as of ``opening_day``, and again after applying all updates.

    The warehouse in ``<output_dir>/warehouse`` is loaded with the existing scores and the
    applications received before that day (UTC), and then updated. Returns the control totals from
    before and after the update.
    """
    output = OutputFolder.at(spark, output_dir)
    location = output.path("warehouse")

    def read_opening_snapshot(name: str) -> DataFrame:
        df = read_table(spark, data_dir, name)
        return (
            updates.filter_received_before(df, opening_day)
            if name == "loan_applications"
            else df
        )

    opening_warehouse = SourceWarehouse(read_opening_snapshot)
    tables = {name: opening_warehouse.table(name) for name in schemas.WAREHOUSE_TABLES}
    num_buckets = choose_bucket_count(spark, table_path(data_dir, "borrower_signals"))

    def prepare_table(name: str) -> DataFrame:
        return (
            tables[name]
            if name == schemas.APPLICATIONS
            else repartition_by_bucket(tables[name], num_buckets)
        )

    def publish_reports(state: str) -> DataFrame:
        totals = analyst_report_pack(spark, location, output.path(f"reports_{state}"))
        return totals.select(lit(state).alias("state"), "*")

    batch_metadata = {
        schemas.APPLICATIONS: updates.find_pending_batches(
            read_opening_snapshot("loan_applications"), {}
        )
    }
    WarehouseStore(spark, location).replace_all(
        prepare_table, num_buckets, batch_metadata
    )
    totals_before = publish_reports("before")
    update_warehouse(spark, location, data_dir)
    return totals_before.union(publish_reports("after"))


def _merge_by_month(
    table: UpsertTable,
    feed: DataFrame,
    pending_batches: updates.BatchMetadataByMonth,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    for month, metadata in pending_batches.items():
        table.upsert(transform(updates.filter_received_in_months(feed, [month])))
        table.add_receipts({month: metadata})
    table.compact_if_worthwhile()
    return table.read()


def merge_risk_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert score updates into the current scores table, keeping each borrower's latest score.

    This is a standalone table. Use ``update_warehouse`` to update the one that reports read.
    """
    folder = OutputFolder.at(spark, output_dir).subfolder("current_scores")
    table = UpsertTable(folder, updates.CURRENT_SCORES_SCHEMA, updates.latest_scores)
    table.start_with(updates.as_scores(read_table(spark, data_dir, "risk_scores")))
    feed = read_table(spark, data_dir, "risk_score_updates")
    pending_batches = updates.find_pending_batches(feed, table.receipts())
    return _merge_by_month(table, feed, pending_batches, updates.as_scores)


def merge_signal_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert readings into the signal table by month, quarantining rows without a borrower."""
    output = OutputFolder.at(spark, output_dir)
    schema = updates.CURRENT_SIGNALS_SCHEMA
    table = UpsertTable(
        output.subfolder("current_signals"), schema, updates.latest_readings
    )
    table.start_with(read_signals(spark, data_dir))
    feed = read_table(spark, data_dir, "signal_updates")
    pending_batches = updates.find_pending_batches(feed, table.receipts())
    if pending_batches or not output.has("quarantined_updates"):
        output.publish("quarantined_updates", feed.filter(~has_borrower()).distinct())
    return _merge_by_month(
        table, feed.filter(has_borrower()), pending_batches, lambda df: df.to(schema)
    )


def rescore_changed_borrowers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Rescore only borrowers with new readings and upsert the results into the stored assessments.

    All borrowers are scored only on the initial load, when the folder has no assessments yet. If
    ``models_dir`` is given, the models and feature statistics are loaded from it.
    """
    output = OutputFolder.at(spark, output_dir)
    statistics, models = resolve_cached_scoring_artifacts(output, data_dir, models_dir)
    schema = updates.CURRENT_ASSESSMENTS_SCHEMA

    def score_signals(signals: DataFrame) -> DataFrame:
        return score(apply_statistics(signals, statistics), models).to(schema)

    table = UpsertTable(
        output.subfolder("current_assessments"), schema, updates.latest_readings
    )
    table.start_with(
        score_signals(spread(read_signals(spark, data_dir), "borrower_id"))
    )
    feed = read_table(spark, data_dir, "signal_updates")
    if pending_batches := updates.find_pending_batches(feed, table.receipts()):
        readings = updates.filter_received_in_months(feed, pending_batches).filter(
            has_borrower()
        )
        table.upsert(
            score_signals(
                updates.latest_readings(readings.to(updates.CURRENT_SIGNALS_SCHEMA))
            )
        )
        table.add_receipts(pending_batches)
    table.compact_if_worthwhile()
    return table.read().select(
        "borrower_id", "update_id", "borrower_type", "risk_probability", "risk_category"
    )


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count borrowers by risk tier transition, from their baseline score to their latest score."""
    baseline_scores = read_table(spark, data_dir, "risk_scores")
    return updates.tier_migration(
        baseline_scores, read_table(spark, data_dir, "risk_score_updates")
    )


def load_application_batches(store: ApplicationStore, feed: DataFrame) -> None:
    """Load each received month that is incomplete or has new rows since it was last loaded.

    Duplicates of an application have the same received timestamp, so batches do not overlap and can
    run concurrently.
    """
    pending_batches = updates.find_pending_batches(feed, store.finished_batches())
    applications = updates.with_application_month(
        updates.filter_received_in_months(feed, pending_batches)
    )
    affected_months = updates.find_affected_months(applications)

    def load_batch(month: str) -> None:
        store.insert_new(
            updates.filter_received_in_months(applications, [month]),
            affected_months[month],
        )
        store.finish_batch(month, pending_batches[month])

    run_concurrently(feed.sparkSession, load_batch, pending_batches)


def append_new_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new applications to a history table partitioned by month and return monthly totals.

    Late-arriving rows go to the partition of their application month. After the backlog is loaded,
    a second pass picks up rows that arrived during the first. This is a standalone table. Use
    ``update_warehouse`` to add applications to the one that reports read.
    """
    store = ApplicationStore(
        OutputFolder.at(spark, output_dir).subfolder("applications")
    )
    load_application_batches(store, read_table(spark, data_dir, "loan_applications"))
    load_application_batches(store, read_table(spark, data_dir, "loan_applications"))
    return updates.monthly_totals(store.read())
