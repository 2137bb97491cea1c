"""Tests for incremental table updates: batch replays, failure recovery and late-arriving rows."""

import random
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from creditloom import schemas
from creditloom.operators import updates
from creditloom.operators.joins import split_possible_duplicates
from creditloom.plans.warehousing import updates as jobs
from creditloom.sources.application_store import ApplicationStore
from creditloom.sources.batch_tables import (
    BatchLog,
    RunningTotals,
    UpsertTable,
    sum_by_keys,
)
from creditloom.sources.tables import read_table
from tests.building import (
    append_source_file,
    create_df,
    generate_dirty_tables,
    read_source_records,
    write_tables,
)
from tests.comparing import (
    assert_tables_equal,
    assert_rows_equal,
    get_file_mtimes,
    get_physical_plan,
    collect_rows,
    run_sql_definition,
)


def score_table(spark, data_dir, output, **options):
    table = UpsertTable(
        output, updates.CURRENT_SCORES_SCHEMA, updates.latest_scores, **options
    )
    table.start_with(updates.as_scores(read_table(spark, data_dir, "risk_scores")))
    return table, updates.as_scores(read_table(spark, data_dir, "risk_score_updates"))


def data_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def test_upsert_handles_out_of_order_and_replayed_batches(spark, odd_dir, output):
    table, updates_df = score_table(spark, odd_dir, output, compact_after=3)
    for batch_id in random.Random(5).sample([0, 1, 2, 3, 1], 5):
        table.upsert(updates_df.filter(col("rescore_id") % 4 == batch_id))
    assert_tables_equal(table.read(), run_sql_definition("merge_risk_scores", odd_dir))
    assert output.has("full/batch=3")


def test_small_upsert_does_not_compact_large_table(spark, medium_dir, output):
    table, updates_df = score_table(spark, medium_dir, output, compact_after=1)
    table.upsert(updates_df.limit(5))
    assert table.version() == 1
    assert not output.has("full/batch=1")


@pytest.mark.usefixtures("as_if_large")
def test_unchanged_rows_are_read_without_a_shuffle(spark, medium_dir, output):
    table, updates_df = score_table(spark, medium_dir, output)
    table.upsert(updates_df.limit(5))
    unchanged_plan, _, changed_plan = get_physical_plan(table.read()).partition(
        "Aggregate"
    )
    assert "LeftAnti" in unchanged_plan and "hashpartitioning" not in unchanged_plan
    assert "hashpartitioning" not in changed_plan[changed_plan.index("LeftSemi") :]
    assert_rows_equal(table.read(), collect_rows(table.read(max_broadcast_keys=0)))


def test_large_upsert_excludes_unchanged_rows_from_merge(spark, output):
    input_counts = []

    def sum_and_record_count(df):
        input_counts.append(df.count())
        return sum_by_keys(df, ["borrower_id"])

    base_df = spark.range(2_000).selectExpr(
        "concat('B_', id) AS borrower_id", "1L AS amount"
    )
    updates_df = spark.range(1_900, 2_050).selectExpr(
        "concat('B_', id) borrower_id", "2L AS amount"
    )
    schema = schemas.schema_of(borrower_id=schemas.TEXT, amount=schemas.LONG)
    table = UpsertTable(output, schema, sum_and_record_count)
    table.start_with(base_df)
    table.upsert(updates_df)
    expected = collect_rows(sum_by_keys(base_df.union(updates_df), ["borrower_id"]))
    assert_rows_equal(table.read(max_broadcast_keys=0), expected)
    assert input_counts[-1] == 200


@pytest.mark.parametrize("words", [1, 1_000])
def test_repeated_and_null_keys_are_treated_as_possible_duplicates(spark, words):
    duplicate_keys = [None, *(f"B_{i}" for i in range(30))]
    keys = [*duplicate_keys, *duplicate_keys, *(f"B_{i}" for i in range(30, 300))]
    records = list(enumerate(keys))
    unique_df, candidates_df = split_possible_duplicates(
        create_df(spark, "no int, key string", records), "key", words
    )
    assert_rows_equal(unique_df.union(candidates_df), records)
    unique_keys = {row.key for row in unique_df.collect()}
    assert unique_keys and unique_keys.isdisjoint(duplicate_keys)


@pytest.mark.parametrize(
    "job",
    [
        jobs.merge_risk_scores,
        jobs.merge_signal_updates,
        jobs.rescore_changed_borrowers,
        jobs.append_new_applications,
    ],
)
def test_rerun_without_new_rows_writes_nothing(spark, odd_dir, output, job):
    rows = collect_rows(job(spark, odd_dir, output.root))
    mtimes = get_file_mtimes(output.root)
    assert_rows_equal(job(spark, odd_dir, output.root), rows)
    assert get_file_mtimes(output.root) == mtimes


def test_uncommitted_batch_preserves_previous_state(spark, odd_dir, output):
    table, updates_df = score_table(spark, odd_dir, output)
    rows_before = collect_rows(table.read())
    table.upsert(updates_df)
    Path(output.path("changes/batch=1/_SUCCESS")).unlink()
    assert_rows_equal(table.read(), rows_before)
    table.upsert(updates_df)
    assert_tables_equal(table.read(), run_sql_definition("merge_risk_scores", odd_dir))


def test_running_totals_are_idempotent_on_batch_replay(spark, output):
    log = BatchLog(output, schemas.schema_of(k=schemas.TEXT, n=schemas.LONG))
    totals = RunningTotals(log, ["k"])
    assert totals.read().count() == 0
    for batch_id in (1, 2, 2):
        totals.add(
            batch_id, create_df(spark, "k string, n long", [("a", 1), (None, batch_id)])
        )
    assert_rows_equal(totals.read(), [("a", 2), (None, 3)])


@pytest.mark.parametrize(
    "job", [jobs.merge_signal_updates, jobs.rescore_changed_borrowers]
)
def test_rerun_merges_new_and_replayed_signal_updates(spark, tmp_path, output, job):
    tables = generate_dirty_tables()
    signal_updates = tables.pop("signal_updates")
    data_dir = write_tables(
        tmp_path / "data", **tables, signal_updates=signal_updates[::2]
    )
    job(spark, data_dir, output.root)
    base_files = data_files(output.root) & set(Path(output.root).rglob("batch=0/*"))
    append_source_file(data_dir, "signal_updates", signal_updates[1::2])
    assert_tables_equal(
        job(spark, data_dir, output.root), run_sql_definition(job.__name__, data_dir)
    )
    assert base_files and base_files < data_files(output.root)


def test_signal_updates_with_null_borrower_id_are_quarantined(spark, odd_dir, output):
    jobs.merge_signal_updates(spark, odd_dir, output.root)
    signal_updates = read_source_records(odd_dir, "signal_updates")
    expected = {
        (row["update_id"],) for row in signal_updates if row["borrower_id"] is None
    }
    assert_rows_equal(output.read("quarantined_updates").select("update_id"), expected)


@pytest.mark.parametrize(
    "month", [1, 3, 12], ids=["finished batch", "last batch", "new batch"]
)
def test_late_application_modifies_only_its_month_partition(
    spark, odd_dir, tmp_path, output, month
):
    applications = read_source_records(odd_dir, "loan_applications")
    data_dir = write_tables(tmp_path / "data", loan_applications=applications)
    jobs.append_new_applications(spark, data_dir, output.root)
    files_before = data_files(output.root)

    application_date = date(2023, 7, 9)
    received_at = datetime(2024, month, 31, 23, tzinfo=UTC)
    late_record = {
        "application_id": "APP_1",
        "application_date": application_date,
        "received_at": received_at,
    }
    append_source_file(data_dir, "loan_applications", [late_record, *applications])
    totals_df = jobs.append_new_applications(spark, data_dir, output.root)
    assert_tables_equal(
        totals_df, run_sql_definition("append_new_applications", data_dir)
    )
    changed_files = data_files(output.root) ^ files_before
    assert {path.parents[1].name for path in changed_files} == {
        "application_month=2023-07-01"
    }


def test_load_resumes_after_mid_batch_failure(spark, odd_dir, output, monkeypatch):
    original_finish_batch = ApplicationStore.finish_batch

    def fail_february_batch(store, month, batch_metadata):
        if month == "2024-02-01":
            raise InterruptedError
        original_finish_batch(store, month, batch_metadata)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(ApplicationStore, "finish_batch", fail_february_batch)
        jobs.append_new_applications(spark, odd_dir, output.root)
    store = ApplicationStore(output.subfolder("applications"))
    assert store.finished_batches().keys() == {"2024-01-01", "2024-03-01"}
    totals_df = jobs.append_new_applications(spark, odd_dir, output.root)
    assert_tables_equal(
        totals_df, run_sql_definition("append_new_applications", odd_dir)
    )
