"""Tests for streaming jobs with incremental input and crash recovery."""

from collections import Counter
from pathlib import Path

import pytest

from creditloom import domain
from creditloom.sources.tables import read_signals, stream_table
from creditloom.streaming.applications import (
    DailyApprovals,
    stream_daily_approvals,
    stream_loan_decisions,
)
from creditloom.streaming.job import STATE_SETTINGS
from creditloom.streaming.readings import (
    stream_reliability_monitor,
    stream_score_updates,
)
from creditloom.streaming.signal_files import stream_signal_files
from creditloom.streaming.tiers import stream_risk_tier_counts
from tests.building import (
    append_source_file,
    generate_dirty_tables,
    read_source_records,
    write_tables,
)
from tests.comparing import (
    assert_binomial,
    assert_tables_equal,
    assert_rows_equal,
    collect_rows,
    run_sql_definition,
)


def run_batches_with_replay(spark, job, feed, base_dir, output):
    """Run the job over three batches, deleting the second batch's commit to simulate a crash."""
    tables = generate_dirty_tables()
    rows = tables.pop(feed)
    data_dir = write_tables(base_dir / "data", **tables, **{feed: rows[0::3]})
    job(spark, data_dir, output.root)
    append_source_file(data_dir, feed, rows[1::3])
    job(spark, data_dir, output.root)
    commit_files = list(Path(output.root).glob("*/_checkpoint/commits/*1*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    append_source_file(data_dir, feed, rows[2::3])
    return job(spark, data_dir, output.root)


@pytest.mark.parametrize(
    "job, feed",
    [
        (stream_reliability_monitor, "signal_updates"),
        (stream_daily_approvals, "loan_applications"),
        (stream_risk_tier_counts, "risk_score_updates"),
    ],
)
def test_state_survives_restarts(spark, odd_dir, tmp_path, output, job, feed):
    result_df = run_batches_with_replay(spark, job, feed, tmp_path, output)
    assert_tables_equal(result_df, run_sql_definition(job.__name__, odd_dir))


def test_lines_are_stored_exactly_once_across_restarts(
    spark, odd_dir, tmp_path, output
):
    summary_df = run_batches_with_replay(
        spark, stream_signal_files, "signal_file_lines", tmp_path, output
    )
    assert_tables_equal(summary_df, run_sql_definition("stream_signal_files", odd_dir))
    accepted_df = spark.read.parquet(output.path("signal_files/accepted_signals"))
    quarantined_df = spark.read.parquet(output.path("signal_files/quarantined_lines"))
    expected = run_sql_definition("ingest_signal_files", odd_dir)
    stored_df = accepted_df.unionByName(quarantined_df, allowMissingColumns=True)
    assert_tables_equal(stored_df.select(expected.column_names), expected)


def test_signal_updates_are_scored_or_quarantined_exactly_once(
    spark, odd_dir, tmp_path, output
):
    scored_df = run_batches_with_replay(
        spark, stream_score_updates, "signal_updates", tmp_path, output
    )
    assert_tables_equal(scored_df, run_sql_definition("stream_score_updates", odd_dir))
    signal_updates = read_source_records(odd_dir, "signal_updates")
    quarantined_df = spark.read.parquet(
        output.path("score_updates/quarantined_updates")
    )
    expected = {
        (row["update_id"],) for row in signal_updates if row["borrower_id"] is None
    }
    assert_rows_equal(quarantined_df.select("update_id"), expected)


def test_decisions_are_deterministic_across_restarts(spark, odd_dir, tmp_path, output):
    decisions_df = run_batches_with_replay(
        spark, stream_loan_decisions, "loan_applications", tmp_path, output
    )
    assert_rows_equal(decisions_df, collect_rows(stream_loan_decisions(spark, odd_dir)))
    assessed_df = decisions_df.drop("decision", "granted_amount")
    assert_tables_equal(
        assessed_df, run_sql_definition("assessed_applications", odd_dir)
    )


def test_decisions_follow_the_tier_policy(spark, medium_dir):
    decisions = stream_loan_decisions(spark, medium_dir).collect()
    approved_counts = Counter(
        row.risk_category for row in decisions if row.decision == "Approved"
    )
    for tier, total in Counter(row.risk_category for row in decisions).items():
        assert_binomial(approved_counts[tier], total, domain.APPROVAL_RATES[tier])
    for row in decisions:
        is_approved = row.decision == "Approved"
        assert row.granted_amount == (row.requested_loan_amount if is_approved else 0)


def test_long_running_job_processes_new_files_and_restores_session_config(
    spark, tmp_path, output
):
    tables = generate_dirty_tables()
    applications = tables.pop("loan_applications")
    data_dir = write_tables(tmp_path / "data", **tables)
    job = DailyApprovals(output, read_signals(spark, data_dir))
    query = job.start(
        stream_table(spark, data_dir, "loan_applications"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert job.result().count() == 0
        append_source_file(data_dir, "loan_applications", applications)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_tables_equal(
        job.result(), run_sql_definition("stream_daily_approvals", data_dir)
    )
    assert not any(spark.conf.get(name, None) for name in STATE_SETTINGS)
