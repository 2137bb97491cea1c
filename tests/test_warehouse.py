"""Tests for warehouse loading and resuming interrupted pipeline runs."""

from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from creditloom import domain, schemas
from creditloom.errors import MissingInputError
from creditloom.operators.joins import star_join
from creditloom.operators.star_schema import key_violations
from creditloom.operators.training import Boosting
from creditloom.operators.updates import as_scores
from creditloom.plans.reporting.lending import approval_rate_by_segment
from creditloom.plans.reporting.portfolio import portfolio_kpis
from creditloom.plans.warehousing import loading
from creditloom.plans.warehousing.runs import (
    Run,
    finish_scoring_run,
    signals_to_warehouse,
)
from creditloom.sources import warehouse_store
from creditloom.sources.tables import read_table
from creditloom.sources.warehouse_store import WarehouseStore, open_warehouse
from tests.building import create_df, read_source_records
from tests.comparing import (
    assert_binomial,
    assert_tables_equal,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    run_sql_definition,
)

SIMULATED_COLUMNS = ("approved_loan_amount", "loan_status")
STAGES = ("features", "segments", "assessments", "warehouse")


class SimulatedCrash(Exception):
    """Raised to simulate a pipeline failure."""


def make_crash_callback(failing_step):
    def on_progress(current_step):
        if current_step == failing_step:
            raise SimulatedCrash

    return on_progress


@pytest.fixture(scope="module")
def loaded(spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("loaded") / "the lender's files"
    loading.load_warehouse(spark, odd_dir, str(output_dir))
    return str(output_dir / "warehouse")


def test_application_ids_terms_and_decisions_follow_policy(spark, medium_dir):
    applications_df = loading.build_loan_applications(spark, medium_dir)
    assert_tables_equal(
        applications_df.drop(*SIMULATED_COLUMNS),
        run_sql_definition("application_terms", medium_dir),
    )

    borrowers = run_sql_definition("loaded_borrowers", medium_dir).select(
        ["borrower_id", "risk_category"]
    )
    tier_by_borrower = dict(collect_rows(borrowers))
    approved_counts = Counter()
    for row in applications_df.collect():
        is_approved = row.loan_status == "Approved"
        approved_counts[tier_by_borrower[row.borrower_id]] += is_approved
        assert row.approved_loan_amount == (
            row.requested_loan_amount if is_approved else 0
        )
    for tier, total in Counter(tier_by_borrower.values()).items():
        assert_binomial(approved_counts[tier], total, domain.APPROVAL_RATES[tier])


def test_tables_have_one_row_per_borrower_and_match_declared_schemas(
    spark, odd_dir, loaded
):
    warehouse = open_warehouse(spark, loaded)
    assert_tables_equal(
        warehouse.joined().drop(*SIMULATED_COLUMNS),
        run_sql_definition("loaded_borrowers", odd_dir),
    )
    assert_rows_equal(
        warehouse.applications,
        collect_rows(loading.build_loan_applications(spark, odd_dir)),
    )
    for name, schema in schemas.WAREHOUSE_TABLES.items():
        stored_df = spark.read.parquet(f"{loaded}/{name}/version=1").drop("rescore_id")
        assert stored_df.schema == warehouse.table(name).schema == schema


def test_loaded_warehouse_has_no_key_violations(spark, odd_dir, loaded):
    borrower_count = len(read_source_records(odd_dir, "borrower_signals"))
    expected = [
        (name, borrower_count, 0, 0, 0, 0, 0, 0) for name in schemas.WAREHOUSE_TABLES
    ]
    assert_rows_equal(loading.star_schema_key_violations(spark, loaded), expected)


def test_source_duplicates_are_reported_as_key_violations(spark, odd_dir):
    reference_rows = collect_rows(
        run_sql_definition("warehouse_key_violations", odd_dir)
    )
    counts_by_source = {name: counts for name, *counts in reference_rows}
    source_tables = ["borrower_signals"] * 3 + [
        "risk_scores",
        "loan_outcomes",
        "loan_applications",
    ]
    expected = [
        (name, *counts_by_source[source])
        for name, source in zip(schemas.WAREHOUSE_TABLES, source_tables)
    ]
    assert_rows_equal(loading.star_schema_key_violations(spark, odd_dir), expected)


def test_counts_all_key_violation_types(spark):
    people_df = create_df(
        spark, "borrower_id string", [("a",), ("a",), ("a",), ("b",), (None,)]
    )
    application_rows = [("a", "a"), ("a", "a"), ("b", "A"), ("c", None), (None, "a ")]
    applications_df = create_df(
        spark, "application_id string, borrower_id string", application_rows
    )
    violations_df = key_violations(
        {"people": people_df, "applications": applications_df}, parent="people"
    )
    assert_rows_equal(
        violations_df,
        [("people", 5, 1, 1, 2, 1, 0, 0), ("applications", 5, 1, 1, 1, 1, 2, 1)],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("score_batches", [0, 2])
def test_borrower_tables_join_without_a_shuffle(
    spark, odd_dir, loaded, output, score_batches
):
    store = WarehouseStore(spark, output.root)
    store.replace_all(open_warehouse(spark, loaded).table, buckets=3)
    for _ in range(score_batches):
        store.upsert_scores(
            as_scores(read_table(spark, odd_dir, "risk_score_updates")), {}
        )
    warehouse = open_warehouse(spark, output.root)
    joined_df = star_join(
        warehouse.profiles, inner=[warehouse.risk, warehouse.performance]
    )
    assert "Exchange" not in get_physical_plan(joined_df)
    assert joined_df.count() == warehouse.profiles.count()


def test_reports_read_from_loaded_warehouse(spark, odd_dir, loaded):
    borrowers = read_source_records(odd_dir, "borrower_signals")
    rates_df = approval_rate_by_segment(spark, loaded).select(
        "borrower_type", "total_applications"
    )
    assert_rows_equal(
        rates_df, Counter(row["borrower_type"] for row in borrowers).items()
    )
    overall_kpis = (
        portfolio_kpis(spark, loaded, odd_dir).filter("selection_id = 1").first()
    )
    assert overall_kpis.total_borrowers == sum(
        row["age"] is not None for row in borrowers
    )


def test_load_overwrites_and_registers_tables(
    spark, small_dir, odd_dir, loaded, output
):
    loading.load_warehouse(spark, small_dir, output.root)
    reloaded_df = loading.load_warehouse(spark, odd_dir, output.root)
    assert_rows_equal(reloaded_df, collect_rows(open_warehouse(spark, loaded).joined()))
    assert spark.sql("SELECT * FROM dim_risk_assessment").count() == reloaded_df.count()


def test_larger_reload_recomputes_bucket_count(
    spark, odd_dir, medium_dir, output, monkeypatch
):
    monkeypatch.setattr(warehouse_store, "MAX_BYTES_PER_BUCKET", 2**17)
    bucket_counts = []
    for data_dir in (odd_dir, medium_dir):
        loading.load_warehouse(spark, data_dir, output.root)
        bucket_counts.append(
            WarehouseStore(spark, output.path("warehouse")).manifest.buckets
        )
    expected_count = warehouse_store.choose_bucket_count(
        spark, output.path("assessments.parquet")
    )
    assert bucket_counts == [1, expected_count] and expected_count > 4


def test_failed_reload_leaves_previous_version_readable(
    spark, small_dir, odd_dir, output
):
    finish_scoring_run(spark, odd_dir, output.root)
    rows_before = collect_rows(open_warehouse(spark, output.path("warehouse")).joined())
    with pytest.raises(SimulatedCrash):
        finish_scoring_run(
            spark,
            small_dir,
            output.root,
            progress=make_crash_callback(schemas.APPLICATIONS),
        )
    # Simulate a manifest truncated by a crash.
    Path(output.path("warehouse/_versions/0000000002.json")).write_text(
        '{"version": 2, "buck'
    )
    assert_rows_equal(
        open_warehouse(spark, output.path("warehouse")).joined(), rows_before
    )


def test_load_fails_when_assessments_are_missing(spark, output):
    with pytest.raises(MissingInputError, match="assessments"):
        loading.run_load_stage(
            spark, output.path("a.csv"), "", "", output.root, date(2024, 1, 31)
        )


@pytest.mark.parametrize(
    "step, redone",
    [
        ("assessments", ["assessments", "warehouse"]),
        (schemas.APPLICATIONS, ["warehouse"]),
    ],
)
def test_resume_skips_completed_stages(spark, odd_dir, output, step, redone):
    with pytest.raises(SimulatedCrash):
        finish_scoring_run(
            spark, odd_dir, output.root, progress=make_crash_callback(step)
        )
    with pytest.raises(MissingInputError):
        open_warehouse(spark, output.path("warehouse"))

    started_steps = []
    result_df = finish_scoring_run(
        spark, odd_dir, output.root, progress=started_steps.append
    )
    assert [name for name in started_steps if name in STAGES] == redone
    assert_tables_equal(result_df, run_sql_definition("finish_scoring_run", odd_dir))


def test_resume_reruns_stages_with_stale_or_partial_output(
    spark, small_dir, odd_dir, output
):
    started_steps = []
    run = Run(odd_dir, output, domain.SNAPSHOT_DATE, progress=started_steps.append)
    finish_scoring_run(spark, small_dir, output.root)
    with pytest.raises(SimulatedCrash):
        replace(run, progress=make_crash_callback("assessments")).resume()
    assert run.resume().count() == len(read_source_records(odd_dir, "borrower_signals"))
    assert started_steps[0] == "assessments"

    started_steps.clear()
    run.resume()
    assert started_steps == []

    Path(output.path("features.parquet/_SUCCESS")).unlink()
    with pytest.raises(SimulatedCrash):
        replace(run, progress=make_crash_callback("features")).resume()


def test_full_run_loads_computed_scores_and_can_restart_at_later_stage(
    spark, small_dir, output
):
    settings = {"file_format": "csv", "boosting": Boosting(trees=3, max_depth=2)}
    full_run_df = signals_to_warehouse(spark, small_dir, output.root, **settings)
    comparable_df = full_run_df.drop(
        *SIMULATED_COLUMNS, "risk_probability", "risk_category"
    )
    assert_tables_equal(
        comparable_df,
        run_sql_definition("loaded_borrowers", small_dir).select(comparable_df.columns),
    )
    for report in ("segment_summary", "holdout_metrics"):
        assert spark.read.parquet(output.path(report)).count() > 0
    rows = full_run_df.collect()
    assert all(
        (r.risk_probability is None) != (r.borrower_type in domain.SEGMENTS)
        for r in rows
    )

    restarted_df = signals_to_warehouse(
        spark, small_dir, output.root, start_at="warehouse", **settings
    )
    assert_rows_equal(restarted_df, rows)


def test_start_at_requires_upstream_stage_output(spark, small_dir, output):
    with pytest.raises(MissingInputError, match="features"):
        signals_to_warehouse(spark, small_dir, output.root, start_at="assessments")


def test_start_at_rejects_incomplete_upstream_stage_output(spark, odd_dir, output):
    with pytest.raises(SimulatedCrash):
        finish_scoring_run(
            spark, odd_dir, output.root, progress=make_crash_callback("warehouse")
        )
    Path(output.path("assessments.parquet/_SUCCESS")).unlink()
    with pytest.raises(MissingInputError, match="no complete assessments"):
        signals_to_warehouse(spark, odd_dir, output.root, start_at="warehouse")
