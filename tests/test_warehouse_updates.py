"""Tests for incremental updates to the reporting warehouse."""

from datetime import UTC, date, datetime

import pytest

from creditloom import schemas
from creditloom.errors import MissingInputError
from creditloom.plans.reporting import lending, portfolio
from creditloom.plans.warehousing.updates import (
    update_warehouse,
    update_warehouse_and_reports,
)
from creditloom.sources import warehouse_store
from creditloom.sources.warehouse_store import WarehouseStore, open_warehouse
from tests.building import append_source_file, generate_dirty_tables, write_tables
from tests.comparing import (
    assert_tables_equal,
    assert_rows_equal,
    get_file_mtimes,
    collect_rows,
    run_sql_definition,
)

OPENING = datetime(2024, 2, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def states(odd_dir, tmp_path_factory):
    """Return source directories with the expected warehouse data before and after the updates."""
    tables = generate_dirty_tables()
    initial_applications = [
        row for row in tables["loan_applications"] if row["received_at"] < OPENING
    ]
    overrides_by_state = {
        "before": {"loan_applications": initial_applications},
        "after": {
            "risk_scores": run_sql_definition("merge_risk_scores", odd_dir).to_pylist()
        },
    }
    return {
        state: write_tables(tmp_path_factory.mktemp(state), **tables | overrides)
        for state, overrides in overrides_by_state.items()
    }


@pytest.fixture
def location(spark, states, output):
    WarehouseStore(spark, output.root).replace_all(
        open_warehouse(spark, states["before"]).table, 2
    )
    return output.root


def assert_warehouse_matches_source(spark, location, data_dir):
    for name in (schemas.RISK_ASSESSMENT, schemas.APPLICATIONS):
        expected_df = open_warehouse(spark, data_dir).table(name)
        assert_rows_equal(
            open_warehouse(spark, location).table(name), collect_rows(expected_df)
        )


def test_updates_are_visible_to_reports_dashboards_and_sql(
    spark, odd_dir, states, output
):
    totals_df = update_warehouse_and_reports(
        spark, odd_dir, output.root, OPENING.date()
    )
    for state, data_dir in states.items():
        state_totals_df = totals_df.filter(totals_df.state == state).drop("state")
        assert_tables_equal(
            state_totals_df, run_sql_definition("analyst_report_pack", data_dir)
        )

    location = output.path("warehouse")
    after_dir = states["after"]
    assert_rows_equal(
        spark.table("dim_risk_assessment"),
        collect_rows(open_warehouse(spark, after_dir).risk),
    )
    expected_rates = run_sql_definition("default_rate_by_tier", after_dir)
    assert expected_rates != run_sql_definition("default_rate_by_tier", odd_dir)
    assert_tables_equal(lending.default_rate_by_tier(spark, location), expected_rates)
    kpis_df = portfolio.portfolio_kpis(spark, location, odd_dir)
    assert_tables_equal(kpis_df, run_sql_definition("portfolio_kpis", after_dir))


def test_reprocesses_only_months_with_new_rows(spark, location, tmp_path):
    tables = generate_dirty_tables()
    data_dir = write_tables(tmp_path / "data", **tables)
    update_warehouse(spark, location, data_dir)
    mtimes = get_file_mtimes(location)
    assert update_warehouse(spark, location, data_dir).count() == 0
    assert get_file_mtimes(location) == mtimes

    late_record = {
        "application_id": "APP_1",
        "received_at": datetime(2024, 1, 5, tzinfo=UTC),
    }
    append_source_file(data_dir, "loan_applications", [late_record, late_record])
    applied_batches_df = update_warehouse(spark, location, data_dir).drop(
        "delivered_rows"
    )
    assert_rows_equal(applied_batches_df, [(schemas.APPLICATIONS, date(2024, 1, 1))])
    expected_ids = {
        (row["application_id"],) for row in [late_record, *tables["loan_applications"]]
    }
    assert_rows_equal(
        open_warehouse(spark, location).applications.select("application_id"),
        expected_ids,
    )


def test_interrupted_update_preserves_previous_state(
    spark, odd_dir, states, location, monkeypatch
):
    def fail_commit(store, manifest):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(WarehouseStore, "_switch_to", fail_commit)
        update_warehouse(spark, location, odd_dir)
    assert_warehouse_matches_source(spark, location, states["before"])

    monkeypatch.setattr(warehouse_store, "MAX_SCORE_BATCHES", 2)
    update_warehouse(spark, location, odd_dir)
    assert_warehouse_matches_source(spark, location, states["after"])
    assert (
        len(WarehouseStore(spark, location).manifest.parts[schemas.RISK_ASSESSMENT])
        == 2
    )


def test_update_requires_loaded_warehouse(spark, odd_dir, output):
    with pytest.raises(MissingInputError, match="No load"):
        update_warehouse(spark, output.root, odd_dir)
