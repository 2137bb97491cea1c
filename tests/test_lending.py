"""Test analyst and dashboard reports using seven synthetic borrowers with bucket boundary values."""

import random
from collections import defaultdict

import pytest

from creditloom.domain import EMPLOYMENT_TYPES, LOCATIONS, SEGMENTS, TIERS
from creditloom.errors import MissingInputError
from creditloom.operators import selections
from creditloom.operators.portfolio import Portfolio
from creditloom.operators.selections import Selection
from creditloom.plans.reporting import lending, policy, portfolio
from creditloom.sources.warehouse_store import open_warehouse
from tests.building import (
    append_source_file,
    generate_dirty_tables,
    make_selection,
    write_tables,
)
from tests.comparing import (
    assert_tables_equal,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    run_sql_definition,
)

COLUMNS = (
    "borrower_type",
    "age",
    "risk_probability",
    "loan_status",
    "approved_loan_amount",
    "is_default",
    "months_to_default",
)
SAMPLE_APPLICATIONS = [
    ("Thin File", 24, 0.10, "Approved", 4999.99, 0, None),
    ("Thin File", 25, 0.20, "Approved", 5000, 1, 6),
    ("Thin File", 40, 0.59, "Declined", 0, 1, 1),
    ("Thin File", 41, 0.60, "Declined", 0, 1, 7),
    ("Traditional", 18, 0.19, "Approved", 15000, 0, None),
    ("Traditional", 69, 0.90, "Approved", 30000, 1, 6),
    ("Traditional", 30, None, "Declined", 0, 1, 35),
]


@pytest.fixture
def seven(tmp_path):
    rows = [
        {
            "borrower_id": f"B_{i}",
            "application_id": f"APP_{i}",
            **dict(zip(COLUMNS, values)),
        }
        for i, values in enumerate(SAMPLE_APPLICATIONS)
    ]
    table_names = (
        "borrower_signals",
        "risk_scores",
        "loan_outcomes",
        "loan_applications",
    )
    return write_tables(tmp_path / "seven", **dict.fromkeys(table_names, rows))


def kpis(spark, data_dir, **filters):
    filtered_portfolio = Portfolio(
        open_warehouse(spark, data_dir), [Selection(1, 18, 69, filters)]
    )
    return filtered_portfolio.kpis().drop("selection_id")


def test_approval_rates(spark, seven):
    expected = [("Thin File", 4, 2, 50.0), ("Traditional", 3, 2, 66.67)]
    assert_rows_equal(lending.approval_rate_by_segment(spark, seven), expected)


def test_default_rates_are_sorted_ascending(spark, seven):
    expected = [
        ("Low Risk", 2, 0, 0),
        ("High Risk", 1, 1, 100),
        ("Medium Risk", 1, 1, 100),
    ]
    assert_rows_equal(
        lending.default_rate_by_tier(spark, seven), expected, ordered=True
    )
    buckets_df = lending.default_rate_by_amount(spark, seven).select(
        "loan_bucket", "default_rate_pct"
    )
    expected = [("15k - 30k", 0), ("Under 5k", 0), ("30k+", 100), ("5k - 15k", 100)]
    assert_rows_equal(buckets_df, expected, ordered=True)


def test_medium_risk_expansion_is_percentage_of_all_thin_files(spark, seven):
    assert_rows_equal(
        lending.medium_risk_expansion(spark, seven),
        [("Medium Risk Expansion", 2, 50.0)],
    )


def test_early_defaults_include_declined_applicants(spark, seven):
    defaults_df = lending.early_defaults(spark, seven).select(
        "borrower_id", "approved_loan_amount"
    )
    assert_rows_equal(
        defaults_df, [("B_2", 0), ("B_1", 5000), ("B_5", 30000)], ordered=True
    )


def test_default_rate_kpi_includes_declined_defaulters(spark, seven):
    assert_rows_equal(
        kpis(spark, seven), [(7, 4, 3, 400 / 7, 125.0, 0.43, 54999.99 / 7)]
    )
    assert_rows_equal(
        kpis(spark, seven, loan_status=["Declined"]), [(3, 2, 1, 0, None, 0.595, 0)]
    )
    assert_rows_equal(kpis(spark, seven, borrower_type=["Nobody"]), [(0, *[None] * 6)])


def test_segment_counts_include_borrower_once_per_application(spark, seven):
    append_source_file(
        seven,
        "loan_applications",
        [{"application_id": "APP_9", "borrower_id": "B_0"}] * 2,
    )
    assert_rows_equal(
        kpis(spark, seven).select("total_borrowers", "thin_file_count"), [(7, 5)]
    )


@pytest.mark.parametrize(
    "statuses, borrowers",
    [
        ([], 8),
        (["Approved", "Declined"], 8),
        (["Approved", "Approved"], 4),
        (["Approved", "?"], 4),
    ],
)
def test_only_partial_status_filter_excludes_non_applicants(
    spark, seven, statuses, borrowers
):
    append_source_file(
        seven,
        "borrower_signals",
        [{"borrower_id": "B_8", "age": 30}, {"borrower_id": "B_9"}],
    )
    assert kpis(spark, seven, loan_status=statuses).first().total_borrowers == borrowers


def test_selection_rejects_unknown_facet():
    with pytest.raises(ValueError, match="colour"):
        Selection(1, 18, 69, {"colour": ["red"]})


def test_parameterised_query_prevents_sql_injection(spark, seven):
    query = (
        "SELECT count(*) FROM DIM_BORROWER_PROFILES WHERE borrower_type = ? AND age < ?"
    )
    # The second value simulates a SQL injection attempt.
    for value, expected_count in [("Thin File", 2), ("x' OR '1' = '1", 0)]:
        result_df = lending.parameterised_warehouse_query(
            spark, seven, query, [value, 40]
        )
        assert_rows_equal(result_df, [(expected_count,)])


def test_query_does_not_read_tables_from_previous_warehouse(spark, seven, odd_dir):
    lending.parameterised_warehouse_query(spark, odd_dir)
    query = "SELECT count(*) FROM IDENTIFIER(?)"
    table_name = "dim_borrower_profiles"
    assert_rows_equal(
        lending.parameterised_warehouse_query(spark, seven, query, [table_name]), [(7,)]
    )


def test_pilot_cohort_is_limited_to_requested_size(spark, odd_dir):
    cohort_sizes_df = policy.pilot_cohort_review(spark, odd_dir, size=3).select(
        "cohort", "borrowers"
    )
    assert dict(collect_rows(cohort_sizes_df))["Pilot"] == 3


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approx_distinct_applicants_is_within_tolerance_with_exact_dates(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    applications_by_period = defaultdict(list)
    for row in run_sql_definition("loan_book", data_dir).to_pylist():
        if row["borrower_type"] in SEGMENTS and (
            application_date := row["application_date"]
        ):
            for period in (f"{application_date:%Y-%m}", "all"):
                applications_by_period[row["borrower_type"], period].append(
                    (row["borrower_id"], application_date)
                )
    estimates = collect_rows(lending.approx_distinct_applicants(spark, data_dir))
    assert len(estimates) == len(applications_by_period)
    for segment, period, first_date, last_date, applicant_count in estimates:
        borrower_ids, dates = zip(*applications_by_period[segment, period])
        assert (first_date, last_date) == (min(dates), max(dates))
        assert applicant_count == pytest.approx(len(set(borrower_ids)), rel=0.03)


def test_analyst_pack_overwrites_reports_and_preserves_row_order(
    spark, seven, odd_dir, output
):
    lending.analyst_report_pack(spark, seven, output.root)
    unordered_reports = (
        "approval_rate_by_segment",
        "signals_by_outcome",
        "loan_amounts_by_segment",
    )
    for name, _, _ in collect_rows(
        lending.analyst_report_pack(spark, odd_dir, output.root)
    ):
        published_df = spark.read.parquet(output.path(name))
        assert_tables_equal(
            published_df,
            run_sql_definition(name, odd_dir),
            ordered=name not in unordered_reports,
        )


def test_dashboard_refresh_overwrites_all_datasets(spark, seven, odd_dir, output):
    append_source_file(seven, "saved_selections", [make_selection(99)])
    portfolio.dashboard_refresh(spark, seven, output.root)
    portfolio.dashboard_refresh(spark, odd_dir, output.root)
    for name in ("filter_options", *portfolio.DATASETS):
        assert_tables_equal(
            spark.read.parquet(output.path(name)), run_sql_definition(name, odd_dir)
        )
    selection_kpis_df = portfolio.read_dashboard_dataset(
        spark, output.root, "portfolio_kpis", 4
    )
    assert_rows_equal(selection_kpis_df.select("selection_id"), [(4,)])


@pytest.mark.parametrize(
    "job", [lending.analyst_report_pack, portfolio.dashboard_refresh]
)
def test_reports_handle_empty_loan_book(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path, saved_selections=[make_selection(1, loan_statuses=["Declined"])]
    )
    assert_tables_equal(
        job(spark, data_dir), run_sql_definition(job.__name__, data_dir)
    )


def test_dashboard_refresh_handles_1001_selections_in_one_call(spark, tmp_path, output):
    rng = random.Random(11)
    options = {
        "borrower_types": [*SEGMENTS, "thin file"],
        "risk_categories": TIERS,
        "employment_types": EMPLOYMENT_TYPES,
        "locations": [*LOCATIONS, None],
        "loan_statuses": ["Approved", "Declined", "Pending", "approved"],
    }

    def make_random_selection(selection_id):
        filters = {
            name: rng.choices(options[name], k=rng.choice([0, 0, 1, 6]))
            for name in options
        }
        return make_selection(
            selection_id,
            rng.randint(-5, 41),
            rng.choice([24, 40, 69, 2**31 - 1]),
            **filters,
        )

    tables = generate_dirty_tables() | {
        "saved_selections": list(map(make_random_selection, range(1001)))
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    assert portfolio.dashboard_refresh(spark, data_dir, output.root).count() == 7 * 1001
    for name in portfolio.DATASETS:
        assert_tables_equal(
            spark.read.parquet(output.path(name)), run_sql_definition(name, data_dir)
        )


@pytest.mark.usefixtures("as_if_large")
def test_selections_above_broadcast_threshold_use_shuffle_join(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(selections, "MAX_BROADCAST_BYTES", 0)
    defaults_df = portfolio.selected_early_defaults(spark, odd_dir)
    assert "Broadcast" not in get_physical_plan(defaults_df)
    assert_tables_equal(
        defaults_df, run_sql_definition("selected_early_defaults", odd_dir)
    )


def test_dashboard_without_selections_is_empty(spark, seven):
    assert portfolio.dashboard_refresh(spark, seven).count() == 0


@pytest.mark.parametrize(
    "job",
    [
        lending.analyst_report_pack,
        lending.parameterised_warehouse_query,
        portfolio.dashboard_refresh,
    ],
)
def test_reports_raise_on_missing_warehouse_or_table(spark, tmp_path, job):
    with pytest.raises(MissingInputError, match="warehouse is absent"):
        job(spark, str(tmp_path / "nowhere"))
    with pytest.raises(MissingInputError, match="table .* is absent"):
        job(spark, str(tmp_path))


@pytest.mark.usefixtures("as_if_large")
def test_reports_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(
        lending.default_rate_by_tier(spark, small_dir), "formatted"
    )
    assert "EqualTo(loan_status,Approved)" in plan
    assert "struct<application_id:string,borrower_id:string,loan_status:string>" in plan
    assert "Broadcast" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_borrower_distribution_does_not_scan_outcomes_or_application_ids(
    spark, small_dir
):
    plan = get_physical_plan(
        portfolio.borrower_distribution(spark, small_dir), "formatted"
    )
    assert "loan_outcomes" not in plan
    assert "application_id" not in plan
