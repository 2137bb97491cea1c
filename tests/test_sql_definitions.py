"""Test that each job with a SQL definition matches its results and has a scalable physical plan."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from creditloom import sql_definitions
from creditloom.cli import discover_jobs
from tests.comparing import assert_tables_equal, get_physical_plan, run_sql_definition

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if name in sql_definitions.names()
}

ORDERED_JOBS = {
    "approval_rate_by_employment",
    "default_rate_by_amount",
    "default_rate_by_tier",
    "early_defaults",
    "feature_profile",
    "population_split",
    "preview_borrowers",
    "riskiest_cohorts",
    "safest_approved_thin_files",
    "selected_early_defaults",
    "tier_distribution",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, odd_dir):
    """Yield a future per selected test, run concurrently because small jobs spend most of their time waiting."""
    data_dirs = {"small": small_dir, "odd": odd_dir}

    def run_and_compare(name, tables):
        result_df = JOBS[name](spark.newSession(), data_dirs[tables])
        assert_tables_equal(
            result_df,
            run_sql_definition(name, data_dirs[tables]),
            ordered=name in ORDERED_JOBS,
        )
        return result_df

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        test.name: pool.submit(run_and_compare, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(request, comparisons, name, tables):
    plan = get_physical_plan(comparisons[request.node.name].result())
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan, f"{name} on the {tables} tables"
