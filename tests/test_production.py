"""Test model rollout, scoring of delivered borrower files and drift measurement."""

import math

import pytest

from creditloom.errors import MissingInputError
from creditloom.operators.drift import stability_report
from creditloom.operators.training import Boosting
from creditloom.plans.modelling.production import (
    assess_delivered_borrowers,
    retrain_and_rescore,
)
from creditloom.plans.modelling.scoring import reason_codes, score_with_stored_models
from creditloom.plans.modelling.training import assess_borrowers
from creditloom.plans.warehousing.runs import finish_scoring_run
from creditloom.plans.warehousing.updates import rescore_changed_borrowers
from creditloom.sources.stage_files import ASSESSMENT_FILE
from creditloom.streaming.readings import stream_score_updates
from tests.building import create_df, generate_dirty_tables, write_tables
from tests.comparing import (
    assert_tables_equal,
    assert_rows_equal,
    collect_rows,
    run_sql_definition,
)

SMALL_BOOSTING_CONFIG = Boosting(trees=3, max_depth=2, min_leaf_rows=5)


def test_all_scoring_jobs_use_retrained_models(spark, odd_dir, output, tmp_path):
    scores_df = retrain_and_rescore(spark, odd_dir, output.root, SMALL_BOOSTING_CONFIG)
    trees = spark.read.parquet(output.path("models/model_trees")).toArrow().to_pylist()
    retrained_dir = write_tables(
        tmp_path / "data", **generate_dirty_tables() | {"model_trees": trees}
    )
    expected = run_sql_definition("rescore_changed_borrowers", retrained_dir)
    assert_tables_equal(scores_df.select(expected.column_names), expected)
    for row in scores_df.collect():
        assert row.streamed_probability == (
            None if row.update_id is None else row.risk_probability
        )

    columns = ["borrower_id", "risk_probability"]
    assessed_scores = dict(
        collect_rows(
            assess_borrowers(spark, odd_dir, boosting=SMALL_BOOSTING_CONFIG).select(
                columns
            )
        )
    )
    initial_scores = dict(
        collect_rows(scores_df.select("borrower_id", "initial_probability"))
    )
    assert initial_scores == dict.fromkeys(initial_scores) | assessed_scores
    resumed_scores_df = finish_scoring_run(
        spark, odd_dir, models_dir=output.path("models")
    )
    assert_rows_equal(resumed_scores_df.select(columns), assessed_scores.items())


@pytest.mark.parametrize(
    "job",
    [
        score_with_stored_models,
        rescore_changed_borrowers,
        stream_score_updates,
        finish_scoring_run,
    ],
)
def test_scoring_raises_on_missing_models(spark, odd_dir, output, job):
    with pytest.raises(MissingInputError, match="no complete dataset"):
        job(spark, odd_dir, models_dir=output.root)


def test_delivery_assessment_matches_streaming_scores_and_batch_reason_codes(
    spark, tmp_path, output
):
    tables = generate_dirty_tables()
    lines = tables["signal_file_lines"]
    lines += [
        row | {"line_id": 1000 - row["line_id"], "file_name": "9.csv"}
        for row in lines[:50]
    ]
    data_dir = write_tables(tmp_path / "data", **tables)
    assessments_df = assess_delivered_borrowers(spark, data_dir, output.root)

    parsed_rows = (
        run_sql_definition("ingest_signal_files", data_dir)
        .sort_by("line_id")
        .to_pylist()
    )
    latest_rows = list(
        {
            row["borrower_id"]: row for row in parsed_rows if not row["reject_reason"]
        }.values()
    )
    updates = [row | {"update_id": row["line_id"]} for row in latest_rows]
    updates_dir = write_tables(
        tmp_path / "readings", **tables | {"signal_updates": updates}
    )
    score_columns = [
        "borrower_id",
        "borrower_type",
        "risk_probability",
        "risk_category",
    ]
    for name, columns in {
        "stream_score_updates": score_columns,
        "apply_feature_statistics": ["payment_reliability_score"],
    }.items():
        expected = run_sql_definition(name, updates_dir).select(["update_id", *columns])
        assert_rows_equal(
            assessments_df.select("line_id", *columns), collect_rows(expected)
        )

    borrowers_dir = write_tables(tmp_path / "borrowers", borrower_signals=latest_rows)
    reasons_df = reason_codes(spark, borrowers_dir, output.path("models"))
    assert_rows_equal(
        assessments_df.select("borrower_id", "explanation").dropna(),
        collect_rows(reasons_df),
    )
    assert ASSESSMENT_FILE.read(
        spark, output.path("assessments.parquet")
    ).count() == len(latest_rows)
    rejected_rows = [
        (row["line_id"], row["reject_reason"])
        for row in parsed_rows
        if row["reject_reason"]
    ]
    assert_rows_equal(
        output.read("quarantined_lines").select("line_id", "reject_reason"),
        rejected_rows,
    )


def test_population_stability_index_matches_manual_calculation(spark):
    baseline_df = create_df(
        spark, "kind string, x int", [*(("a", x) for x in range(1, 11)), ("b", None)]
    )
    monthly_rows = [
        *((1, "a", x) for x in range(1, 11)),
        (2, "a", 99),
        (1, "b", 5),
        (1, "c", None),
    ]
    current_df = create_df(spark, "month int, kind string, x int", monthly_rows)

    def compute_psi_term(current_fraction, baseline_fraction):
        return (current_fraction - baseline_fraction) * math.log(
            current_fraction / baseline_fraction
        )

    assert_rows_equal(
        stability_report(baseline_df, current_df, ["x"], group="kind", period="month"),
        [
            (1, "a", "x", 10, 10, 5.5, 5.5, 0),
            (
                2,
                "a",
                "x",
                10,
                1,
                5.5,
                99,
                compute_psi_term(1, 0.1) + 9 * compute_psi_term(0.0001, 0.1),
            ),
            (1, "b", "x", 1, 1, None, 5, 2 * compute_psi_term(1, 0.0001)),
            (1, "c", "x", 0, 1, None, None, None),
        ],
    )
