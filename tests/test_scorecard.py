"""Test scorecard refitting against a full-batch reference implementation of Newton's method."""

import numpy as np
import pandas as pd
import pytest

from creditloom.domain import SEGMENTS
from creditloom.plans.modelling.scorecard import (
    calibrate_scorecard_curve,
    refit_scorecard_weights,
)
from tests.building import read_source_records, write_tables
from tests.comparing import run_sql_definition


def fit_maximum_likelihood(features, labels):
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix
        weights += np.linalg.solve(
            hessian, design_matrix.T @ (np.asarray(labels) - probabilities)
        )
    return weights


def mean_log_loss(log_odds, labels):
    return np.logaddexp(0, log_odds * (1 - 2 * labels)).mean()


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_refitted_weights_maximise_likelihood(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    signals = pd.DataFrame(read_source_records(data_dir, "borrower_signals"))
    signals = signals.assign(
        rent_avg_days_late=signals.rent_avg_days_late.fillna(
            signals.rent_avg_days_late.median()
        ),
        log_balance=np.log1p(
            signals.avg_bank_balance.where(signals.avg_bank_balance > -1)
        ),
        credit_score_over_600=signals.credit_score - 600,
    )
    fitted_weights = refit_scorecard_weights(spark, data_dir).collect()
    for segment, term_count in zip(SEGMENTS, (8, 9)):
        segment_weights = [
            row for row in fitted_weights if row.borrower_type == segment
        ]
        intercept, *terms = (row.term for row in segment_weights)
        training_rows = signals[signals.borrower_type == segment].dropna(
            subset=[*terms, "is_default"]
        )
        assert (intercept, len(segment_weights)) == ("intercept", term_count)
        assert {row.rows_used for row in segment_weights} == {len(training_rows)}
        expected = fit_maximum_likelihood(
            training_rows[terms], training_rows.is_default
        )
        assert [row.weight for row in segment_weights] == pytest.approx(
            expected, rel=1e-8
        )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_calibrated_curve_maximises_likelihood(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = run_sql_definition("scorecard_probabilities", data_dir).to_pandas()
    borrowers = points.merge(
        pd.DataFrame(read_source_records(data_dir, "borrower_signals"))
    )
    curves = calibrate_scorecard_curve(spark, data_dir).collect()
    assert sorted(curve.borrower_type for curve in curves) == list(SEGMENTS)
    for segment, *actual in curves:
        training_rows = borrowers[borrowers.borrower_type == segment].dropna(
            subset=["points", "is_default"]
        )
        intercept, weight = fit_maximum_likelihood(
            training_rows.points, training_rows.is_default
        )
        baseline_loss = mean_log_loss(
            -0.1 * training_rows.points, training_rows.is_default
        )
        calibrated_loss = mean_log_loss(
            intercept + weight * training_rows.points, training_rows.is_default
        )
        expected = [
            len(training_rows),
            -weight,
            -intercept / weight,
            baseline_loss,
            calibrated_loss,
        ]
        assert actual == pytest.approx(expected, rel=1e-8)


@pytest.mark.parametrize("labels", [[1], [0, 0], [0, 1]])
def test_degenerate_segments_still_produce_output_rows(
    spark, small_dir, tmp_path, labels
):
    complete_row = next(
        row
        for row in read_source_records(small_dir, "borrower_signals")
        if None not in row.values()
    )
    borrowers = [
        complete_row | {"borrower_id": f"B_{i}", "is_default": label}
        for i, label in enumerate(labels)
    ]
    data_dir = write_tables(tmp_path, borrower_signals=borrowers)
    weights = refit_scorecard_weights(spark, data_dir).collect()
    assert sorted(row.rows_used for row in weights) == [0] * 8 + [len(labels)] * 9
    assert len(calibrate_scorecard_curve(spark, data_dir).collect()) == 2
