"""Tests for ranking and classification metrics."""

import random
from collections import defaultdict

import pytest

from creditloom.operators import evaluation
from creditloom.plans.modelling.evaluation import approx_roc_auc
from tests.brute_force import pairwise_auc
from tests.building import create_df
from tests.comparing import assert_rows_equal, collect_rows, run_sql_definition

LABELLED_SCORES = [(0, 0.1), (0, 0.4), (1, 0.4), (0, 0.5), (1, 0.8), (1, 0.9)]


def scored(spark, **groups):
    rows = [(name, *pair) for name, pairs in groups.items() for pair in pairs]
    return create_df(
        spark, "borrower_type string, is_default int, risk_probability double", rows
    )


def test_auc_counts_ties_as_half_and_is_null_for_single_class(spark):
    counts_df = evaluation.score_counts(
        scored(spark, six=LABELLED_SCORES, lone=[(1, 0.3)])
    )
    assert_rows_equal(
        evaluation.roc_auc(counts_df), [("six", 3, 3, 5 / 6), ("lone", 1, 0, None)]
    )
    assert_rows_equal(
        evaluation.roc_curve(counts_df).filter("borrower_type = 'lone'"),
        [("lone", 0, None, 0, 0, 0.0, None), ("lone", 1, 0.3, 1, 0, 1.0, None)],
    )


@pytest.mark.usefixtures("as_if_large")
def test_auc_matches_pairwise_brute_force(spark):
    rng = random.Random(3)
    pairs = [
        (int(rng.random() < p), round(p, 2)) for p in (rng.random() for _ in range(500))
    ]
    auc_df = evaluation.roc_auc(evaluation.score_counts(scored(spark, all=pairs)))
    assert_rows_equal(auc_df.select("roc_auc"), [(pairwise_auc(pairs),)])


def test_confusion_matrix_includes_zero_count_cells(spark):
    matrix_df = evaluation.confusion_matrix(scored(spark, six=LABELLED_SCORES)).drop(
        "borrower_type"
    )
    assert_rows_equal(matrix_df, [(0, 0, 3), (0, 1, 0), (1, 0, 1), (1, 1, 2)])


def test_classification_report_returns_zero_for_undefined_metrics(spark):
    report_df = evaluation.classification_report(
        scored(spark, safe=[(0, 0.1), (0, 0.5)])
    )
    assert_rows_equal(
        report_df.drop("borrower_type"),
        [
            ("0", 1, 1, 1, 2),
            ("1", 0, 0, 0, 0),
            ("accuracy", None, None, 1, 2),
            ("macro avg", 0.5, 0.5, 0.5, 2),
            ("weighted avg", 1, 1, 1, 2),
        ],
    )


def test_approximate_auc_is_accurate_for_clustered_and_tied_scores(spark):
    rng = random.Random(4)
    labelled_scores = [
        (int(rng.random() < p), p) for p in (rng.random() for _ in range(3000))
    ]
    groups = {
        "clustered": [(label, 0.5 + p * 1e-9) for label, p in labelled_scores],
        "tied": [(label, round(p, 1)) for label, p in labelled_scores],
        "six": LABELLED_SCORES,
        "lone": [(0, 0.3)],
    }
    estimates = collect_rows(evaluation.approximate_roc_auc(scored(spark, **groups)))
    assert len(estimates) == len(groups)
    for name, _, _, estimate in estimates:
        assert estimate == pytest.approx(pairwise_auc(groups[name]), abs=0.003)


def test_approximate_auc_covers_every_segment_and_month(spark, medium_dir):
    monthly_scores = defaultdict(list)
    for _, segment, day, probability, label in collect_rows(
        run_sql_definition("judged_scores", medium_dir)
    ):
        monthly_scores[segment, day.replace(day=1)].append((label, probability))
    estimates = collect_rows(approx_roc_auc(spark, medium_dir))
    assert len(estimates) == len(monthly_scores)
    for segment, month, positives, negatives, estimate in estimates:
        labels = [label for label, _ in monthly_scores[segment, month]]
        assert (positives, negatives) == (labels.count(1), labels.count(0))
        assert estimate == pytest.approx(
            pairwise_auc(monthly_scores[segment, month]), abs=0.003
        )
