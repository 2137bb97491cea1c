"""Tests for model training and holdout evaluation.

Two tests train with the default hyperparameters. The rest test how models are used, so they only
need a few trees instead of a hundred.
"""

import math
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import product
from pathlib import Path
from threading import Barrier
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array, coalesce, col, lit, when

from creditloom import domain
from creditloom.functions.draws import assign_fold, holdout
from creditloom.operators import experiments, training
from creditloom.operators.features import apply_statistics, build_features
from creditloom.operators.scoring import score
from creditloom.operators.training import (
    MISSING,
    Boosting,
    fit_segment_models,
    from_mllib,
)
from creditloom.plans.modelling import training as jobs
from creditloom.plans.modelling.scoring import score_with_stored_models
from creditloom.runtime import checkpointed, get_checkpoint_dir
from creditloom.sources.model_store import load_models, load_statistics
from creditloom.sources.stage_files import ASSESSMENT_FILE
from creditloom.sources.tables import read_signals
from tests.brute_force import pairwise_auc
from tests.building import create_df, read_source_records, write_tables
from tests.comparing import assert_binomial, assert_rows_equal, collect_rows

SMALL_BOOSTING_CONFIG = Boosting(
    trees=3, max_depth=2, learning_rate=0.3, min_leaf_rows=5
)


@pytest.fixture(scope="module")
def odd_features(spark, odd_dir):
    return checkpointed(build_features(read_signals(spark, odd_dir)))


def count_labelled_by_segment(data_dir):
    borrowers = read_source_records(data_dir, "borrower_signals")
    counts = Counter(
        row["borrower_type"] for row in borrowers if row["is_default"] is not None
    )
    return {segment: counts[segment] for segment in domain.SEGMENTS}


def test_holds_out_20_percent_of_labelled_rows_per_segment(spark, medium_dir):
    borrowers_df = jobs.holdout_split(spark, medium_dir)
    split_counts = Counter(collect_rows(borrowers_df.select("borrower_type", "split")))
    assert len(split_counts) == 4
    for segment, labelled_count in count_labelled_by_segment(medium_dir).items():
        assert (
            split_counts[segment, "train"] + split_counts[segment, "test"]
            == labelled_count
        )
        assert_binomial(split_counts[segment, "test"], labelled_count, 0.2)


def test_default_models_round_trip_and_meet_holdout_thresholds(
    spark, large_dir, output
):
    reports = jobs.train_segment_models(spark, large_dir, output.root).collect()
    models = load_models(output)
    labelled_counts = count_labelled_by_segment(large_dir)
    features_df = apply_statistics(
        read_signals(spark, large_dir), load_statistics(output)
    )
    predictions = spark.read.parquet(output.path("holdout_predictions")).collect()
    assert_rows_equal(experiments.holdout_predictions(features_df, models), predictions)

    assert sorted(report.feature_count for report in reports) == [12, 15]
    for report in reports:
        segment, trees = report.borrower_type, models[report.borrower_type].trees
        holdout_rows = (row for row in predictions if row.borrower_type == segment)
        labelled_scores = [
            (row.is_default, row.risk_probability) for row in holdout_rows
        ]
        confusion = Counter(
            (label, probability > 0.5) for label, probability in labelled_scores
        )
        assert set(models[segment].features) == set(domain.FEATURES_BY_SEGMENT[segment])
        assert len(trees) == 100
        assert max(len(leaf.path) for tree in trees for leaf in tree.leaves()) == 4
        assert (
            trees[0].nodes[0].cover
            == report.train_rows
            == labelled_counts[segment] - len(labelled_scores)
        )
        assert (report.false_positives, report.false_negatives) == (
            confusion[0, 1],
            confusion[1, 0],
        )
        assert report.roc_auc == pytest.approx(pairwise_auc(labelled_scores))
        assert report.roc_auc > {"Thin File": 0.72, "Traditional": 0.80}[segment]
        likelihoods = [
            probability if label else 1 - probability
            for label, probability in labelled_scores
        ]
        assert report.log_loss == pytest.approx(-np.log(likelihoods).mean())
        base_rate, mean_probability = np.mean(labelled_scores, axis=0)
        assert mean_probability == pytest.approx(base_rate, abs=0.02)
        assert report.log_loss < -base_rate * np.log(base_rate) - (
            1 - base_rate
        ) * np.log(1 - base_rate)


def test_large_segment_training_is_independent_of_parallelism(spark, monkeypatch):
    borrowers_df = spark.range(140_000).selectExpr(
        "concat('B_', id) AS borrower_id",
        "'Thin File' AS borrower_type",
        "hash(id) / 2e9 AS signal",
        "int(hash(id) > hash(id, 1)) AS is_default",
    )
    models = []
    for cores in (2, 16):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        repartitioned_df = borrowers_df.repartition(cores)
        models.append(
            fit_segment_models(
                repartitioned_df, SMALL_BOOSTING_CONFIG, {"Thin File": ["signal"]}
            )
        )
    assert models[0] == models[1]
    assert models[0]["Thin File"].trees[0].nodes[0].cover > 100_000
    assert not list(Path(get_checkpoint_dir(spark)).glob("classifier-*"))


def test_downsamples_to_max_training_rows(odd_features):
    capped_config = replace(SMALL_BOOSTING_CONFIG, max_training_rows=30)
    for model in fit_segment_models(odd_features, capped_config).values():
        assert model.trees[0].nodes[0].cover == pytest.approx(30, abs=15)


def test_tuning_searches_full_grid_with_one_training_set_per_segment(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(training, "checkpointed", Mock(wraps=checkpointed))
    results = jobs.tune_segment_models(spark, small_dir).collect()
    assert training.checkpointed.call_count == 2
    param_grid = product(domain.SEGMENTS, (2, 4, 6), (25, 50, 100))
    assert sorted(row[:3] for row in results) == list(param_grid)
    for segment in domain.SEGMENTS:
        segment_rows = [row for row in results if row.borrower_type == segment]
        assert [row for row in segment_rows if row.is_best] == [
            min(segment_rows, key=lambda row: row.log_loss)
        ]


def test_converted_model_matches_mllib_including_at_split_thresholds(spark):
    grid = [(a, b) for a in (None, 0.0, 1.0, 2.0, 3.0) for b in (None, 0.0, 1.0, 2.0)]
    train_rows = [(a, b, int(a is None or a > (b or 0))) for a, b in grid]
    threshold_rows = [(a and a - 0.5, b and b - 0.5, 0) for a, b in grid]
    feature_vector = array_to_vector(
        array(*(coalesce(name, lit(MISSING)) for name in "ab"))
    )

    def build_input_df(rows):
        extra_columns = {"features": feature_vector, "borrower_type": lit("any")}
        return create_df(spark, "a double, b double, label int", rows).withColumns(
            extra_columns
        )

    mllib_model = GBTClassifier(maxIter=4, maxDepth=3).fit(build_input_df(train_rows))
    model = from_mllib(spark, mllib_model, ["a", "b"])
    scored_df = score(
        mllib_model.transform(build_input_df(train_rows + threshold_rows)),
        {"any": model},
    )
    actual, expected = zip(
        *collect_rows(
            scored_df.select("risk_probability", vector_to_array("probability")[1])
        )
    )
    assert actual == pytest.approx(expected, rel=1e-12)


def test_models_ignore_row_order_and_holdout_labels(odd_features):
    flipped_label = when(holdout() == "test", 1 - col("is_default")).otherwise(
        col("is_default")
    )
    perturbed_df = odd_features.withColumn("is_default", flipped_label).repartition(5)
    assert fit_segment_models(
        perturbed_df, SMALL_BOOSTING_CONFIG
    ) == fit_segment_models(odd_features, SMALL_BOOSTING_CONFIG)


def test_unlabelled_segment_is_reported_without_a_model(spark, odd_dir, tmp_path):
    borrowers = [
        row | {"is_default": 0 if row["borrower_type"] == "Traditional" else None}
        for row in read_source_records(odd_dir, "borrower_signals")
    ]
    data_dir = write_tables(tmp_path, borrower_signals=borrowers)
    reports_df = jobs.train_segment_models(
        spark, data_dir, boosting=SMALL_BOOSTING_CONFIG
    )
    thin_file, traditional = sorted(reports_df.collect())
    assert tuple(thin_file) == ("Thin File", 12, 0, 0, 0, 0, 0, 0, 0, None, None)
    assert (traditional.true_negatives, traditional.roc_auc) == (
        traditional.test_rows,
        None,
    )


def test_modelling_stage_assesses_all_borrowers_and_publishes_reports(
    spark, odd_dir, output
):
    assessments = jobs.assess_borrowers(
        spark, odd_dir, output.root, SMALL_BOOSTING_CONFIG
    ).collect()
    modelled_rows = [row for row in assessments if row.borrower_type in domain.SEGMENTS]
    assert len(assessments) == len(read_source_records(odd_dir, "borrower_signals"))
    assert modelled_rows == [
        row for row in assessments if row.risk_probability is not None
    ]
    assert all((row.split is None) == (row.is_default is None) for row in modelled_rows)
    assert ASSESSMENT_FILE.read(spark, output.path("assessments.csv")).count() == len(
        assessments
    )
    expected_counts = {
        "holdout_metrics": 2,
        "confusion_matrix": 8,
        "class_report": 10,
        "top_features": 16,
        "contribution_summary": 27,
        "reasons": len(modelled_rows),
    }
    assert {
        name: spark.read.parquet(output.path(name)).count() for name in expected_counts
    } == expected_counts
    assert (
        spark.read.parquet(output.path("roc_points")).filter("point_no = 0").count()
        == 2
    )

    rescored_df = score_with_stored_models(spark, odd_dir, models_dir=output.root)
    expected = [(row.borrower_id, row.risk_probability) for row in assessments]
    assert_rows_equal(rescored_df.select("borrower_id", "risk_probability"), expected)


def test_strongest_signals_rank_highest_in_feature_importance(spark, medium_dir):
    importances_by_segment = defaultdict(dict)
    for row in jobs.top_model_features(
        spark, medium_dir, 15, SMALL_BOOSTING_CONFIG
    ).collect():
        importances_by_segment[row.borrower_type][row.feature] = row.importance
    for segment, importances in importances_by_segment.items():
        assert set(importances) == set(domain.FEATURES_BY_SEGMENT[segment])
        assert list(importances) == sorted(
            importances, key=lambda name: (-importances[name], name)
        )
        assert sum(importances.values()) == pytest.approx(1)
        assert "overdraft_events" in list(importances)[:4]
    assert "credit_score" in list(importances_by_segment["Traditional"])[:4]


def test_contributions_sum_to_predicted_log_odds(spark, odd_dir):
    explanations = jobs.explain_trained_models(
        spark, odd_dir, SMALL_BOOSTING_CONFIG
    ).collect()
    assert len({(row.borrower_type, row.base_value) for row in explanations}) == 2
    for row in explanations:
        names, values = zip(*row.contributions)
        log_odds = math.log(row.risk_probability / (1 - row.risk_probability))
        assert list(names) == sorted(domain.FEATURES_BY_SEGMENT[row.borrower_type])
        assert row.base_value + sum(values) == pytest.approx(log_odds, abs=1e-9)
        assert row.explanation.count("increased") == min(
            3, sum(value > 0 for value in values)
        )


def test_out_of_fold_scores_have_no_label_leakage(spark, odd_dir, odd_features):
    scores_df = jobs.cross_validated_scores(
        spark, odd_dir, boosting=SMALL_BOOSTING_CONFIG
    )
    fold_counts = Counter(
        collect_rows(scores_df.dropna().select("borrower_type", "fold"))
    )
    for segment, labelled_count in count_labelled_by_segment(odd_dir).items():
        assert sum(fold_counts[segment, fold] for fold in (1, 2, 3)) == labelled_count
        assert_binomial(fold_counts[segment, 1], labelled_count, 1 / 3)

    flipped_label = when(assign_fold(3) == 1, 1 - col("is_default")).otherwise(
        col("is_default")
    )
    rescored_df = experiments.cross_validate(
        odd_features.withColumn("is_default", flipped_label), 3, SMALL_BOOSTING_CONFIG
    )
    columns = ("fold", "borrower_id", "risk_probability")
    changed_rows = set(collect_rows(scores_df.select(*columns))) - set(
        collect_rows(rescored_df.select(*columns))
    )
    assert {fold for fold, _, _ in changed_rows} == {2, 3}


def test_tuning_metrics_for_truncated_model_match_direct_training(odd_features):
    results_df = experiments.tune(odd_features, (1, 2), (3, 5), SMALL_BOOSTING_CONFIG)
    predictions_df = experiments.holdout_predictions(
        odd_features, fit_segment_models(odd_features, SMALL_BOOSTING_CONFIG)
    )
    columns = ("borrower_type", "labelled_rows", "test_rows", "log_loss", "roc_auc")
    expected_df = experiments.holdout_metrics(odd_features, predictions_df).select(
        *columns
    )
    assert_rows_equal(
        results_df.filter("max_depth = 2 AND trees = 3").select(*columns),
        collect_rows(expected_df),
    )
    for segment in domain.SEGMENTS:
        segment_rows = (
            results_df.filter(col("borrower_type") == segment)
            .orderBy("log_loss")
            .collect()
        )
        assert [row.is_best for row in segment_rows] == [True, False, False, False]


def test_pooled_and_segment_models_are_evaluated_on_same_rows(spark, medium_dir):
    results = jobs.pooled_versus_segment_models(
        spark, medium_dir, SMALL_BOOSTING_CONFIG
    ).collect()
    assert len({(row.borrower_type, row.model) for row in results}) == len(results) == 4
    assert (
        len({(row.borrower_type, row.test_rows, row.default_share) for row in results})
        == 2
    )
    assert len({row.roc_auc for row in results}) == 4
    assert all(row.roc_auc > 0.6 for row in results)


def test_alternative_data_improves_auc_over_bureau_baseline(spark, medium_dir):
    results = jobs.alternative_data_lift(
        spark, medium_dir, SMALL_BOOSTING_CONFIG
    ).collect()
    alternative, bureau, combined = sorted(results)
    assert [row.feature_count for row in (bureau, alternative, combined)] == [3, 12, 15]
    assert bureau.auc_lift == 0
    assert combined.auc_lift == combined.roc_auc - bureau.roc_auc > 0


def test_explanations_are_published_without_caching(
    spark, odd_features, output, monkeypatch
):
    models = fit_segment_models(odd_features, SMALL_BOOSTING_CONFIG)
    monkeypatch.setattr(type(odd_features), "persist", Mock(side_effect=AssertionError))
    jobs._publish_explanations(output, odd_features, models)
    modelled_df = odd_features.filter(col("borrower_type").isin(*models))
    segment_counts = dict(collect_rows(modelled_df.groupBy("borrower_type").count()))
    assert output.read("reasons").count() == sum(segment_counts.values())
    summary_df = output.read("contribution_summary").select(
        "borrower_type", "feature", "borrowers"
    )
    assert_rows_equal(
        summary_df,
        [(s, name, segment_counts[s]) for s in models for name in models[s].features],
    )


def test_metrics_and_explanations_are_published_concurrently(
    spark, odd_dir, output, monkeypatch
):
    barrier = Barrier(2, timeout=30)
    assessments_existed = []

    def fake_publish(*_):
        barrier.wait()
        assessments_existed.append(output.has("assessments.csv"))

    monkeypatch.setattr(jobs, "_publish_evaluation", fake_publish)
    monkeypatch.setattr(jobs, "_publish_explanations", fake_publish)
    jobs.assess_borrowers(spark, odd_dir, output.root, SMALL_BOOSTING_CONFIG)
    assert assessments_existed == [False, False]
    assert output.has("assessments.csv")
