"""Tests for shared-pass gradient boosting, checked against MLlib. Borrowers are generated by hashing row IDs."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, lit

from creditloom.operators import boosting, histograms, training
from creditloom.operators.boosting import (
    fit_boosted_trees,
    tasks_per_pass,
    build_training_set,
)
from creditloom.operators.training import (
    MISSING,
    Boosting,
    ModelSpec,
    fit_models,
    from_mllib,
)

FEATURES = ["balance", "days_late", "overdrafts"]
SMALL_BOOSTING_CONFIG = Boosting(trees=2, max_depth=2)


@pytest.fixture(autouse=True)
def always_in_shared_passes(monkeypatch):
    monkeypatch.setattr(training, "MIN_ROWS_FOR_SHARED_PASSES", 0)


def borrowers(spark, num_rows):
    return spark.range(num_rows, numPartitions=3).selectExpr(
        "concat('B_', id) AS borrower_id",
        "hash(id) / 2e9 AS balance",
        f"if(id % 5 = 0, {MISSING}, greatest(hash(id, 1) / 2e9, 0)) AS days_late",
        "double(pmod(hash(id, 2), 4)) AS overdrafts",
        "int(greatest(days_late, -0.5) + overdrafts / 4 - balance > hash(id, 3) / 1e9) is_default",
    )


@pytest.mark.parametrize("count, max_bins", [(30_000, 32), (3_000, 300)])
def test_trees_match_mllib(spark, monkeypatch, count, max_bins):
    monkeypatch.setattr(boosting, "MIN_ROWS_PER_TASK", 1_000)
    monkeypatch.setattr(boosting, "TREES_PER_CACHE", 2)
    monkeypatch.setattr(boosting, "TREES_PER_LINEAGE", 4)
    settings = Boosting(trees=7, max_depth=3, max_bins=max_bins)
    examples_df = borrowers(spark, count).select(
        *FEATURES, col("is_default").alias("label")
    )
    actual = fit_boosted_trees(
        [build_training_set(examples_df, FEATURES, settings)], {"any": (0, settings)}
    )["any"]

    classifier = GBTClassifier(
        maxIter=7,
        maxDepth=3,
        maxBins=max_bins,
        minInstancesPerNode=20,
        seed=settings.seed,
    )
    mllib_model = classifier.fit(
        examples_df.withColumn("features", array_to_vector(array(*FEATURES)))
    )
    expected = from_mllib(spark, mllib_model, FEATURES)
    assert actual.importances == pytest.approx(expected.importances, abs=1e-9)
    for actual_tree, expected_tree in zip(actual.trees, expected.trees, strict=True):
        assert [node[:-1] for node in actual_tree.nodes] == [
            node[:-1] for node in expected_tree.nodes
        ]
        expected_values = [leaf.value for leaf in expected_tree.leaves()]
        assert [leaf.value for leaf in actual_tree.leaves()] == pytest.approx(
            expected_values, abs=1e-9
        )


def test_joint_fit_shares_passes_and_matches_individual_fits(spark):
    borrowers_df = borrowers(spark, 2_000)
    sc = spark.sparkContext
    specs = {
        f"depth {depth}": ModelSpec(lit(True), FEATURES, Boosting(2 * depth, depth))
        for depth in (1, 2, 3, 4)
    }

    def fit_and_count_jobs(job_group, model_specs):
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            models = fit_models(borrowers_df, model_specs)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return models, len(sc.statusTracker().getJobIdsForGroup(job_group))

    joint_models, joint_job_count = fit_and_count_jobs("all depths", specs)
    individual_fits = {
        name: fit_and_count_jobs(name, {name: spec}) for name, spec in specs.items()
    }
    assert joint_models == {
        name: models[name] for name, (models, _) in individual_fits.items()
    }
    assert joint_job_count == pytest.approx(individual_fits["depth 4"][1], abs=2)


@pytest.mark.parametrize(
    "column, value, complaint",
    [
        ("is_default", 2, "Labels must be 0 or 1"),
        ("balance", float("nan"), "must not be NaN"),
    ],
)
def test_fit_rejects_invalid_values(spark, column, value, complaint):
    invalid_df = borrowers(spark, 50).withColumn(column, lit(value))
    with pytest.raises(Exception, match=complaint):
        fit_models(
            invalid_df, {"any": ModelSpec(lit(True), FEATURES, SMALL_BOOSTING_CONFIG)}
        )


def test_too_few_rows_produce_single_leaf_trees(spark):
    spec = ModelSpec(
        lit(True), FEATURES, replace(SMALL_BOOSTING_CONFIG, min_leaf_rows=1)
    )
    model = fit_models(borrowers(spark, 1), {"any": spec})["any"]
    assert [[node.cover for node in tree.nodes] for tree in model.trees] == [[1], [1]]
    assert model.importances == pytest.approx(dict.fromkeys(FEATURES, 1 / 3))


def test_tasks_per_pass_is_multiple_of_parallelism_for_large_inputs(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 12)
    row_counts = (1_000, 500_000, 20_000_000, 50_000_000, 120_000_000)
    assert [tasks_per_pass(spark, num_rows) for num_rows in row_counts] == [
        1,
        5,
        12,
        24,
        36,
    ]


def test_keeps_all_training_rows_when_row_count_is_overestimated(spark, monkeypatch):
    monkeypatch.setattr(training, "USUAL_PARTITIONS", 4)
    spec = ModelSpec(lit(True), FEATURES)
    assert (
        training._build_training_examples(
            borrowers(spark, 200), spec, size=40_000_000
        ).count()
        == 200
    )


def test_models_on_same_rows_share_training_set_and_use_own_features(
    spark, monkeypatch
):
    borrowers_df = borrowers(spark, 2_000)
    feature_sets = {"first": FEATURES[:1], "others": FEATURES[1:], "all": FEATURES}
    specs = {
        name: ModelSpec(lit(True), features, Boosting(7, 2))
        for name, features in feature_sets.items()
    }
    individual_models = {
        name: fit_models(borrowers_df, {name: spec})[name]
        for name, spec in specs.items()
    }
    monkeypatch.setattr(training, "checkpointed", Mock(wraps=training.checkpointed))
    assert fit_models(borrowers_df, specs) == individual_models
    assert training.checkpointed.call_count == 1


def test_groups_low_cardinality_features_within_joint_bin_limit():
    bin_counts = {0: 256, 1: 2, 2: 256, 3: 10, 4: 50}
    assert histograms.group_by_joint_bins(bin_counts, 2**16) == [[1, 3, 4], [0, 2]]
    assert histograms.group_by_joint_bins(bin_counts, 100) == [[1, 3], [4], [0], [2]]


@pytest.mark.parametrize("widths", [(256, 256, 2, 1, 9), (1, 256), (300, 3, 7)])
@pytest.mark.parametrize("forks", [0, 1, 6, 300])
def test_joint_histogram_totals_match_per_feature_totals(widths, forks):
    rng = np.random.default_rng(forks)
    num_rows = 70_000
    matrix = np.array(
        [rng.integers(num_bins, size=num_rows) for num_bins in (*widths, 2)]
    )
    margins = rng.normal(size=num_rows)
    signs = 2.0 * matrix[-1] - 1
    residuals = np.rint(
        4 * signs * histograms.MAX_UNITS / (1 + np.exp(2 * signs * margins))
    )
    nodes, splits = np.zeros(num_rows, int), []
    for node in range(forks):
        feature_index = node % len(widths)
        splits.append((node, feature_index, int(rng.integers(widths[feature_index]))))
        nodes = np.where(
            nodes == node, 2 * node + 1 + (matrix[feature_index] > splits[-1][2]), nodes
        )
    requested_nodes = list(range(forks, 2 * forks + 1, 2))

    request = [], splits, requested_nodes, histograms.MAX_UNITS, dict(enumerate(widths))
    block = 0, matrix.astype(np.min_scalar_type(max(widths) - 1)), {"any": margins}
    expected = np.zeros((2 * forks + 1, len(widths), max(widths), 2))
    row_stats = np.column_stack([np.full(num_rows, bool(forks)), residuals])
    for feature_index in range(len(widths)):
        np.add.at(expected, (nodes, feature_index, matrix[feature_index]), row_stats)
    actual = histograms.node_totals({0: {"any": request}}, block)["any"]
    assert np.array_equal(actual, expected[requested_nodes])


@pytest.mark.parametrize("max_training_rows", [None, 20_000])
def test_fit_sorts_only_ids_and_matches_model_from_full_row_sort(
    spark, monkeypatch, max_training_rows
):
    borrowers_df = borrowers(spark, 40_000)
    settings = replace(
        SMALL_BOOSTING_CONFIG, max_bins=32, max_training_rows=max_training_rows
    )
    spec = ModelSpec(lit(True), FEATURES, settings)
    reference_set = build_training_set(
        training._build_training_examples(borrowers_df, spec, 40_000),
        FEATURES,
        settings,
    )
    expected = fit_boosted_trees([reference_set], {"any": (0, settings)})
    sorted_columns = []
    original_sort = type(borrowers_df).sortWithinPartitions

    def sort_spy(df, *sort_keys):
        sorted_columns.append(df.columns)
        return original_sort(df, *sort_keys)

    monkeypatch.setattr(type(borrowers_df), "sortWithinPartitions", sort_spy)
    assert fit_models(borrowers_df.repartition(5), {"any": spec}) == expected
    assert sorted_columns == [["borrower_id"]]


def test_lookup_returns_one_row_per_sampled_id_with_duplicate_or_null_ids(spark):
    records = [("a", 1), ("a", 1), ("a", 1), ("b", 2), (None, 3), (None, 3), ("", 4)]
    borrowers_df = spark.createDataFrame(records, "borrower_id string, balance int")
    ids_df = spark.createDataFrame([("a",), ("a",), (None,)], "borrower_id string")
    assert sorted(training._lookup_by_ids(borrowers_df, ids_df).collect()) == [
        (1,),
        (1,),
        (3,),
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 9, 255, 256, 299])
def test_vectorised_binning_matches_searchsorted(count):
    thresholds = np.arange(count) / 8 - 1
    adjacent_values = [
        np.nextafter(thresholds, direction) for direction in (-np.inf, np.inf)
    ]
    values = np.concatenate(
        [thresholds, *adjacent_values, [MISSING, -0.0, 0.0, -MISSING]]
    )
    actual = histograms.bin_numbers(thresholds, values)
    assert np.array_equal(actual, np.searchsorted(thresholds, values))
