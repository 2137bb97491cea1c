"""Tests for tree scores and Shapley values against brute-force traversal and subset enumeration."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.errors import InputError
from creditloom.operators.scoring import score
from creditloom.operators.trees import MAX_DEPTH, Node, FeatureBatch, Tree, TreeModel
from creditloom.plans.modelling import scoring as jobs
from creditloom.sources import model_store
from creditloom.sources.stage_files import ASSESSMENT_FILE
from tests.brute_force import expected_log_odds, shapley_value
from tests.building import (
    create_df,
    make_random_tree,
    read_source_records,
    write_tables,
)
from tests.comparing import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    run_sql_definition,
)

FEATURES = ("a", "b", "c", "d", "e", "unused")
FEATURE_VALUES = st.sampled_from([None, -1.0, 0.0, 0.25, 0.3, 0.5, 1.0, 2.0])

STUMP = Tree(
    1, (Node("a", 0.5, False, 1, 2, 100, None), Node.leaf(75, -1.0), Node.leaf(25, 3.0))
)


def as_rows(*records):
    columns = {
        name: np.array([row[name] for row in records], float) for name in records[0]
    }
    return FeatureBatch(len(records), columns)


def test_threshold_value_goes_right_and_null_follows_default_direction():
    model = TreeModel(("a", "b"), (STUMP,))
    batch = as_rows({"a": 0.4}, {"a": 0.5}, {"a": None})
    assert model.base_value == 0
    assert model.log_odds(batch).tolist() == [-1, 3, 3]
    assert model.contributions(batch).tolist() == [[-1, 0], [3, 0], [3, 0]]


@pytest.mark.parametrize("left_cover", [1, 3, 7, 11, 29])
def test_split_with_equal_leaves_contributes_exactly_zero(left_cover):
    redundant_split = Node("b", 0.5, True, 3, 4, 30, None)
    leaves = (
        Node.leaf(70, -0.3),
        Node.leaf(left_cover, 0.1),
        Node.leaf(30 - left_cover, 0.1),
    )
    model = TreeModel(
        ("a", "b"), (Tree(1, (STUMP.nodes[0], redundant_split, *leaves)),)
    )
    contributions = model.contributions(
        as_rows(*({"a": a, "b": b} for a in (0, 1) for b in (0, 1)))
    )
    assert contributions[:, 0].all() and not contributions[:, 1].any()


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10**6),
    depth=st.integers(0, MAX_DEPTH),
    values=st.fixed_dictionaries(dict.fromkeys(FEATURES, FEATURE_VALUES)),
)
def test_scores_and_contributions_match_brute_force(seed, depth, values):
    rng = random.Random(seed)
    trees = tuple(
        Tree(tree_id, make_random_tree(rng, FEATURES[:-1], depth)) for tree_id in (1, 2)
    )
    model = TreeModel(FEATURES, trees)
    batch = as_rows(values)
    (contributions,) = model.contributions(batch)
    assert model.log_odds(batch)[0] == pytest.approx(
        expected_log_odds(model, values, FEATURES)
    )
    assert model.base_value == pytest.approx(expected_log_odds(model, values, ()))
    assert contributions == pytest.approx(
        [shapley_value(model, values, f) for f in FEATURES]
    )
    assert contributions[-1] == 0


@pytest.mark.parametrize("models", [{}, {"Thin File": TreeModel(("a",), (STUMP,))}])
def test_borrower_without_model_is_retained_as_high_risk(spark, models):
    features_df = create_df(
        spark, "borrower_type string, a int", [("thin file", 0), (None, 1)]
    )
    scored_df = score(features_df, models).drop("borrower_type", "a")
    assert_rows_equal(scored_df, [(None, None, None, "High Risk")] * 2)


def test_scoring_writes_the_assessment_file(spark, odd_dir, output):
    scores_df = jobs.score_with_stored_models(spark, odd_dir, output.root)
    written_df = spark.read.parquet(ASSESSMENT_FILE.path_in(output, "parquet"))
    columns = ("borrower_id", "risk_probability", "risk_category")
    assert len(written_df.columns) == 25
    assert_rows_equal(
        written_df.select(*columns), collect_rows(scores_df.select(*columns))
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.feature_contributions,
        jobs.contribution_summary,
        jobs.reason_codes,
        jobs.adverse_action_reasons,
        jobs.utility_drop_sensitivity,
    ],
)
def test_plan_has_single_udf_pass_and_prunes_unused_columns(spark, small_dir, job):
    result_df = job(spark, small_dir)
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert "location:string" not in get_physical_plan(result_df, "formatted")


def test_rejects_models_exceeding_max_trees_setting(spark, odd_dir):
    session = spark.newSession()
    config_key = model_store.MAX_TREES_SETTING
    session.conf.set(config_key, "17")
    with pytest.raises(InputError, match=f"more than 17 trees.*{config_key}"):
        model_store.read_stored_models(session, odd_dir)
    session.conf.set(config_key, "18")
    assert len(model_store.read_stored_models(session, odd_dir)) == 2


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_utility_drop_sensitivity_matches_scored_signal_updates(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    borrowers = read_source_records(data_dir, "borrower_signals")
    utility_col = "utility_on_time_pct"
    signal_updates = [
        row
        | {
            "update_id": update_id,
            utility_col: row[utility_col] and row[utility_col] * 0.9,
        }
        for update_id, row in enumerate(borrowers)
    ]
    scenario_dir = write_tables(
        tmp_path,
        borrower_signals=borrowers,
        signal_updates=signal_updates,
        model_trees=read_source_records(data_dir, "model_trees"),
    )
    scores_pdf = (
        run_sql_definition("model_scores", scenario_dir)
        .to_pandas()
        .dropna(subset="risk_probability")
    )

    expected = []
    for segment, segment_pdf in scores_pdf.sort_values("borrower_id").groupby(
        "borrower_type"
    ):
        before = segment_pdf[segment_pdf.update_id.isna()].risk_probability.to_numpy()
        after = segment_pdf[segment_pdf.update_id.notna()].risk_probability.to_numpy()
        tier_deltas = np.digitize(after, [0.2, 0.6]) - np.digitize(before, [0.2, 0.6])
        pct_change = 100 * (math.fsum(after) / math.fsum(before) - 1)
        means = before.mean(), after.mean()
        expected.append(
            (
                segment,
                len(before),
                *means,
                pct_change,
                sum(tier_deltas > 0),
                sum(tier_deltas < 0),
            )
        )
    assert_rows_equal(jobs.utility_drop_sensitivity(spark, data_dir), expected)
