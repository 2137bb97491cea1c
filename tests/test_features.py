"""Tests for fitting and applying feature statistics."""

import pytest

from creditloom.domain import ENGINEERED_FEATURES
from creditloom.errors import MissingInputError
from creditloom.operators.features import (
    apply_statistics,
    build_features,
    fit_statistics,
)
from creditloom.plans.modelling.training import holdout_split
from creditloom.plans.preparation import features as jobs
from creditloom.plans.preparation.segments import segmentation_report
from creditloom.sources.model_store import load_statistics
from creditloom.sources.stage_files import FEATURE_FILE, SIGNAL_FILE
from creditloom.sources.tables import read_signals
from tests.building import read_source_records, create_signals_df, write_tables
from tests.comparing import (
    assert_tables_equal,
    assert_rows_equal,
    collect_rows,
    run_sql_definition,
)


def test_missing_rent_is_imputed_with_median_before_scaling(spark):
    signals_df = create_signals_df(
        spark, *({"rent_avg_days_late": v} for v in (1.0, 2.0, 3.0, 10.0, None))
    )
    scaled_df = build_features(signals_df).select("rent_avg_days_late")
    assert_rows_equal(
        scaled_df, [(0,), (1 / 9,), (2 / 9,), (1,), (1 / 6,)], ordered=True
    )


def test_constant_feature_scales_to_zero_and_all_null_feature_stays_null(spark):
    statistics = fit_statistics(
        create_signals_df(spark, *[{"overdraft_events": 2}] * 2)
    )
    new_signals_df = create_signals_df(
        spark, {"overdraft_events": 2}, {"overdraft_events": 5, "age": 1}
    )
    features_df = apply_statistics(
        new_signals_df.fillna(1.0, "job_tenure_months"), statistics
    )
    assert_rows_equal(
        features_df.select("overdraft_events", "job_tenure_months"),
        [(0, None), (3, None)],
    )


def test_approximate_median_is_one_of_the_middle_values(spark):
    signals_df = create_signals_df(
        spark, *({"rent_avg_days_late": v} for v in (1.0, 2.0, 3.0, 10.0))
    )
    assert fit_statistics(signals_df, exact=False)["rent_avg_days_late"].fill_value in (
        2.0,
        3.0,
    )


def test_feature_stage_reads_and_writes_csv(spark, small_dir, output):
    signals_df = read_signals(spark, small_dir)
    jobs.run_feature_stage(spark, SIGNAL_FILE.write(signals_df, output), output.root)
    saved_df = FEATURE_FILE.read(spark, output.path("features.csv"))
    assert_tables_equal(
        saved_df, run_sql_definition("build_borrower_features", small_dir)
    )
    assert load_statistics(output) == fit_statistics(signals_df)


def test_feature_stage_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(MissingInputError):
        jobs.run_feature_stage(spark, str(tmp_path / "signals.csv"))


def test_applies_saved_statistics_without_original_data(
    spark, odd_dir, output, tmp_path
):
    jobs.fit_feature_statistics(spark, odd_dir, output.root)
    updates = read_source_records(odd_dir, "signal_updates")
    updates_dir = write_tables(tmp_path / "later", signal_updates=updates)
    features_df = jobs.apply_feature_statistics(spark, updates_dir, output.root)
    assert_tables_equal(
        features_df, run_sql_definition("apply_feature_statistics", odd_dir)
    )


def test_train_only_features_apply_training_statistics_to_all_rows(
    spark, odd_dir, tmp_path
):
    features_df = jobs.train_only_features(spark, odd_dir)
    splits = dict(
        collect_rows(holdout_split(spark, odd_dir).select("borrower_id", "split"))
    )
    assert_rows_equal(
        features_df.select("borrower_id", "split").dropna(), splits.items()
    )

    borrowers = read_source_records(odd_dir, "borrower_signals")
    updates_dir = write_tables(
        tmp_path,
        borrower_signals=[
            row for row in borrowers if splits.get(row["borrower_id"]) == "train"
        ],
        signal_updates=[
            row | {"update_id": index} for index, row in enumerate(borrowers)
        ],
    )
    columns = ["borrower_id", *ENGINEERED_FEATURES]
    expected = run_sql_definition("apply_feature_statistics", updates_dir).select(
        columns
    )
    assert_tables_equal(features_df.select(columns), expected)


def test_segmentation_report_overwrites_previous_output(
    spark, small_dir, odd_dir, output
):
    segmentation_report(spark, small_dir, output.root)
    segmentation_report(spark, odd_dir, output.root)
    for name in ("population_split", "feature_profile"):
        saved_df = spark.read.parquet(output.path(name))
        assert_tables_equal(saved_df, run_sql_definition(name, odd_dir), ordered=True)
