"""Test raw signal jobs that produce randomised or approximate results."""

from collections import Counter

import numpy as np

from creditloom import domain
from creditloom.operators.signals import conform, mask_rent
from creditloom.plans.preparation import signals as jobs
from creditloom.sources.tables import read_signals
from tests.building import read_source_records, write_tables
from tests.comparing import assert_binomial, assert_rows_equal, collect_rows


def test_conform_is_idempotent(spark, odd_dir):
    conformed_df = conform(read_signals(spark, odd_dir))
    assert collect_rows(conform(conformed_df)) == collect_rows(conformed_df)


def test_publishing_signals_also_writes_population_split(spark, odd_dir, output):
    published_df = jobs.publish_conformed_signals(spark, odd_dir, output.root)
    split_df = spark.read.parquet(output.path("population_split"))
    expected = collect_rows(published_df.groupBy("borrower_type").count())
    assert_rows_equal(split_df.select("borrower_type", "borrowers"), expected)


def test_groups_and_flags_are_sampled_independently_with_expected_probabilities(
    spark, medium_dir
):
    rows = collect_rows(jobs.assign_weighted_groups(spark, medium_dir))
    group_counts = Counter(group for _, group, _, _ in rows)
    stratum_counts = Counter((group, probability) for _, group, probability, _ in rows)
    flagged_counts = Counter(
        (group, probability) for _, group, probability, flag in rows if flag
    )
    assert {probability for _, probability in stratum_counts} == {0.2, 0.5, 0.6, 0.9}
    for group, weight in {"A": 0.5, "B": 0.3, "C": 0.2}.items():
        assert_binomial(group_counts[group], len(rows), weight)
    for (group, probability), count in stratum_counts.items():
        assert_binomial(flagged_counts[group, probability], count, probability)


def test_group_assignment_is_independent_of_other_rows(spark, odd_dir, tmp_path):
    subset = read_source_records(odd_dir, "borrower_signals")[::-3]
    subset_groups_df = jobs.assign_weighted_groups(
        spark, write_tables(tmp_path, borrower_signals=subset)
    )
    assert set(collect_rows(subset_groups_df)) < set(
        collect_rows(jobs.assign_weighted_groups(spark, odd_dir))
    )


def test_masking_nulls_only_sampled_rent_and_thin_file_bureau_values(spark, odd_dir):
    source_by_id = {
        row["borrower_id"]: row
        for row in read_source_records(odd_dir, "borrower_signals")
    }
    masked_rows = jobs.mask_signals(spark, odd_dir).collect()
    assert len(masked_rows) == len(source_by_id)
    assert_binomial(sum(row.rent_masked for row in masked_rows), len(source_by_id), 0.2)
    for row in masked_rows:
        source_row = source_by_id[row.borrower_id]
        assert row.rent_avg_days_late == (
            None if row.rent_masked else source_row["rent_avg_days_late"]
        )
        for column in domain.BUREAU_COLUMNS:
            assert row[column] == (
                None
                if source_row["borrower_type"] == "Thin File"
                else source_row[column]
            )


def test_mask_rent_is_idempotent(spark, odd_dir):
    masked_df = mask_rent(read_signals(spark, odd_dir))
    assert collect_rows(mask_rent(masked_df)) == collect_rows(masked_df)


def test_rent_imputation_uses_approximate_median(spark, medium_dir):
    borrowers = read_source_records(medium_dir, "borrower_signals")
    source_rent = {row["borrower_id"]: row["rent_avg_days_late"] for row in borrowers}
    rows = collect_rows(jobs.approx_rent_imputation(spark, medium_dir))
    observed_rent = {
        borrower_id: rent for borrower_id, was_missing, rent in rows if not was_missing
    }
    (imputed_value,) = {rent for _, was_missing, rent in rows if was_missing}
    assert observed_rent == {
        borrower_id: rent
        for borrower_id, rent in source_rent.items()
        if rent is not None
    }
    assert_approx_quantile(
        imputed_value, list(observed_rent.values()), 0.5, tolerance=0.001
    )


def test_approximate_quantiles_are_within_rank_tolerance(spark, medium_dir):
    borrowers = read_source_records(medium_dir, "borrower_signals")
    rows = collect_rows(jobs.approx_signal_quantiles(spark, medium_dir))
    assert len(rows) == 2 * 6 * 5
    for segment, signal, percentile, non_null_count, estimate in rows:
        segment_values = (
            row[signal] for row in borrowers if row["borrower_type"] == segment
        )
        values = [value for value in segment_values if value is not None]
        assert non_null_count == len(values)
        assert_approx_quantile(estimate, values, percentile / 100, tolerance=0.002)


def test_all_null_signal_has_no_quantiles_or_imputed_value(spark, tmp_path):
    borrower = {"borrower_id": "B_1", "borrower_type": "Thin File", "age": 30}
    data_dir = write_tables(tmp_path, borrower_signals=[borrower])
    expected = [
        ("Thin File", "age", percentile, 1, 30.0) for percentile in (1, 25, 50, 75, 99)
    ]
    assert_rows_equal(jobs.approx_signal_quantiles(spark, data_dir), expected)
    assert_rows_equal(
        jobs.approx_rent_imputation(spark, data_dir), [("B_1", True, None)]
    )


def assert_approx_quantile(estimate, values, probability, tolerance):
    assert (
        np.less(values, estimate).sum() <= (probability + tolerance) * len(values) + 1
    )
    assert (
        np.greater(values, estimate).sum()
        <= (1 - probability + tolerance) * len(values) + 1
    )
