"""Edge-case tests for column functions."""

from collections import Counter
from datetime import UTC, date, datetime

import pytest
import xxhash
from pyspark.sql.functions import col, count, lit, raise_error

from creditloom.functions import bands, draws, loans, numeric, reasons, signals
from tests.building import create_df
from tests.comparing import assert_binomial, assert_rows_equal, collect_rows


def apply_column_function(spark, function, data_type, values):
    df = create_df(spark, f"x {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(function(col("x"))))]


def test_risk_category_includes_lower_bound_and_maps_null_to_high(spark):
    tiers = apply_column_function(
        spark, bands.risk_category, "double", [0.19, 0.2, 0.59, 0.6, None]
    )
    assert tiers == ["Low Risk", "Medium Risk", "Medium Risk", "High Risk", "High Risk"]


def test_predicted_default_threshold_is_exclusive(spark):
    assert apply_column_function(
        spark, bands.predicted_default, "double", [0.5, 0.500001, None]
    ) == [0, 1, None]


def test_loan_buckets(spark):
    buckets = apply_column_function(
        spark, bands.loan_bucket, "double", [4999.99, 5000, 15000, 30000, None]
    )
    assert buckets == ["Under 5k", "5k - 15k", "15k - 30k", "30k+", "30k+"]


def test_age_groups(spark):
    groups = apply_column_function(
        spark, bands.age_group, "int", [24, 25, 40, 41, None]
    )
    assert groups == ["Under 25", "25 - 40", "25 - 40", "Over 40", "Over 40"]


def test_reliability_score_on_boundary_falls_in_upper_band(spark):
    scores = [0.0, 0.7 + 0.1, 0.79, 1.0, None]
    assert apply_column_function(spark, bands.reliability_band, "double", scores) == [
        0,
        8,
        7,
        9,
        None,
    ]


def test_truncates_timestamps_to_month_in_utc(spark):
    timestamps = [
        datetime(2024, 1, 31, 23, 59, 59, 999_999, UTC),
        datetime(2024, 2, 1, tzinfo=UTC),
    ]
    months = apply_column_function(spark, bands.utc_month, "timestamp", timestamps)
    assert months == [date(2024, 1, 1), date(2024, 2, 1)]


def test_clip_preserves_nulls(spark):
    clipped = apply_column_function(
        spark, lambda x: numeric.clip(x, 300, 850), "double", [1, 500, 900, None]
    )
    assert clipped == [300, 500, 850, None]


def test_round_half_even_uses_binary_float_value(spark):
    values = [1.015, 0.125, 0.375, -0.125, None]
    rounded = apply_column_function(
        spark, lambda x: numeric.round_half_even(x, 2), "double", values
    )
    assert rounded == [1.01, 0.12, 0.38, -0.12, None]


def test_percent_is_null_for_zero_denominator(spark):
    assert apply_column_function(
        spark, lambda x: numeric.percent(lit(1), x), "long", [8, 0]
    ) == [12.5, None]


def test_rounded_mean_rounds_half_up(spark):
    amounts_df = create_df(spark, "x double", [(1.01,), (1.02,), (None,)])
    mean = numeric.rounded_mean(numeric.decimal_sum(col("x")), count("x"), 2)
    assert_rows_equal(amounts_df.agg(mean), [(1.02,)])


def test_log_loss_is_finite_for_confident_wrong_prediction(spark):
    losses = apply_column_function(
        spark, lambda x: numeric.log_loss(lit(1), x), "double", [0, -1000, 1000]
    )
    assert losses == pytest.approx([0.6931471805599453, 1000, 0])


def test_application_ids_are_zero_padded_without_truncation(spark):
    ids = apply_column_function(
        spark, loans.application_id, "long", [0, 1_234_567, 2**40]
    )
    assert ids == ["APP_000000", "APP_1234567", "APP_1099511627776"]


def test_payment_reliability(spark):
    schema = "utility_on_time_pct double, rent_avg_days_late double, mobile_disconnects double"
    scaled_df = create_df(spark, schema, [(0.8, 0.5, 0.25), (0.8, 0.5, None)])
    assert_rows_equal(
        scaled_df.select(signals.payment_reliability_score()), [(0.7,), (None,)]
    )


def test_uniform_draw_is_reproducible_without_spark(spark):
    keys = [f"B_{i:06d}" for i in range(50)]
    salt = xxhash.xxh64_intdigest("audit:7", seed=42)
    expected = [(xxhash.xxh64_intdigest(key, seed=salt) >> 11) / 2**53 for key in keys]
    assert (
        apply_column_function(
            spark, lambda x: draws.uniform(x, "audit", 7), "string", keys
        )
        == expected
    )


def test_weighted_choice_follows_weights_and_excludes_zero_weight(spark):
    weights = {"big": 3, "none": 0, "small": 1}
    counts = Counter(
        apply_column_function(
            spark, lambda x: draws.weighted_choice(x, weights, "g"), "int", range(8000)
        )
    )
    assert set(counts) == {"big", "small"}
    assert_binomial(counts["small"], 8000, 0.25)


def test_weighted_choice_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        draws.weighted_choice(lit(1), {"A": 2, "B": -1}, "g")


@pytest.mark.parametrize(
    "tier, share",
    [("Low Risk", 1.0), ("Medium Risk", 0.7), ("High Risk", 0.2), (None, 0.2)],
)
def test_approval_rate_matches_policy_for_each_tier(spark, tier, share):
    decisions = apply_column_function(
        spark, lambda x: loans.decision(x, lit(tier)), "int", range(4000)
    )
    assert_binomial(decisions.count("Approved"), 4000, share)
    assert set(decisions) <= {"Approved", "Declined"}


def explain(spark, **contributions):
    data_type = "array<struct<feature: string, contribution: double>>"
    return apply_column_function(
        spark, reasons.explanation, data_type, [list(contributions.items())]
    )[0].split("\n")


def test_explanation_lists_top_three_positive_then_negative_contributions(spark):
    assert explain(spark, a=0.5, credit_score=-0.7, c=0.1, d=0.0, f=0.3, e=0.3) == [
        "- a increased the predicted risk",
        "- e increased the predicted risk",
        "- f increased the predicted risk",
        "- credit score decreased the predicted risk",
    ]


def test_tied_negative_contributions_are_sorted_by_name(spark):
    lines = explain(spark, z=-0.1, age=-0.1, m=-0.1, b=-0.1)
    assert lines == [
        f"- {name} decreased the predicted risk" for name in ("age", "b", "m")
    ]


def test_all_zero_contributions_return_no_reasons_message(spark):
    assert explain(spark, a=0.0, b=-0.0) == [reasons.NO_REASONS]


def test_sorts_by_name_only_to_break_ties_among_top_contributions(spark, monkeypatch):
    error_expr = raise_error("Names were sorted").cast("array<struct<name: string>>")
    monkeypatch.setattr(reasons, "_ranked", lambda *_: error_expr)
    assert explain(spark, b=0.1, c=-0.2, d=0.0, e=0.0, a=0.4) == [
        "- a increased the predicted risk",
        "- b increased the predicted risk",
        "- c decreased the predicted risk",
    ]
    with pytest.raises(Exception, match="Names were sorted"):
        explain(spark, b=0.1, a=0.1)


def test_tie_at_cutoff_is_broken_by_name(spark):
    lines = explain(spark, z=0.1, y=0.3, x=0.2, b=0.1)
    assert lines == [
        f"- {name} increased the predicted risk" for name in ("y", "x", "b")
    ]
