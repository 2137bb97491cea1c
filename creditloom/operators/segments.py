"""Comparisons of thin-file and traditional borrowers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    first,
    get,
    greatest,
    grouping_id,
    least,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from creditloom import domain
from creditloom.functions.bands import reliability_band, tier_order
from creditloom.functions.numeric import percent
from creditloom.functions.predicates import has_defaulted, in_any_segment, is_labelled
from creditloom.operators.joins import join_summary
from creditloom.operators.layout import unpivot_to_rows, build_label_grid
from creditloom.operators.quantiles import MAX_BUFFERED_VALUES, exact_quantiles

OVERALL = "Overall"

# The features on which the segments are compared.
COMPARED_FEATURES = (
    "age",
    "utility_on_time_pct",
    "rent_avg_days_late",
    "avg_bank_balance",
    "payment_reliability_score",
    "income_stability_score",
)

# Maximum whisker length in IQRs. The tolerance stops values on a fence from counting as outliers.
WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-12


def population_split(borrowers: DataFrame) -> DataFrame:
    """Return the count, share and default rate of each observed borrower type, largest first."""
    type_stats = borrowers.groupBy("borrower_type").agg(
        count("*").alias("borrowers"), _default_rate_pct()
    )
    total_count = borrowers.agg(count("*")).scalar()
    share = F.round(percent(col("borrowers"), total_count), 2)
    return type_stats.select(
        "borrower_type", "borrowers", share.alias("share_pct"), "default_rate_pct"
    ).orderBy(desc("borrowers"), "borrower_type")


def segment_summary(
    features: DataFrame, columns: Sequence[str] = COMPARED_FEATURES
) -> DataFrame:
    """Return the count, share, default rate and feature means per segment and overall."""
    segment_stats = (
        features.withColumn("known_type", when(in_any_segment(), col("borrower_type")))
        .rollup("known_type")
        .agg(
            when(grouping_id() == 1, OVERALL)
            .otherwise(col("known_type"))
            .alias("segment"),
            count("*").alias("borrowers"),
            _default_rate_pct(),
            *(avg(name).alias(f"mean_{name}") for name in columns),
        )
    )
    segments = build_label_grid(
        features.sparkSession, segment=[*domain.SEGMENTS, OVERALL]
    )
    summary = segments.join(segment_stats, "segment", "left").fillna({"borrowers": 0})
    total_count = features.agg(count("*")).scalar()
    return summary.select(
        "segment",
        "borrowers",
        F.round(percent(col("borrowers"), total_count), 2).alias("share_pct"),
        "default_rate_pct",
        *(f"mean_{name}" for name in columns),
    )


def _default_rate_pct() -> Column:
    rate = percent(F.sum("is_default"), count("is_default"))
    return F.round(rate, 2).alias("default_rate_pct")


def feature_profile(summary: DataFrame) -> DataFrame:
    """Reshape a ``segment_summary`` into one row per feature with a column per segment."""
    mean_columns = [name for name in summary.columns if name.startswith("mean_")]
    features = [col(name).alias(name.removeprefix("mean_")) for name in mean_columns]
    return (
        summary.unpivot("segment", features, "feature", "mean")
        .groupBy("feature")
        .pivot("segment", list(domain.SEGMENTS))
        .max("mean")
        .toDF("feature", "thin_file", "traditional")
        .orderBy("feature")
    )


def box_statistics(
    features: DataFrame,
    columns: Sequence[str] = COMPARED_FEATURES,
    max_buffered: int = MAX_BUFFERED_VALUES,
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each borrower type and feature."""
    group_keys = ["borrower_type"]
    valid_df = features.dropna(subset=group_keys).select(*group_keys, *columns)
    quartiles = exact_quantiles(
        valid_df, columns, (0.25, 0.5, 0.75), group_keys, max_buffered
    )
    unpivot_expr = unpivot_to_rows(
        *(
            {"feature": name, "value": col(name), "quartiles": col(f"{name}_quantiles")}
            for name in columns
        )
    )
    value = col("value")
    q1, median, q3 = (get("quartiles", index) for index in range(3))
    is_low_outlier = value < q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1) - FENCE_TOLERANCE
    is_high_outlier = value > q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1) + FENCE_TOLERANCE
    inlier_value = when(~is_low_outlier & ~is_high_outlier, value)
    return (
        join_summary(valid_df, quartiles, group_keys)
        .select(*group_keys, unpivot_expr)
        .dropna(subset="value")
        .groupBy(*group_keys, "feature")
        .agg(
            count("*").alias("known_values"),
            first(q1).alias("q1"),
            first(median).alias("median"),
            first(q3).alias("q3"),
            F.min(least(q1, inlier_value)).alias("whisker_low"),
            F.max(greatest(q3, inlier_value)).alias("whisker_high"),
            count_if(is_low_outlier).alias("outliers_low"),
            count_if(is_high_outlier).alias("outliers_high"),
        )
    )


def tier_distribution(assessments: DataFrame) -> DataFrame:
    """Count borrowers by tier and type, with each tier's share of the type, lowest risk first."""
    grouped = assessments.dropna(subset="borrower_type").groupBy(
        "risk_category", "borrower_type"
    )
    type_total = F.sum("count").over(Window.partitionBy("borrower_type"))
    return (
        grouped.count()
        .select(
            "risk_category",
            tier_order(col("risk_category")).alias("tier_order"),
            "borrower_type",
            col("count").alias("borrowers"),
            percent(col("count"), type_total).alias("share_of_type_pct"),
        )
        .orderBy("tier_order", "borrower_type")
    )


def default_correlations(
    borrowers: DataFrame, signals: Sequence[str] = domain.ALTERNATIVE_SIGNALS
) -> DataFrame:
    """Compute each signal's Pearson correlation with default per segment, ranked by magnitude.

    It is null if either variable is constant, where ``corr`` would raise or return rounding noise.
    """
    has_variance = (F.min("value") < F.max("value")) & (
        F.min("is_default") < F.max("is_default")
    )
    stddev_product = stddev_pop("value") * stddev_pop("is_default")
    correlation = when(
        has_variance, try_divide(covar_pop("value", "is_default"), stddev_product)
    )
    correlations = (
        borrowers.filter(in_any_segment() & is_labelled())
        .unpivot(["borrower_type", "is_default"], list(signals), "signal", "value")
        .dropna(subset="value")
        .groupBy("borrower_type", "signal")
        .agg(count("*").alias("pairs"), correlation.alias("correlation"))
    )
    grid = build_label_grid(
        borrowers.sparkSession, borrower_type=domain.SEGMENTS, signal=signals
    )
    rank_window = Window.partitionBy("borrower_type").orderBy(
        F.abs("correlation").desc(), "signal"
    )
    return (
        grid.join(correlations, ["borrower_type", "signal"], "left")
        .fillna({"pairs": 0})
        .withColumn("strength_rank", row_number().over(rank_window))
    )


def gig_reliability_default_rates(features: DataFrame) -> DataFrame:
    """Compute default rates by segment, gig worker flag and payment reliability band."""
    band = reliability_band(col("payment_reliability_score")).alias("reliability_band")
    borrower_count = count("*")
    default_count = count_if(has_defaulted())
    return (
        features.filter(in_any_segment() & is_labelled())
        .groupBy("borrower_type", "is_gig_worker", band)
        .agg(
            borrower_count.alias("borrowers"),
            default_count.alias("defaults"),
            percent(default_count, borrower_count).alias("default_rate_pct"),
            avg("income_fluctuation_pct").alias("mean_income_fluctuation_pct"),
        )
    )
