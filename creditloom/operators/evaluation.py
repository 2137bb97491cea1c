"""Evaluation metrics for predicted default probabilities.

Every metric expects non-null ``is_default`` and ``risk_probability`` columns and is computed per
group of the ``by`` columns. Scores can come from any model, including one trained elsewhere.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
    when,
)

from creditloom.functions.bands import predicted_default
from creditloom.functions.numeric import percent, sum_or_zero
from creditloom.functions.predicates import has_defaulted, in_any_segment
from creditloom.operators.layout import unpivot_to_rows
from creditloom.operators.ordering import add_group_position, with_running_totals
from creditloom.operators.quantiles import SKETCH_ACCURACY

BY_SEGMENT = ("borrower_type",)

# Confusion matrix cells, keyed by (actual, predicted) class. A default is the positive class.
CELLS = {
    (0, 0): "true_negatives",
    (0, 1): "false_positives",
    (1, 0): "false_negatives",
    (1, 1): "true_positives",
}

AUC_GRID_POINTS = 500


def filter_evaluable(scored: DataFrame) -> DataFrame:
    """Keep borrowers that belong to a segment and have both a score and a label."""
    return scored.filter(in_any_segment()).dropna(
        subset=["risk_probability", "is_default"]
    )


def score_counts(scored: DataFrame, by: Sequence[str] = BY_SEGMENT) -> DataFrame:
    """Count positives and negatives per score, with running totals in descending score order.

    Ties are aggregated before sorting, so a very frequent score does not skew the sort.
    """
    counts = scored.groupBy(*by, "risk_probability").agg(
        count_if(has_defaulted()).alias("positives"),
        count_if(~has_defaulted()).alias("negatives"),
    )
    amounts = {
        "positives": col("positives"),
        "negatives": col("negatives"),
        "points": lit(1),
    }
    return with_running_totals(counts, amounts, [desc("risk_probability")], by)


def roc_curve(counts: DataFrame, by: Sequence[str] = BY_SEGMENT) -> DataFrame:
    """Build the ROC curve from ``score_counts``: the origin, then one point per distinct score."""
    is_highest = col("running_points") == 1
    is_start = explode(when(is_highest, lit([True, False])).otherwise(lit([False])))

    def running_total(name: str) -> Column:
        return when(col("is_start"), 0).otherwise(col(f"running_{name}"))

    return counts.withColumn("is_start", is_start).select(
        *by,
        running_total("points").alias("point_no"),
        when(~col("is_start"), col("risk_probability")).alias("threshold"),
        running_total("positives").alias("true_positives"),
        running_total("negatives").alias("false_positives"),
        try_divide(running_total("positives"), "total_positives").alias(
            "true_positive_rate"
        ),
        try_divide(running_total("negatives"), "total_negatives").alias(
            "false_positive_rate"
        ),
    )


def roc_auc(counts: DataFrame, by: Sequence[str] = BY_SEGMENT) -> DataFrame:
    """Compute the exact ROC AUC from ``score_counts``; null if either class is absent."""
    return counts.groupBy(*by).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        _auc().alias("roc_auc"),
    )


def _auc() -> Column:
    """Return the fraction of positive-negative pairs in which the positive scores higher.

    Ties count as half. Pairs are counted in doubles, since the count can overflow a 64-bit integer.
    """
    positives_above = col("running_positives") - col("positives") / 2
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return try_divide(F.sum(col("negatives") * positives_above), pair_count)


def approximate_roc_auc(scored: DataFrame, by: Sequence[str] = BY_SEGMENT) -> DataFrame:
    """Estimate the ROC AUC in one pass, without sorting the scores.

    Each class is approximated by evenly spaced quantiles of its scores. This shifts its
    distribution by at most half a grid step plus the sketch error, so the AUC error is at most
    0.003, however tightly the scores cluster.
    """
    midpoints = ", ".join(
        f"{(step + 0.5) / AUC_GRID_POINTS}D" for step in range(AUC_GRID_POINTS)
    )
    quantile_levels = expr(f"array({midpoints})")

    def class_quantiles(in_class: Column) -> Column:
        scores = when(in_class, col("risk_probability"))
        return percentile_approx(scores, quantile_levels, SKETCH_ACCURACY)

    sketches = scored.groupBy(*by).agg(
        count_if(has_defaulted()).alias("defaulters"),
        count_if(~has_defaulted()).alias("others"),
        array(
            class_quantiles(~has_defaulted()), class_quantiles(has_defaulted())
        ).alias("grids"),
    )
    keys = [*by, "defaulters", "others"]
    quantile_grids = sketches.select(
        *keys, posexplode("grids").alias("is_default", "grid")
    )
    score_window = Window.partitionBy(*by).orderBy(desc("score"))
    return (
        quantile_grids.withColumn("score", explode("grid"))
        .groupBy(*keys, "score")
        .agg(
            count_if(has_defaulted()).alias("positives"),
            count_if(~has_defaulted()).alias("negatives"),
        )
        .withColumn("running_positives", F.sum("positives").over(score_window))
        .groupBy(*keys)
        .agg(_auc())
        .toDF(*by, "positives", "negatives", "auc_estimate")
    )


def confusion_counts() -> list[Column]:
    """Return aggregate expressions for the four cells of the confusion matrix."""
    actual = col("is_default")
    predicted = predicted_default(col("risk_probability"))
    return [
        count_if((actual == a) & (predicted == p)).alias(n)
        for (a, p), n in CELLS.items()
    ]


def confusion_matrix(scored: DataFrame, by: Sequence[str] = BY_SEGMENT) -> DataFrame:
    """Count borrowers by actual and predicted class, including empty cells."""
    cells = (
        {"actual": actual, "predicted": predicted, "borrowers": col(name)}
        for (actual, predicted), name in CELLS.items()
    )
    return (
        scored.groupBy(*by)
        .agg(*confusion_counts())
        .select(*by, unpivot_to_rows(*cells))
    )


def classification_report(
    scored: DataFrame, by: Sequence[str] = BY_SEGMENT
) -> DataFrame:
    """Report per-class precision, recall, F1 and support, accuracy, and macro/weighted averages."""

    def divide_or_zero(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    def class_metrics(label: int) -> dict[str, Column]:
        correct = col(CELLS[label, label])
        actual = correct + col(CELLS[label, 1 - label])
        predicted = correct + col(CELLS[1 - label, label])
        return {
            "precision": divide_or_zero(correct, predicted),
            "recall": divide_or_zero(correct, actual),
            "f1_score": divide_or_zero(2 * correct, actual + predicted),
            "support": actual,
        }

    repaid = class_metrics(0)
    defaulted = class_metrics(1)
    total = repaid["support"] + defaulted["support"]

    def average_metrics(default_weight: Column | float) -> dict[str, Column]:
        return {
            name: repaid[name] * (1 - default_weight) + defaulted[name] * default_weight
            for name in ("precision", "recall", "f1_score")
        } | {"support": total}

    accuracy = (col("true_negatives") + col("true_positives")) / total
    report = {
        "0": repaid,
        "1": defaulted,
        "accuracy": {
            "precision": None,
            "recall": None,
            "f1_score": accuracy,
            "support": total,
        },
        "macro avg": average_metrics(0.5),
        "weighted avg": average_metrics(defaulted["support"] / total),
    }
    report_rows = ({"label": label, **metrics} for label, metrics in report.items())
    return (
        scored.groupBy(*by)
        .agg(*confusion_counts())
        .select(*by, unpivot_to_rows(*report_rows))
    )


def decile_calibration(scored: DataFrame, by: Sequence[str] = BY_SEGMENT) -> DataFrame:
    """Compare predicted and observed defaults per decile (1 = riskiest; borrower id breaks ties)."""
    predictions = scored.select(*by, "borrower_id", "risk_probability", "is_default")
    ranked = add_group_position(
        predictions, [desc("risk_probability"), "borrower_id"], by
    )
    decile = expr("int(10 * position div group_size + 1)").alias("decile")
    deciles = ranked.groupBy(*by, decile).agg(
        count("*").alias("borrowers"),
        count_if(has_defaulted()).alias("defaults"),
        F.min("risk_probability").alias("min_probability"),
        F.max("risk_probability").alias("max_probability"),
        avg("risk_probability").alias("mean_probability"),
        avg("is_default").alias("default_share"),
    )
    w = Window.partitionBy(*by)
    cumulative = F.sum("defaults").over(w.orderBy("decile"))
    total = F.sum("defaults").over(w)
    return deciles.withColumn("captured_share", try_divide(cumulative, total))


def cutoff_sweep(
    scored: DataFrame,
    cutoffs_pct: Sequence[int] = range(5, 101, 5),
    by: Sequence[str] = BY_SEGMENT,
) -> DataFrame:
    """Compute the approval and default rates from approving all borrowers below each cut-off."""
    score = col("risk_probability")
    min_cutoff = coalesce(
        *(when(score < pct / 100, pct) for pct in sorted(cutoffs_pct))
    )
    bucket_counts = scored.groupBy(*by, min_cutoff.alias("first_passed")).agg(
        count("*").alias("borrowers"), count_if(has_defaulted()).alias("defaults")
    )
    is_approved = col("first_passed") <= col("cutoff_pct")
    approved = sum_or_zero(when(is_approved, col("borrowers")))
    defaults = sum_or_zero(when(is_approved, col("defaults")))
    return (
        bucket_counts.withColumn("cutoff_pct", explode(lit(list(cutoffs_pct))))
        .groupBy(*by, "cutoff_pct")
        .agg(
            approved.alias("approved_borrowers"),
            defaults.alias("approved_defaults"),
            percent(approved, F.sum("borrowers")).alias("approval_rate_pct"),
            percent(defaults, approved).alias("default_rate_pct"),
        )
    )
