"""Interpretable points scorecard that needs no training, with refitting and calibration."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    lit,
    log1p,
    try_divide,
    when,
)

from creditloom import domain, schemas
from creditloom.functions.bands import risk_category
from creditloom.functions.numeric import clip, log_loss, sigmoid
from creditloom.functions.predicates import in_any_segment, in_segment
from creditloom.functions.text import translate
from creditloom.operators.features import impute_median
from creditloom.runtime import checkpointed, run_concurrently, create_small_dataframe

# Points per raw unit of each term; a higher score means lower risk.
POINTS_PER_UNIT = {
    "utility_on_time_pct": 0.1,
    "rent_avg_days_late": -0.5,
    "mobile_disconnects": -2.0,
    "log_balance": 1.0,
    "overdraft_events": -3.0,
    "job_tenure_months": 0.05,
    "income_fluctuation_pct": -0.1,
    "credit_score_over_600": 0.05,
}
BUREAU_TERM = "credit_score_over_600"
NEUTRAL_CREDIT_SCORE = 600.0

# Slope and clipping bounds of the standard logistic curve from points to probability of default.
CURVE_SLOPE = 0.1
PROBABILITY_LIMITS = (0.01, 0.95)

INTERCEPT = "intercept"


class LogisticFit(NamedTuple):
    """Fitted weights in log-odds of default per unit; each is ``None`` if the input was empty."""

    rows_used: int
    weights: dict[str, float | None]


def add_scorecard_terms(signals: DataFrame) -> DataFrame:
    """Impute missing rent values and add the derived log-balance and bureau terms.

    The bureau term is 0 for all but traditional borrowers.
    """
    centered_score = col("credit_score") - NEUTRAL_CREDIT_SCORE
    return impute_median(signals).withColumns(
        {
            "log_balance": log1p("avg_bank_balance"),
            BUREAU_TERM: when(in_segment(domain.TRADITIONAL), centered_score).otherwise(
                0.0
            ),
        }
    )


def points(weights: Mapping[str, float] = POINTS_PER_UNIT) -> Column:
    """Return the weighted sum of the term columns from ``add_scorecard_terms``.

    A missing credit score counts as a score of 0. Any other missing term makes the sum null.
    """
    bureau_term = coalesce(BUREAU_TERM, lit(-NEUTRAL_CREDIT_SCORE))
    terms = {
        term: bureau_term if term == BUREAU_TERM else col(term) for term in weights
    }
    return sum(terms[term] * weight for term, weight in weights.items())


def points_to_probability(
    score: Column, slope: float = CURVE_SLOPE, offset: float = 0.0
) -> Column:
    """Convert ``score`` to a clipped probability of default; a score of ``offset`` maps to 0.5."""
    return clip(sigmoid(-slope * (score - offset)), *PROBABILITY_LIMITS)


def apply_scorecard(
    signals: DataFrame,
    weights: Mapping[str, float] = POINTS_PER_UNIT,
    slope: float = CURVE_SLOPE,
    offset: float = 0.0,
) -> DataFrame:
    """Add ``points``, ``risk_probability`` and ``risk_category`` to raw signals."""
    return (
        add_scorecard_terms(signals)
        .withColumn("points", points(weights))
        .withColumn(
            "risk_probability", points_to_probability(col("points"), slope, offset)
        )
        .withColumn("risk_category", risk_category(col("risk_probability")))
    )


def refit_weights(signals: DataFrame) -> DataFrame:
    """Fit maximum-likelihood term weights for each segment, in log-odds of default."""
    terms_by_segment = {
        domain.THIN_FILE: [term for term in POINTS_PER_UNIT if term != BUREAU_TERM],
        domain.TRADITIONAL: list(POINTS_PER_UNIT),
    }
    training_df = _complete_rows(add_scorecard_terms(signals), list(POINTS_PER_UNIT))
    weight_rows = [
        (segment, term, weight, fit.rows_used)
        for segment, fit in _fit_segments(training_df, terms_by_segment).items()
        for term, weight in fit.weights.items()
    ]
    schema = schemas.schema_of(
        borrower_type=schemas.TEXT,
        term=schemas.TEXT,
        weight=schemas.DOUBLE,
        rows_used=schemas.LONG,
    )
    return create_small_dataframe(signals.sparkSession, weight_rows, schema)


def calibrate_curve(signals: DataFrame) -> DataFrame:
    """Fit the curve's slope and offset per segment and report the log loss before and after."""
    training_df = _complete_rows(
        add_scorecard_terms(signals).withColumn("points", points()), ["points"]
    )
    fits = _fit_segments(training_df, dict.fromkeys(domain.SEGMENTS, ["points"]))

    def get_weight(term: str) -> Column:
        weights = {segment: fit.weights[term] for segment, fit in fits.items()}
        return translate(col("borrower_type"), weights).cast("double")

    label = col("is_default")
    score = col("points")
    calibrated_log_odds = get_weight(INTERCEPT) + get_weight("points") * score
    losses = training_df.groupBy("borrower_type").agg(
        avg(log_loss(label, -CURVE_SLOPE * score)).alias("log_loss_before"),
        avg(log_loss(label, calibrated_log_odds)).alias("log_loss_after"),
    )
    row_counts = create_small_dataframe(
        signals.sparkSession,
        [(segment, fit.rows_used) for segment, fit in fits.items()],
        schemas.schema_of(borrower_type=schemas.TEXT, rows_used=schemas.LONG),
    )
    return row_counts.join(losses, "borrower_type", "left").select(
        "borrower_type",
        "rows_used",
        (-get_weight("points")).alias("slope"),
        try_divide(-get_weight(INTERCEPT), get_weight("points")).alias("points_offset"),
        "log_loss_before",
        "log_loss_after",
    )


def _complete_rows(df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return labelled rows that belong to a known segment and have no missing terms."""
    return (
        df.filter(in_any_segment())
        .select("borrower_type", "is_default", *terms)
        .dropna()
    )


def _fit_segments(
    df: DataFrame, terms: Mapping[str, list[str]]
) -> dict[str, LogisticFit]:
    """Fit an unpenalised logistic regression per segment by IRLS, which needs only a few passes."""

    def fit_segment(segment: str) -> LogisticFit:
        term_names = [INTERCEPT, *terms[segment]]
        features = array_to_vector(array(*terms[segment])).alias("features")
        training_df = checkpointed(
            df.filter(in_segment(segment)).select("is_default", features)
        )
        row_count = training_df.count()
        if not row_count:
            return LogisticFit(0, dict.fromkeys(term_names))
        regression = GeneralizedLinearRegression(
            family="binomial", labelCol="is_default", tol=1e-7
        )
        model = regression.fit(training_df)
        weights = [model.intercept, *model.coefficients.toArray().tolist()]
        return LogisticFit(row_count, dict(zip(term_names, weights)))

    return dict(zip(terms, run_concurrently(df.sparkSession, fit_segment, terms)))
