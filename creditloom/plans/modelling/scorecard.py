"""Jobs that apply, refit and calibrate the points-based scorecard."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators import scorecard
from creditloom.sources.tables import read_signals


def scorecard_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borrower's scorecard points, default probability and risk tier."""
    scored_df = scorecard.apply_scorecard(read_signals(spark, data_dir))
    return scored_df.select(
        "borrower_id", "points", "risk_probability", "risk_category"
    )


def refit_scorecard_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the scorecard's weights from observed defaults, as a benchmark for tree models."""
    return scorecard.refit_weights(read_signals(spark, data_dir))


def calibrate_scorecard_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the points-to-probability curve against each segment's observed defaults."""
    return scorecard.calibrate_curve(read_signals(spark, data_dir))
