"""Evaluate recorded risk scores against observed defaults, by segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from creditloom.operators import evaluation
from creditloom.operators.joins import star_join
from creditloom.sources.tables import read_signals, read_table


def _recorded_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "risk_scores")
    return evaluation.filter_evaluable(
        star_join(read_signals(spark, data_dir), inner=[scores])
    )


def roc_auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC: the fraction of defaulter/non-defaulter pairs ranked correctly."""
    return evaluation.roc_auc(
        evaluation.score_counts(_recorded_scores(spark, data_dir))
    )


def roc_curve_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve, with one point per distinct score."""
    return evaluation.roc_curve(
        evaluation.score_counts(_recorded_scores(spark, data_dir))
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC by segment and assessment month in a single pass."""
    month = trunc("assessment_date", "month")
    scored_df = _recorded_scores(spark, data_dir).withColumn("assessment_month", month)
    return evaluation.approximate_roc_auc(
        scored_df, by=["borrower_type", "assessment_month"]
    )


def confusion_matrix_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of actual versus predicted defaults."""
    return evaluation.confusion_matrix(_recorded_scores(spark, data_dir))


def classification_report_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and averages."""
    return evaluation.classification_report(_recorded_scores(spark, data_dir))


def score_decile_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed defaults by score decile, with cumulative capture rates."""
    return evaluation.decile_calibration(_recorded_scores(spark, data_dir))


def approval_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approval rate and default rate at each probability cut-off."""
    return evaluation.cutoff_sweep(_recorded_scores(spark, data_dir))
