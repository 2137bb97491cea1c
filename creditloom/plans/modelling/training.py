"""Model training stage and modelling experiments."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from creditloom.domain import SEED
from creditloom.functions.draws import holdout
from creditloom.operators import evaluation, experiments, explanations
from creditloom.operators.features import (
    apply_statistics,
    build_features,
    fit_statistics,
)
from creditloom.operators.scoring import Models, score
from creditloom.operators.training import Boosting, fit_segment_models, top_features
from creditloom.operators.trees import FittedModel
from creditloom.plans.preparation.features import run_feature_stage
from creditloom.runtime import run_concurrently, spread
from creditloom.sources import model_store
from creditloom.sources.csv_files import CsvRecords
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.stage_files import ASSESSMENT_FILE, FEATURE_FILE, FileFormat
from creditloom.sources.tables import read_signals, table_path

EXPLANATION_COLUMNS = ("base_value", "contributions", "explanation")


def run_assessment_stage(
    spark: SparkSession,
    features_path: str,
    output_dir: str | None = None,
    file_format: FileFormat = "csv",
    boosting: Boosting = Boosting(),
    csv_records: CsvRecords = "multi-line",
) -> DataFrame:
    """Train one model per segment from a feature file and write assessments for all borrowers.

    Also writes the models, holdout metrics, top features, a feature contribution summary and
    per-borrower explanations.
    """
    output = OutputFolder.at(spark, output_dir)
    features = FEATURE_FILE.read_for_many_passes(spark, features_path, csv_records)
    models = fit_segment_models(features, boosting)
    model_store.save_models(output, models)
    partitioned_features = spread(features, "borrower_id")
    report_tasks = [
        lambda: _publish_evaluation(output, features, models, boosting.seed),
        lambda: _publish_explanations(output, partitioned_features, models),
    ]
    run_concurrently(spark, lambda task: task(), report_tasks)
    path = ASSESSMENT_FILE.write(
        score(partitioned_features, models), output, file_format
    )
    return ASSESSMENT_FILE.read(spark, path)


def _publish_predictions(
    output: OutputFolder, features: DataFrame, models: Models, seed: int
) -> DataFrame:
    predictions = experiments.holdout_predictions(features, models, seed)
    return output.publish("holdout_predictions", predictions)


def _publish_evaluation(
    output: OutputFolder,
    features: DataFrame,
    models: Mapping[str, FittedModel],
    seed: int,
) -> None:
    predictions = _publish_predictions(output, features, models, seed)
    output.publish_all(
        {
            "holdout_metrics": lambda: experiments.holdout_metrics(
                features, predictions, seed
            ),
            "roc_points": lambda: evaluation.roc_curve(
                evaluation.score_counts(predictions)
            ),
            "confusion_matrix": evaluation.confusion_matrix(predictions),
            "class_report": evaluation.classification_report(predictions),
            "top_features": top_features(output.spark, models),
        }
    )


def _publish_explanations(
    output: OutputFolder, features: DataFrame, models: Models
) -> None:
    """Write the feature contribution summary and per-borrower explanations.

    Contributions are recomputed for each dataset because caching them would take far more space
    than the features.
    """
    contributions = explanations.with_contributions(features, models)
    contribution_rows = explanations.contribution_rows(contributions, models)
    reasons = explanations.with_explanation(contributions)
    output.publish_all(
        {
            "contribution_summary": explanations.summarise_contributions(
                contribution_rows
            ),
            "reasons": reasons.select("borrower_id", *EXPLANATION_COLUMNS),
        }
    )


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_features(read_signals(spark, data_dir))


def assess_borrowers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Run the feature and assessment stages; return each borrower's risk probability and tier."""
    output = OutputFolder.at(spark, output_dir)
    run_feature_stage(
        spark, table_path(data_dir, "borrower_signals"), output.root, "parquet"
    )
    features_path = FEATURE_FILE.path_in(output, "parquet")
    assessments = run_assessment_stage(
        spark, features_path, output.root, boosting=boosting
    )
    split = holdout(seed=boosting.seed).alias("split")
    return assessments.select(
        "borrower_id",
        "borrower_type",
        "is_default",
        split,
        "risk_probability",
        "risk_category",
    )


def holdout_split(
    spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Assign each labelled borrower in a known segment to the training or holdout set."""
    borrowers = read_signals(spark, data_dir).select(
        "borrower_id", "borrower_type", "is_default"
    )
    return borrowers.withColumn("split", holdout(test_share, seed)).dropna(
        subset="split"
    )


def fit_and_save(
    signals: DataFrame, output: OutputFolder, boosting: Boosting
) -> DataFrame:
    """Fit the feature statistics and models, save them to ``output`` and return the features."""
    statistics = fit_statistics(signals)
    features = apply_statistics(signals, statistics)
    model_store.save_models(output, fit_segment_models(features, boosting))
    model_store.save_statistics(output, statistics)
    return features


def train_segment_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train both models, save them with their feature statistics and return holdout metrics.

    Metrics are computed on the reloaded models, since those are what later runs score with.
    """
    output = OutputFolder.at(spark, output_dir)
    features = fit_and_save(read_signals(spark, data_dir), output, boosting)
    models = model_store.load_models(output)
    predictions = _publish_predictions(output, features, models, boosting.seed)
    return experiments.holdout_metrics(features, predictions, boosting.seed)


def top_model_features(
    spark: SparkSession, data_dir: str, count: int = 8, boosting: Boosting = Boosting()
) -> DataFrame:
    """Train both segment models and return each model's top features by importance."""
    return top_features(
        spark, fit_segment_models(_features(spark, data_dir), boosting), count
    )


def explain_trained_models(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Train both models and return predictions with feature contributions and text explanations."""
    features = _features(spark, data_dir)
    models = fit_segment_models(features, boosting)
    contributions = explanations.with_contributions(
        spread(features, "borrower_id"), models
    )
    return explanations.with_explanation(score(contributions, models)).select(
        "borrower_id", "borrower_type", "risk_probability", *EXPLANATION_COLUMNS
    )


def cross_validated_scores(
    spark: SparkSession, data_dir: str, folds: int = 3, boosting: Boosting = Boosting()
) -> DataFrame:
    """Return out-of-fold predictions for all labelled borrowers."""
    return experiments.cross_validate(_features(spark, data_dir), folds, boosting)


def tune_segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and tree count on holdout data and flag the best settings per segment."""
    return experiments.tune(_features(spark, data_dir))


def pooled_versus_segment_models(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Compare the performance of a single pooled model with the per-segment models."""
    return experiments.compare_pooling(_features(spark, data_dir), boosting)


def alternative_data_lift(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Measure the lift from alternative signals for borrowers with a credit bureau record."""
    return experiments.measure_lift(_features(spark, data_dir), boosting)
