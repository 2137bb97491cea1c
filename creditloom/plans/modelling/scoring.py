"""Jobs that score borrowers and explain predictions using stored models.

By default, the jobs read trees from the source table and scale features over the full population.
If ``models_dir`` is given, they use the models and feature statistics a training run saved there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditloom.operators import explanations, scoring
from creditloom.operators.features import (
    FeatureStatistics,
    apply_statistics,
    fit_statistics,
)
from creditloom.operators.scoring import Models
from creditloom.plans.preparation.features import load_or_fit_statistics
from creditloom.runtime import spread
from creditloom.sources.model_store import (
    load_models,
    load_statistics,
    read_stored_models,
)
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.stage_files import ASSESSMENT_FILE
from creditloom.sources.tables import read_signals, read_table


def load_scoring_artifacts(folder: OutputFolder) -> tuple[FeatureStatistics, Models]:
    """Load the feature statistics and models that a training run saved in ``folder``."""
    return load_statistics(folder), load_models(folder)


def resolve_scoring_artifacts(
    signals: DataFrame, data_dir: str, models_dir: str | None = None
) -> tuple[FeatureStatistics, Models]:
    """Load from ``models_dir`` if given, else fit statistics on ``signals`` and read stored trees."""
    if models_dir:
        return load_scoring_artifacts(OutputFolder(signals.sparkSession, models_dir))
    return fit_statistics(signals), read_stored_models(signals.sparkSession, data_dir)


def resolve_cached_scoring_artifacts(
    output: OutputFolder, data_dir: str, models_dir: str | None = None
) -> tuple[FeatureStatistics, Models]:
    """Like ``resolve_scoring_artifacts``, but fit statistics once and cache them in ``output``."""
    if models_dir:
        return load_scoring_artifacts(OutputFolder(output.spark, models_dir))
    return load_or_fit_statistics(output, data_dir), read_stored_models(
        output.spark, data_dir
    )


def _load_scoring_inputs(
    spark: SparkSession, data_dir: str, models_dir: str | None
) -> tuple[DataFrame, FeatureStatistics, Models]:
    signals = read_signals(spark, data_dir)
    return spread(signals, "borrower_id"), *resolve_scoring_artifacts(
        signals, data_dir, models_dir
    )


def _load_features_and_models(
    spark: SparkSession, data_dir: str, models_dir: str | None
) -> tuple[DataFrame, Models]:
    signals, statistics, models = _load_scoring_inputs(spark, data_dir, models_dir)
    return apply_statistics(signals, statistics), models


def score_with_stored_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Score every borrower with their segment's model, and publish the assessments."""
    scored_df = scoring.score(*_load_features_and_models(spark, data_dir, models_dir))
    ASSESSMENT_FILE.write(scored_df, OutputFolder.at(spark, output_dir), "parquet")
    output_cols = ("log_odds", "risk_probability", "predicted_default", "risk_category")
    return scored_df.select("borrower_id", "borrower_type", *output_cols)


def feature_contributions(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Decompose each borrower's log-odds into additive per-feature contributions."""
    features, models = _load_features_and_models(spark, data_dir, models_dir)
    return explanations.contribution_rows(
        explanations.with_contributions(features, models), models
    )


def contribution_summary(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Rank each model's features by global importance and report the direction of each effect."""
    return explanations.summarise_contributions(
        feature_contributions(spark, data_dir, models_dir)
    )


def reason_codes(
    spark: SparkSession, data_dir: str, models_dir: str | None = None, count: int = 3
) -> DataFrame:
    """Generate a readable explanation of what raised and lowered each scored borrower's risk."""
    contributions = explanations.with_contributions(
        *_load_features_and_models(spark, data_dir, models_dir)
    )
    return explanations.with_explanation(contributions, count).select(
        "borrower_id", "explanation"
    )


def adverse_action_reasons(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return the borrower's top three risk-increasing features for each declined application."""
    features, models = _load_features_and_models(spark, data_dir, models_dir)
    applications = read_table(spark, data_dir, "loan_applications")
    return explanations.adverse_action_reasons(applications, features, models)


def boosting_round_loss(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compute each model's log loss per boosting round, to show where it stops improving."""
    return scoring.loss_by_tree(*_load_features_and_models(spark, data_dir, models_dir))


def utility_drop_sensitivity(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    factor: float = 0.9,
) -> DataFrame:
    """Measure how probabilities and tiers change when all on-time utility payment rates drop."""
    signals, statistics, models = _load_scoring_inputs(spark, data_dir, models_dir)
    overrides = {"utility_on_time_pct": col("utility_on_time_pct") * factor}
    return scoring.sensitivity(signals, overrides, statistics, models)
