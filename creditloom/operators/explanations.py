"""Model explainability: Shapley contributions, feature importance and adverse action reasons."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    get,
    lit,
    posexplode_outer,
    row_number,
    when,
)

from creditloom.functions.predicates import is_declined
from creditloom.functions.reasons import INCREASES_RISK, explanation, top_features
from creditloom.operators.joins import salted_lookup
from creditloom.operators.scoring import (
    SEGMENT,
    Models,
    model_inputs,
    score,
    shapley_values,
)
from creditloom.operators.trees import TreeModel

ADVERSE_REASONS = 3


def with_contributions(features: DataFrame, models: Models) -> DataFrame:
    """Keep borrowers whose segment has a model, and add ``base_value`` and ``contributions``.

    The contributions are an array of ``struct<feature, contribution>``. Together with the base
    value they sum to the borrower's log-odds of default.
    """
    names = _segment_model_value(
        models, "array<string>", lambda model: lit(list(model.features))
    )
    values = shapley_values(models, model_inputs(models))
    return features.filter(col(SEGMENT).isin(*models)).withColumns(
        {
            "base_value": _segment_model_value(
                models, "double", lambda model: lit(model.base_value)
            ),
            "contributions": arrays_zip(
                names.alias("feature"), values.alias("contribution")
            ),
        }
    )


def with_explanation(explained: DataFrame, top_n: int = 3) -> DataFrame:
    """Add a plain-language ``explanation`` column to the output of ``with_contributions``."""
    return explained.withColumn("explanation", explanation(col("contributions"), top_n))


def contribution_rows(explained: DataFrame, models: Models) -> DataFrame:
    """Explode the output of ``with_contributions`` into one row per borrower and feature."""
    values = _segment_model_value(
        models, "array<double>", lambda model: array(*model.features)
    )
    # With an inner explode, Spark would infer a filter that recomputes the contributions.
    exploded_contributions = posexplode_outer("contributions")
    return (
        explained.withColumn("values", values)
        .select("borrower_id", SEGMENT, "base_value", "values", exploded_contributions)
        .select(
            "borrower_id",
            SEGMENT,
            "col.feature",
            get("values", "pos").alias("feature_value"),
            "col.contribution",
            "base_value",
        )
    )


def _segment_model_value(
    models: Models, dtype: str, value_fn: Callable[[TreeModel], Column]
) -> Column:
    """Return ``value_fn`` applied to the model for the row's segment, cast to ``dtype``."""
    cases = (
        when(col(SEGMENT) == name, value_fn(model)) for name, model in models.items()
    )
    return coalesce(*cases, lit(None)).cast(dtype)


def summarise_contributions(contributions: DataFrame) -> DataFrame:
    """Rank each model's features by their mean absolute contribution over ``contribution_rows``.

    A positive ``value_covariance`` means that higher values of the feature raise the risk.
    """
    rank_window = Window.partitionBy(SEGMENT).orderBy(
        desc("mean_abs_contribution"), "feature"
    )
    return (
        contributions.groupBy(SEGMENT, "feature")
        .agg(
            count("*").alias("borrowers"),
            avg(F.abs("contribution")).alias("mean_abs_contribution"),
            F.min("contribution").alias("min_contribution"),
            F.max("contribution").alias("max_contribution"),
            covar_pop("feature_value", "contribution").alias("value_covariance"),
        )
        .withColumn("impact_rank", row_number().over(rank_window))
    )


def adverse_action_reasons(
    applications: DataFrame, features: DataFrame, models: Models
) -> DataFrame:
    """Return deduplicated declined applications with the borrower's top risk-increasing features.

    Reasons are computed once per borrower, and only for borrowers who were declined.
    """
    declined = applications.filter(is_declined()).select(
        "application_id", "borrower_id", "application_date"
    )
    applicants = features.join(
        declined.select("borrower_id").distinct(), "borrower_id", "semi"
    )
    top_risk_features = top_features(
        col("contributions"), INCREASES_RISK, ADVERSE_REASONS
    )
    reason_cols = [f"reason_{rank}" for rank in range(1, ADVERSE_REASONS + 1)]
    reasons = score(with_contributions(applicants, models), models).select(
        "borrower_id",
        "risk_probability",
        *(feature.alias(name) for feature, name in zip(top_risk_features, reason_cols)),
    )
    notices = salted_lookup(
        declined.distinct(), reasons, "borrower_id", keys_like=declined
    )
    return notices.select(*declined.columns, "risk_probability", *reason_cols)
