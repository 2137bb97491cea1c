"""Scores and feature contributions from tree models.

Each row is routed to the model named in its ``route`` column, by default its borrower type. All
models are applied in one pass without a shuffle. Rows with no matching model get null outputs.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    row_number,
    struct,
    try_divide,
)

from creditloom import schemas
from creditloom.functions.bands import predicted_default, risk_category, tier_order
from creditloom.functions.numeric import percent, sigmoid
from creditloom.functions.predicates import is_labelled
from creditloom.functions.text import translate
from creditloom.operators import trees
from creditloom.operators.features import FeatureStatistics, apply_statistics
from creditloom.operators.trees import TreeModel, split_by_model
from creditloom.runtime import create_small_dataframe

cloudpickle.register_pickle_by_value(trees)

Models = Mapping[str, TreeModel]

SEGMENT = "borrower_type"

_LOSS_SUMS_SCHEMA = schemas.schema_of(
    model=schemas.TEXT,
    boosting_round=schemas.INT,
    borrowers=schemas.LONG,
    loss=schemas.DOUBLE,
)


def model_inputs(models: Models, route: str = SEGMENT) -> Column:
    """Build the UDF input struct, so only the model index and features are sent to Python."""
    model_index = translate(
        col(route), {name: index for index, name in enumerate(models)}
    )
    features = sorted(
        {feature for model in models.values() for feature in model.features}
    )
    return struct(
        model_index.cast("int").alias(trees.MODEL_FIELD),
        *(expr(f"double(`{feature}`) AS `{feature}`") for feature in features),
    )


def log_odds(models: Models, inputs: Column) -> Column:
    """Predict the log-odds of default from a ``model_inputs`` struct."""
    model_list = list(models.values())

    @arrow_udf("double")
    def tree_log_odds(batch: pa.Array) -> pa.Array:
        values = np.full(len(batch), np.nan)
        for model_index, row_indices, rows in split_by_model(batch, len(model_list)):
            values[row_indices] = model_list[model_index].log_odds(rows)
        return pa.array(values, from_pandas=True)

    return tree_log_odds(inputs)


def shapley_values(models: Models, inputs: Column) -> Column:
    """Compute Shapley values from a ``model_inputs`` struct, in the model's feature order."""
    model_list = list(models.values())

    @arrow_udf("array<double>")
    def tree_contributions(batch: pa.Array) -> pa.Array:
        model_batches = list(split_by_model(batch, len(model_list)))
        feature_counts = np.zeros(len(batch), np.int32)
        for model_index, row_indices, _ in model_batches:
            feature_counts[row_indices] = len(model_list[model_index].features)
        offsets = np.concatenate([[0], feature_counts.cumsum()]).astype(np.int32)
        values = np.empty(offsets[-1])
        for model_index, row_indices, rows in model_batches:
            contributions = model_list[model_index].contributions(rows)
            values[offsets[row_indices, None] + np.arange(contributions.shape[1])] = (
                contributions
            )
        return pa.ListArray.from_arrays(
            offsets, values, mask=pa.array(feature_counts == 0)
        )

    return tree_contributions(inputs)


def score(features: DataFrame, models: Models, route: str = SEGMENT) -> DataFrame:
    """Add the log-odds, probability, predicted class and risk tier to batch or streaming input."""
    probability = col("risk_probability")
    return (
        features.withColumn("log_odds", log_odds(models, model_inputs(models, route)))
        .withColumn("risk_probability", sigmoid(col("log_odds")))
        .withColumns(
            {
                "predicted_default": predicted_default(probability),
                "risk_category": risk_category(probability),
            }
        )
    )


def loss_by_tree(features: DataFrame, models: Models) -> DataFrame:
    """Compute each model's log loss on labelled rows per boosting round and flag the best round.

    Losses are pre-aggregated within each batch to avoid emitting one row per tree and
    borrower.
    """
    names = list(models)
    model_list = list(models.values())

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = 1.0 - 2.0 * batch["is_default"].to_numpy()
            for model_index, row_indices, rows in split_by_model(
                batch["inputs"], len(model_list)
            ):
                losses = {
                    boosting_round: np.logaddexp(0, signs[row_indices] * logits).sum()
                    for boosting_round, logits in model_list[
                        model_index
                    ].staged_log_odds(rows)
                }
                yield pa.record_batch(
                    {
                        "model": [names[model_index]] * len(losses),
                        "boosting_round": pa.array(losses.keys(), pa.int32()),
                        "borrowers": [rows.size] * len(losses),
                        "loss": list(losses.values()),
                    }
                )

    labelled_df = features.where(is_labelled())
    loss_sums = labelled_df.select(
        "is_default", model_inputs(models).alias("inputs")
    ).mapInArrow(sum_losses, _LOSS_SUMS_SCHEMA)
    zero_rows = [
        (name, tree.boosting_round, 0, 0.0)
        for name in names
        for tree in models[name].trees
    ]
    loss_window = Window.partitionBy(SEGMENT).orderBy("log_loss", "boosting_round")
    return (
        loss_sums.unionByName(
            create_small_dataframe(features.sparkSession, zero_rows, _LOSS_SUMS_SCHEMA)
        )
        .groupBy(col("model").alias(SEGMENT), "boosting_round")
        .agg(
            F.sum("borrowers").alias("borrowers"),
            try_divide(F.sum("loss"), F.sum("borrowers")).alias("log_loss"),
        )
        .withColumn(
            "is_best", (row_number().over(loss_window) == 1) & isnotnull("log_loss")
        )
    )


def sensitivity(
    signals: DataFrame,
    overrides: Mapping[str, Column],
    statistics: FeatureStatistics,
    models: Models,
) -> DataFrame:
    """Measure how overriding raw signals changes each segment's probabilities and risk tiers.

    The baseline and scenario use the same feature statistics. Derived features are recomputed.
    """
    inputs = model_inputs(models)
    scorable_df = signals.where(col(SEGMENT).isin(*models))
    # Features overwrite the raw signal columns, so keep copies for the scenario pass.
    with_raw_df = scorable_df.selectExpr(
        "*", *(f"{name} AS raw_{name}" for name in signals.columns)
    )
    baseline_df = (
        apply_statistics(with_raw_df, statistics)
        .withColumn("unchanged", inputs)
        .selectExpr("unchanged", *(f"raw_{name} AS {name}" for name in signals.columns))
    )
    comparison_df = apply_statistics(
        baseline_df.withColumns(dict(overrides)), statistics
    ).select(
        SEGMENT,
        sigmoid(log_odds(models, col("unchanged"))).alias("before"),
        sigmoid(log_odds(models, inputs)).alias("after"),
    )
    mean_before = avg("before")
    mean_after = avg("after")
    tier_delta = tier_order(risk_category(col("after"))) - tier_order(
        risk_category(col("before"))
    )
    return comparison_df.groupBy(SEGMENT).agg(
        count("*").alias("borrowers"),
        mean_before.alias("mean_probability_before"),
        mean_after.alias("mean_probability_after"),
        percent(mean_after - mean_before, mean_before).alias("change_pct"),
        count_if(tier_delta > 0).alias("moved_to_riskier"),
        count_if(tier_delta < 0).alias("moved_to_safer"),
    )
