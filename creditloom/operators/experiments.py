"""Holdout evaluation, cross-validation, hyperparameter tuning and model comparison."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    row_number,
    when,
)
from pyspark.sql.types import DataType

from creditloom import domain, schemas
from creditloom.functions.draws import TEST, TRAIN, assign_fold, holdout
from creditloom.functions.numeric import log_loss
from creditloom.functions.predicates import in_any_segment, in_segment, is_labelled
from creditloom.operators import evaluation
from creditloom.operators.layout import build_label_grid
from creditloom.operators.scoring import SEGMENT, Models, score
from creditloom.operators.training import (
    Boosting,
    ModelSpec,
    fit_models,
    is_training_row,
    segment_specs,
)
from creditloom.operators.trees import TreeModel
from creditloom.runtime import checkpointed, create_small_dataframe

# Candidate models, keyed by segment followed by the values that identify a candidate within it.
Candidates = Mapping[tuple, TreeModel | None]

FEATURE_SETS = {
    "bureau": domain.BUREAU_COLUMNS,
    "alternative": domain.THIN_FILE_FEATURES,
    "combined": domain.TRADITIONAL_FEATURES,
}


def holdout_predictions(
    features: DataFrame, models: Models, seed: int = domain.SEED
) -> DataFrame:
    """Return the label, score and predicted class of holdout borrowers in segments with a model."""
    holdout_df = features.filter(
        (holdout(seed=seed) == TEST) & col(SEGMENT).isin(*models)
    )
    return score(holdout_df, models).select(
        "borrower_id",
        SEGMENT,
        "is_default",
        "log_odds",
        "risk_probability",
        "predicted_default",
    )


def holdout_metrics(
    features: DataFrame, predictions: DataFrame, seed: int = domain.SEED
) -> DataFrame:
    """Return each segment's split sizes and its holdout confusion counts, AUC and log loss."""
    segments = create_small_dataframe(
        features.sparkSession,
        [
            (segment, len(inputs))
            for segment, inputs in domain.FEATURES_BY_SEGMENT.items()
        ],
        schemas.schema_of(borrower_type=schemas.TEXT, feature_count=schemas.INT),
    )
    metrics = _compute_metrics(predictions, [SEGMENT])
    report = segments.join(_split_sizes(features, seed), SEGMENT).join(
        metrics, SEGMENT, "left"
    )
    cells = list(evaluation.CELLS.values())
    return report.fillna(0, cells).select(
        *segments.columns,
        "labelled_rows",
        "train_rows",
        "test_rows",
        *cells,
        "roc_auc",
        "log_loss",
    )


def _split_sizes(features: DataFrame, seed: int) -> DataFrame:
    split = holdout(seed=seed)
    segmented = features.filter(in_any_segment())
    sizes = segmented.groupBy(SEGMENT).agg(
        count(split).alias("labelled_rows"),
        count_if(split == TRAIN).alias("train_rows"),
        count_if(split == TEST).alias("test_rows"),
    )
    segments = build_label_grid(features.sparkSession, borrower_type=domain.SEGMENTS)
    return segments.join(sizes, SEGMENT, "left").fillna(0)


def _compute_metrics(predictions: DataFrame, by: list[str]) -> DataFrame:
    metrics = predictions.groupBy(*by).agg(
        *evaluation.confusion_counts(),
        avg(log_loss(col("is_default"), col("log_odds"))).alias("log_loss"),
        avg("is_default").alias("default_share"),
        avg("risk_probability").alias("mean_probability"),
    )
    auc_df = evaluation.roc_auc(evaluation.score_counts(predictions, by), by)
    return metrics.join(auc_df.select(*by, "roc_auc"), by)


def compare_on_holdout(
    features: DataFrame, candidates: Candidates, seed: int, **key_fields: DataType
) -> DataFrame:
    """Return one row per candidate with its metrics on the holdout set of its segment.

    ``key_fields`` gives the names and types of the candidate key's fields after the segment. All
    candidates are scored in one pass; any that could not be fitted get a row with null metrics.
    """
    keys = {str(index): key for index, key in enumerate(candidates)}
    candidate_df = create_small_dataframe(
        features.sparkSession,
        [(name, *key) for name, key in keys.items()],
        schemas.schema_of(
            candidate=schemas.TEXT, borrower_type=schemas.TEXT, **key_fields
        ),
    )
    models = {name: candidates[key] for name, key in keys.items() if candidates[key]}
    fitted_candidates = broadcast(candidate_df.filter(col("candidate").isin(*models)))
    holdout_df = features.filter(holdout(seed=seed) == TEST).join(
        fitted_candidates, SEGMENT
    )
    scored = score(holdout_df, models, route="candidate")
    predictions = checkpointed(
        scored.select("candidate", "is_default", "log_odds", "risk_probability")
    )
    metrics = _compute_metrics(predictions, ["candidate"])
    return candidate_df.join(_split_sizes(features, seed), SEGMENT).join(
        metrics, "candidate", "left"
    )


def cross_validate(
    features: DataFrame, folds: int = 3, boosting: Boosting = Boosting()
) -> DataFrame:
    """Score each labelled borrower with a model fitted on the other folds of their segment."""
    labelled = features.filter(in_any_segment() & is_labelled())
    with_folds = labelled.withColumn("fold", assign_fold(folds, boosting.seed))
    specs = {
        f"{segment}/{fold}": ModelSpec(
            in_segment(segment) & (col("fold") != fold), inputs, boosting
        )
        for segment, inputs in domain.FEATURES_BY_SEGMENT.items()
        for fold in range(1, folds + 1)
    }
    routed = with_folds.withColumn("model", concat_ws("/", SEGMENT, "fold"))
    return score(routed, fit_models(with_folds, specs), route="model").select(
        "borrower_id",
        SEGMENT,
        "is_default",
        "fold",
        "risk_probability",
        "risk_category",
    )


def tune(
    features: DataFrame,
    depths: Sequence[int] = (2, 4, 6),
    tree_counts: Sequence[int] = (25, 50, 100),
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Grid-search depth and tree count, and flag the lowest log loss in each segment.

    Boosting adds trees sequentially, so only the largest tree count is fitted and then truncated
    to get the smaller models. Ties are broken by fewest trees, then by lowest depth.
    """
    base_settings = replace(boosting, trees=max(tree_counts))
    specs = {
        f"{segment}/{depth}": spec
        for depth in depths
        for segment, spec in segment_specs(
            replace(base_settings, max_depth=depth)
        ).items()
    }
    models = fit_models(features, specs)
    candidates = {}
    for segment in domain.SEGMENTS:
        for depth in depths:
            model = models.get(f"{segment}/{depth}")
            candidates |= {
                (segment, depth, n): model and model.first(n) for n in tree_counts
            }

    results = compare_on_holdout(
        features, candidates, boosting.seed, max_depth=schemas.INT, trees=schemas.INT
    )
    sort_order = (asc_nulls_last("log_loss"), "trees", "max_depth")
    rank_window = Window.partitionBy(SEGMENT).orderBy(*sort_order)
    return results.select(
        SEGMENT,
        "max_depth",
        "trees",
        "labelled_rows",
        "test_rows",
        "log_loss",
        "roc_auc",
    ).withColumn("is_best", row_number().over(rank_window) == 1)


def compare_pooling(features: DataFrame, boosting: Boosting = Boosting()) -> DataFrame:
    """Compare each segment's model with a single pooled model on the same holdout rows."""
    pooled_spec = ModelSpec(
        is_training_row(boosting.seed), domain.TRADITIONAL_FEATURES, boosting
    )
    models = fit_models(features, segment_specs(boosting) | {"pooled": pooled_spec})
    candidates = {
        (segment, model_type): models.get(name)
        for segment in domain.SEGMENTS
        for model_type, name in (("segment", segment), ("pooled", "pooled"))
    }
    results = compare_on_holdout(
        features, candidates, boosting.seed, model=schemas.TEXT
    )
    metric_cols = ("default_share", "mean_probability", "roc_auc")
    return results.select(SEGMENT, "model", "labelled_rows", "test_rows", *metric_cols)


def measure_lift(features: DataFrame, boosting: Boosting = Boosting()) -> DataFrame:
    """Compute each feature set's AUC and lift over the bureau set for traditional borrowers."""
    base_spec = segment_specs(boosting)[domain.TRADITIONAL]
    specs = {
        name: replace(base_spec, features=inputs)
        for name, inputs in FEATURE_SETS.items()
    }
    models = fit_models(features, specs)
    candidates = {
        (domain.TRADITIONAL, name, len(inputs)): models.get(name)
        for name, inputs in FEATURE_SETS.items()
    }
    results = compare_on_holdout(
        features,
        candidates,
        boosting.seed,
        feature_set=schemas.TEXT,
        feature_count=schemas.INT,
    )
    bureau_auc = F.max(when(col("feature_set") == "bureau", col("roc_auc")))
    lift = col("roc_auc") - bureau_auc.over(Window.partitionBy(SEGMENT))
    count_cols = ("feature_count", "labelled_rows", "test_rows")
    return results.select("feature_set", *count_cols, "roc_auc", lift.alias("auc_lift"))
