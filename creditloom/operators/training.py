"""Train gradient-boosted tree models that predict default.

Fitted models are converted to the same ``TreeModel`` as stored models, so both share the scoring,
explanation and persistence code.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    xxhash64,
)

from creditloom import domain, schemas
from creditloom.functions.draws import TRAIN, random_flag, holdout
from creditloom.functions.predicates import in_segment
from creditloom.operators.boosting import (
    Boosting,
    TrainingSet,
    fit_boosted_trees,
    drawn_like_mllib,
    build_training_set,
)
from creditloom.operators.trees import FittedModel, Node, Tree
from creditloom.runtime import checkpointed, run_concurrently, create_small_dataframe
from creditloom.sources import filesystem

# Sentinel for null features. It sorts below all other values, so it always goes left and a single
# split can separate it from every non-null value.
MISSING = -1e300

# Avoid excess tasks on small inputs, and keep partitions of large inputs small enough to sort in
# one task. Cluster size is deliberately ignored because partitioning affects the split thresholds.
MIN_ROWS_PER_PARTITION = 15_000
MAX_ROWS_PER_PARTITION = 2_000_000
USUAL_PARTITIONS = 128

# Smaller training sets use MLlib. Splits often tie on small data, and MLlib's choice then depends
# on floating-point rounding errors that shared-pass training does not reproduce.
MIN_ROWS_FOR_SHARED_PASSES = 100_000


@dataclass(frozen=True)
class ModelSpec:
    """A model's training configuration: labelled-row filter, features and hyperparameters."""

    rows: Column
    features: Sequence[str]
    boosting: Boosting = Boosting()

    @property
    def training_rows(self) -> tuple:
        """Key identifying the training rows and the sample used to compute split thresholds."""
        sampling_params = (
            self.boosting.seed,
            self.boosting.max_training_rows,
            self.boosting.max_bins,
        )
        return repr(self.rows), sampling_params

    @property
    def training_set(self) -> tuple:
        """Key identifying the training data by its rows and features."""
        return self.training_rows, frozenset(self.features)


def is_training_row(seed: int = domain.SEED) -> Column:
    """Return a predicate for labelled borrowers that belong to a segment and are not held out."""
    return holdout(seed=seed) == TRAIN


def segment_specs(
    boosting: Boosting,
    features_by_segment: Mapping[str, Sequence[str]] = domain.FEATURES_BY_SEGMENT,
) -> dict[str, ModelSpec]:
    """Build a model spec for each segment, using that segment's training rows and features."""
    return {
        segment: ModelSpec(
            in_segment(segment) & is_training_row(boosting.seed),
            feature_names,
            boosting,
        )
        for segment, feature_names in features_by_segment.items()
    }


def fit_segment_models(
    features: DataFrame,
    boosting: Boosting = Boosting(),
    features_by_segment: Mapping[str, Sequence[str]] = domain.FEATURES_BY_SEGMENT,
) -> dict[str, FittedModel]:
    """Fit one model per segment, so thin-file borrowers are not penalised for missing history."""
    return fit_models(features, segment_specs(boosting, features_by_segment))


def fit_models(
    features: DataFrame, specs: Mapping[str, ModelSpec]
) -> dict[str, FittedModel]:
    """Fit models concurrently with distributed training, skipping specs that match no rows.

    Results are reproducible on any cluster. Specs that differ only in tree hyperparameters share a
    training set, and all models with large training sets share their passes over the data.
    """
    spark = features.sparkSession
    counts = features.agg(*(count_if(spec.rows) for spec in specs.values())).first()
    row_counts = {name: count for name, count in zip(specs, counts) if count}
    large_specs = {
        name: specs[name]
        for name in row_counts
        if row_counts[name] >= MIN_ROWS_FOR_SHARED_PASSES
    }
    small_specs = {name: specs[name] for name in row_counts if name not in large_specs}
    models = _fit_with_mllib(features, small_specs, row_counts) | _fit_in_shared_passes(
        features, large_specs, row_counts
    )
    return {name: models[name] for name in row_counts if name in models}


def _training_row_count(spec: ModelSpec, size: int) -> int:
    return min(size, spec.boosting.max_training_rows or size)


def _labelled_inputs(features: DataFrame, spec: ModelSpec, size: int) -> DataFrame:
    """Select the borrower ID, features and label of each sampled training row."""
    fraction = _training_row_count(spec, size) / size
    is_sampled = random_flag(
        col("borrower_id"), fraction, "training", spec.boosting.seed
    )
    input_cols = (
        coalesce(col(name).cast("double"), lit(MISSING)).alias(f"input_{index}")
        for index, name in enumerate(sorted(spec.features))
    )
    label = col("is_default").alias("label")
    return features.filter(spec.rows & is_sampled).select(
        "borrower_id", *input_cols, label
    )


def _repartition_deterministically(rows: DataFrame, size: int) -> DataFrame:
    """Repartition and sort by borrower ID, because threshold sampling depends on row position."""
    num_partitions = max(
        min(math.ceil(size / MIN_ROWS_PER_PARTITION), USUAL_PARTITIONS),
        math.ceil(size / MAX_ROWS_PER_PARTITION),
    )
    return rows.repartition(num_partitions, "borrower_id").sortWithinPartitions(
        "borrower_id"
    )


def _build_training_examples(
    features: DataFrame, spec: ModelSpec, size: int
) -> DataFrame:
    labelled_df = _labelled_inputs(features, spec, size)
    return checkpointed(
        _repartition_deterministically(
            labelled_df, _training_row_count(spec, size)
        ).drop("borrower_id")
    )


def _build_binned_training_set(
    features: DataFrame, spec: ModelSpec, size: int
) -> TrainingSet:
    """Build a training set with the same rows and thresholds as ``_build_training_examples``.

    Only IDs are shuffled and only binned values are stored.
    """
    labelled_df = _labelled_inputs(features, spec, size)
    training_count = _training_row_count(spec, size)

    def sample_rows(fraction: float) -> DataFrame:
        ids = _repartition_deterministically(
            labelled_df.select("borrower_id"), training_count
        )
        return _lookup_by_ids(
            labelled_df, drawn_like_mllib(ids, fraction, spec.boosting.seed)
        )

    exact_count = size if training_count == size else None
    training_set = build_training_set(
        labelled_df.drop("borrower_id"),
        spec.features,
        spec.boosting,
        exact_count,
        sample_rows,
    )
    return training_set._replace(pieces=checkpointed(training_set.pieces))


def _lookup_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one matching row per entry in ``ids``, without the ID column.

    ``ids`` must be small enough to broadcast and may contain duplicates or nulls.
    """
    id_counts = ids.groupBy(col("borrower_id").alias("drawn_id")).agg(
        F.count("*").alias("draws")
    )
    value_cols = rows.drop("borrower_id").columns
    row_number = F.row_number().over(
        Window.partitionBy("drawn_id").orderBy(xxhash64(*value_cols))
    )
    return (
        rows.join(broadcast(id_counts), col("borrower_id").eqNullSafe(col("drawn_id")))
        .withColumn("number", row_number)
        .filter(col("number") <= col("draws"))
        .select(value_cols)
    )


def _fit_in_shared_passes(
    features: DataFrame, specs: Mapping[str, ModelSpec], row_counts: Mapping[str, int]
) -> dict[str, FittedModel]:
    """Fit models together; specs with the same rows share a training set of all their features."""
    features_by_model = {
        name: sorted(set(spec.features)) for name, spec in specs.items()
    }
    model_groups = defaultdict(list)
    for name, spec in specs.items():
        model_groups[spec.training_rows].append(name)

    def build_shared_set(names: Sequence[str]) -> TrainingSet:
        columns = sorted(
            {feature for name in names for feature in features_by_model[name]}
        )
        return _build_binned_training_set(
            features, replace(specs[names[0]], features=columns), row_counts[names[0]]
        )

    group_keys = list(model_groups)
    model_configs = {
        name: (group_keys.index(spec.training_rows), spec.boosting)
        for name, spec in specs.items()
    }
    return fit_boosted_trees(
        run_concurrently(
            features.sparkSession, build_shared_set, model_groups.values()
        ),
        model_configs,
        features_by_model,
    )


def _fit_with_mllib(
    features: DataFrame, specs: Mapping[str, ModelSpec], row_counts: Mapping[str, int]
) -> dict[str, FittedModel]:
    spark = features.sparkSession
    spec_name_by_set = {spec.training_set: name for name, spec in specs.items()}
    example_dfs = run_concurrently(
        spark,
        lambda name: _build_training_examples(features, specs[name], row_counts[name]),
        spec_name_by_set.values(),
    )
    examples_by_set = dict(zip(spec_name_by_set, example_dfs))
    models = run_concurrently(
        spark,
        lambda spec: _fit(examples_by_set[spec.training_set], spec),
        specs.values(),
    )
    return dict(zip(specs, models))


def _fit(examples: DataFrame, spec: ModelSpec) -> FittedModel:
    boosting = spec.boosting
    classifier = GBTClassifier(
        maxIter=boosting.trees,
        maxDepth=boosting.max_depth,
        stepSize=boosting.learning_rate,
        maxBins=boosting.max_bins,
        minInstancesPerNode=boosting.min_leaf_rows,
        seed=boosting.seed,
    )
    feature_vector = array_to_vector(array(*examples.columns[:-1])).alias("features")
    mllib_model = classifier.fit(examples.select("label", feature_vector))
    return from_mllib(examples.sparkSession, mllib_model, sorted(spec.features))


def from_mllib(
    spark: SparkSession, model: GBTClassificationModel, features: Sequence[str]
) -> FittedModel:
    """Convert an MLlib classifier to a ``FittedModel``.

    The classifier is saved and read back because PySpark only exposes nodes in the saved model.
    """
    records_by_tree = defaultdict(list)
    with filesystem.scratch_folder(spark, "classifier") as temp_dir:
        model.save(filesystem.join(temp_dir, "model"))
        for tree_idx, record in spark.read.parquet(
            filesystem.join(temp_dir, "model/data")
        ).collect():
            records_by_tree[tree_idx].append(record)

    trees = []
    for tree_idx, weight in enumerate(model.treeWeights):
        sorted_records = sorted(records_by_tree[tree_idx], key=lambda record: record.id)
        trees.append(
            Tree(
                tree_idx + 1,
                tuple(
                    _convert_mllib_node(node, features, weight)
                    for node in sorted_records
                ),
            )
        )

    gains = model.featureImportances.toArray().tolist()
    importances = gains if any(gains) else [1 / len(features)] * len(features)
    return FittedModel(tuple(features), tuple(trees), dict(zip(features, importances)))


def _convert_mllib_node(
    record: Row, features: Sequence[str], tree_weight: float
) -> Node:
    """Convert an MLlib node record to a ``Node``.

    MLlib margins are half the log-odds, and values equal to an MLlib threshold go left.
    """
    if record.leftChild < 0:
        return Node.leaf(record.rawCount, 2 * tree_weight * record.prediction)
    return Node(
        feature=features[record.split.featureIndex],
        threshold=math.nextafter(record.split.leftCategoriesOrThreshold[0], math.inf),
        null_goes_left=True,
        left_child=record.leftChild,
        right_child=record.rightChild,
        cover=record.rawCount,
        leaf_value=None,
    )


def top_features(
    spark: SparkSession, models: Mapping[str, FittedModel], count: int = 8
) -> DataFrame:
    """Return each model's top ``count`` features by importance, breaking ties by name."""
    rows = []
    for segment, model in models.items():
        ranked = sorted(
            model.importances.items(), key=lambda entry: (-entry[1], entry[0])
        )
        rows += [
            (segment, rank, *entry)
            for rank, entry in enumerate(ranked[:count], start=1)
        ]
    schema = schemas.schema_of(
        borrower_type=schemas.TEXT,
        importance_rank=schemas.INT,
        feature=schemas.TEXT,
        importance=schemas.DOUBLE,
    )
    return create_small_dataframe(spark, rows, schema)
