"""Persistence for fitted feature statistics and tree models."""

import hashlib
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from creditloom import domain, schemas
from creditloom.errors import InputError
from creditloom.operators.features import FeatureScale, FeatureStatistics
from creditloom.operators.trees import Node, Tree, TreeModel
from creditloom.runtime import create_small_dataframe
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.tables import read_table

# Models are serialized to every task, so their size is capped. Two standard models have 200 trees.
MAX_TREES_SETTING = "spark.creditloom.maxTrees"
DEFAULT_MAX_TREES = 20_000

STATISTICS = "feature_statistics"
TREES = "model_trees"
FEATURE_LISTS = "model_features"

STATISTICS_SCHEMA = schemas.schema_of(
    feature=schemas.TEXT,
    known_values=schemas.LONG,
    min_value=schemas.DOUBLE,
    max_value=schemas.DOUBLE,
    fill_value=schemas.DOUBLE,
)
TREES_SCHEMA = schemas.SOURCE_TABLES[TREES]
FEATURE_LISTS_SCHEMA = schemas.schema_of(
    borrower_type=schemas.TEXT, features=schemas.TEXT_LIST
)


def save_statistics(folder: OutputFolder, statistics: FeatureStatistics) -> DataFrame:
    """Save the statistics as one row per feature and return the saved table."""
    rows = [(feature, *scale) for feature, scale in statistics.items()]
    return folder.publish(
        STATISTICS, create_small_dataframe(folder.spark, rows, STATISTICS_SCHEMA)
    )


def load_statistics(folder: OutputFolder) -> FeatureStatistics:
    """Load the feature statistics written to ``folder`` by ``save_statistics``."""
    rows = _collect_with_size_check(folder.read(STATISTICS, STATISTICS_SCHEMA))
    return {row.pop("feature"): FeatureScale(**row) for row in rows}


def save_models(folder: OutputFolder, models: Mapping[str, TreeModel]) -> None:
    """Save each segment's trees, using the ``model_trees`` source schema, and its feature list."""
    tree_ids = count(1)
    tree_rows = [
        (
            next(tree_ids),
            segment,
            tree.boosting_round,
            [node._asdict() for node in tree.nodes],
        )
        for segment, model in models.items()
        for tree in model.trees
    ]
    feature_lists = [(segment, model.features) for segment, model in models.items()]
    folder.publish_all(
        {
            TREES: create_small_dataframe(folder.spark, tree_rows, TREES_SCHEMA),
            FEATURE_LISTS: create_small_dataframe(
                folder.spark, feature_lists, FEATURE_LISTS_SCHEMA
            ),
        }
    )


def load_models(folder: OutputFolder) -> dict[str, TreeModel]:
    """Load the models written to ``folder`` by ``save_models``."""
    feature_rows = _collect_with_size_check(
        folder.read(FEATURE_LISTS, FEATURE_LISTS_SCHEMA)
    )
    features_by_segment = {
        row["borrower_type"]: row["features"] for row in feature_rows
    }
    return build_models_from_trees(
        folder.read(TREES, TREES_SCHEMA), features_by_segment
    )


def compute_model_digest(folder: OutputFolder) -> str:
    """Return a short content hash of the saved models and their feature statistics."""
    contents = sorted(load_statistics(folder).items()), load_models(folder)
    return hashlib.sha256(repr(contents).encode()).hexdigest()[:12]


def read_stored_models(spark: SparkSession, data_dir: str) -> dict[str, TreeModel]:
    """Load the production models from the ``model_trees`` source table."""
    return build_models_from_trees(read_table(spark, data_dir, TREES))


def build_models_from_trees(
    trees_df: DataFrame,
    features_by_segment: Mapping[str, Sequence[str]] = domain.FEATURES_BY_SEGMENT,
) -> dict[str, TreeModel]:
    """Build one model per segment from a DataFrame with one row per tree."""
    rows = _collect_with_size_check(trees_df)
    trees_by_segment = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["boosting_round"], row["tree_id"])):
        nodes = tuple(Node(*node) for node in row["nodes"])
        trees_by_segment[row["borrower_type"]].append(
            Tree(row["boosting_round"], nodes)
        )
    return {
        segment: TreeModel(tuple(sorted(features_by_segment[segment])), tuple(trees))
        for segment, trees in sorted(trees_by_segment.items())
    }


def _collect_with_size_check(df: DataFrame) -> list[dict]:
    """Collect a model table as dicts, raising an error if its row count exceeds the tree limit."""
    max_trees = int(df.sparkSession.conf.get(MAX_TREES_SETTING, str(DEFAULT_MAX_TREES)))
    rows = df.limit(max_trees + 1).collect()
    if len(rows) > max_trees:
        raise InputError(
            f"The models have more than {max_trees} trees. Every task holds them all in memory; "
            f"if there is room for more, raise the session setting {MAX_TREES_SETTING}."
        )
    return [row.asDict() for row in rows]
