"""Histogram-based gradient boosting that trains multiple models in shared passes over the data.

The algorithm matches MLlib's ``GBTClassifier``: the same thresholds, residuals, gains and leaves.
However, rows are cached as one byte per feature, and a single Spark job aggregates the histograms
for the next tree level of every model. Only the smaller of two sibling nodes is aggregated; the
other is derived by histogram subtraction from the parent. The driver collects only the histograms,
whose size is independent of the row count. Ties go to the first split, which may differ from MLlib.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from creditloom import domain
from creditloom.operators import histograms
from creditloom.operators.joins import union_all
from creditloom.operators.trees import MAX_DEPTH, FittedModel, Node, Tree
from creditloom.runtime import choose_partition_count

cloudpickle.register_pickle_by_value(histograms)

MIN_ROWS_FOR_THRESHOLDS = 10_000

# Avoid task overhead on small inputs, while ensuring a task's rows fit in an executor's cache.
MIN_ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 4_000_000

# Above this task count, histograms are partially aggregated on the executors first.
MAX_TASKS_TO_DRIVER = 64

# Margins are re-cached every few trees and periodically recomputed from the binned rows. This
# keeps the lineage short, limiting recomputation when a partition is lost.
TREES_PER_CACHE = 5
TREES_PER_LINEAGE = 25


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees trained with log loss.

    Training makes one full pass over the data per level of each tree. If ``max_training_rows`` is
    set and exceeded, approximately that many rows are sampled by a hash of their ids. Scores and
    metrics always cover every row.
    """

    trees: int = 100
    max_depth: int = 4
    learning_rate: float = 0.1
    max_bins: int = 256
    min_leaf_rows: int = 20
    seed: int = domain.SEED
    max_training_rows: int | None = None

    def __post_init__(self) -> None:
        if not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(f"max_depth must lie between 1 and {MAX_DEPTH}.")
        if not 0 < self.learning_rate <= 1:
            raise ValueError("learning_rate must be above 0 and at most 1.")
        if min(self.trees, self.min_leaf_rows) < 1 or self.max_bins < 2:
            raise ValueError(
                "trees and min_leaf_rows must be at least 1, and max_bins at least 2."
            )


class TrainingSet(NamedTuple):
    """``size`` labelled rows, binned into ``pieces`` by ``histograms.binned`` at ``thresholds``."""

    pieces: DataFrame
    size: int
    features: Sequence[str]
    thresholds: Sequence[np.ndarray]


def build_training_set(
    examples: DataFrame,
    features: Sequence[str],
    boosting: Boosting,
    size: int | None = None,
    sampler: Callable[[float], DataFrame] | None = None,
) -> TrainingSet:
    """Bin each feature at quantiles estimated from a sample of about ``max_bins`` squared rows.

    ``examples`` has one column per feature, followed by the label. Pass ``size`` if the row count
    is known, and ``sampler`` to sample a fraction of the rows independently of their current order.
    """
    size = examples.count() if size is None else size
    sampler = sampler or partial(drawn_like_mllib, examples, seed=boosting.seed)
    n_bins = min(boosting.max_bins, size)
    fraction = min(1.0, max(n_bins**2, MIN_ROWS_FOR_THRESHOLDS) / max(size, 1))
    sample = (sampler(fraction) if fraction < 1 else examples).toArrow()
    thresholds = [
        _compute_bin_thresholds(col.to_numpy(), fraction * size, n_bins)
        for col in sample.columns[:-1]
    ]
    binned = examples.mapInArrow(
        partial(histograms.binned, thresholds), histograms.PIECES_SCHEMA
    )
    return TrainingSet(binned, size, features, thresholds)


def drawn_like_mllib(examples: DataFrame, share: float, seed: int) -> DataFrame:
    """Sample the same rows MLlib uses for thresholds. PySpark's samplers select different rows."""
    spark = examples.sparkSession
    mixed_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample = examples._jdf.javaRDD().sample(False, share, mixed_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sample, examples._jdf.schema()), spark
    )


def _compute_bin_thresholds(
    sample: np.ndarray, expected_size: float, n_bins: int
) -> np.ndarray:
    """Return midpoints for equal-frequency bins, zero-padding the sample to ``expected_size``."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    n_zeros = expected_size - counts.sum()
    if n_zeros > 100 * np.finfo(float).eps * counts.sum():
        idx = np.searchsorted(values, 0)
        values = np.insert(values, idx, 0)
        counts = np.insert(counts.astype(float), idx, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    selected = []
    target = expected_size / n_bins
    cum_counts = counts.cumsum().tolist()
    for position, (current_count, next_count) in enumerate(
        zip(cum_counts, cum_counts[1:])
    ):
        if abs(current_count - target) < abs(next_count - target):
            selected.append(position)
            target += expected_size / n_bins
    return midpoints[selected]


class _BoostingState:
    """One model's training state. ``wanted`` maps pending nodes to their parents' histograms."""

    def __init__(
        self, rows: TrainingSet, boosting: Boosting, features: Sequence[str] | None
    ):
        self.rows = rows
        self.boosting = boosting
        self.features = tuple(features or rows.features)
        self.lines = [rows.features.index(name) for name in self.features]
        self.widths = {idx: len(rows.thresholds[idx]) + 1 for idx in self.lines}
        self.bins = max(self.widths.values())
        self.root_rows: np.ndarray | None = None
        self.units = min(histograms.MAX_UNITS, 2 ** (60 - rows.size.bit_length()))
        self.gains = np.zeros(len(self.features))
        self.trees: list[Tree] = []
        self.binned_trees: list[tuple] = []
        self._start_tree()

    def _start_tree(self) -> None:
        self.splits: list[tuple[int, int, int]] = []
        self.sums: dict[int, np.ndarray] = {}
        self.wanted: dict[int, np.ndarray | None] = {0: None}
        self.depth = 0

    def request(self, cached_trees: int) -> tuple:
        """Build the ``histograms.node_totals`` request for the next tree level."""
        new_trees = self.binned_trees[cached_trees:]
        return new_trees, self.splits, list(self.wanted), self.units, self.widths

    def grow(self, node_hists: np.ndarray) -> None:
        """Grow one level from the pending nodes' histograms, finishing the tree after the last."""
        if self.root_rows is None:
            self.root_rows = node_hists[..., 0]
        elif not self.splits:
            node_hists[..., 0] = self.root_rows
        level_hists = {}
        for (node, parent_hist), hist in zip(self.wanted.items(), node_hists):
            level_hists[node] = hist
            if parent_hist is not None:
                level_hists[node + 1 if node % 2 else node - 1] = parent_hist - hist
        self.wanted = {}
        for node, hist in level_hists.items():
            self._split(node, hist)
        self.depth += 1
        if self.depth == self.boosting.max_depth or not self.wanted:
            self._finish_tree()

    def _split(self, node: int, hist: np.ndarray) -> None:
        """Split to minimise squared error; ties go to the first feature and the lowest bin."""
        left = hist.cumsum(axis=1).reshape(-1, 2)
        total = self.sums[node] = left[-1]
        right = total - left
        valid = np.flatnonzero(
            np.minimum(left[:, 0], right[:, 0]) >= self.boosting.min_leaf_rows
        )
        (left_count, left_sum), (right_count, right_sum) = (
            side.take(valid, axis=0).T for side in (left, right)
        )
        mean_diffs = left_sum / left_count - right_sum / right_count
        gains = mean_diffs**2 * (left_count.astype(float) * right_count) / total[0]
        if not gains.any():
            return
        best = int(valid[gains.argmax()])
        feature, split_bin = divmod(best, self.bins)
        child = 2 * len(self.splits) + 1
        self.splits.append((node, self.lines[feature], split_bin))
        self.gains[feature] += gains.max()
        self.sums |= {child: left[best], child + 1: right[best]}
        self.wanted[child if left[best, 0] <= right[best, 0] else child + 1] = hist

    def _finish_tree(self) -> None:
        covers, sums = np.array([self.sums[node] for node in range(len(self.sums))]).T
        values = (
            sums
            / covers
            / self.units
            * (self.boosting.learning_rate if self.trees else 1.0)
        )
        split_by_node = {node: idx for idx, (node, _, _) in enumerate(self.splits)}

        def build_subtree(node: int, position: int) -> list[Node]:
            cover = int(covers[node])
            if node not in split_by_node:
                return [Node.leaf(cover, 2 * float(values[node]))]
            _, feature, split_bin = self.splits[split_by_node[node]]
            left = build_subtree(2 * split_by_node[node] + 1, position + 1)
            children = position + 1, position + 1 + len(left)
            threshold = math.nextafter(
                self.rows.thresholds[feature][split_bin], math.inf
            )
            split = Node(
                self.rows.features[feature], threshold, True, *children, cover, None
            )
            return [
                split,
                *left,
                *build_subtree(2 * split_by_node[node] + 2, children[1]),
            ]

        self.trees.append(Tree(len(self.trees) + 1, tuple(build_subtree(0, 0))))
        self.binned_trees.append((self.splits, values))
        self._start_tree()

    def model(self) -> FittedModel:
        """Return the fitted model. Feature importances are uniform if there are no splits."""
        gains = self.gains if self.gains.any() else np.ones_like(self.gains)
        importances = dict(zip(self.features, (gains / gains.sum()).tolist()))
        return FittedModel(self.features, tuple(self.trees), importances)


def fit_boosted_trees(
    datasets: Sequence[TrainingSet],
    model_specs: Mapping[str, tuple[int, Boosting]],
    features: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, FittedModel]:
    """Fit each model on the training set at its given index, skipping models whose set is empty.

    ``features`` optionally maps a model name to the subset of features it may use.
    """
    states = {
        name: _BoostingState(datasets[set_idx], settings, (features or {}).get(name))
        for name, (set_idx, settings) in model_specs.items()
        if datasets[set_idx].size
    }
    if not states:
        return {}

    def group_by_set(
        tree_idx: int, extract: Callable[[_BoostingState], Sequence]
    ) -> dict[int, dict[str, Sequence]]:
        """Apply ``extract`` to each model still growing this tree, grouped by training set."""
        grouped = {set_idx: {} for set_idx in range(len(datasets))}
        for name, state in states.items():
            if len(state.trees) == tree_idx < state.boosting.trees:
                grouped[model_specs[name][0]][name] = extract(state)
        return grouped

    binned = _binned_blocks(datasets)
    reduce_depth = 1 if binned.getNumPartitions() <= MAX_TASKS_TO_DRIVER else 2
    cached_rdds, cached_trees = [binned.persist(StorageLevel.MEMORY_AND_DISK_DESER)], 0
    try:
        for tree_idx in range(max(state.boosting.trees for state in states.values())):
            if tree_idx == cached_trees + TREES_PER_CACHE:
                extend_lineage = tree_idx % TREES_PER_LINEAGE
                source, start = (
                    (cached_rdds[-1], cached_trees) if extend_lineage else (binned, 0)
                )
                new_trees = group_by_set(
                    tree_idx, lambda state: state.binned_trees[start:]
                )
                updated_rdd = source.map(partial(histograms.with_trees, new_trees))
                cached_rdds.append(
                    updated_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                )
                cached_trees = tree_idx
            while any(
                (
                    requests := group_by_set(
                        tree_idx, lambda state: state.request(cached_trees)
                    )
                ).values()
            ):
                block_hists = cached_rdds[-1].map(
                    partial(histograms.node_totals, requests)
                )
                for name, hists in block_hists.treeReduce(
                    histograms.add_totals, reduce_depth
                ).items():
                    states[name].grow(hists)
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return {name: state.model() for name, state in states.items()}


def tasks_per_pass(spark: SparkSession, rows: int) -> int:
    """Return the task count, rounding multi-wave passes up to full waves to avoid idle cores."""
    cores = spark.sparkContext.defaultParallelism
    tasks = choose_partition_count(spark, rows, MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK)
    return tasks if tasks <= cores else math.ceil(tasks / cores) * cores


def _binned_blocks(datasets: Sequence[TrainingSet]) -> RDD:
    """Union and evenly repartition the training sets. An RDD avoids query planning on each pass."""
    combined = union_all(
        dataset.pieces.select(lit(i).alias("set_no"), "*")
        for i, dataset in enumerate(datasets)
    )
    tasks = tasks_per_pass(
        combined.sparkSession, sum(dataset.size for dataset in datasets)
    )
    round_robin = combined.withColumn(
        "piece_no", spark_partition_id() + F.col("piece_no")
    )
    return round_robin.repartitionById(tasks, "piece_no").rdd.mapPartitions(
        histograms.blocks_of
    )
