"""Vectorised evaluation of boosted-tree models on Arrow batches.

A hundred trees written as ``CASE`` expressions exceed the JVM's 64 KB method limit and disable
code generation, and Spark cannot compute Shapley values. Trees are therefore evaluated in Python
on the executors.

A leaf's contribution to a row depends only on the outcomes of the splits on its path. Adjacent
leaves share a lookup table precomputed over all possible outcomes, which reduces evaluation to a
few comparisons and about two lookups per tree. Contributions are the exact path-dependent Shapley
values (TreeSHAP) of Lundberg, Erion and Lee (arXiv:1802.03888).

This module is serialised to the executors with each task, so it must not import from the package.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby
from math import prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MODEL_FIELD = "_model"
SPLITS_PER_TABLE = 8
MAX_DEPTH = 10

# Gauss-Legendre points in (-1, 1) and weights, by the polynomial degree they integrate exactly.
GAUSS_RULES = [
    np.polynomial.legendre.leggauss(degree // 2 + 1) for degree in range(MAX_DEPTH)
]


class Node(NamedTuple):
    """A split node, or a leaf if ``feature`` is None. ``cover`` is its training row count."""

    feature: str | None
    threshold: float | None
    null_goes_left: bool | None
    left_child: int | None
    right_child: int | None
    cover: int
    leaf_value: float | None

    @classmethod
    def leaf(cls, cover: int, value: float) -> "Node":
        """Create a leaf node that adds ``value`` to the log-odds."""
        return cls(None, None, None, None, None, cover, value)


class PathEdge(NamedTuple):
    """An edge on a root-to-leaf path, with the fraction of the split's training rows taking it."""

    split: Node
    goes_left: bool
    share: float


class Leaf(NamedTuple):
    """A leaf's log-odds value and its path from the root."""

    value: float
    path: tuple[PathEdge, ...]


class Tree(NamedTuple):
    """A tree stored as a flat tuple of nodes, root first, with children referenced by index."""

    boosting_round: int
    nodes: tuple[Node, ...]

    def leaves(
        self, node_idx: int = 0, path: tuple[PathEdge, ...] = ()
    ) -> Iterator[Leaf]:
        """Yield the leaves from left to right."""
        node = self.nodes[node_idx]
        if node.feature is None:
            yield Leaf(node.leaf_value, path)
            return
        for child, goes_left in ((node.left_child, True), (node.right_child, False)):
            edge = PathEdge(node, goes_left, self.nodes[child].cover / node.cover)
            yield from self.leaves(child, (*path, edge))


class FeatureBatch:
    """Feature columns for a batch of rows, with NaN for missing values."""

    def __init__(self, size: int, columns: dict[str, np.ndarray]):
        self.size = size
        self._columns = columns
        self._answers: dict[tuple, np.ndarray] = {}

    def answer(self, split: Node) -> np.ndarray:
        """Evaluate a split, returning 0 for rows that take the missing-value branch, else 1.

        Results are cached because many splits recur across trees.
        """
        cache_key = split.feature, split.threshold, split.null_goes_left
        if cache_key not in self._answers:
            compare = np.greater_equal if split.null_goes_left else np.less
            self._answers[cache_key] = compare(
                self._columns[split.feature], split.threshold
            )
        return self._answers[cache_key].view(np.uint8)


def split_by_model(
    inputs: pa.StructArray, num_models: int
) -> Iterator[tuple[int, np.ndarray, FeatureBatch]]:
    """Split a batch by ``MODEL_FIELD``, yielding each model's index, row indices and features."""
    arrays = (field.to_numpy(zero_copy_only=False) for field in inputs.flatten())
    columns = dict(zip(inputs.type.names, arrays))
    model_indices = columns.pop(MODEL_FIELD)
    for model_idx in range(num_models):
        row_indices = np.flatnonzero(model_indices == model_idx)
        if len(row_indices):
            model_columns = {
                name: values[row_indices] for name, values in columns.items()
            }
            yield model_idx, row_indices, FeatureBatch(len(row_indices), model_columns)


class LeafTable:
    """Lookup tables for a group of leaves in one tree, covering all possible split outcomes.

    A row's outcomes form a bit pattern, one bit per split, that is used as the table index.
    """

    def __init__(self, boosting_round: int, features: tuple[str, ...]):
        self.boosting_round = boosting_round
        self.features = features
        self.leaves: list[Leaf] = []
        self.bits: dict[Node, int] = {}

    def has_room_for(self, leaf: Leaf) -> bool:
        """Return whether the bit patterns would still fit in one byte after adding ``leaf``."""
        return (
            len(self.bits.keys() | {edge.split for edge in leaf.path})
            <= SPLITS_PER_TABLE
        )

    def add(self, leaf: Leaf) -> None:
        """Add a leaf, assigning the next free bit to each new split on its path."""
        self.leaves.append(leaf)
        for edge in leaf.path:
            self.bits.setdefault(edge.split, 1 << len(self.bits))

    def pattern_of(self, rows: FeatureBatch) -> np.ndarray:
        """Encode each row's split outcomes as a bit pattern."""
        pattern = np.zeros(rows.size, np.min_scalar_type(2 ** len(self.bits) - 1))
        for split in reversed(self.bits):
            pattern += pattern
            pattern += rows.answer(split)
        return pattern

    def _taking(self, paths: Iterable[Iterable[PathEdge]]) -> np.ndarray:
        """Return a path-by-pattern matrix: 1 if the pattern follows the entire path, else 0."""
        masks = []
        for edges in paths:
            required_bits = [0, 0]
            for edge in edges:
                required_bits[edge.goes_left != edge.split.null_goes_left] |= self.bits[
                    edge.split
                ]
            masks.append(required_bits)
        clear_mask, set_mask = np.array(masks).T[:, :, None]
        patterns = np.arange(2 ** len(self.bits))
        return ((patterns & clear_mask | ~patterns & set_mask) == 0).astype(float)

    @cached_property
    def log_odds(self) -> np.ndarray:
        """The leaf value for each bit pattern, or 0 if it reaches no leaf in this table."""
        values, paths = zip(*self.leaves)
        return np.einsum("l,lp->p", values, self._taking(paths))

    @cached_property
    def contributions(self) -> np.ndarray:
        """The partial Shapley values from these leaves, indexed by bit pattern and feature."""
        edges_by_leaf_feature: dict[tuple[int, int], list[PathEdge]] = {}
        for leaf_idx, leaf in enumerate(self.leaves):
            for edge in leaf.path:
                feature_idx = self.features.index(edge.split.feature)
                edges_by_leaf_feature.setdefault((leaf_idx, feature_idx), []).append(
                    edge
                )
        table = np.zeros((2 ** len(self.bits), len(self.features)))
        if not edges_by_leaf_feature:
            return table

        # Probability of passing a feature's splits on a leaf's path, with its value known or not.
        p_known = self._taking(edges_by_leaf_feature.values())
        p_unknown = np.array(
            [
                [prod(edge.share for edge in edges)]
                for edges in edges_by_leaf_feature.values()
            ]
        )
        leaf_indices = np.array([leaf_idx for leaf_idx, _ in edges_by_leaf_feature])
        leaf_offsets = np.searchsorted(leaf_indices, range(len(self.leaves)))

        # The probability of passing the leaf's other splits, averaged over all feature
        # permutations, is the integral of a polynomial over [0, 1].
        p_others = np.zeros_like(p_known)
        for point, weight in zip(*GAUSS_RULES[np.bincount(leaf_indices).max() - 1]):
            interpolated = p_unknown + (point + 1) / 2 * (p_known - p_unknown)
            p_others += (
                weight
                / 2
                * np.multiply.reduceat(interpolated, leaf_offsets)[leaf_indices]
                / interpolated
            )
        for (leaf_idx, feature_idx), p_delta in zip(
            edges_by_leaf_feature, (p_known - p_unknown) * p_others
        ):
            table[:, feature_idx] += self.leaves[leaf_idx].value * p_delta
        return table


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble, in boosting order, whose leaf values sum to the log-odds of default."""

    features: tuple[str, ...]
    trees: tuple[Tree, ...]

    def first(self, count: int) -> "TreeModel":
        """Return a copy of the model truncated to its first ``count`` trees."""
        return replace(self, trees=self.trees[:count])

    @property
    def base_value(self) -> float:
        """The mean log-odds of the training rows, used as the baseline for contributions."""
        leaves = (leaf for tree in self.trees for leaf in tree.leaves())
        return sum(
            leaf.value * prod(edge.share for edge in leaf.path) for leaf in leaves
        )

    @cached_property
    def _tables(self) -> list[LeafTable]:
        tables: list[LeafTable] = []
        for tree in self.trees:
            for leaf_idx, leaf in enumerate(tree.leaves()):
                if leaf_idx == 0 or not tables[-1].has_room_for(leaf):
                    tables.append(LeafTable(tree.boosting_round, self.features))
                tables[-1].add(leaf)
        return tables

    def staged_log_odds(self, rows: FeatureBatch) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each ``boosting_round`` with the rows' cumulative log-odds after that round."""
        log_odds = np.zeros(rows.size)
        for boosting_round, tables in groupby(
            self._tables, lambda table: table.boosting_round
        ):
            for table in tables:
                log_odds = log_odds + table.log_odds.take(table.pattern_of(rows))
            yield boosting_round, log_odds

    def log_odds(self, rows: FeatureBatch) -> np.ndarray:
        """Predict the log-odds of default for each row."""
        return sum(
            table.log_odds.take(table.pattern_of(rows)) for table in self._tables
        )

    def contributions(self, rows: FeatureBatch) -> np.ndarray:
        """Return Shapley values in log-odds, as an array of shape (rows, features).

        Terms that cancel are set to exactly 0, so rounding noise never becomes a reason code.
        """
        shap_values = np.zeros((rows.size, len(self.features)))
        for table in self._tables:
            shap_values += table.contributions.take(table.pattern_of(rows), axis=0)
        shap_values[np.abs(shap_values) <= self._rounding_errors] = 0.0
        return shap_values

    @cached_property
    def _rounding_errors(self) -> np.ndarray:
        """Per-feature rounding error bound for a weighted sum of the leaves below its splits."""
        scales = np.zeros(len(self.features))
        for table in self._tables:
            feature_indices = [
                self.features.index(split.feature) for split in table.bits
            ]
            scales[feature_indices] += max(abs(leaf.value) for leaf in table.leaves)
        return scales * 4 * MAX_DEPTH * np.finfo(float).eps


@dataclass(frozen=True)
class FittedModel(TreeModel):
    """A newly trained model with normalised, gain-based feature importances."""

    importances: Mapping[str, float]
