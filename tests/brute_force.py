"""Brute-force reference implementations used to verify the library's optimised algorithms."""

from collections.abc import Collection, Iterable, Mapping
from itertools import combinations
from math import comb

from creditloom.operators.trees import Node, TreeModel

FeatureValues = Mapping[str, float | None]


def pairwise_auc(labelled_scores: Iterable[tuple[int, float]]) -> float | None:
    """Return the fraction of (default, non-default) pairs ranked correctly; ties count as 0.5."""
    rows = list(labelled_scores)
    positives, negatives = (
        [score for label, score in rows if label == target] for target in (1, 0)
    )
    concordant = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return (
        concordant / (len(positives) * len(negatives))
        if positives and negatives
        else None
    )


def expected_log_odds(
    model: TreeModel, values: FeatureValues, known_features: Collection[str]
) -> float:
    """Return expected log-odds given ``known_features``, weighting other splits by node cover."""

    def evaluate_subtree(nodes: tuple[Node, ...], index: int) -> float:
        node = nodes[index]
        if node.feature is None:
            return node.leaf_value
        if node.feature in known_features:
            value = values[node.feature]
            goes_left = node.null_goes_left if value is None else value < node.threshold
            return evaluate_subtree(
                nodes, node.left_child if goes_left else node.right_child
            )
        children = node.left_child, node.right_child
        return (
            sum(
                nodes[child].cover * evaluate_subtree(nodes, child)
                for child in children
            )
            / node.cover
        )

    return sum(evaluate_subtree(tree.nodes, 0) for tree in model.trees)


def shapley_value(model: TreeModel, values: FeatureValues, feature: str) -> float:
    """Return the weighted mean marginal contribution of ``feature`` over all coalitions."""
    other_features = [name for name in model.features if name != feature]
    contribution = 0.0
    for size in range(len(model.features)):
        for coalition in combinations(other_features, size):
            without_feature = expected_log_odds(model, values, coalition)
            with_feature = expected_log_odds(model, values, {*coalition, feature})
            contribution += (with_feature - without_feature) / comb(
                len(other_features), size
            )
    return contribution / len(model.features)
