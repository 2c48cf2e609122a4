"""Gradient-boosted trees that are fitted on a bounded sample and applied as a SQL expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, lit, when

# L2 regularization on leaf values, and the minimum gain required to split a node.
_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1e-3


@dataclass(frozen=True)
class Split:
    feature: int
    threshold: float
    below: "Split | float"
    above: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """Binary classifier that adds the tree outputs to ``prior``, the sample's base log odds."""

    prior: float
    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 40,
        depth: int = 3,
        rate: float = 0.3,
        feature_share: float = 1.0,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the logistic loss, subsampling features for each tree."""
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if not len(labels):
            return cls(prior, ())
        rng = np.random.default_rng(0)
        sorted_indices = np.argsort(features, axis=0, kind="stable").T
        features_per_tree = max(1, round(feature_share * len(sorted_indices)))
        margins = np.full(len(labels), prior)
        fitted_trees = []
        for _ in range(trees):
            probabilities = sigmoid(margins)
            grad_hess = np.stack(
                [labels - probabilities, probabilities * (1 - probabilities)]
            )
            rows_by_feature = {
                int(feature): sorted_indices[feature]
                for feature in rng.permutation(len(sorted_indices))[:features_per_tree]
            }
            fitted_trees.append(
                _grow_tree(features, grad_hess, rows_by_feature, depth, rate)
            )
            margins += _predict(fitted_trees[-1], features)
        return cls(prior, tuple(fitted_trees))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        base_margins = np.full(len(features), self.prior)
        return sum((_predict(tree, features) for tree in self.trees), base_margins)

    def evidence(self, features: Column) -> Column:
        """Return the log-likelihood ratio (sum of tree outputs) for a feature array column."""
        leaves = array(
            lit(0.0), *(_tree_to_column(tree, features) for tree in self.trees)
        )
        return aggregate(leaves, lit(0.0), lambda acc, leaf: acc + leaf)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def _grow_tree(
    features: np.ndarray,
    grad_hess: np.ndarray,
    rows_by_feature: dict[int, np.ndarray],
    depth: int,
    rate: float,
) -> Split | float:
    """Grow a tree recursively, choosing the split with the highest gain at each node.

    ``rows_by_feature`` maps each feature to the node's row indices, sorted by that feature's value.
    """
    totals = grad_hess[:, next(iter(rows_by_feature.values()))].sum(
        axis=1, keepdims=True
    )
    best_gain, best_split = _MIN_SPLIT_GAIN, None
    for feature, sorted_rows in rows_by_feature.items() if depth else ():
        values = features[sorted_rows, feature]
        candidates = np.flatnonzero(values[:-1] < values[1:])
        left_sums = np.cumsum(grad_hess[:, sorted_rows], axis=1)[:, candidates]
        gains = (
            _structure_score(left_sums)
            + _structure_score(totals - left_sums)
            - _structure_score(totals)
        )
        if gains.max(initial=0) > best_gain:
            split_index = candidates[gains.argmax()]
            best_gain = gains.max()
            best_split = (feature, float(values[split_index : split_index + 2].mean()))
    if best_split is None:
        return float(rate * totals[0, 0] / (totals[1, 0] + _L2_PENALTY))
    is_below = features[:, best_split[0]] <= best_split[1]
    partitions = (
        {feature_id: rows[mask[rows]] for feature_id, rows in rows_by_feature.items()}
        for mask in (is_below, ~is_below)
    )
    return Split(
        *best_split,
        *(
            _grow_tree(features, grad_hess, child_rows, depth - 1, rate)
            for child_rows in partitions
        )
    )


def _structure_score(grad_hess: np.ndarray) -> np.ndarray:
    return grad_hess[0] ** 2 / (grad_hess[1] + _L2_PENALTY)


def _predict(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_below = features[:, tree.feature] <= tree.threshold
    return np.where(
        is_below, _predict(tree.below, features), _predict(tree.above, features)
    )


def _tree_to_column(tree: Split | float, features: Column) -> Column:
    if not isinstance(tree, Split):
        return lit(tree)
    when_below = when(
        features[tree.feature] <= tree.threshold, _tree_to_column(tree.below, features)
    )
    return when_below.otherwise(_tree_to_column(tree.above, features))
