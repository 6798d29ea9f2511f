"""Gradient-boosted trees, fitted on a bounded sample of integer features and scored in Spark SQL."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, lit, when

_L2_PENALTY = 1.0
_MIN_GAIN = 0.5
_NEWTON_STEPS = 30


class Split(NamedTuple):
    """A split node. Feature values <= ``threshold`` go to ``low``. Leaves are float scores."""

    feature: int
    threshold: float
    low: "Tree"
    high: "Tree"


Tree = Split | float


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> list[Tree]:
    """Fit trees by Newton boosting on the logistic loss. Their scores sum to the log odds."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = sigmoid(margins)
        trees.append(
            _grow_tree(
                features, labels - probs, probs * (1 - probs), depth, learning_rate
            )
        )
        margins += _predict(trees[-1], features)
    return trees


def predict_margins(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    return sum(_predict(tree, features) for tree in trees)


def margin_column(trees: Sequence[Tree], features: Column) -> Column:
    """Build the Spark equivalent of ``predict_margins`` for an array column of features."""

    def score_tree(tree: Tree) -> Column:
        if not isinstance(tree, Split):
            return lit(tree)
        is_left = features[tree.feature] <= tree.threshold
        return when(is_left, score_tree(tree.low)).otherwise(score_tree(tree.high))

    return aggregate(array(*map(score_tree, trees)), lit(0.0), lambda acc, x: acc + x)


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling to the margins using smoothed targets. Return the slope and intercept."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(inputs @ weights)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs
        weights += np.linalg.lstsq(hessian, inputs.T @ (targets - probs))[0]
    return float(weights[0]), float(weights[1])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain = residual_sum**2 / (hessian_sum + _L2_PENALTY) + _MIN_GAIN
    best_split = None
    for feature, values in enumerate(features.T if depth else []):
        unique_values, bin_indices = np.unique(values, return_inverse=True)
        left_residual = np.bincount(bin_indices, residuals).cumsum()[:-1]
        left_hessian = np.bincount(bin_indices, hessians).cumsum()[:-1]
        gains = left_residual**2 / (left_hessian + _L2_PENALTY)
        gains += (residual_sum - left_residual) ** 2 / (
            hessian_sum - left_hessian + _L2_PENALTY
        )
        if gains.max(initial=0) > best_gain:
            best_idx = gains.argmax()
            best_gain = gains[best_idx]
            best_split = (feature, float(unique_values[best_idx : best_idx + 2].mean()))
    if best_split is None:
        return float(learning_rate * residual_sum / (hessian_sum + _L2_PENALTY))

    is_left = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(features[m], residuals[m], hessians[m], depth - 1, learning_rate)
        for m in (is_left, ~is_left)
    )
    return Split(*best_split, *children)


def _predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_left = features[:, tree.feature] <= tree.threshold
    return np.where(
        is_left, _predict(tree.low, features), _predict(tree.high, features)
    )
