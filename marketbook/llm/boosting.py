"""Small gradient-boosted decision trees, fitted on a bounded sample and evaluated by Spark as one SQL expression.

A tree is a leaf value or `[feature, threshold, left subtree (<=), right subtree (>)]`, so a model is plain JSON.
"""

from collections.abc import Sequence

import numpy as np

Tree = float | list

_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.1


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _grow(
    features: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Tree:
    """Grow a tree by recursively splitting where a Newton step on each side reduces the loss the most."""
    grad_sum = gradients.sum()
    hess_sum = hessians.sum()
    best_gain = grad_sum**2 / (hess_sum + _L2_PENALTY) + _MIN_SPLIT_GAIN
    best_split = None
    for feature in range(features.shape[1] if max_depth else 0):
        values, bins = np.unique(features[:, feature], return_inverse=True)
        left_grad = np.bincount(bins, gradients).cumsum()
        left_hess = np.bincount(bins, hessians).cumsum()
        gains = left_grad**2 / (left_hess + _L2_PENALTY) + (
            grad_sum - left_grad
        ) ** 2 / (hess_sum - left_hess + _L2_PENALTY)
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = [feature, float(values[gains.argmax()])]
    if best_split is None:
        return round(float(-learning_rate * grad_sum / (hess_sum + _L2_PENALTY)), 4)
    is_left = features[:, best_split[0]] <= best_split[1]
    return best_split + [
        _grow(
            features[mask],
            gradients[mask],
            hessians[mask],
            max_depth - 1,
            learning_rate,
        )
        for mask in (is_left, ~is_left)
    ]


def _predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, list):
        return tree
    feature, threshold, left, right = tree
    return np.where(
        features[:, feature] <= threshold,
        _predict_tree(left, features),
        _predict_tree(right, features),
    )


def predict_margins(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return the ensemble's log-odds for each row of features."""
    return sum(
        (_predict_tree(tree, features) for tree in trees), np.zeros(len(features))
    )


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_rounds: int = 30,
    max_depth: int = 4,
    learning_rate: float = 0.4,
) -> list:
    """Fit gradient-boosted trees that minimize the log loss."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(num_rounds):
        probs = sigmoid(margins)
        trees.append(
            _grow(
                features, probs - labels, probs * (1 - probs), max_depth, learning_rate
            )
        )
        margins += _predict_tree(trees[-1], features)
    return trees


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept on held-out margins. A unit L2 penalty shrinks them toward 1 and 0."""
    design = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    # Using an upper bound on the Hessian guarantees that each step reduces the loss, unlike exact Newton steps.
    inv_hessian_bound = np.linalg.inv(design.T @ design / 4 + np.eye(2))
    coef = prior
    for _ in range(2000):
        coef = coef - inv_hessian_bound @ (
            design.T @ (sigmoid(design @ coef) - labels) + coef - prior
        )
    return float(coef[0]), float(coef[1])


def margin_sql(trees: Sequence[Tree], features_expr: str) -> str:
    """Build a SQL expression that computes the ensemble's log-odds from an array of features."""

    def tree_to_sql(tree: Tree) -> str:
        if not isinstance(tree, list):
            return f"{float(tree)!r}D"
        feature, threshold, left, right = tree
        return f"if({features_expr}[{feature:d}] <= {float(threshold)!r}D, {tree_to_sql(left)}, {tree_to_sql(right)})"

    if len(trees) == 1:
        return tree_to_sql(trees[0])
    return f"({margin_sql(trees[::2], features_expr)} + {margin_sql(trees[1::2], features_expr)})"
