"""Gradient-boosted trees that are fitted on a small table of counts and evaluated as a SQL expression."""

from dataclasses import dataclass

import numpy as np

from boxwright.functions.sql import double

_LEAF_PENALTY = 1.0
_MIN_GAIN = 0.5


@dataclass(frozen=True)
class Tree:
    """A decision tree node: a leaf with a ``value``, or a split that routes rows with ``feature <= cut`` to ``low``."""

    value: float = 0.0
    feature: int = 0
    cut: int = 0
    low: "Tree | None" = None
    high: "Tree | None" = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        if not self.low:
            return np.full(len(features), self.value)
        return np.where(
            features[:, self.feature] <= self.cut,
            self.low.predict(features),
            self.high.predict(features),
        )

    def sql(self, features: str) -> str:
        if not self.low:
            return double(self.value)
        return f"IF({features}[{self.feature}] <= {self.cut}, {self.low.sql(features)}, {self.high.sql(features)})"


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_trees(
    features: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    n_trees: int,
    max_depth: int,
    learning_rate: float,
) -> list[Tree]:
    """Fit trees by Newton boosting on the logistic loss.

    Features must be small non-negative integers. Each row represents ``totals`` examples.
    """

    def build_tree(rows: np.ndarray, depth: int) -> Tree:
        residual_sum = residuals[rows].sum()
        hessian_sum = hessians[rows].sum() + _LEAF_PENALTY
        best_gain = residual_sum**2 / hessian_sum + _MIN_GAIN
        best_split = None
        for feature, values in enumerate(
            features[rows].T if depth and len(rows) else ()
        ):
            left_residual, left_hessian = (
                np.bincount(values, weights[rows]).cumsum()
                for weights in (residuals, hessians)
            )
            gains = left_residual**2 / (left_hessian + _LEAF_PENALTY) + (
                residual_sum - left_residual
            ) ** 2 / (hessian_sum - left_hessian)
            if gains.max() > best_gain:
                best_gain = gains.max()
                best_split = (
                    feature,
                    int(np.median(np.flatnonzero(gains == gains.max()))),
                )
        if not best_split:
            return Tree(learning_rate * residual_sum / hessian_sum)
        left_mask = features[rows, best_split[0]] <= best_split[1]
        return Tree(
            0.0,
            *best_split,
            build_tree(rows[left_mask], depth - 1),
            build_tree(rows[~left_mask], depth - 1),
        )

    trees, margins = [], np.zeros(len(features))
    for _ in range(n_trees):
        probs = sigmoid(margins)
        residuals, hessians = positives - totals * probs, totals * probs * (1 - probs)
        trees.append(build_tree(np.arange(len(features)), max_depth))
        margins += trees[-1].predict(features)
    return trees


def fit_calibration(
    margins: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling on held-out margins and return the slope and intercept, regularised towards 1 and 0."""
    inputs = np.stack([margins, np.ones_like(margins)])
    prior = np.array([1.0, 0.0])
    coefficients = prior.copy()
    for _ in range(100):
        probs = sigmoid(coefficients @ inputs)
        gradient = inputs @ (totals * probs - positives) + coefficients - prior
        hessian = inputs * (totals * probs * (1 - probs)) @ inputs.T + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, 10 * np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
