"""Gradient-boosted decision trees, fitted on a bounded sample and evaluated as a single SQL expression."""

from typing import NamedTuple

import numpy as np

from starmart.llm.fitting import sigmoid

_LEAF_L2_PENALTY = 1.0
_MIN_GAIN = 0.2


class Tree(NamedTuple):
    """A leaf with a ``value``, or a split that sends rows whose ``feature`` is at most ``limit`` to ``low``."""

    value: float = 0.0
    feature: int | None = None
    limit: int = 0
    low: "Tree | None" = None
    high: "Tree | None" = None

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        if self.feature is None:
            return np.full(len(features), self.value)
        low_mask = features[:, self.feature] <= self.limit
        return np.where(
            low_mask, self.low.margins(features), self.high.margins(features)
        )

    def sql(self, features: str) -> str:
        """Return a SQL expression that evaluates the tree on the SQL array ``features``."""
        if self.feature is None:
            return f"{self.value!r}D"
        return f"if({features}[{self.feature}] <= {self.limit}, {self.low.sql(features)}, {self.high.sql(features)})"


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, n_trees: int, depth: int, rate: float
) -> list[Tree]:
    """Fit trees whose outputs sum to the log odds of the positive class. Each is a Newton step on the logistic loss.

    Features must be small non-negative integers, so one histogram per feature covers every possible split.
    """

    def grow_tree(rows: np.ndarray, remaining_depth: int) -> Tree:
        grad_sum = gradients[rows].sum()
        hess_sum = hessians[rows].sum()
        best_gain = grad_sum**2 / (hess_sum + _LEAF_L2_PENALTY) + _MIN_GAIN
        best_split = None
        for feature, values in enumerate(
            features[rows].T if remaining_depth and len(rows) else ()
        ):
            low_grad, low_hess = (
                np.bincount(values, weights[rows]).cumsum()
                for weights in (gradients, hessians)
            )
            gains = low_grad**2 / (low_hess + _LEAF_L2_PENALTY)
            gains += (grad_sum - low_grad) ** 2 / (
                hess_sum - low_hess + _LEAF_L2_PENALTY
            )
            if gains.max() > best_gain:
                best_gain = gains.max()
                best_split = (feature, int(gains.argmax()))
        if best_split is None:
            return Tree(float(-rate * grad_sum / (hess_sum + _LEAF_L2_PENALTY)))
        low_mask = features[rows, best_split[0]] <= best_split[1]
        return Tree(
            0.0,
            *best_split,
            grow_tree(rows[low_mask], remaining_depth - 1),
            grow_tree(rows[~low_mask], remaining_depth - 1),
        )

    trees, margins = [], np.zeros(len(features))
    for _ in range(n_trees):
        probabilities = sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        trees.append(grow_tree(np.arange(len(features)), depth))
        margins += trees[-1].margins(features)
    return trees
