"""Numerical helpers for fitting small models to a bounded sample."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 6
_MIN_STEP_SIZE = 1e-8


def minimize(
    objective: Objective, x0: np.ndarray, iterations: int, tolerance: float = 1e-5
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a convex ``objective`` that returns its value and gradient."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(iterations):
        direction = -_apply_inverse_hessian(gradient, history)
        step = 1.0
        while (trial := objective(x + step * direction))[
            0
        ] > value + 1e-4 * step * np.vdot(gradient, direction):
            if (step := step / 2) < _MIN_STEP_SIZE:
                return x
        delta_x = step * direction
        delta_grad = trial[1] - gradient
        improvement = value - trial[0]
        x, (value, gradient) = x + delta_x, trial
        if improvement <= tolerance * abs(value):
            break
        if np.vdot(delta_x, delta_grad) > 0:
            history.append((delta_x, delta_grad))
    return x


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    result, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(np.vdot(delta_x, result) / np.vdot(delta_x, delta_grad))
        result -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    result *= np.vdot(delta_x, delta_grad) / np.vdot(delta_grad, delta_grad)
    for delta_x, delta_grad in history:
        result += (
            alphas.pop() - np.vdot(delta_grad, result) / np.vdot(delta_x, delta_grad)
        ) * delta_x
    return result


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0.0, -margins))


def log_loss(margins: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total logistic loss and its gradient with respect to the margins."""
    return (
        float(np.sum(np.logaddexp(0.0, margins) - targets * margins)),
        sigmoid(margins) - targets,
    )


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray, stiffness: float
) -> np.ndarray:
    """Fit logistic regression on a few dense features, with L2 shrinkage toward ``prior`` scaled by ``stiffness``."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = log_loss(features @ weights, targets)
        deviation = weights - prior
        return (
            loss + stiffness / 2 * (deviation @ deviation),
            features.T @ residuals + stiffness * deviation,
        )

    return minimize(objective, prior, iterations=100, tolerance=1e-9)


class Calibration(NamedTuple):
    """Platt scaling: a linear mapping from classifier margins to calibrated log odds."""

    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, margins: np.ndarray, is_positive: np.ndarray) -> "Calibration":
        """Fit on held-out rows. Return the identity calibration if either class is missing."""
        n_positive = np.count_nonzero(is_positive)
        n_negative = np.count_nonzero(~is_positive)
        if not n_positive or not n_negative:
            return cls()
        # Label smoothing keeps the slope finite when the classes are perfectly separable.
        targets = np.where(
            is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        features = np.column_stack([margins, np.ones(len(margins))])
        return cls(
            *fit_logistic(features, targets, np.array(cls()), stiffness=1e-3).tolist()
        )

    def probability(self, margins: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return sigmoid(self.slope * margins + self.intercept)
