"""Logistic regression fitting and probability calibration."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Maps parameters to a loss and its gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_losses(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the element-wise cross-entropy of logits against target probabilities."""
    return np.logaddexp(0, logits) - targets * logits


def minimize(
    objective: Objective, n_params: int, tolerance: float = 1e-9
) -> np.ndarray:
    """Minimize a convex function with L-BFGS until relative improvement is within ``tolerance``."""
    params = np.zeros(n_params)
    history = deque(maxlen=6)
    loss, grad = objective(params)
    while grad.any():
        step = -_newton_step(grad, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (grad @ step):
            step /= 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - grad
        params, (loss, grad) = params + step, trial
        if history and improvement <= tolerance * loss or step @ grad_diff <= 0:
            break
        history.append((step, grad_diff))
    return params


def _newton_step(grad: np.ndarray, history: deque) -> np.ndarray:
    """Apply the approximate inverse Hessian to a gradient using the L-BFGS two-loop recursion."""
    if not history:
        return grad / np.linalg.norm(grad)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append((step @ grad) / (step @ grad_diff))
        grad = grad - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    grad = grad * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        grad = grad + (alphas.pop() - (grad_diff @ grad) / (step @ grad_diff)) * step
    return grad


@dataclass(frozen=True)
class Calibration:
    """Platt scaling (Platt, 1999): a linear map from raw scores to logits, then a sigmoid."""

    slope: float = 1.0
    intercept: float = 0.0

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)


def fit_calibration(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> Calibration:
    """Fit Platt scaling to scores from both classes, treating ``weights`` as example counts.

    Labels are smoothed with one pseudo-count per class, so the slope stays finite for separable
    scores.
    """
    positives = weights[labels].sum()
    negatives = weights[~labels].sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    scale = np.sqrt(np.average(scores**2, weights=weights)) or 1.0
    features = np.column_stack([scores / scale, np.ones(len(scores))])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ params
        errors = weights * (sigmoid(logits) - targets)
        return weights @ log_losses(logits, targets), errors @ features

    slope, intercept = minimize(objective, 2)
    return Calibration(float(slope / scale), float(intercept))
