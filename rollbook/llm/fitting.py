"""Logistic loss and an L-BFGS optimizer for models fitted on a sample of bounded size."""

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_TOLERANCE = 1e-7


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_loss(
    logits: np.ndarray, targets: np.ndarray, weights: np.ndarray | float = 1.0
) -> tuple[float, np.ndarray]:
    """Return the weighted sum of cross-entropy losses and its gradient with respect to the logits."""
    loss = np.sum(weights * (np.logaddexp(0, logits) - targets * logits))
    return float(loss), weights * (sigmoid(logits) - targets)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize `objective` with L-BFGS, starting from `params`. The objective returns (value, gradient)."""
    value, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while True:
            if not -(gradient @ step) > _TOLERANCE * (1 + abs(value)):
                return params
            next_value, next_gradient = objective(params + step)
            if next_value <= value + _SUFFICIENT_DECREASE * (gradient @ step):
                break
            step = step / 2
        if (next_gradient - gradient) @ step > 0:
            history.append((step, next_gradient - gradient))
        params = params + step
        value = next_value
        gradient = next_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over the history of (step, gradient delta) pairs."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ gradient / (step @ grad_delta))
        gradient = gradient - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    gradient = gradient * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        gradient = gradient + step * (
            alpha - grad_delta @ gradient / (step @ grad_delta)
        )
    return gradient
