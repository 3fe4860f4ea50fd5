"""L-BFGS optimiser and linear model training shared by the small models in this package."""

from collections import deque
from collections.abc import Callable

import numpy as np


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    steps: int = 100,
) -> np.ndarray:
    """Minimise a smooth convex ``objective`` returning (loss, gradient), using L-BFGS from zero."""
    params = np.zeros(num_params)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(steps):
        direction = -_apply_inverse_hessian(gradient, history)
        slope, step_size = gradient @ direction, 1.0
        if -slope <= 1e-9 * max(abs(loss), 1):
            break
        while (trial := objective(params + step_size * direction))[
            0
        ] > loss + 1e-4 * step_size * slope:
            step_size /= 2
            if step_size < 1e-9:
                return params
        param_delta = step_size * direction
        grad_delta = trial[1] - gradient
        if param_delta @ grad_delta > 0:
            history.append((param_delta, grad_delta))
        params, (loss, gradient) = params + param_delta, trial
    return params


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression and return its weights."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        loss = (
            np.logaddexp(0, logits).sum()
            - labels @ logits
            + penalty / 2 * weights @ weights
        )
        return loss, (sigmoid(logits) - labels) @ features + penalty * weights

    return minimize(objective, features.shape[1])


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float, bias: float
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss and a fixed bias, and return its weights."""
    signs = np.where(labels, 1.0, -1.0)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        slack = np.maximum(
            1 - signs * (features @ weights.astype(features.dtype) + bias), 0
        )
        grad_coefs = (2 * cost * signs * slack).astype(features.dtype)
        return (
            weights @ weights / 2 + cost * slack @ slack,
            weights - grad_coefs @ features,
        )

    return minimize(objective, features.shape[1], steps=300)


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ result / (param_delta @ grad_delta))
        result -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    result *= param_delta @ grad_delta / (grad_delta @ grad_delta)
    for param_delta, grad_delta in history:
        result += (
            alphas.pop() - grad_delta @ result / (param_delta @ grad_delta)
        ) * param_delta
    return result
