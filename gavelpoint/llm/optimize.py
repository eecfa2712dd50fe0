"""L-BFGS minimization of smooth multivariate functions."""

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 10
TOLERANCE = 1e-6


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``objective`` returns ``(value, gradient)``."""
    x, history = x0, deque(maxlen=HISTORY_SIZE)
    value, gradient = objective(x)
    for _ in range(steps):
        step = _search_direction(gradient, history)
        for _ in range(30):
            new_value, new_gradient = objective(x + step)
            if new_value <= value + 1e-4 * _dot(gradient, step):
                break
            step = step / 2
        else:
            break
        if _dot(step, new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        improvement = value - new_value
        x = x + step
        value = new_value
        gradient = new_gradient
        if improvement <= TOLERANCE * abs(value):
            break
    return x


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product whose rounding does not depend on the number of threads."""
    return float(np.einsum("i,i", left, right))


def _search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(1.0, np.sqrt(_dot(gradient, gradient)))
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - _dot(grad_diff, direction) / _dot(step, grad_diff)) * step
    return direction
