"""Ridge logistic regression over a bounded training sample."""

from __future__ import annotations

import numpy as np


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 200, penalty: float = 1e-3) -> np.ndarray:
    """Weights and, last, the bias of a ridge logistic regression, by accelerated gradient descent."""
    z = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    step = 4 / max(1e-9, float((z**2).sum(1).mean()))
    w = ahead = np.zeros(z.shape[1], x.dtype)
    for t in range(steps):
        grad = z.T @ (sigmoid(z @ ahead) - y) / len(z) + penalty * ahead
        new = ahead - step * grad
        ahead, w = new + t / (t + 3) * (new - w), new
    return w
