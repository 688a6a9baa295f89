"""Small linear models, fitted in numpy on bounded samples."""

from __future__ import annotations

import numpy as np


def logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and intercept of P(y = 1) for one feature; a weak prior keeps them finite."""
    if not len(y) or y.min() == y.max():
        return 0.0, float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    scale = x.std() or 1.0
    rows, weights = np.stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(rounds):
        p = sigmoid(weights @ rows)
        slope = rows @ (y - p) - 1e-2 * weights
        weights += np.linalg.solve((rows * (p * (1 - p))) @ rows.T + 1e-2 * np.eye(2), slope)
    return float(weights[0] / scale), float(weights[1])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def support_vectors(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, rounds: int = 150) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine with squared hinge loss; y is -1 or 1.

    Both classes weigh the same, however many rows each has.
    """
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    step = 0.5 / (float(share @ (x * x).sum(1)) + 1 + penalty)
    w, b, w_old, b_old = np.zeros(x.shape[1], np.float32), 0.0, np.zeros(x.shape[1], np.float32), 0.0
    for k in range(rounds):
        ahead = k / (k + 3)
        v, c = w + ahead * (w - w_old), b + ahead * (b - b_old)
        gap = np.maximum(0, 1 - y * (x @ v + c)) * y * share
        w_old, b_old = w, b
        w, b = v + step * (2 * gap @ x - penalty * v), c + step * 2 * float(gap.sum())
    return w, float(b)
