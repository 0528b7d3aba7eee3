"""Logistic regression on a bounded sample that fits the driver."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Logistic:
    """Probability 1 / (1 + exp(-(bias + weights · (x - mean) / scale)))."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        z = self.bias + ((x - self.mean) / self.scale) @ self.weights
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> Logistic:
    """Fit by Newton's method with an L2 penalty on the weights.

    Without rows, or with rows of one label only, the result predicts that label's smoothed share.
    """
    n, k = x.shape
    mean = x.mean(axis=0) if n else np.zeros(k)
    scale = np.where((s := x.std(axis=0) if n else np.zeros(k)) > 0, s, 1.0)
    share = (y.sum() + 0.5) / (n + 1)
    w = np.append(np.zeros(k), np.log(share / (1 - share)))
    if 0 < y.sum() < n:
        rows = np.column_stack([(x - mean) / scale, np.ones(n)])
        ridge = np.diag(np.append(np.full(k, penalty), 1e-6))
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
            step = np.linalg.solve((rows * (p * (1 - p) + 1e-9)[:, None]).T @ rows + ridge, rows.T @ (y - p) - ridge @ w)
            w = w + step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
            if np.abs(step).max() < 1e-6:
                break
    return Logistic(mean, scale, w[:-1], float(w[-1]))
