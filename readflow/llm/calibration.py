"""Small numeric helpers that turn margins into probabilities."""

from __future__ import annotations

import numpy as np


def sigmoid(margin: np.ndarray, scale: tuple[float, float] = (1.0, 0.0)) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scale[0] * margin + scale[1], -30, 30)))


def fit_sigmoid(margin: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve through (margin, y), by damped Newton steps.

    Targets are smoothed by the class counts, so that separable data keep finite scores.
    """
    positive, negative = (y == 1).sum(), (y == 0).sum()
    target = np.where(y == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    x = np.stack([margin, np.ones_like(margin)], 1)
    w = np.zeros(2)
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (p - target) + 1e-6 * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        w -= step / max(1.0, np.abs(step).max() / 2)
    return float(w[0]), float(w[1])
