"""Logistic regression for a few numeric features, fitted on a bounded sample and applied as a column."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Logistic:
    """Weights on the raw features; ``logit`` is their sum with the bias."""

    weights: np.ndarray
    bias: float

    def logit(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.bias

    def logit_column(self, features: list[Column]) -> Column:
        return sum((c * float(w) for c, w in zip(features, self.weights)), F.lit(float(self.bias)))


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> Logistic:
    """Newton's method on standardised features; ``ridge`` keeps separable classes finite.

    With one class or no rows, the weights are 0 and the bias gives the smoothed share of ones.
    """
    prior = (y.sum() + 1) / (len(y) + 2)
    if len(np.unique(y)) < 2:
        return Logistic(np.zeros(x.shape[1]), float(np.log(prior / (1 - prior))))
    mean, spread = x.mean(0), x.std(0)
    spread[spread < 1e-9] = np.inf
    z = np.column_stack([(x - mean) / spread, np.ones(len(x))])
    penalty = np.r_[np.full(x.shape[1], ridge), 1e-6]
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = sigmoid(z @ w)
        slope = z.T @ (y - p) - penalty * w
        curve = (z * (p * (1 - p))[:, None]).T @ z + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        w += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    weights = w[:-1] / spread
    return Logistic(weights, float(w[-1] - weights @ mean))
