"""Logistic regression for small, bounded samples."""

from __future__ import annotations

import numpy as np


def probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Coefficients of the columns of ``x`` and, last, the intercept, by damped Newton steps.

    Both labels weigh the same in total, so that 0.5 parts them however rare one of them is.
    """
    design = np.column_stack([x, np.ones(len(x))])
    weight = weight / np.where(y == 1, max(weight[y == 1].sum(), 1e-9), max(weight[y == 0].sum(), 1e-9))
    at, penalty = np.zeros(design.shape[1]), np.full(design.shape[1], ridge)
    for _ in range(steps):
        p = probability(design @ at)
        gradient = design.T @ (weight * (p - y)) + penalty * at
        hessian = (design * (weight * p * (1 - p))[:, None]).T @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        at = at - step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return at
