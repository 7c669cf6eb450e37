"""Many logistic regressions at once by Newton steps.

Each step takes one sum over the rows for all models together: their losses, gradients and
curvatures, which are a few dozen numbers per model whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from panelrisk.operators.blocks import Block, InOneTask, Spread

STEPS = 60
SWEEPS = 200

Inputs = Callable[[Block], list[tuple[np.ndarray, np.ndarray]]]
"""For each model its inputs (rows x columns) and row weights in a block."""


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def with_ones(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def curvature(block: Block, inputs: Inputs, at: np.ndarray) -> np.ndarray:
    """Loss, gradient and Hessian of each model at its coefficients, side by side."""
    out, last, ones = [], None, None
    for (x, weight), b in zip(inputs(block), at, strict=True):
        if x is not last:  # models often share their inputs
            last, ones = x, with_ones(x)
        z = ones @ b
        small = np.exp(-np.abs(z))
        p = np.where(z >= 0, 1, small) / (1 + small)
        loss = np.sum(weight * (np.maximum(z, 0) + np.log1p(small) - block.label * z))
        out.append(np.concatenate([[loss], (weight * (p - block.label)) @ ones, ((ones.T * (weight * p * (1 - p))) @ ones).ravel()]))
    return np.array(out)


def lowest(b: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: float) -> np.ndarray:
    """The lowest point of the quadratic model around ``b`` plus ``l1`` times the absolute
    coefficients; the last one, the intercept, is free."""
    if not l1:
        return b - np.linalg.solve(hessian, gradient)
    new = b.copy()
    for _ in range(SWEEPS):
        before = new.copy()
        for j, curve in enumerate(hessian.diagonal()):
            target = new[j] - (gradient[j] + hessian[j] @ (new - b)) / curve
            new[j] = target if j == len(b) - 1 else np.sign(target) * max(abs(target) - l1 / curve, 0)
        if np.abs(new - before).max() < 1e-10:
            break
    return new


def fit(rows: InOneTask | Spread, inputs: Inputs, l1: np.ndarray, l2: np.ndarray, columns: int) -> np.ndarray:
    """Coefficients, the intercept last, of the least weighted sum of log losses plus ``l1`` times
    the absolute and half of ``l2`` times the squared coefficients. One row per model."""
    models, free = len(l1), np.append(np.ones(columns), 0)
    best, at = np.zeros((models, columns + 1)), np.zeros((models, columns + 1))
    reached, towards, step = np.full(models, np.inf), at.copy(), np.ones(models)
    for _ in range(STEPS):
        found = rows.total(lambda block, at=at: curvature(block, inputs, at))
        moved = 0.0
        for m in range(models):
            value = found[m, 0] + l1[m] * np.abs(at[m] * free).sum() + l2[m] / 2 * np.sum((at[m] * free)**2)
            if value <= reached[m] + 1e-12 * abs(value):
                best[m], reached[m], step[m] = at[m], value, 1.0
                gradient = found[m, 1:columns + 2] + l2[m] * at[m] * free
                hessian = found[m, columns + 2:].reshape(columns + 1, -1) + np.diag(l2[m] * free + 1e-9)
                towards[m] = lowest(at[m], gradient, hessian, l1[m])
            else:  # too far: go half the way
                step[m] /= 2
        at = best + step[:, None] * (towards - best)
        moved = np.abs(at - best).max(initial=0)
        if moved < 1e-9:
            break
    return best
