"""Linear models with penalties on their weights, and descent on losses that sums alone can't give.

The elastic net needs the data only as sums of products, so any number of penalties costs one pass.
Absolute errors need the rows: one pass serves all models that are to be judged or moved one step.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.linear import GramStats
from tessera.operators.task_sums import sum_over_rows


def elastic_net(cov: np.ndarray, xy: np.ndarray, alpha: float, l1_ratio: float, start: np.ndarray | None = None,
                sweeps: int = 100_000) -> np.ndarray:
    """Weights that minimise ``w cov w / 2 - xy w + alpha (l1_ratio |w| + (1 - l1_ratio) w² / 2)``.

    Coordinates are updated in turn by soft thresholding, from ``start`` on. Once the signs are right
    the optimum solves a linear system; it is tried after each sweep and taken if it meets all conditions.
    A feature without variance gets weight 0.
    """
    l1, l2 = alpha * l1_ratio, alpha * (1 - l1_ratio)
    w = np.zeros(len(xy)) if start is None else start.copy()
    used = np.flatnonzero(np.diag(cov) > 0)
    for _ in range(sweeps):
        before = w.copy()
        for j in used:
            pull = xy[j] - cov[j] @ w + cov[j, j] * w[j]
            w[j] = np.sign(pull) * max(abs(pull) - l1, 0.0) / (cov[j, j] + l2)
        on = np.flatnonzero(w)
        signs = np.sign(w[on])
        exact = np.zeros_like(w)
        exact[on] = np.linalg.lstsq(cov[np.ix_(on, on)] + l2 * np.eye(len(on)), xy[on] - l1 * signs, rcond=None)[0]
        off = np.setdiff1d(used, on)
        if (np.sign(exact[on]) == signs).all() and (np.abs(xy[off] - cov[off] @ exact) <= l1 * (1 + 1e-9)).all():
            return exact
        if np.abs(w - before).max(initial=0.0) < 1e-14:
            break
    return w


@dataclass
class LinearModel:
    intercept: float
    weights: np.ndarray


def elastic_net_path(stats: GramStats, constant: np.ndarray, alphas: list[float], l1_ratio: float) -> list[LinearModel]:
    """A model for each penalty in ``alphas``, in the features' own units.

    Features are standardised for the fit; those marked ``constant`` get weight 0. Each fit starts from
    the weights of the next larger penalty.
    """
    mean, my = stats.xtx[0, 1:] / stats.n, stats.xty[0] / stats.n
    cov = stats.xtx[1:, 1:] / stats.n - np.outer(mean, mean)
    sd = np.sqrt(np.where(constant, 0.0, np.maximum(np.diag(cov), 0.0)))
    unit = np.divide(1.0, sd, out=np.zeros_like(sd), where=sd > 0)
    cov = cov * np.outer(unit, unit)
    xy = (stats.xty[1:] / stats.n - mean * my) * unit
    models, w = {}, None
    for alpha in sorted(set(alphas), reverse=True):
        w = elastic_net(cov, xy, alpha, l1_ratio, w)
        models[alpha] = LinearModel(float(my - mean @ (w * unit)), w * unit)
    return [models[a] for a in alphas]


def absolute_errors(df: DataFrame, features: list[str], target: str, fold: str, folds: list[int],
                    models: list[LinearModel]) -> np.ndarray:
    """Sum of absolute errors over the rows of each fold (rows) by each model (columns), in one pass."""
    weights = np.array([m.weights for m in models]).T
    intercepts = np.array([m.intercept for m in models])

    def part(batch: pa.RecordBatch) -> np.ndarray:
        own, y, *x = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        errors = np.abs(np.stack(x, 1) @ weights + intercepts - y[:, None])
        return np.array([errors[own == f].sum(0) for f in folds])
    columns = [F.col(fold).cast("int"), *[F.col(c).cast("double") for c in (target, *features)]]
    return sum_over_rows(df.select(*columns), (len(folds), len(models)), part)


PENALTIES: dict[str, tuple[Callable, Callable]] = {  # value and gradient, for a row of weights per model
    "none": (lambda w: 0.0 * w.sum(1), lambda w: 0.0 * w),
    "l1": (lambda w: np.abs(w).sum(1), np.sign),
    "l2": (lambda w: (w * w).sum(1), lambda w: 2.0 * w),
}


def absolute_loss(df: DataFrame, features: list[str], target: str, count: str) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Mean absolute error and its gradient as a function of weights, one row of them per model.

    Each call is one pass over ``df``, in which a row stands for ``count`` equal ones.
    """
    rows = df.select(*[F.col(c).cast("double") for c in (target, count, *features)])

    def evaluate(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def part(batch: pa.RecordBatch) -> np.ndarray:
            y, n, *x = (c.to_numpy() for c in batch.columns)
            x = np.stack(x, 1)
            error = x @ weights.T - y[:, None]
            return np.column_stack([(np.sign(error) * n[:, None]).T @ x, n @ np.abs(error), np.full(len(weights), n.sum())])
        total = sum_over_rows(rows, (len(weights), len(features) + 2), part)
        return total[:, -2] / total[:, -1], total[:, :-2] / total[:, -1:]
    return evaluate


def descend(loss: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], penalties: list[str], terms: int, rate: float, steps: int,
            strength: float, clip: float | None = None, decay: float = 0.0, tolerance: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Gradient descent from weights of 1, for all ``penalties`` side by side; final weights and objectives.

    The objective is the loss plus ``strength`` times the penalty. A gradient longer than ``clip`` is
    scaled down to it. Step t uses ``rate / (1 + decay t)``; with a ``tolerance``, descent ends when no
    weight moves further than that.
    """
    w = np.ones((len(penalties), terms))

    def each(part: int) -> np.ndarray:
        return np.array([PENALTIES[p][part](w[i:i + 1])[0] for i, p in enumerate(penalties)])
    for t in range(steps):
        gradient = loss(w)[1] + strength * each(1)
        if clip is not None:
            length = np.linalg.norm(gradient, axis=1, keepdims=True)
            gradient = gradient * np.minimum(1.0, clip / np.maximum(length, 1e-300))
        step = rate / (1 + decay * t) * gradient
        w = w - step
        if np.abs(step).max() <= tolerance:
            break
    return w, loss(w)[0] + strength * each(0)
