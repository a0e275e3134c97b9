"""Linear models from sufficient statistics.

One distributed aggregate computes ``n``, ``XᵀX``, ``Xᵀy`` and ``yᵀy`` (a d×d
result whose size does not grow with the rows); solving, penalising and
iterating gradient steps then happen on that small matrix.  Full-batch gradient
descent on mean squared error depends on the data only through these sums, so
a thousand steps cost one pass over the table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


@dataclass
class GramStats:
    terms: list[str]
    n: int
    xtx: np.ndarray
    xty: np.ndarray
    yty: float
    means: np.ndarray


def _products(features: list[str], target: str, intercept: bool) -> list[Column]:
    cols = ([F.lit(1.0)] if intercept else []) + [F.col(f).cast("double") for f in features]
    y = F.col(target).cast("double")
    sums = [F.count(F.lit(1)).alias("n"), F.sum(y * y).alias("yy")]
    for i, x in enumerate(cols):
        sums.append(F.sum(x * y).alias(f"xy{i}"))
        sums += [F.sum(x * cols[j]).alias(f"xx{i}_{j}") for j in range(i, len(cols))]
    return sums


def _from_sums(row: Row, features: list[str], intercept: bool) -> GramStats:
    terms = (["intercept"] if intercept else []) + list(features)
    n, d = int(row["n"]), len(terms)
    xtx = np.zeros((d, d))
    xty = np.zeros(d)
    for i in range(d):
        xty[i] = row[f"xy{i}"] or 0.0
        for j in range(i, d):
            xtx[i, j] = xtx[j, i] = row[f"xx{i}_{j}"] or 0.0
    means = xtx[0] / n if (intercept and n) else np.zeros(d)
    return GramStats(terms, n, xtx, xty, float(row["yy"] or 0.0), means)


def gram_statistics(df: DataFrame, features: list[str], target: str,
                    intercept: bool = True) -> GramStats:
    """Sums of products of the design columns (and an intercept) in one aggregate."""
    return _from_sums(df.agg(*_products(features, target, intercept)).first(), features, intercept)


def gram_by_fold(df: DataFrame, features: list[str], target: str, fold: str) -> tuple[dict[int, GramStats], dict[int, np.ndarray]]:
    """Sums of products of each fold's rows, and each feature's smallest and largest value there."""
    ends = [f(c).cast("double").alias(f"{name}_{c}") for c in features for name, f in (("lo", F.min), ("hi", F.max))]
    rows = df.groupBy(fold).agg(*_products(features, target, True), *ends).collect()
    return ({r[fold]: _from_sums(r, features, True) for r in rows},
            {r[fold]: np.array([[r[f"lo_{c}"], r[f"hi_{c}"]] for c in features]) for r in rows})


def combined(parts: list[GramStats]) -> GramStats:
    """Statistics of the rows of all parts together."""
    n, xtx = sum(p.n for p in parts), sum(p.xtx for p in parts)
    return GramStats(parts[0].terms, n, xtx, sum(p.xty for p in parts), sum(p.yty for p in parts), xtx[0] / n)


def ols(stats: GramStats) -> np.ndarray | None:
    """Least-squares coefficients; None when the design is rank-deficient."""
    if stats.n == 0 or np.linalg.matrix_rank(stats.xtx) < len(stats.terms):
        return None
    return np.linalg.solve(stats.xtx, stats.xty)


def ridge(stats: GramStats, alpha: float) -> np.ndarray:
    """Ridge with an unpenalised intercept (the first term)."""
    n = stats.n
    mx = stats.xtx[0, 1:] / n
    my = stats.xty[0] / n
    xc = stats.xtx[1:, 1:] - n * np.outer(mx, mx)
    yc = stats.xty[1:] - n * mx * my
    w = np.linalg.solve(xc + alpha * np.eye(len(mx)), yc)
    return np.concatenate([[my - mx @ w], w])


def standardized(stats: GramStats) -> tuple[GramStats, np.ndarray, np.ndarray]:
    """Statistics of the design after standardising each non-intercept column by its
    mean and population standard deviation (an affine change of the same sums)."""
    n = stats.n
    mean = stats.xtx[0] / n
    var = np.diag(stats.xtx) / n - mean ** 2
    sd = np.sqrt(np.maximum(var, 0.0))
    a = np.zeros_like(stats.xtx)          # x_std = A x, with the intercept kept as 1
    a[0, 0] = 1.0
    for j in range(1, len(mean)):
        a[j, j] = 1.0 / sd[j]
        a[j, 0] = -mean[j] / sd[j]
    xtx = a @ stats.xtx @ a.T
    xty = a @ stats.xty
    return GramStats(stats.terms, n, xtx, xty, stats.yty, a @ mean), mean, sd


def mse_and_gradient(stats: GramStats, w: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean squared error and its gradient ``(2/n) Xᵀ(Xw - y)``."""
    n = stats.n
    mse = (w @ stats.xtx @ w - 2 * w @ stats.xty + stats.yty) / n
    grad = 2.0 / n * (stats.xtx @ w - stats.xty)
    return float(mse), grad


def gradient_descent(stats: GramStats, lr: float, steps: int, w0: np.ndarray | None = None,
                     clip: float | None = None) -> tuple[np.ndarray, list[float]]:
    """Full-batch descent on MSE; returns final weights and the loss history."""
    w = np.zeros(len(stats.terms)) if w0 is None else np.asarray(w0, dtype=float)
    history = []
    for _ in range(steps):
        loss, grad = mse_and_gradient(stats, w)
        history.append(loss)
        if clip is not None:
            norm = np.linalg.norm(grad)
            if norm > clip:
                grad = grad * (clip / norm)
        w = w - lr * grad
    return w, history


def coordinate_descent(stats: GramStats, iters: int) -> np.ndarray:
    """Cyclic exact coordinate updates for least squares, starting from zero."""
    w = np.zeros(len(stats.terms))
    for _ in range(iters):
        for j in range(len(w)):
            if stats.xtx[j, j] == 0:
                continue
            r = stats.xty[j] - stats.xtx[j] @ w + stats.xtx[j, j] * w[j]
            w[j] = r / stats.xtx[j, j]
    return w
