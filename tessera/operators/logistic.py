"""Logistic regression with an elastic-net penalty, for many penalties at once.

Each Newton step needs one pass over the rows, whatever the number of penalties, and a handful of steps
is enough. The penalty applies to standardised features, as in MLlib.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.penalised import LinearModel, elastic_net
from tessera.operators.task_sums import sum_over_rows

#: Rows of which a task holds the products of all models at once.
SLICE = 8192


def _newton_sums(rows: DataFrame, shift: np.ndarray, unit: np.ndarray, models: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Summed loss, gradient and curvature of every model (rows of ``models``, intercept first) in one pass."""
    d = models.shape[1]

    def part(batch: pa.RecordBatch) -> np.ndarray:
        out = np.zeros((len(models), 1 + d + d * d))
        y, *x = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        x = np.column_stack([np.ones(len(y)), (np.stack(x, 1) - shift) * unit])
        for i in range(0, len(y), SLICE):
            xs, ys = x[i:i + SLICE], y[i:i + SLICE]
            for m, weights in enumerate(models):
                margin = xs @ weights
                p = 0.5 * (1 + np.tanh(margin / 2))
                out[m, 0] += (np.logaddexp(0, margin) - ys * margin).sum()
                out[m, 1:d + 1] += xs.T @ (p - ys)
                out[m, d + 1:] += (xs.T @ (xs * (p * (1 - p))[:, None])).ravel()
        return out
    total = sum_over_rows(rows, (len(models), 1 + d + d * d), part)
    return total[:, 0], total[:, 1:d + 1], total[:, d + 1:].reshape(-1, d, d)


def fit_logistic(df: DataFrame, features: list[str], label: str, penalties: list[tuple[float, float]], steps: int = 50,
                 tolerance: float = 1e-7) -> list[LinearModel]:
    """A model of ``label`` (0 or 1) for each penalty (strength, share of L1); ``df`` is read once per step.

    A step that makes a model worse is halved. A feature that never varies gets weight 0.
    """
    rows = df.select(*[F.col(c).cast("double") for c in (label, *features)])
    found = rows.agg(F.count("*"), *[f(c) for c in features for f in (F.avg, F.stddev, F.min, F.max)]).first()
    n, ends = found[0], np.array(found[1:], dtype=np.float64).reshape(-1, 4)
    varies = ends[:, 3] > ends[:, 2]
    unit = np.divide(1.0, ends[:, 1], out=np.zeros(len(features)), where=varies)
    shift = ends[:, 0]
    best = np.zeros((len(penalties), len(features) + 1))
    tried, lowest, settled = best.copy(), np.full(len(penalties), np.inf), np.zeros(len(penalties), bool)
    for _ in range(steps):
        going = np.flatnonzero(~settled)
        if not len(going):
            break
        for m, loss, gradient, curve in zip(going, *_newton_sums(rows, shift, unit, tried[going])):
            strength, l1 = penalties[m]
            w = tried[m, 1:]
            value = loss / n + strength * (l1 * np.abs(w).sum() + (1 - l1) * (w @ w) / 2)
            if value > lowest[m] + 1e-12:
                tried[m] = (tried[m] + best[m]) / 2
                settled[m] = np.abs(tried[m] - best[m]).max() < tolerance
                continue
            best[m], lowest[m] = tried[m], value
            curve = curve / n + 1e-12 * np.eye(len(curve))
            pull = curve @ best[m] - gradient / n
            cov = curve[1:, 1:] - np.outer(curve[1:, 0], curve[0, 1:]) / curve[0, 0]
            cov[~varies], cov[:, ~varies] = 0.0, 0.0
            w = elastic_net(cov, pull[1:] - curve[1:, 0] * pull[0] / curve[0, 0], strength, l1, best[m, 1:], 2000)
            tried[m] = np.concatenate([[(pull[0] - curve[0, 1:] @ w) / curve[0, 0]], w])
            settled[m] = np.abs(tried[m] - best[m]).max() < tolerance
    return [LinearModel(float(b[0] - shift @ (b[1:] * unit)), b[1:] * unit) for b in best]


def probability(model: LinearModel, features: list[str]) -> Column:
    """The chance of label 1."""
    margin = F.lit(model.intercept)
    for name, weight in zip(features, model.weights.tolist()):
        margin = margin + F.col(name) * weight
    return 1 / (1 + F.exp(-margin))
