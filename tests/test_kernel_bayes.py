import numpy as np
import pytest
from tessera.plans.kernel_bayes import kernel_bayes_df
from tessera.sources.tables import read_table


def plain(train, test):
    """Direct sums over all training rows, in logarithms; each side is (vectors, labels)."""
    x, y = train
    width, labels, scores = 0.3 * x.std(0), np.unique(y), []
    used = np.flatnonzero(x.min(0) < x.max(0))
    for c in labels:
        own = x[y == c]
        u = -((test[:, None, used] - own[None, :, used]) / width[used]) ** 2 / 2
        top = u.max(1)
        density = top + np.log(np.exp(u - top[:, None]).mean(1)) - np.log(width[used] * np.sqrt(2 * np.pi))
        scores.append(np.log(len(own) / len(y)) + density.sum(1))
    return labels, np.array(scores).T


def test_two_peaks_and_flat_dimensions(spark):
    rows = [(i, [float((-1) ** (i // 2) * 5 * (i % 2) + i % 7 / 10), 3.0] + [0.0] * 62, i % 2) for i in range(200)]
    emb = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: r["predicted_label"] for r in kernel_bayes_df(emb).collect()}
    assert got == {i: i % 2 for i in range(0, 200, 5)}
    assert kernel_bayes_df(emb.limit(0)).count() == 0
