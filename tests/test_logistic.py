import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from tessera.operators import logistic


def test_all_penalties_equal_separate_fits_in_few_passes(spark, monkeypatch):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 4)) * [1, 20, 0.1, 0] + [0, 300, 5, 1]
    y = rng.random(3000) < 1 / (1 + np.exp(-(x[:, 0] + (x[:, 1] - 300) / 30 - 0.5)))
    names = ["a", "b", "c", "constant"]
    df = spark.createDataFrame([(float(t), *map(float, r)) for t, r in zip(y, x)], ["label", *names]).repartition(3).persist()
    passes, once = [], logistic.sum_over_rows
    monkeypatch.setattr(logistic, "sum_over_rows", lambda *a: passes.append(1) or once(*a))
    penalties = [(0.001, 0.0), (0.1, 0.0), (0.001, 1.0), (0.1, 1.0), (0.02, 0.4)]
    models = logistic.fit_logistic(df, names, "label", penalties)
    assert len(passes) < 15
    data = VectorAssembler(inputCols=names, outputCol="features").transform(df)
    for (strength, l1), model in zip(penalties, models):
        fitted = LogisticRegression(regParam=strength, elasticNetParam=l1, tol=1e-10, maxIter=500).fit(data)
        assert model.weights == pytest.approx(fitted.coefficients.toArray(), rel=1e-3, abs=1e-5)
        assert model.intercept == pytest.approx(fitted.intercept, rel=1e-3, abs=1e-3)
