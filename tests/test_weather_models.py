import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import penalised
from tessera.plans import forecast, weather_models
from tessera.sources.tables import read_table


def plain_elastic_net(x, y, alpha, l1_ratio, steps=60_000):
    """Proximal gradient steps on standardised rows; returns a prediction function."""
    mean, sd = x.mean(0), x.std(0)
    unit = np.divide(1.0, sd, out=np.zeros_like(sd), where=sd > 1e-12)
    z, w, v, t = (x - mean) * unit, np.zeros(x.shape[1]), np.zeros(x.shape[1]), 1.0
    cov, xy = z.T @ z / len(y), z.T @ (y - y.mean()) / len(y)
    rate = 1 / (np.linalg.eigvalsh(cov).max() + alpha)
    for _ in range(steps):
        pull = v - rate * (cov @ v - xy + alpha * (1 - l1_ratio) * v)
        new = np.sign(pull) * np.maximum(np.abs(pull) - rate * alpha * l1_ratio, 0)
        t, before = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        v, w = new + (before - 1) / t * (new - w), new
    return lambda rows: y.mean() + ((rows - mean) * unit) @ w


def test_penalty_search_equals_plain_solver(spark, tmp_path):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 3)) * [1, 10, 0] + [0, 50, 7]  # the last feature is constant
    x = np.column_stack([x, x[:, 0] * x[:, 1]])
    y = 3 * x[:, 0] - 0.2 * x[:, 1] + rng.normal(size=200)
    fold = np.arange(200) % 7 % 5
    design = spark.createDataFrame([(*map(float, r), float(t), int(f)) for r, t, f in zip(x, y, fold)],
                                   "a double, b double, c double, d double, y double, fold int").repartition(3)
    got = {(r["alpha_step"], r["l1_tenths"]): r for r in
           weather_models.penalty_search(design, ["a", "b", "c", "d"], "y", "fold", str(tmp_path)).collect()}
    assert len(got) == 100
    for a, l1 in ((0, 10), (3, 1), (6, 5), (7, 10), (9, 10), (9, 1)):
        scores = []
        for f in range(5):
            predict = plain_elastic_net(x[fold != f], y[fold != f], 10 ** (-4 + 5 * a / 9), l1 / 10)
            scores.append([np.abs(predict(x[part]) - y[part]).mean() for part in (fold != f, fold == f)])
        want = np.array([np.mean(scores, 0), np.std(scores, 0)]).T.ravel()
        row = got[a, l1]
        assert np.allclose([row["train_mae"], row["train_std"], row["validation_mae"], row["validation_std"]], want, atol=1e-5), (a, l1)
    best = [r for r in got.values() if r["is_best"]]
    assert len(best) == 1 and best[0]["validation_mae"] == min(r["validation_mae"] for r in got.values())
    weights = {r["term"]: r["weight"] for r in spark.read.parquet(str(tmp_path / "model")).collect()}
    assert weights["c"] == 0 and abs(weights["a"] - 3) < 0.5
    one_fold = weather_models.penalty_search(design.where("fold = 1"), ["a", "b"], "y", "fold", str(tmp_path / "none"))
    assert one_fold.count() == 0


def test_loss_penalty_comparison_equals_plain_descent(spark, sf001):
    rows = forecast.regression_design(*[read_table(spark, sf001, t) for t in ("unit_sales", "store_stations", "station_weather")]) \
        .select("units", "tavg", "preciptotal", "is_weekend").toPandas().to_numpy(float)
    y, x = rows[:, 0], rows[:, 1:]
    x = np.column_stack([np.ones(len(x)), (x - x.mean(0)) / x.std(0)])
    got = {(r["loss"], r["penalty"], r["term"]): r for r in weather_models.loss_penalty_comparison(spark, sf001).collect()}
    assert len(got) == 24
    for loss in ("mse", "mae"):
        for penalty in ("none", "l1", "l2"):
            w = np.ones(4)
            for _ in range(100):
                e = x @ w - y
                g = (2 * e if loss == "mse" else np.sign(e)) @ x / len(y)
                g = g + 0.05 * {"none": 0 * w, "l1": np.sign(w), "l2": 2 * w}[penalty]
                w = w - 0.05 * g * min(1, 5 / max(np.linalg.norm(g), 1e-300))
            e = x @ w - y
            objective = np.mean(e * e if loss == "mse" else np.abs(e)) + 0.05 * {"none": 0, "l1": np.abs(w).sum(), "l2": (w * w).sum()}[penalty]
            for term, weight in zip(forecast.REGRESSION_TERMS, w):
                row = got[loss, penalty, term]
                assert row["weight"] == pytest.approx(weight, abs=1e-6) and row["objective"] == pytest.approx(objective, abs=1e-6)


def test_descent_stops_within_tolerance_and_slows_down():
    def loss(w):
        return (w ** 2).sum(1), 2 * w
    w, objective = penalised.descend(loss, ["none"], 2, 0.25, 10_000, 0.0, tolerance=1e-9)
    assert np.abs(w).max() < 1e-8 and objective[0] < 1e-15
    slow, _ = penalised.descend(loss, ["none"], 2, 0.25, 10, 0.0, decay=5.0)
    quick, _ = penalised.descend(loss, ["none"], 2, 0.25, 10, 0.0)
    assert (slow > quick).all()


def test_sales_drivers_find_what_matters(spark, sf001, tmp_path):
    got = weather_models.sales_drivers(spark, sf001, str(tmp_path / "real")).collect()
    rows = weather_models.driver_rows(*[read_table(spark, sf001, t) for t in ("unit_sales", "store_stations", "station_weather")])
    mean = rows.where("split = 'train'").agg(F.avg("units")).first()[0]
    naive = rows.where("split = 'test'").agg(F.avg((F.col("units") - mean) ** 2)).first()[0]
    assert {r["feature"] for r in got} == set(weather_models.DRIVERS)
    assert sum(r["importance"] for r in got) == pytest.approx(1) and min(r["importance"] for r in got) >= 0
    assert got[0]["test_mse"] <= naive / 2
    # Units depend on the item and on missing weather alone; there are more items than a tree's default number of bins.
    made = spark.range(20_000).selectExpr(
        "if(id % 11 = 0, 'test', 'train') AS split", "id % 300 * 7 % 300 AS item_nbr", "id % 3 AS store_nbr", "int(id % 7) AS weekday",
        "int(id % 12 + 1) AS month", "if(id % 13 = 0, NULL, 50.0) AS tavg", "double(id % 5) AS preciptotal") \
        .selectExpr("*", "double(item_nbr + if(tavg IS NULL, 100, 0)) AS units")
    shares = {r["feature"]: r for r in weather_models.sales_drivers_df(made, str(tmp_path / "made")).collect()}
    assert shares["item_nbr"]["importance"] + shares["tavg"]["importance"] > 0.99 and shares["tavg"]["importance"] > 0.05
    assert shares["item_nbr"]["test_mse"] < 20
    assert weather_models.sales_drivers_df(made.where("split = 'train'"), str(tmp_path / "none")).count() == 0


def test_tree_training_is_shared_by_all_cores(spark, tmp_path, monkeypatch):
    parts, fit = [], weather_models.DecisionTreeRegressor.fit
    monkeypatch.setattr(weather_models.DecisionTreeRegressor, "fit", lambda self, df: parts.append(df.rdd.getNumPartitions()) or fit(self, df))
    rows = spark.range(2000).coalesce(1).selectExpr(
        "if(id % 5 = 0, 'test', 'train') AS split", "double(id % 7) AS units", "id % 3 AS store_nbr", "id % 7 AS item_nbr",
        "int(id % 7) AS weekday", "1 AS month", "50.0D AS tavg", "0.0D AS preciptotal")
    assert weather_models.sales_drivers_df(rows, str(tmp_path / "out")).count() == 6
    assert parts == [spark.sparkContext.defaultParallelism]
