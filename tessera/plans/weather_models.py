"""Models of daily unit sales on weather: choice of penalties and losses, and what drives sales."""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import weekday
from tessera.functions.numeric import convert_numeric
from tessera.operators import linear, penalised
from tessera.plans import forecast
from tessera.session import scratch_path
from tessera.sources.tables import read_table

FOLDS = 5
ALPHA_STEPS, L1_TENTHS = range(10), range(1, 11)
WEATHER_TERMS = ["tavg", "preciptotal", "is_weekend"]
DRIVERS = ["store_nbr", "item_nbr", "weekday", "month", "tavg", "preciptotal"]


def _tables(spark: SparkSession, root: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in ("unit_sales", "store_stations", "station_weather")]


# --------------------------------------------------------------------------- penalty search


def with_products(design: DataFrame) -> tuple[DataFrame, list[str]]:
    """The three weather terms, their pairwise products and two squares; the names of all eight."""
    pairs = [("tavg", "preciptotal"), ("tavg", "is_weekend"), ("preciptotal", "is_weekend"), ("tavg", "tavg"), ("preciptotal", "preciptotal")]
    names = {f"{a}_x_{b}": F.col(a) * F.col(b) for a, b in pairs}
    return design.withColumns(names), [*WEATHER_TERMS, *names]


def penalty_search(design: DataFrame, features: list[str], target: str, fold: str, out: str) -> DataFrame:
    """Cross-validated absolute errors of every elastic-net penalty; the best model is refitted and saved.

    Two passes serve all settings: one for the folds' sums of products, one for the errors of all models.
    ``out/model`` holds one row per term of the best setting, fitted on all rows.
    """
    spark = design.sparkSession
    sums, ends = linear.gram_by_fold(design, features, target, fold)
    settings = [(a, l1) for a in ALPHA_STEPS for l1 in L1_TENTHS]
    alphas = [10 ** (-4 + 5 * a / 9) for a in ALPHA_STEPS]

    def fit(folds: list[int]) -> dict[tuple[int, int], penalised.LinearModel]:
        stats = linear.combined([sums[f] for f in folds])
        constant = np.min([ends[f][:, 0] for f in folds], 0) == np.max([ends[f][:, 1] for f in folds], 0)
        return {(a, l1): m for l1 in L1_TENTHS
                for a, m in zip(ALPHA_STEPS, penalised.elastic_net_path(stats, constant, alphas, l1 / 10))}

    schema = ("alpha_step int, l1_tenths int, alpha double, train_mae double, train_std double, validation_mae double, "
              "validation_std double, is_best boolean")
    judged = sorted(sums) if len(sums) > 1 else []  # a fold needs rows of its own and rows of others
    if not judged:
        return spark.createDataFrame([], schema)
    fitted = [fit([f for f in sums if f != held]) for held in judged]
    models = [m[s] for m in fitted for s in settings]
    errors = dict(zip(judged, penalised.absolute_errors(design, features, target, fold, judged, models)))
    scores = np.zeros((2, len(judged), len(settings)))
    for i, held in enumerate(judged):
        part = slice(i * len(settings), (i + 1) * len(settings))
        rest = [f for f in sums if f != held]
        scores[0, i] = sum(errors[f][part] for f in rest) / sum(sums[f].n for f in rest)
        scores[1, i] = errors[held][part] / sums[held].n
    mean, std = scores.mean(1), scores.std(1)
    best = int(mean[1].argmin())
    model = fit(list(sums))[settings[best]]
    spark.createDataFrame([("intercept", model.intercept), *zip(features, model.weights.tolist())], "term string, weight double") \
        .coalesce(1).write.parquet(os.path.join(out, "model"))
    return spark.createDataFrame(
        [(a, l1, alphas[a], *(float(v[part, i]) for part in (0, 1) for v in (mean, std)), i == best)
         for i, (a, l1) in enumerate(settings)], schema)


def penalty_search_units_weather(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Training and validation error of 100 elastic-net penalties for units on weather, in five folds of days."""
    out = out or scratch_path(spark, "penalty-search")
    design, features = with_products(forecast.regression_design(*_tables(spark, root)))
    fold = F.pmod(F.unix_date("date"), F.lit(FOLDS)).alias("fold")
    design.select(fold, "units", *features).write.parquet(os.path.join(out, "design"))
    return penalty_search(spark.read.parquet(os.path.join(out, "design")), features, "units", "fold", out)


# --------------------------------------------------------------------------- losses and penalties


def loss_penalty_comparison(spark: SparkSession, root: str, rate: float = 0.05, steps: int = 100, strength: float = 0.05,
                            clip: float = 5.0) -> DataFrame:
    """Weights and objective of squared and absolute loss, each without penalty, with L1 and with L2.

    Squared loss needs one pass in all. Absolute loss needs one per step, shared by its three models,
    over the distinct rows with their counts.
    """
    design = forecast.regression_design(*_tables(spark, root))
    rows = design.groupBy("units", *WEATHER_TERMS).agg(F.count("*").alias("n")).persist()
    stats, mean, sd = linear.standardized(linear.gram_statistics(design, WEATHER_TERMS, "units"))
    scaled = [((F.col(c) - float(mean[i])) / float(sd[i])).alias(c) for i, c in enumerate(WEATHER_TERMS, 1)]
    standard = rows.select("units", "n", F.lit(1.0).alias("intercept"), *scaled)

    def squared(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = [linear.mse_and_gradient(stats, w) for w in weights]
        return np.array([m for m, _ in found]), np.array([g for _, g in found])
    losses = {"mse": squared, "mae": penalised.absolute_loss(standard, forecast.REGRESSION_TERMS, "units", "n")}
    penalties, table = list(penalised.PENALTIES), []
    if stats.n:
        for name, loss in losses.items():
            weights, objective = penalised.descend(loss, penalties, len(stats.terms), rate, steps, strength, clip)
            table += [(name, p, term, float(weights[i, j]), float(objective[i]))
                      for i, p in enumerate(penalties) for j, term in enumerate(forecast.REGRESSION_TERMS)]
    rows.unpersist()
    return spark.createDataFrame(table, "loss string, penalty string, term string, weight double, objective double")


# --------------------------------------------------------------------------- sales drivers


def driver_rows(sales: DataFrame, stations: DataFrame, weather: DataFrame) -> DataFrame:
    """Daily units of every series, with its split, its station's weather of the day, and the calendar."""
    days = forecast.split_fixed_df(forecast.daily_series_df(sales))
    station_days = weather.dropDuplicates(["station_nbr", "date"]).select(
        "station_nbr", "date", *[convert_numeric(c).alias(c) for c in ("tavg", "preciptotal")])
    store, item = (F.split_part("unique_id", F.lit("_"), F.lit(i)).cast("long") for i in (1, 2))
    return days.withColumns({"store_nbr": store, "item_nbr": item}).join(stations, "store_nbr") \
        .join(station_days, ["station_nbr", "date"]) \
        .select("split", "units", "store_nbr", "item_nbr", weekday("date").alias("weekday"), F.month("date").alias("month"),
                "tavg", "preciptotal")


def sales_drivers_df(rows: DataFrame, out: str, depth: int = 15, bins: int = 512) -> DataFrame:
    """Shares of each feature in a regression tree's reduction of variance, and the tree's test error.

    A store or an item stands for its mean training units, so that a split can separate any number of
    them. One that training rows don't have went on sale only lately, so it takes the mean of those that sell.
    Missing weather takes a value below all others. The fitted tree is saved below ``out``.
    """
    spark = rows.sparkSession
    schema = "feature string, importance double, test_mse double"
    path = os.path.join(out, "rows")
    rows.write.parquet(path)
    rows = spark.read.parquet(path)
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    if train.isEmpty() or test.isEmpty():
        return spark.createDataFrame([], schema)
    coded = rows
    for name in ("store_nbr", "item_nbr"):
        totals = train.groupBy(name).agg(F.sum("units").alias("sold"), F.count("*").alias("days"))
        usual = totals.where("sold > 0").agg(F.coalesce(F.sum("sold") / F.sum("days"), F.lit(0.0))).scalar()
        # The id keeps stores or items of equal mean apart.
        means = totals.select(name, (F.col("sold") / F.col("days") + F.col(name) * 1e-9).alias("__mean"))
        coded = coded.join(means, name, "left").withColumn(name, F.coalesce("__mean", usual)).drop("__mean")
    coded = coded.select("split", "units", *[F.coalesce(F.col(c).cast("double"), F.lit(-1e3)).alias(c) for c in DRIVERS])
    features = VectorAssembler(inputCols=DRIVERS, outputCol="features")
    tree = DecisionTreeRegressor(labelCol="units", maxDepth=depth, maxBins=bins, minInstancesPerNode=10)
    # The stored rows are small on disk, so that reading them alone would leave the training to very few tasks.
    fitted = tree.fit(features.transform(coded.where("split = 'train'").repartition(spark.sparkContext.defaultParallelism)))
    PipelineModel([features, fitted]).write().save(os.path.join(out, "model"))
    error = F.col("prediction") - F.col("units")
    mse = fitted.transform(features.transform(coded.where("split = 'test'"))).agg(F.avg(error * error)).first()[0]
    shares = fitted.featureImportances.toArray()
    return spark.createDataFrame([(f, float(s), float(mse)) for f, s in zip(DRIVERS, shares)], schema)


def sales_drivers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Importance of store, item, calendar and weather for daily units."""
    return sales_drivers_df(driver_rows(*_tables(spark, root)), out or scratch_path(spark, "sales-drivers"))
