"""One model that forecasts the next 7, 30 and 90 values of every sales series.

A series is an array of its daily values, whose length is bounded by the time span. The last 90 values
of a series are its test; nothing is learned from them. For each horizon, every window of the values
before them is a training row with as many targets as the horizon has steps. The rows are never stored:
tasks add up their sums of products, and one linear system gives the weights of all steps.

Forecasts are the window's mean plus weighted deviations from it, so that series of any level share the
weights, and a series too short to train on is forecast like the others.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.task_sums import sum_over_rows
from tessera.plans.forecast import series_id
from tessera.session import scratch_path
from tessera.sources.tables import read_table

WINDOW, HORIZONS, MIN_ROWS = 30, (7, 30, 90), 120
#: Weights of a step: one per value of the window, one for the series' mean so far, and a constant.
TERMS = WINDOW + 2


def series_values(sales: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """unique_id, and the dates and units of each series of at least ``min_rows`` days, in order of date."""
    per_day = sales.groupBy(series_id().alias("unique_id"), "date").agg(F.sum("units").cast("double").alias("units"))
    days = per_day.groupBy("unique_id").agg(F.sort_array(F.collect_list(F.struct("date", "units"))).alias("days"))
    return days.where(F.size("days") >= min_rows).select("unique_id", F.col("days.date").alias("dates"), F.col("days.units").alias("units"))


def _terms(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms of every window of ``values``, and the windows' means."""
    windows = np.lib.stride_tricks.sliding_window_view(values, WINDOW)
    mean = windows.mean(1)
    so_far = np.cumsum(values)[WINDOW - 1:] / np.arange(WINDOW, len(values) + 1)
    return np.column_stack([windows - mean[:, None], so_far - mean, np.ones(len(mean))]), mean


def _known(units: pa.ListScalar) -> np.ndarray:
    """The values of a series that may be learned from."""
    return units.values.to_numpy()[:-max(HORIZONS)]


def fit_horizons(series: DataFrame, penalty: float = 1.0) -> dict[int, np.ndarray]:
    """Weights of all steps of each horizon, as columns; zero where there is nothing to learn from."""
    width = TERMS * len(HORIZONS) + sum(HORIZONS)

    def part(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros((TERMS, width))
        for units in batch.column(0):
            known, at = _known(units), 0
            for h in HORIZONS:
                rows = len(known) - WINDOW - h + 1
                if rows > 0:
                    x, mean = (v[:rows] for v in _terms(known))
                    y = np.lib.stride_tricks.sliding_window_view(known[WINDOW:], h) - mean[:, None]
                    total[:, at:at + TERMS] += x.T @ x
                    total[:, at + TERMS:at + TERMS + h] += x.T @ y
                at += TERMS + h
        return total
    sums = sum_over_rows(series.select("units"), (TERMS, width), part)
    weights, at = {}, 0
    for h in HORIZONS:
        xx, xy = sums[:, at:at + TERMS], sums[:, at + TERMS:at + TERMS + h]
        weights[h] = np.linalg.solve(xx + penalty * np.eye(TERMS), xy)
        at += TERMS + h
    return weights


def save_weights(spark: SparkSession, weights: dict[int, np.ndarray], path: str) -> None:
    """One row per horizon and step."""
    rows = [(h, step, w.tolist()) for h, table in weights.items() for step, w in enumerate(table.T, 1)]
    spark.createDataFrame(rows, "horizon int, step int, weights array<double>").coalesce(1).write.parquet(path)


def load_weights(spark: SparkSession, path: str) -> dict[int, np.ndarray]:
    rows = spark.read.parquet(path).sort("horizon", "step").collect()
    return {h: np.array([r["weights"] for r in rows if r["horizon"] == h]).T for h in HORIZONS}


def forecast_horizons(series: DataFrame, weights: dict[int, np.ndarray]) -> DataFrame:
    """Forecasts of each series' last 90 values from the window before them, never below zero."""
    steps = pa.array([s for h in HORIZONS for s in range(1, h + 1)], pa.int32())
    horizons = pa.array([h for h in HORIZONS for _ in range(h)], pa.int32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, dates, units in zip(*batch.columns):
                known = _known(units)
                x, mean = _terms(known)
                predicted = np.maximum(np.concatenate([mean[-1] + x[-1] @ weights[h] for h in HORIZONS]), 0.0)
                after = units.values.to_numpy()[len(known):]
                yield pa.record_batch({
                    "unique_id": pa.array([name.as_py()] * len(steps)), "horizon": horizons, "step": steps,
                    "end_date": pa.array([dates[len(known) - 1].as_py()] * len(steps), pa.date32()),
                    "actual": pa.array(np.concatenate([after[:h] for h in HORIZONS])), "prediction": pa.array(predicted)})
    return series.select("unique_id", "dates", "units").mapInArrow(
        run, "unique_id string, horizon int, step int, end_date date, actual double, prediction double")


def multi_horizon_forecast(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit on all series, save and reload the weights, and write forecasts per series, horizon and step."""
    out = out or scratch_path(spark, "horizon-forecast")
    series_path, model, forecasts = (os.path.join(out, name) for name in ("series", "model", "forecasts"))
    series_values(read_table(spark, root, "unit_sales")).write.parquet(series_path)
    series = spark.read.parquet(series_path)
    save_weights(spark, fit_horizons(series), model)
    forecast_horizons(series, load_weights(spark, model)).write.parquet(forecasts)
    return spark.read.parquet(forecasts)
