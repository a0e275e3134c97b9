"""Naive Bayes on embeddings with a kernel density for every class and dimension.

A density is the mean of normal curves around the training values. Values are counted in bins a twentieth
of a curve's width, with their mean and variance, so scoring visits bins and not training rows. Within a
bin, the curves' sum is taken from its mean and variance; what this leaves out is below a thousandth of a
density, up to ten widths from the nearest value.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import vectors
from tessera.plans.embeddings import train_test
from tessera.sources.tables import read_table

#: Width of a curve in standard deviations of its dimension, and bins per width.
WIDTH, BINS = 0.3, 20
#: Test rows and bins that are scored at once.
CHUNK = 256


def binned_values(train: DataFrame) -> tuple[dict[int, int], dict[int, float], dict[tuple[int, int], np.ndarray]]:
    """Rows per class, curve width per dimension, and per (dimension, class) a row (count, mean, variance) for each bin.

    Dimensions without spread are left out. The number of bins depends on the range of the values in
    widths, not on the number of rows.
    """
    values = train.select("label", F.posexplode(vectors.as_double_array("embedding")).alias("i", "v"))
    sizes = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count("*").alias("n")).collect()}
    ends = values.groupBy("i").agg(F.stddev_pop("v").alias("sd"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    widths = {r["i"]: WIDTH * r["sd"] for r in ends.collect() if r["lo"] < r["hi"]}
    if not widths:
        return sizes, {}, {}
    scale = train.sparkSession.createDataFrame(list(widths.items()), "i int, width double")
    place = F.floor(F.col("v") / F.col("width") * BINS)
    bins = values.join(F.broadcast(scale), "i").groupBy("i", "label", place.alias("bin")).agg(
        F.count("*").alias("n"), F.avg("v").alias("mean"), F.var_pop("v").alias("variance")).collect()
    tables: dict[tuple[int, int], list] = {}
    for r in bins:
        tables.setdefault((r["i"], r["label"]), []).append((r["n"], r["mean"], r["variance"]))
    return sizes, widths, {k: np.array(t) for k, t in tables.items()}


def log_density(x: np.ndarray, bins: np.ndarray, width: float) -> np.ndarray:
    """Log of the mean normal density at each x."""
    n, mean, variance = bins.T
    apart = (x[:, None] - mean) / width
    spread = 1 + (apart * apart - 1) * variance / (2 * width * width)
    powers = np.log(n * np.maximum(spread, 1.0e-3)) - apart * apart / 2
    top = powers.max(1)
    return top + np.log(np.exp(powers - top[:, None]).sum(1)) - math.log(n.sum() * width * math.sqrt(2 * math.pi))


def kernel_bayes_df(emb: DataFrame) -> DataFrame:
    """Most probable class of every test row and the log of its probability."""
    train, test = train_test(emb)
    schema = "vec_id long, predicted_label int, log_prob double"
    sizes, widths, tables = binned_values(train)
    if not sizes:
        return emb.sparkSession.createDataFrame([], schema)
    labels = np.array(sorted(sizes), np.int32)
    prior = np.log([sizes[c] / sum(sizes.values()) for c in labels])
    shared = emb.sparkSession.sparkContext.broadcast(tables)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, CHUNK) for i in range(0, batch.num_rows, CHUNK)):
                x = part.column(1).flatten().to_numpy().reshape(part.num_rows, -1)
                score = np.tile(prior, (len(x), 1))
                for i, width in widths.items():
                    for c, label in enumerate(labels.tolist()):
                        score[:, c] += log_density(x[:, i], shared.value[i, label], width)
                best = score.argmax(1)
                others = np.exp(score - score.max(1, keepdims=True))
                others[np.arange(len(x)), best] = 0.0
                yield pa.record_batch({"vec_id": part.column(0), "predicted_label": pa.array(labels[best]),
                                       "log_prob": pa.array(-np.log1p(others.sum(1)))})
    return test.select("vec_id", vectors.as_double_array("embedding")).mapInArrow(run, schema)


def kernel_bayes_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Classify held-out embeddings by kernel densities learned from the others."""
    return kernel_bayes_df(read_table(spark, root, "embeddings"))
