"""Tell an image's label from its pixels.

A picture of any size, grey or colour, becomes a short list of numbers on its brightness, edges and
texture. A forest learns the labels of the training images from them.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import metrics
from tessera.plans.image_folder import GREY_WEIGHTS, measure_pictures
from tessera.session import scratch_path
from tessera.sources.tables import read_table

#: Distances in pixels at which a picture is compared with itself.
LAGS = range(1, 9)


def texture(pixels: np.ndarray) -> list[float]:
    """Brightness quantiles, contrast, edge strength, colourfulness, and likeness to itself moved right, down and both ways."""
    grey = pixels[..., 0].astype(float) if pixels.shape[2] == 1 else pixels @ GREY_WEIGHTS
    centred = grey - grey.mean()
    power = centred.var() + 1e-6

    def likeness(down: int, right: int) -> float:
        high, wide = grey.shape
        if down >= high or abs(right) >= wide:
            return 0.0
        a, b = centred[down:, max(right, 0):wide + min(right, 0)], centred[:high - down, max(-right, 0):wide - max(right, 0)]
        return float((a * b).mean() / power)
    edges = [float(np.abs(np.diff(grey, order, axis)).mean()) if grey.shape[axis] > order else 0.0 for axis in (0, 1) for order in (1, 2, 3)]
    colours = pixels.std(2).mean()
    return [*np.quantile(grey, np.linspace(0, 1, 9)).tolist(), float(np.sqrt(power)), *edges, float(colours),
            *[likeness(d * lag, r * lag) for lag in LAGS for d, r in ((0, 1), (1, 0), (1, 1), (1, -1))]]


def quality_report(scored: DataFrame, labels: list[str]) -> DataFrame:
    """Accuracy and macro F1 of all rows, and each label's ROC AUC against the rest; ``scores`` follow ``labels``."""
    spark = scored.sparkSession
    counts = {(r["label"], r["predicted_label"]): r["count"] for r in scored.groupBy("label", "predicted_label").count().collect()}
    total = sum(counts.values())
    f1 = []
    for label in sorted({name for pair in counts for name in pair if name is not None}):
        right = counts.get((label, label), 0)
        f1.append(2 * right / sum(n * ((a == label) + (b == label)) for (a, b), n in counts.items()))
    rows = [("accuracy", None, sum(n for (a, b), n in counts.items() if a == b) / total if total else None),
            ("macro_f1", None, float(np.mean(f1)) if f1 else None)]
    for i, label in enumerate(labels):
        one = scored.select(F.col("label").eqNullSafe(label).cast("int").alias("y"), F.col("scores")[i].alias("p"))
        found = metrics.roc_auc(one, "y", "p").first() if total else None
        rows.append(("roc_auc", label, found and found["auc"]))
    return spark.createDataFrame(rows, "measure string, label string, value double")


def image_classifier_df(files: DataFrame, out: str) -> DataFrame:
    """The likeliest label of every test image.

    ``<out>/model`` is the fitted model, ``<out>/predictions`` the result with paths, ``<out>/report`` its quality.
    There are no rows without labelled training images.
    """
    spark, columns = files.sparkSession, ["file_id", "label", "predicted_label", "probability"]
    measure_pictures(files, texture, "array<double>").write.parquet(os.path.join(out, "pictures"))
    pictures = spark.read.parquet(os.path.join(out, "pictures")).withColumn("features", array_to_vector("value"))
    train = pictures.where("split = 'train' AND label IS NOT NULL")
    if train.isEmpty():
        return spark.createDataFrame([], "file_id long, label string, predicted_label string, probability double")
    coder = StringIndexer(inputCol="label", outputCol="code", stringOrderType="alphabetAsc").fit(train)
    forest = RandomForestClassifier(labelCol="code", numTrees=60, maxDepth=8, minInstancesPerNode=4, seed=42)
    Pipeline(stages=[forest]).fit(coder.transform(train)).write().save(os.path.join(out, "model"))
    model = PipelineModel.load(os.path.join(out, "model"))
    scores = vector_to_array("probability")
    best = F.array_max("scores")
    scored = model.transform(pictures.where("split = 'test'")).select("file_id", "path", "label", scores.alias("scores")).select(
        "*", F.get(F.array(*map(F.lit, coder.labels)), F.array_position("scores", best).cast("int") - 1).alias("predicted_label"), best.alias("probability"))
    scored.write.parquet(os.path.join(out, "predictions"))
    scored = spark.read.parquet(os.path.join(out, "predictions"))
    quality_report(scored, coder.labels).write.parquet(os.path.join(out, "report"))
    return scored.select(columns)


def image_classifier(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return image_classifier_df(read_table(spark, root, "images"), out or scratch_path(spark, "image-classifier"))
