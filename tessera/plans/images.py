"""Image-dataset preparation on stand-in images.

Each valid embedding (64 values) is read as an 8×8 grey-scale image whose pixel
values are the embedding mapped linearly onto 0-255 with the table's minimum and
maximum.  Resizing, augmentation and blur checks run per image inside
``mapInPandas`` tasks with NumPy; Spark partitions the images and writes results.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import vectors as V
from tessera.session import scratch_path
from tessera.sources.tables import read_table

SIDE = 8
SEED = 42
# Pixel scalings offered to model inputs.
SCALINGS = {"unit": (1 / 255.0, 0.0), "centered": (1 / 255.0, -0.5), "symmetric": (1 / 127.5, -1.0)}


def stand_in_images(emb: DataFrame) -> DataFrame:
    """``(image_id, label, height, width, pixels)`` with pixels in 0-255 as doubles."""
    valid = emb.filter(V.is_valid_vector("embedding")).select("vec_id", "label", V.as_double_array("embedding").alias("e"))
    # Two numbers reach the driver; scalar subqueries are not allowed inside array lambdas.
    lo, hi = valid.agg(F.min(F.array_min("e")), F.max(F.array_max("e"))).first()
    lo, hi = (lo or 0.0), (hi or 0.0)
    span = (hi - lo) if hi > lo else 1.0
    pixels = F.transform("e", lambda v: F.round((v - F.lit(lo)) / F.lit(span) * 255.0))
    return valid.select(F.col("vec_id").alias("image_id"), "label", F.lit(SIDE).alias("height"),
                        F.lit(SIDE).alias("width"), pixels.alias("pixels"))


def _resize_bilinear(img: np.ndarray, h: int, w: int) -> np.ndarray:
    src_h, src_w = img.shape
    ys = (np.arange(h) + 0.5) * src_h / h - 0.5
    xs = (np.arange(w) + 0.5) * src_w / w - 0.5
    y0 = np.clip(np.floor(ys).astype(int), 0, src_h - 1)
    x0 = np.clip(np.floor(xs).astype(int), 0, src_w - 1)
    y1, x1 = np.clip(y0 + 1, 0, src_h - 1), np.clip(x0 + 1, 0, src_w - 1)
    wy = np.clip(ys - y0, 0, 1)[:, None]
    wx = np.clip(xs - x0, 0, 1)[None, :]
    top = img[y0][:, x0] * (1 - wx) + img[y0][:, x1] * wx
    bottom = img[y1][:, x0] * (1 - wx) + img[y1][:, x1] * wx
    return top * (1 - wy) + bottom * wy


def prepare_images_df(images: DataFrame, size: int = 16, scaling: str = "unit") -> DataFrame:
    """Resize to ``size``×``size`` (bilinear), flatten row-major and scale pixels for model input."""
    mul, add = SCALINGS[scaling]

    def resize(batches):
        for pdf in batches:
            out = []
            for px, h, w in zip(pdf["pixels"], pdf["height"], pdf["width"]):
                img = np.asarray(px, dtype=np.float64).reshape(int(h), int(w))
                out.append((_resize_bilinear(img, size, size).ravel() * mul + add).tolist())
            yield pd.DataFrame({"image_id": pdf["image_id"], "label": pdf["label"],
                                "height": size, "width": size, "pixels": out})

    return images.mapInPandas(resize, "image_id long, label int, height int, width int, pixels array<double>")


def prepare_images(spark: SparkSession, root: str) -> DataFrame:
    return prepare_images_df(stand_in_images(read_table(spark, root, "embeddings")))


def _augment_one(img: np.ndarray, rng: np.random.Generator, max_rotate: float = 15.0, max_shift: float = 0.1,
                 zoom: tuple = (0.9, 1.1), max_shear: float = 0.1, brightness: tuple = (0.8, 1.2),
                 noise_sd: float = 2.0) -> np.ndarray:
    """Random rotation, shift, zoom, shear, brightness and noise; outside pixels take the nearest edge."""
    h, w = img.shape
    a = math.radians(rng.uniform(-max_rotate, max_rotate))
    z = rng.uniform(*zoom)
    sh = rng.uniform(-max_shear, max_shear)
    ty, tx = rng.uniform(-max_shift, max_shift) * h, rng.uniform(-max_shift, max_shift) * w
    fwd = np.array([[math.cos(a), -math.sin(a)], [math.sin(a), math.cos(a)]]) @ np.array([[1, sh], [0, 1]]) * z
    inv = np.linalg.inv(fwd)
    cy, cx = (h - 1) / 2, (w - 1) / 2
    yy, xx = np.mgrid[0:h, 0:w]
    coords = np.stack([yy.ravel() - cy - ty, xx.ravel() - cx - tx])
    src = inv @ coords
    sy = np.clip(np.rint(src[0] + cy), 0, h - 1).astype(int)
    sx = np.clip(np.rint(src[1] + cx), 0, w - 1).astype(int)
    out = img[sy, sx].reshape(h, w) * rng.uniform(*brightness) + rng.normal(0, noise_sd, (h, w))
    return np.clip(out, 0, 255)


def augment_images_df(images: DataFrame, copies: int = 3, seed: int = SEED) -> DataFrame:
    """``copies`` transformed versions of every image, reproducible per (image, copy)."""
    expanded = images.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))

    def augment(batches):
        for pdf in batches:
            out = []
            for px, h, w, iid, cp in zip(pdf["pixels"], pdf["height"], pdf["width"], pdf["image_id"], pdf["copy"]):
                rng = np.random.default_rng([seed, int(iid) & 0xFFFFFFFF, int(cp)])
                img = np.asarray(px, dtype=np.float64).reshape(int(h), int(w))
                out.append(_augment_one(img, rng).ravel().tolist())
            yield pd.DataFrame({"image_id": pdf["image_id"], "copy": pdf["copy"], "label": pdf["label"],
                                "height": pdf["height"], "width": pdf["width"], "pixels": out})

    return expanded.mapInPandas(augment, "image_id long, copy int, label int, height int, width int, pixels array<double>")


def augment_images_to(spark: SparkSession, root: str, out: str, copies: int = 3) -> DataFrame:
    path = os.path.join(out, "augmented")
    augment_images_df(stand_in_images(read_table(spark, root, "embeddings")), copies).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def augment_images(spark: SparkSession, root: str) -> DataFrame:
    return augment_images_to(spark, root, scratch_path(spark, "augment"))
