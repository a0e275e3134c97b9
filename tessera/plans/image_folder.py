"""Checks of a labelled image folder before training.

Each file of ``images`` is a path, ``.../<split>/<label>/<file>``, with its bytes. Complete PNG
images of 8 bits a channel, grey or colour and not interlaced, count as images. All other files
are listed apart.
"""

from __future__ import annotations

import hashlib
import os
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tessera.session import scratch_path
from tessera.sources.tables import read_table

SIGNATURE = b"\x89PNG\r\n\x1a\n"
#: Channels of the supported colour types.
CHANNELS = {0: 1, 2: 3}
GREY_WEIGHTS = np.array([0.299, 0.587, 0.114])
BLURRY_BELOW = 50.0
#: Pixels that are restored together.
CHUNK_PIXELS = 1 << 21


def read_png(data: bytes | None) -> tuple[int, int, int, np.ndarray] | None:
    """Width, height, channels and the still filtered rows of a complete image; None for anything else."""
    if not data or not data.startswith(SIGNATURE):
        return None
    at, header, packed = len(SIGNATURE), b"", []
    while True:
        if at + 12 > len(data):
            return None
        end = at + 8 + int.from_bytes(data[at:at + 4])
        if end + 4 > len(data) or zlib.crc32(data[at + 4:end]) != int.from_bytes(data[end:end + 4]):
            return None
        kind, body, at = data[at + 4:at + 8], data[at + 8:end], end + 4
        if kind == b"IHDR":
            header = body
        elif kind == b"IDAT":
            packed.append(body)
        elif kind == b"IEND":
            break
    if len(header) != 13:
        return None
    width, height, depth, colour, _, _, interlaced = struct.unpack(">IIBBBBB", header)
    if depth != 8 or colour not in CHANNELS or interlaced or not width or not height:
        return None
    size = height * (1 + width * CHANNELS[colour])
    try:
        rows = zlib.decompressobj().decompress(b"".join(packed), size + 1)
    except zlib.error:
        return None
    rows = np.frombuffer(rows, np.uint8)
    if len(rows) != size or (rows[::1 + width * CHANNELS[colour]] > 4).any():
        return None
    return width, height, CHANNELS[colour], rows.reshape(height, -1)


def restore_pixels(images: list[tuple[int, int, int, np.ndarray]]) -> list[np.ndarray]:
    """Pixels (height, width, channels) of images from ``read_png``, all restored in step.

    A pixel is stored as its difference from a guess, made from the ones left, above and above left. So the
    pixels of a falling diagonal are restored at once: width plus height steps in all.
    """
    wide, high, n = max(i[0] for i in images), max(i[1] for i in images), len(images)
    stored, rule = np.zeros((high, wide, n, 3), np.int16), np.zeros((high, n, 1), np.int64)
    for i, (width, height, channels, rows) in enumerate(images):
        stored[:height, :width, i, :channels] = rows[:, 1:].reshape(height, width, channels)
        rule[:height, i, 0] = rows[:, 0]
    out = np.zeros((high + 1, wide + 1, n, 3), np.int16)
    for step in range(high + wide - 1):
        y = np.arange(max(0, step - wide + 1), min(high, step + 1))
        x = step - y
        left, above, corner = out[y + 1, x], out[y, x + 1], out[y, x]
        gaps = np.abs(above - corner), np.abs(left - corner), np.abs(left + above - 2 * corner)
        nearest = np.where((gaps[0] <= gaps[1]) & (gaps[0] <= gaps[2]), left, np.where(gaps[1] <= gaps[2], above, corner))
        out[y + 1, x + 1] = stored[y, x] + np.choose(rule[y], [np.zeros_like(left), left, above, (left + above) >> 1, nearest]) & 255
    return [out[1:h + 1, 1:w + 1, i, :c] for i, (w, h, c, _) in enumerate(images)]


def sharpness(pixels: np.ndarray) -> float:
    """Variance of the grey image's Laplacian, with the image mirrored at its edges."""
    grey = pixels[..., 0].astype(float) if pixels.shape[2] == 1 else pixels @ GREY_WEIGHTS
    g = np.pad(grey, 1, "reflect")
    return float((g[:-2, 1:-1] + g[2:, 1:-1] + g[1:-1, :-2] + g[1:-1, 2:] - 4 * grey).var())


def picture_key(pixels: np.ndarray) -> str:
    """Equal for pictures of equal size, channels and pixels, however they are stored."""
    return hashlib.sha256(repr(pixels.shape).encode() + pixels.astype(np.uint8).tobytes()).hexdigest()


def _measure_all(images: list[tuple | None], measure: Callable[[np.ndarray], object]) -> list:
    """``measure`` of each image's pixels, None for None. Images of about one size are restored together."""
    out: list = [None] * len(images)
    left = sorted((i for i, image in enumerate(images) if image), key=lambda i: images[i][0] * images[i][1])
    while left:
        largest = images[left[-1]]
        chunk = left[-max(1, CHUNK_PIXELS // (largest[0] * largest[1])):]
        del left[-len(chunk):]
        for i, pixels in zip(chunk, restore_pixels([images[i] for i in chunk])):
            out[i] = measure(pixels)
    return out


def inspect_files(files: DataFrame, with_sharpness: bool = False) -> DataFrame:
    """Size, channels and, if wanted, sharpness of every file; null for files that are no complete image."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            images = [read_png(data) for data in batch.column(2).to_pylist()]
            parts = {name: pa.array([image and image[i] for image in images], pa.int32()) for i, name in enumerate(("width", "height", "channels"))}
            values = _measure_all(images, sharpness) if with_sharpness else [None] * len(images)
            yield pa.record_batch({"file_id": batch.column(0), "path": batch.column(1)} | parts | {"sharpness": pa.array(values, pa.float64())})
    return files.select("file_id", "path", "content").mapInArrow(
        run, "file_id long, path string, width int, height int, channels int, sharpness double")


def measure_pictures(files: DataFrame, measure: Callable[[np.ndarray], object], kind: str) -> DataFrame:
    """file_id, split, label and ``measure`` of the pixels, of SQL type ``kind``, of every complete image."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _measure_all([read_png(data) for data in batch.column(2).to_pylist()], measure)
            yield pa.record_batch({"file_id": batch.column(0), "path": batch.column(1), "value": pa.array(values, wanted)})
    wanted = to_arrow_type(T.DataType.fromDDL(kind))
    found = files.select("file_id", "path", "content").mapInArrow(run, f"file_id long, path string, value {kind}")
    return found.where("value IS NOT NULL").select("file_id", "path", _folder(2).alias("split"), _folder(1).alias("label"), "value")


def _folder(above: int) -> Column:
    parts = F.split("path", "/")
    return F.nullif(F.get(parts, F.size(parts) - 1 - above), F.lit(""))


def _inspected(spark: SparkSession, root: str, out: str, with_sharpness: bool) -> DataFrame:
    """The inspected files, written once under ``out``, with those that are no image listed beside them."""
    path = os.path.join(out, "files")
    inspect_files(read_table(spark, root, "images"), with_sharpness).write.parquet(path)
    files = spark.read.parquet(path)
    files.where("width IS NULL").select("file_id", "path").write.parquet(os.path.join(out, "undecodable"))
    return files.where("width IS NOT NULL").withColumns({"split": _folder(2), "label": _folder(1)})


def image_folder_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per image with its split, label and size; ``<out>/undecodable`` lists the other files."""
    images = _inspected(spark, root, out or scratch_path(spark, "image-index"), False)
    return images.select("file_id", "path", "split", "label", "width", "height", "channels")


def image_dataset_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Class balance and sharpness per split and label.

    ``<out>/blurry`` lists the blurry files, ``<out>/sizes`` counts the images of each size.
    """
    out = out or scratch_path(spark, "image-report")
    images = _inspected(spark, root, out, True)
    blurry = F.col("sharpness") < BLURRY_BELOW
    images.where(blurry).select("file_id", "path", "sharpness").write.parquet(os.path.join(out, "blurry"))
    images.groupBy("width", "height").agg(F.count("*").alias("images")).write.parquet(os.path.join(out, "sizes"))
    return images.groupBy("split", "label").agg(
        F.count("*").alias("images"), F.count_if(blurry).alias("blurry"), F.avg("sharpness").alias("mean_sharpness")).select(
        "split", "label", "images", (F.col("images") / F.sum("images").over(Window.partitionBy("split"))).alias("share"), "blurry", "mean_sharpness")


def repeated_images_df(files: DataFrame) -> DataFrame:
    """Pictures that several files show, with the splits and labels they lie in.

    ``is_leak`` marks those in training and in evaluation, ``is_conflict`` those with several labels.
    """
    shown = measure_pictures(files, picture_key, "string").groupBy("value").agg(
        F.min("file_id").alias("first_file_id"), F.count("*").alias("files"),
        *[F.sort_array(F.collect_set(c)).alias(f"{c}s") for c in ("split", "label")])
    return shown.where("files > 1").select(
        "first_file_id", "files", "splits", "labels",
        (F.array_contains("splits", "train") & F.arrays_overlap("splits", F.array(F.lit("valid"), F.lit("test")))).alias("is_leak"),
        (F.size("labels") > 1).alias("is_conflict"))


def repeated_images(spark: SparkSession, root: str) -> DataFrame:
    return repeated_images_df(read_table(spark, root, "images"))
