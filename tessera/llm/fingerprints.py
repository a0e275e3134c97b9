"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed, and each window of ``window`` consecutive
hashes keeps its smallest one, the rightmost where several are equal. Two texts that share a
passage of ``gram + window - 1`` characters therefore always share a kept hash, and the
kept positions say where.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrays import column_texts, prefix_hash, span_hashes
from tessera.sources.tables import read_table

#: Any 20 shared characters share a hash, so a text of 30 still matches one that keeps two thirds of it.
GRAM, WINDOW = 8, 13


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept 32-bit hashes in text order, and the position of each.

    A text shorter than ``gram`` counts as one run; an empty text keeps nothing.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    gram = min(gram, len(codes))
    prefix = prefix_hash(codes)
    starts = np.arange(len(codes) - gram + 1)
    hashes = span_hashes(prefix, starts, starts + gram) >> np.uint64(32)
    # Hash above, distance from the far end below: the minimum is the rightmost of equal hashes.
    least = hashes << np.uint64(32) | (np.uint64(0xFFFFFFFF) - starts.astype(np.uint64))
    window, width = min(window, len(least)), 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    kept = 0xFFFFFFFF - (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    kept = kept[np.diff(kept, prepend=-1) != 0]
    return hashes[kept].astype(np.uint32), kept


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the distinct hashes of either fingerprint that both have; 1 for two empty ones."""
    a, b = np.unique(a), np.unique(b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    every = len(a) + len(b) - shared
    return shared / every if every else 1.0


def document_fingerprints(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """doc_id, kept hashes and their positions for each row of ``docs`` (null text: empty)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [winnow(t, gram, window) for t in column_texts(batch.column(1))]
            yield pa.record_batch({"doc_id": batch.column(0),
                                   "hashes": pa.array([h.astype(np.int64) for h, _ in found], pa.list_(pa.int64())),
                                   "positions": pa.array([p for _, p in found], pa.list_(pa.int64()))})
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, hashes array<long>, positions array<long>")


def with_following(docs: DataFrame) -> DataFrame:
    """Deal documents into partitions so that each, but for guests, is followed by the next one.

    The order is by descending doc_id (then text; a null id comes last), and the first
    document follows the last. Ids are cut into ranges of similar size; the first
    document of each range is also sent, as a guest, to the end of the range before it.
    Only one id per range reaches the driver.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lowest = -(1 << 63)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(-F.col("doc_id").cast("double"), F.lit(float("inf"))).alias("__place"))
    marks = rows.where("doc_id is not null").select(
        F.percentile_approx("__place", [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)).first()[0]
    cuts = [float("-inf"), *sorted(set(marks or [0.0])), float("inf")]
    rows = Bucketizer(splits=cuts, inputCol="__place", outputCol="__range").transform(rows) \
        .withColumn("__range", F.col("__range").cast("int"))
    heads = rows.groupBy("__range").agg(F.max(F.coalesce("doc_id", F.lit(lowest))).alias("head")).sort("__range").collect()
    before = {h["head"]: heads[i - 1]["__range"] for i, h in enumerate(heads)}
    guests = spark.createDataFrame([(h, r) for h, r in before.items()], "__head long, __guest int")
    rows = rows.join(F.broadcast(guests), F.coalesce("doc_id", F.lit(lowest)) == F.col("__head"), "left")
    rows = rows.select("doc_id", "text", "__place", F.explode(F.array(
        F.struct(F.col("__range").alias("r"), F.lit(False).alias("guest")),
        F.struct(F.col("__guest").alias("r"), F.lit(True).alias("guest")))).alias("__to")).where("__to.r is not null")
    return rows.select("doc_id", "text", F.col("__to.r").alias("range"), F.col("__to.guest").alias("guest"), "__place") \
        .repartition(ranges, "range").sortWithinPartitions("range", "guest", "__place", "text").drop("__place")


_EDITED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double, positions array<long>")


def edited_fingerprints(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprint each text, and the text after its last third gives way to the next document's start.

    The likeness of both fingerprints, and of the next document's, shows how a partial
    rewrite and an unrelated text compare. A fingerprint is written as the kept hashes in
    text order, eight hex digits each. Rows with a repeated doc_id all stay.
    """
    def row(doc_id, text: str, own: np.ndarray, positions: np.ndarray, other: str, others: np.ndarray) -> tuple:
        third = len(text) // 3
        edited = text[:len(text) - third] + other[:third]
        changed, _ = winnow(edited, gram, window)
        return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                own.astype(">u4").tobytes().hex(), changed.astype(">u4").tobytes().hex(),
                likeness(own, changed), likeness(own, others), positions)

    names = [c.split()[0] for c in _EDITED.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.list_(pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out, size = [], 0
            ids, ranges, guests = (batch.column(i).to_pylist() for i in (0, 2, 3))
            for i, text in enumerate(column_texts(batch.column(1))):
                if held and held[4] != ranges[i]:
                    held = None
                if guests[i] and not held:  # the range's last document has its successor already
                    continue
                hashes, positions = winnow(text, gram, window)
                if held:
                    out.append(row(*held[:4], text, hashes))
                    size += len(text)
                held = None if guests[i] else (ids[i], text, hashes, positions, ranges[i])
                if size > 1 << 23:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
                    out, size = [], 0
            if out:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return with_following(docs).mapInArrow(run, _EDITED)


def fingerprint_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with likenesses."""
    return edited_fingerprints(read_table(spark, root, "documents"))
