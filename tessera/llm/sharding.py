"""Deal documents into shards of equal load by vector bin packing.

Bytes, tokens and rows are balanced together. Documents with equal texts form a group. Groups
go to units by a hash of the text; large groups are units of their own. Each unit goes, largest
first, to the shard where the dot product of its load and the shard's free capacity is
highest, among those with room for its bytes, tokens and rows. Units come in many sizes, each class half as heavy as the one before, so the last
ones even out what the first ones left. Only the loads of the units, whose number doesn't
grow with the data, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.arrays import column_texts, text_chunks
from tessera.llm.bpe import BytePairCoder
from tessera.llm.token_ids import vocabulary_path
from tessera.session import scratch_path
from tessera.sources.tables import read_table

SHARDS = 24
#: Units in each size class for one shard, and size classes.
UNITS_PER_SHARD, CLASSES = 32, 14


def place_units(loads: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unit; rows of ``loads`` are (bytes, tokens, rows).

    Where no shard has room for all three, room for the bytes is enough.
    """
    total = np.maximum(loads.sum(0), 1)
    share = loads / total * shards  # 1 is one shard's part of everything
    free = np.ones((shards, loads.shape[1]))
    out = np.zeros(len(loads), np.int64)
    for i in np.argsort(-share[:, 0], kind="stable"):
        room = free >= share[i]
        fits = room.all(1) if room.all(1).any() else room[:, 0]
        score = free @ share[i]
        best = np.where(fits, score, -np.inf).argmax() if fits.any() else free[:, 0].argmax()
        out[i] = best
        free[best] -= share[i]
    return out


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, size, text_crc32, group (a hash of the text) and number of tokens of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(BytePairCoder(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = column_texts(batch.column(4))
            counts = [np.diff(shared.value.encode(texts[a:b])[1]) for a, b in text_chunks(texts)]
            yield pa.record_batch([*batch.columns[:4], pa.array(np.concatenate(counts), pa.int64())], ["doc_id", "size", "text_crc32", "group", "tokens"])
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.xxhash64(text).alias("group"), text.alias("text")).mapInArrow(
        run, "doc_id long, size long, text_crc32 long, group long, tokens long")


def deal_documents(docs: DataFrame, vocabulary: str, shards: int = SHARDS) -> DataFrame:
    """doc_id, size (text bytes plus 8), text_crc32, shard and slot (gapless from 0 in each shard).

    A null text counts as empty. Copies of a text share a shard, unless they fill more than
    half of one: then the group is split. Rows with a repeated or null doc_id all stay.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "loads")
    token_counts(docs, vocabulary).write.parquet(path)
    rows = spark.read.parquet(path)
    loads = [F.sum(c).alias(c) for c in ("size", "tokens")] + [F.count("*").alias("rows")]
    total = rows.agg(*loads).first()["size"] or 0
    unit_size = max(1, total // (shards * UNITS_PER_SHARD))
    # Groups above one unit's size: at most shards * UNITS_PER_SHARD + 1 of them exist.
    large = rows.groupBy("group").agg(F.sum("size").alias("all")).where(F.col("all") > unit_size).sort("group").collect()
    common, big = shards * UNITS_PER_SHARD * CLASSES, []
    after, entity = common, {}
    for g in large:
        parts = -(-g["all"] // unit_size)  # a unit each; up to half a shard of them stay together
        big.append((g["group"], after, int(parts)))
        entity |= {after + p: (g["group"], p // (UNITS_PER_SHARD // 2)) for p in range(parts)}
        after += parts
    big = spark.createDataFrame(big, "group long, first int, parts int")
    spread = F.xxhash64("group", F.lit(1))
    level = F.least(F.lit(CLASSES - 1), F.length(F.regexp_extract(F.bin(F.shiftrightunsigned(spread, 32)), "0*$", 0)))
    small_unit = level * (shards * UNITS_PER_SHARD) + F.pmod(spread.bitwiseAND(F.lit(0xFFFFFFFF)), F.lit(shards * UNITS_PER_SHARD))
    rows = rows.join(F.broadcast(big), "group", "left").withColumn("unit", F.coalesce(
        F.col("first") + F.pmod(F.xxhash64("doc_id"), F.col("parts")), small_unit).cast("int"))
    units = sorted(rows.groupBy("unit").agg(*loads).collect())
    names = sorted({entity.get(u["unit"], (u["unit"],)) for u in units}, key=str)
    number = {n: i for i, n in enumerate(names)}
    weights = np.zeros((len(names), 3))
    for u in units:
        weights[number[entity.get(u["unit"], (u["unit"],))]] += (u["size"], u["tokens"], u["rows"])
    shard_of = place_units(weights, shards)
    placed, filled = [], [0] * shards
    for u in units:
        shard = int(shard_of[number[entity.get(u["unit"], (u["unit"],))]])
        placed.append((u["unit"], shard, filled[shard]))
        filled[shard] += u["rows"]
    placed = spark.createDataFrame(placed, "unit int, shard int, slots_before long")
    in_unit = Window.partitionBy("unit").orderBy("doc_id", "text_crc32", "size")
    return rows.withColumn("place", F.row_number().over(in_unit)).join(F.broadcast(placed), "unit").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slots_before") + F.col("place") - 1).alias("slot"))


def shard_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into 24 shards of nearly equal size."""
    dealt = deal_documents(read_table(spark, root, "documents"), vocabulary_path("byte_bpe_50k.json"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
