"""Near-duplicate detection with SimHash fingerprints and pigeonring filtering.

A fingerprint has a bit for each of 64 votes over a text's hashed word shingles. Two
fingerprints that differ in at most ``MOST_BITS`` bits are linked. The 64 bits form a ring of
six segments. If all differences fit the limit, some segment starts a chain whose first one,
two, three, ... segments hold no more than their proportional part of it. Such a chain starts
with an equal segment, and one of the next three is equal too. So links are sought only
among fingerprints that agree on two such segments, pruned by the chain, and then checked in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.arrays import column_texts
from tessera.operators.graph import connected_components
from tessera.session import scratch_path
from tessera.sources.tables import read_table

SHINGLE_WORDS, MOST_BITS, SEED = 4, 4, 42
WIDTHS = (11, 11, 11, 11, 10, 10)
#: Fingerprints that agree on two segments are compared by a join up to this many, in blocks beyond.
JOINED = 1024

_STARTS = [sum(WIDTHS[:i]) for i in range(len(WIDTHS))]
_SEGMENTS = [((1 << w) - 1) << s for w, s in zip(WIDTHS, _STARTS)]
_SLOTS = [_SEGMENTS[i] | _SEGMENTS[j] for i, j in combinations(range(len(WIDTHS)), 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text: ASCII letters lower-cased, shingles counted as often as they occur."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    after = np.cumsum([len(w) + 1 for w in found])
    ends = after[min(words, len(found)) - 1:] - 1
    starts = np.concatenate([[0], after])[:len(ends)]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())], "<u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_hash and fingerprint (as a signed integer) of each row; null text: no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column(0), "text_hash": batch.column(2), "fingerprint": pa.array(
                [_signed(simhash(t, words)) for t in column_texts(batch.column(1))], pa.int64())})
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        run, "doc_id long, text_hash long, fingerprint long")


def chain_fits(difference: Column, most_bits: int) -> Column:
    """Whether some chain of segments keeps to its proportional budget at every length."""
    n, starts = len(WIDTHS), []
    for first in range(n):
        mask, fits = 0, F.lit(True)
        for length in range(1, n):
            mask |= _SEGMENTS[(first + length - 1) % n]
            fits &= F.bit_count(difference.bitwiseAND(F.lit(_signed(mask)))) <= length * most_bits // n
        starts.append(fits)
    out = starts[0]
    for fits in starts[1:]:
        out |= fits
    return out


def chains_that_fit(differences: np.ndarray, most_bits: int) -> np.ndarray:
    """``chain_fits`` for an array of differences: those for which some chain keeps to its budget."""
    n, out = len(WIDTHS), np.zeros(len(differences), bool)
    bits = [np.bitwise_count(differences & np.uint64(m)) for m in _SEGMENTS]
    for first in range(n):
        open_at = np.flatnonzero(~out & (bits[first] <= most_bits // n))  # few get past the first segment
        total = bits[first][open_at].astype(np.int64)
        for length in range(2, n):
            total = total + bits[(first + length - 1) % n][open_at]
            fits = total <= length * most_bits // n
            open_at, total = open_at[fits], total[fits]
        out[open_at] = True
    return out


def _linked_in_blocks(table: pa.Table, most_bits: int) -> pa.Table:
    """Enough links to connect what two blocks of fingerprints connect; blocks 'a' and 'b' may be the same."""
    values = table.column("fingerprint").to_numpy()
    left = table.column("left").to_numpy(zero_copy_only=False)
    a = np.unique(values[left]).view(np.uint64)
    b = np.unique(values[~left]).view(np.uint64) if (~left).any() else a
    parent = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []
    for x in a:
        near = b[chains_that_fit(b ^ x, most_bits)]
        for y in near[np.bitwise_count(near ^ x) <= most_bits].tolist():
            i, j = root(int(x)), root(y)
            if i != j:
                parent[i] = j
                links.append((_signed(int(x)), _signed(y)))
    return pa.table({"src": pa.array([s for s, _ in links], pa.int64()), "dst": pa.array([d for _, d in links], pa.int64())})


def fingerprint_links(distinct: DataFrame, most_bits: int = MOST_BITS, joined: int = JOINED) -> DataFrame:
    """Links (src, dst) that connect all fingerprints at most ``most_bits`` (4 or fewer) apart.

    ``distinct`` has each ``fingerprint`` once and is read several times. Where more than
    ``joined`` agree on two segments, blocks of them are compared in tasks, which return no
    more links than connect them.
    """
    if not 0 <= most_bits <= 4:
        raise ValueError("two of six segments are only sure to be equal for at most 4 different bits")
    slots = distinct.select("fingerprint", F.posexplode(F.array(*(F.lit(_signed(m)) for m in _SLOTS))).alias("slot", "mask")) \
        .select("fingerprint", "slot", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("part"))
    sizes = slots.groupBy("slot", "part").agg(F.count("*").alias("n")).where(f"n > {joined}")
    crowded_path = scratch_path(distinct.sparkSession, "crowded")
    sizes.write.parquet(crowded_path)
    crowded = distinct.sparkSession.read.parquet(crowded_path)
    some = crowded.count() > 0

    usual = slots.join(crowded, ["slot", "part"], "left_anti") if some else slots
    x, y = usual.alias("x"), usual.alias("y")
    apart = F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))
    first_slot = F.coalesce(*(F.when(apart.bitwiseAND(F.lit(_signed(m))) == 0, i) for i, m in enumerate(_SLOTS)))
    seen_here = F.col("x.slot") == first_slot if not some else F.lit(True)
    links = x.join(y, (F.col("x.slot") == F.col("y.slot")) & (F.col("x.part") == F.col("y.part"))
                   & (F.col("x.fingerprint") < F.col("y.fingerprint")) & seen_here
                   & chain_fits(apart, most_bits) & (F.bit_count(apart) <= most_bits)) \
        .select(F.col("x.fingerprint").alias("src"), F.col("y.fingerprint").alias("dst"))
    if not some:
        return links
    blocks = slots.join(crowded, ["slot", "part"]).withColumn("blocks", F.ceil(F.col("n") / joined).cast("int")) \
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
    paired = blocks.select("slot", "part", "fingerprint", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")) \
        .select("slot", "part", "fingerprint", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                (F.col("own") <= F.col("other")).alias("left"))
    return links.unionByName(paired.groupBy("slot", "part", "i", "j").applyInArrow(
        lambda table: _linked_in_blocks(table, most_bits), "src long, dst long"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """doc_id, text_hash, fingerprint and component_id, the smallest doc_id that links lead to.

    Copies share a fingerprint, and only distinct fingerprints are compared. A null doc_id
    counts as larger than all others; component_id is null where no other id is linked.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "fingerprints")
    fingerprints(docs, words).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    parts = connected_components(fingerprint_links(distinct, most_bits)).withColumnRenamed("v", "fingerprint")
    linked = distinct.join(parts, "fingerprint")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    named = distinct.join(linked.join(smallest, "component").select("fingerprint", "linked_id"), "fingerprint", "left") \
        .select("fingerprint", F.coalesce("linked_id", "first_id").alias("component_id"))
    return rows.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Keep one row of each group of linked documents: that of the smallest doc_id (then text hash)."""
    lowest = F.lit((1 << 63) - 1)
    kept = near_duplicates(docs, words, most_bits) \
        .groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")).alias("alone")) \
        .agg(F.min(F.struct(F.coalesce("doc_id", lowest).alias("__id"), F.col("text_hash").alias("__hash"))).alias("k")) \
        .select("k.*")
    found = docs.withColumns({"__id": F.coalesce("doc_id", lowest), "__hash": F.xxhash64("text")}) \
        .join(kept, ["__id", "__hash"])
    return found.dropDuplicates(["__id", "__hash"]).select(*(F.col(f"`{c}`") for c in docs.columns))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
