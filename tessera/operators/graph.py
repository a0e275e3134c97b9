"""Connected components of graphs that don't fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir


def _hang(edges: DataFrame, both: bool) -> DataFrame:
    """Link neighbours of each vertex to the smallest vertex among it and them.

    With ``both``, the larger neighbours are linked; without, the smaller ones and the
    vertex itself. ``edges`` has the larger end in ``a``.
    """
    near = edges
    if both:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    moved = near.join(least, "a")
    moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if both \
        else moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(v, component) for every vertex of the edges (src, dst); component is its smallest vertex.

    Each round links every vertex closer to the smallest one it can see. The number of
    rounds grows with the logarithm of the longest path, and rounds go on until nothing
    changes. Every round is checkpointed, so a lost executor repeats one round at most.
    """
    checkpoint_dir(edges.sparkSession)
    now = edges.where("src <> dst").select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")) \
        .distinct().checkpoint()
    mark = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.pmod(F.xxhash64("b", "a"), F.lit(1 << 30))))
    before = None
    while (state := now.agg(mark).first()[0]) != before:
        before = state
        now = _hang(_hang(now, True), False).checkpoint()
    return now.select(F.col("a").alias("v"), F.col("b").alias("component")) \
        .unionByName(now.select(F.col("b").alias("v"), F.col("b").alias("component")).distinct())
