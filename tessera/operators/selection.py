"""Reproducible splits and folds, and the small set, sort and slice operators.

Splits hash an id (or a group id) with a seed, so a row's side never depends on
partitioning or on how many times the job ran.  Stratified splits and folds
rank rows within each class by that hash and deal them out, which keeps the class
shares of every side within one row of exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import md5_bucket
from tessera.operators.sequence import with_prior_sums

# Hash ranks are computed over 2**10 hash ranges per class, so a class holding most
# rows still spreads over many tasks.
_HASH_BUCKET = 1 << 54


def _hash(cols: list[str], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def _class_rank(df: DataFrame, id_cols: list[str], seed: int, stratify: str) -> DataFrame:
    """``__r``: rows of the same class with a smaller hash; ``__n``: rows of the class."""
    staged = df.withColumn("__h", _hash(id_cols, seed)).withColumn("__one", F.lit(1))
    ranked = with_prior_sums(staged, [stratify], "__h", ["__one"], _HASH_BUCKET, prefix="__prior")
    sizes = df.groupBy(stratify).agg(F.count("*").alias("__n"))
    return (ranked.join(sizes, stratify, "left").withColumnRenamed("__prior__one", "__r").drop("__h", "__one"))


def train_test_split(df: DataFrame, id_cols: list[str], test_percent: int = 20, seed: int = 42,
                     stratify: str | None = None, group: str | None = None) -> DataFrame:
    """Add ``split`` ('train'/'test').

    * plain: ``md5('seed:' || id) mod 100 < test_percent`` is test;
    * ``group``: the same rule on the group id, so a whole series or learner lands on one side;
    * ``stratify``: within each class, rows ranked by hash; the first ``round(n * p)`` are test
      (rows with equal ids share a hash and a side).
    """
    if stratify:
        ranked = _class_rank(df, id_cols, seed, stratify)
        quota = F.round(F.col("__n") * test_percent / 100.0)
        return ranked.withColumn("split", F.when(F.col("__r") < quota, "test").otherwise("train")).drop("__r", "__n")
    key = group or id_cols[0]
    return df.withColumn("split", F.when(md5_bucket(key, seed) % 100 < test_percent, "test").otherwise("train"))


def assign_folds(df: DataFrame, id_cols: list[str], k: int = 5, seed: int = 42,
                 stratify: str | None = None) -> DataFrame:
    """Add ``fold`` in 0..k-1: hash modulo k, or round-robin over the hash rank within each class."""
    if stratify:
        ranked = _class_rank(df, id_cols, seed, stratify)
        return ranked.withColumn("fold", (F.col("__r") % k).cast("int")).drop("__r", "__n")
    return df.withColumn("fold", F.pmod(_hash(id_cols, seed), F.lit(k)).cast("int"))


def sort_rows(df: DataFrame, keys: list[tuple[str | Column, bool]]) -> DataFrame:
    """Order by several keys, each ascending (True) or descending (False), NULLs last."""
    cols = [(F.col(k) if isinstance(k, str) else k) for k, _ in keys]
    return df.orderBy(*[c.asc_nulls_last() if asc else c.desc_nulls_last() for c, (_, asc) in zip(cols, keys)])


def slice_rows(df: DataFrame, order: list[str], offset: int, n: int) -> DataFrame:
    """Rows ``offset`` .. ``offset + n - 1`` of the given order (a positional slice)."""
    return df.orderBy(*order).offset(offset).limit(n)


def top_k(df: DataFrame, score: str | Column, k: int, tie: list[str] | None = None) -> DataFrame:
    """The ``k`` largest rows by ``score`` (ties broken by ``tie``); Spark keeps a top-k per task."""
    s = F.col(score) if isinstance(score, str) else score
    return df.orderBy(s.desc_nulls_last(), *(tie or [])).limit(k)


def stack(dfs: list[DataFrame]) -> DataFrame:
    """Union all by column name; columns missing from a part become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def duplicate_count(df: DataFrame, cols: list[str] | None = None) -> int:
    """Rows beyond the first of each identical group (NULLs compare equal)."""
    cols = cols or df.columns
    return df.groupBy(*cols).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0))).first()[0]


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).distinct()


def common_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersect(b)
