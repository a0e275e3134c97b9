"""Removal of lines that many documents share, such as menus, licences and footers.

Two lines are the same when they are equal without blanks at both ends and in lower case (A to Z
only). A line of at least ``MIN_CHARS`` code points that ``MIN_DOCS`` or more documents hold stays
only in the document with the largest id. Shorter and rarer lines stay everywhere, repeats included.

Lines are exploded with their positions and counted by two 64-bit hashes, so no line text is
shuffled. Very common lines are looked up in a broadcast table whose size has a fixed bound; all
other lines meet their counts in a join where no key is large.

A null text counts as one empty line. Rows with one id are one document; a null id is smaller than
any other.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path
from tessera.sources.tables import read_table

MIN_CHARS, MIN_DOCS = 20, 3
#: A line is very common when it makes up more than one in this many of all lines; so there are fewer than this many.
COMMON_SHARE = 2000

_BLANKS = " \t\n\x0b\f\r"
_LINE = ["hash", "check"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without blanks at both ends, with A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Lines to drop: doc_id, a hash of the text they stand in, and their positions in it."""
    spark = docs.sparkSession
    lines_path, shared_path = scratch_path(spark, "lines"), scratch_path(spark, "shared-lines")
    docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(F.col("text"))).alias("position", "line")) \
        .select("doc_id", "text_hash", "position", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_chars) \
        .select("doc_id", "text_hash", "position", F.xxhash64(F.lit(1), "key").alias("hash"),
                F.xxhash64(F.lit(2), "key").alias("check")).write.parquet(lines_path)
    lines = spark.read.parquet(lines_path)
    # One row per line and document first, so that counting documents never gathers a common line in one task.
    lines.groupBy(*_LINE, "doc_id").agg(F.count("*").alias("n")).groupBy(*_LINE) \
        .agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_id"), F.sum("n").alias("n")) \
        .where(F.col("documents") >= min_docs).select(*_LINE, "last_id", "n").write.parquet(shared_path)
    shared = spark.read.parquet(shared_path)
    very_common = F.col("n") * COMMON_SHARE > lines.count()
    common = F.broadcast(shared.where(very_common).drop("n"))
    rest = lines.join(common, _LINE, "left_anti").join(shared.where(~very_common).drop("n"), _LINE)
    found = lines.join(common, _LINE).unionByName(rest)
    return found.where(F.col("doc_id").isNull() | (F.col("doc_id") < F.col("last_id"))) \
        .groupBy("doc_id", "text_hash").agg(F.collect_set("position").alias("positions"))


def _with_kept_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``docs`` with its text as an array of lines, ``__lines``, and the positions that stay, ``__kept``."""
    dropped = shared_lines(docs, min_chars, min_docs).select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("positions").alias("__positions"))
    # Lines are split before the join: above it, the lambda below would split the text again for every line.
    split = docs.withColumns({"__text_hash": F.xxhash64("text"), "__lines": _lines(F.col("text"))}).drop("text")
    joined = split.join(dropped, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text_hash") == F.col("__hash")), "left")
    every = F.sequence(F.lit(0), F.size("__lines") - 1)
    kept = F.when(F.col("__positions").isNull(), every).otherwise(F.array_except(every, "__positions"))
    return joined.withColumn("__kept", kept)


def _kept_text() -> Column:
    return F.array_join(F.transform("__kept", lambda i: F.get("__lines", i)), "\n")


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with its columns, each text without the lines that later documents also hold."""
    return _with_kept_lines(docs, min_chars, min_docs).withColumn("text", _kept_text()).select(*docs.columns)


def shared_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines and dropped lines of every document, and a digest of the text that stays."""
    marked = _with_kept_lines(read_table(spark, root, "documents").select("doc_id", "text"), MIN_CHARS, MIN_DOCS)
    n_lines = F.size("__lines").cast("long")
    return marked.select("doc_id", n_lines.alias("n_lines"), (n_lines - F.size("__kept")).alias("n_dropped"),
                         F.sha2(_kept_text(), 256).alias("kept_sha256"))
