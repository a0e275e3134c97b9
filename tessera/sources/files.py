"""File sources and sinks beyond the Parquet tables.

Readers return DataFrames whose work Spark spreads over files and splits:

* ``read_delimited`` – comma, semicolon or tab files with optional header, declared
  types, several null markers and day-first date columns.
* ``read_whitespace`` – whitespace-separated numbers, optionally skipping a preamble
  and joining several lines into one record.
* ``read_json_matrix`` – JSON documents holding parallel ``data`` and ``target``
  arrays, one row per position.
* ``read_sequence_records`` – record-separated sequence files (a ``>`` header line,
  then wrapped sequence lines), one row per record.
* ``read_image_dir`` – image files labelled by their folder name; files that do not
  decode are dropped.

Sinks write stage outputs and prediction files; ``register_views`` declares named
views for SQL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# --------------------------------------------------------------------------- readers


def _null_markers(col: Column, markers: list[str]) -> Column:
    return F.when(F.trim(col).isin(*markers), F.lit(None)).otherwise(col)


def read_delimited(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None,
                   sep: str = ",", header: bool = True, null_values: list[str] | None = None,
                   date_columns: list[str] | None = None, date_format: str = "d.M.yyyy") -> DataFrame:
    """Delimited text files.

    Columns are read as text first when several null markers are given, so every
    marker (for example ``''``, ``'NA'`` and ``'-'``) becomes NULL before the cast to
    the declared type.  ``date_columns`` are parsed with ``date_format`` (day first by
    default); an unparseable date becomes NULL.
    """
    markers = list(null_values or [])
    reader = spark.read.option("sep", sep).option("header", str(header).lower()).option("mode", "PERMISSIVE")
    if schema is not None and not markers:
        df = reader.schema(schema).csv(path)
    elif schema is not None:
        text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
        raw = reader.schema(text).csv(path)
        df = raw.select(*[_null_markers(F.col(f.name), markers).cast(f.dataType).alias(f.name)
                          for f in schema.fields])
    else:
        raw = reader.csv(path)
        df = raw.select(*[_null_markers(F.col(c), markers).alias(c) for c in raw.columns]) if markers else raw
    for c in date_columns or []:
        df = df.withColumn(c, F.try_to_date(F.col(c).cast("string"), date_format))
    return df


def read_whitespace(spark: SparkSession, path: str | list[str], names: list[str], skip: int = 0,
                    lines_per_record: int = 1) -> DataFrame:
    """Whitespace-separated numbers as double columns ``names``.

    With ``skip = 0`` and one line per record, lines are split wherever Spark splits
    the files.  Skipping a preamble or joining lines needs each line's position in
    its file, so each file is then read whole (one task per file, no shuffle) and its
    lines are filtered and grouped with array functions.
    """
    if skip == 0 and lines_per_record == 1:
        lines = spark.read.text(path).select(F.col("value").alias("line"))
        records = lines.filter(F.trim("line") != "").select(F.split(F.trim("line"), r"\s+").alias("v"))
    else:
        k = int(lines_per_record)
        files = spark.read.text(path, wholetext=True).select(F.split(F.col("value"), r"\r?\n").alias("ls"))
        kept = files.select(F.filter("ls", lambda line, i: (i >= skip) & (F.trim(line) != "")).alias("ls"))
        n_records = F.ceil(F.size("ls") / F.lit(k)).cast("int")
        # Join every group of ``k`` consecutive kept lines into one record, within the file's row.
        grouped = F.transform(F.sequence(F.lit(0), n_records - 1),
                              lambda r: F.array_join(F.transform(F.slice("ls", r * k + 1, k), F.trim), " "))
        records = (kept.filter(F.size("ls") > 0).select(F.explode(grouped).alias("text"))
                   .select(F.split(F.col("text"), r"\s+").alias("v")))
    return records.select(*[F.col("v")[i].cast("double").alias(n) for i, n in enumerate(names)])


def read_json_matrix(spark: SparkSession, path: str | list[str], data: str = "data",
                     target: str = "target") -> DataFrame:
    """One row per position of the parallel ``data`` (feature rows) and ``target`` arrays."""
    doc = spark.read.option("multiLine", "true").json(path)
    zipped = doc.select(F.posexplode(F.arrays_zip(F.col(data).alias("x"), F.col(target).alias("y"))).alias("row", "z"))
    return zipped.select("row", F.transform(F.col("z.x"), lambda v: v.cast("double")).alias("features"),
                         F.col("z.y").alias("target"))


def read_sequence_records(spark: SparkSession, path: str | list[str], id_fields: list[str] | None = None,
                          id_sep: str = "|") -> DataFrame:
    """Record-separated sequence files, one row per record.

    A record is a header line starting with ``>`` followed by sequence lines.  The
    record id is the header's first word; it is split on ``id_sep`` into
    ``id_fields`` (default species, accession, type and variant).  Sequence lines are
    joined with their spaces removed.
    """
    fields = id_fields or ["species", "accession", "histone_type", "variant"]
    raw = spark.read.option("lineSep", ">").text(path)
    # The text before the first separator is an empty record.
    recs = raw.filter(F.trim("value") != "").select(F.split(F.col("value"), r"\r?\n", 2).alias("p"))
    header = F.trim(F.col("p")[0])
    rec_id = F.split(header, r"\s+")[0]
    parts = F.split(rec_id, re.escape(id_sep), -1)
    seq = F.regexp_replace(F.coalesce(F.col("p")[1], F.lit("")), r"\s", "")
    return recs.select(rec_id.alias("record_id"), *[parts[i].alias(n) for i, n in enumerate(fields)],
                       seq.alias("sequence"))


def read_image_dir(spark: SparkSession, root: str) -> DataFrame:
    """Images below ``root``, one row per decodable file, labelled by their folder name.

    Columns: path, label, height, width, n_channels, mode and data (Spark's image
    struct, flattened).  Undecodable files are dropped by the image source.
    """
    images = (spark.read.format("image").option("dropInvalid", "true")
              .option("recursiveFileLookup", "true").load(root))
    label = F.regexp_extract(F.col("image.origin"), r"([^/]+)/[^/]+$", 1)
    return images.select(F.col("image.origin").alias("path"), label.alias("label"),
                         F.col("image.height").alias("height"), F.col("image.width").alias("width"),
                         F.col("image.nChannels").alias("n_channels"), F.col("image.mode").alias("mode"),
                         F.col("image.data").alias("data"))


def list_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` with its folder label and size, decodable or not."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select("path", F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("label"),
                        F.col("length").alias("bytes"))


# --------------------------------------------------------------------------- sinks


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite", header: bool = True) -> None:
    """Write a stage output as delimited text with a header; ``mode='append'`` adds files."""
    df.write.mode(mode).option("sep", sep).option("header", str(header).lower()).csv(path)


def write_predictions(df: DataFrame, path: str, id_col: str, label_col: str, fmt: str = "csv",
                      mode: str = "overwrite") -> None:
    """Write an id and a predicted label per row as CSV (with header) or JSON lines."""
    out = df.select(id_col, label_col)
    if fmt == "csv":
        out.write.mode(mode).option("header", "true").csv(path)
    elif fmt == "json":
        out.write.mode(mode).json(path)
    else:
        raise ValueError(f"unknown prediction format: {fmt}")


# --------------------------------------------------------------------------- views


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Create or replace one temporary view per table; returns the session's view names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list_views(spark)


def drop_views(spark: SparkSession, names: list[str]) -> list[str]:
    for name in names:
        spark.catalog.dropTempView(name)
    return list_views(spark)


def list_views(spark: SparkSession) -> list[str]:
    return sorted(t.name for t in spark.catalog.listTables() if t.isTemporary)
