"""Records of a sequence file as typed rows, and their type told from their symbols."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import md5_bucket
from tessera.operators.metrics import roc_auc
from tessera.session import scratch_path
from tessera.sources.tables import table_path

FIELDS = ("species", "accession", "type", "variant")


def _parsed(records: DataFrame) -> DataFrame:
    """record_id, header, the fields of its id, and the joined sequence."""
    lines = F.split("record", r"\r\n|\r|\n", 2)
    header = F.regexp_replace(F.get(lines, F.lit(0)), "^>", "")
    return records.select(
        "record_id", header.alias("header"),
        F.split(F.regexp_extract(header, r"^[^ \t]*", 0), r"\|", -1).alias("fields"),
        F.regexp_replace(F.coalesce(F.get(lines, F.lit(1)), F.lit("")), r"[ \t\r\n]+", "").alias("sequence"))


def sequence_records_df(records: DataFrame) -> DataFrame:
    """One row per record whose id has exactly the four fields; line widths and ends don't matter."""
    return _parsed(records).where(F.size("fields") == len(FIELDS)).select(
        "record_id", *[F.col("fields")[i].alias(name) for i, name in enumerate(FIELDS)], "sequence")


def malformed_sequence_records(records: DataFrame) -> DataFrame:
    """record_id and header of the records that ``sequence_records_df`` leaves out."""
    return _parsed(records).where(F.size("fields") != len(FIELDS)).select("record_id", "header")


def sequence_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed rows of all well-formed records; the others are written to ``out/malformed``."""
    records = spark.read.parquet(table_path(root, "sequences"))
    malformed_sequence_records(records).write.parquet(f"{out or scratch_path(spark, 'sequence-records')}/malformed")
    return sequence_records_df(records)


# --------------------------------------------------------------------------- type from symbols


def type_classifier(buckets: int = 1 << 15) -> Pipeline:
    """Counts of runs of one to three symbols, whatever their case, and a multinomial model of them per type."""
    symbols = RegexTokenizer(inputCol="sequence", outputCol="symbols", pattern=".", gaps=False, toLowercase=True)
    runs = [NGram(n=n, inputCol="symbols", outputCol=f"runs{n}") for n in (1, 2, 3)]
    counts = [HashingTF(numFeatures=buckets, inputCol=f"runs{n}", outputCol=f"counts{n}") for n in (1, 2, 3)]
    together = VectorAssembler(inputCols=[f"counts{n}" for n in (1, 2, 3)], outputCol="features")
    return Pipeline(stages=[symbols, *runs, *counts, together, NaiveBayes(labelCol="label_index")])


def sequence_type_classifier(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Predict the type of a fifth of the records, chosen by accession, from models of the others.

    Below ``out``: the saved ``model``, its ``types`` in the order of their index, ``predictions`` with each
    type's score, and ``roc_auc``, which tells each type from all others by its lead in log probability.
    """
    out = out or scratch_path(spark, "sequence-types")
    path = {name: f"{out}/{name}" for name in ("model", "types", "predictions", "roc_auc")}
    records = sequence_records_df(spark.read.parquet(table_path(root, "sequences"))).where("sequence != ''") \
        .select("record_id", F.col("type").alias("label"), "sequence", (md5_bucket("accession", 42) % 100 < 20).alias("is_test"))
    train, test = records.where("NOT is_test"), records.where("is_test")
    types = [r["label"] for r in train.select("label").distinct().sort("label").collect()]
    if not types:
        return spark.createDataFrame([], "record_id long, label string, predicted_type string")
    index = spark.createDataFrame(list(enumerate(types)), "label_index int, label string")
    index.coalesce(1).write.parquet(path["types"])
    type_classifier().fit(train.join(F.broadcast(index), "label")).write().save(path["model"])
    scored = PipelineModel.load(path["model"]).transform(test)
    names = F.array(*[F.lit(t) for t in types])
    scored.select("record_id", "label", F.get(names, F.col("prediction").cast("int")).alias("predicted_type"),
                  vector_to_array("rawPrediction").alias("scores")).write.parquet(path["predictions"])
    predictions = spark.read.parquet(path["predictions"])

    def lead(i: int) -> Column:
        others = F.concat(F.slice("scores", 1, i), F.slice("scores", i + 2, len(types)))
        return F.get("scores", F.lit(i)) - F.coalesce(F.array_max(others), F.lit(0.0))
    areas = [roc_auc(predictions.select((F.col("label") == t).cast("int").alias("y"), lead(i).alias("score")), "y", "score")
             .select(F.lit(t).alias("type"), "auc", "n_pos", "n_neg") for i, t in enumerate(types)]
    reduce(DataFrame.unionByName, areas).coalesce(1).write.parquet(path["roc_auc"])
    return predictions.drop("scores")
