"""Prepare a text corpus for language-model training.

Each stage takes the documents that the one before it kept, as a table with the columns of
``documents``, and writes its result before the next one starts. The last stage packs what is
left into training sequences. ``root`` is the folder that also holds the ``labels`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.packing import pack_documents
from tessera.llm.quality import fit_ratio_model, keep_good_documents
from tessera.llm.simhash import drop_near_duplicates
from tessera.llm.substrings import remove_repeats
from tessera.llm.token_ids import vocabulary_path
from tessera.llm.toxicity import drop_toxic_documents, fit_toxicity_model
from tessera.session import scratch_path
from tessera.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good_documents(docs, fit_ratio_model(docs, read_table(spark, root, "labels")))


def harmless_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop toxic documents."""
    return drop_toxic_documents(docs, fit_toxicity_model(docs, read_table(spark, root, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def fresh_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document already has."""
    return remove_repeats(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into sequences."""
    return pack_documents(docs, vocabulary_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("toxicity", harmless_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", fresh_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over the documents table below ``root``."""
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
