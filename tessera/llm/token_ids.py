"""Encode documents to token ids with a public vocabulary, and decode them again."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrays import column_texts, text_chunks
from tessera.llm.bpe import BytePairCoder
from tessera.sources.tables import read_table


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, token_ids and the text decoded from them, for each row of ``docs`` (null text: empty).

    The vocabulary file is read once on the driver and sent to the tasks (a few MB).
    """
    shared = docs.sparkSession.sparkContext.broadcast(BytePairCoder(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value
        for batch in batches:
            texts = column_texts(batch.column(1))
            for a, b in text_chunks(texts):
                ids, bounds = coder.encode(texts[a:b])
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(a, b - a),
                    "token_ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())),
                    "decoded": pa.array([coder.decode(ids[i:j]) for i, j in zip(bounds[:-1], bounds[1:])], pa.string())})
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, token_ids array<int>, decoded string")


def encoding_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    encoded = encode_documents(read_table(spark, root, "documents"), vocabulary_path("byte_bpe_50k.json"))
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
