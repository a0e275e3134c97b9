import os

import corpus_pipeline


def test_stages_keep_columns_and_shrink_the_corpus(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    kept = {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).persist()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        ids = [r["doc_id"] for r in docs.select("doc_id").collect()]
        assert len(ids) == len(set(ids)) and set(ids) <= kept, name
        assert name == "repeated passages" or set(ids) < kept, name
        kept = set(ids)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert {r["doc_id"] for r in packed.collect()} == kept
