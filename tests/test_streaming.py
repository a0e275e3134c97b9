import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tessera.sources.tables import read_table
from tessera.streaming import chat as stream
from tessera.streaming import upsert
from tests.oracle import assert_same


def _split_log(spark, root, parts):
    """Copy the event log into several files in arrival (id) order, as a feed would deliver them."""
    src = tempfile.mkdtemp(prefix="feed-")
    rows = read_table(spark, root, "chat_actions").withColumn("part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("id")))
    chunks = []
    for i in range(1, parts + 1):
        path = os.path.join(tempfile.mkdtemp(prefix="chunk-"), "data")
        rows.filter(F.col("part") == i).drop("part").coalesce(1).write.parquet(path)
        files = [f for f in os.listdir(path) if f.endswith(".parquet")]
        chunks.append(os.path.join(path, files[0]))
    return src, chunks


def _deliver(src, chunks, upto, start=0):
    for i in range(start, upto):
        os.link(chunks[i], os.path.join(src, f"chat_actions_{i:03d}.parquet"))


def _same(df_a, df_b):
    assert df_a.exceptAll(df_b).count() == 0 and df_b.exceptAll(df_a).count() == 0


def test_ingest_stream_with_restart(spark, odd):
    src, chunks = _split_log(spark, odd, 4)
    out, users = "file://" + tempfile.mkdtemp(prefix="ingest-"), read_table(spark, odd, "chat_users")
    for upto, since in ((2, 0), (4, 2)):  # resume after a stop with more files
        _deliver(src, chunks, upto, since)
        stream.ingest_actions(spark, src, out, 1).awaitTermination()
        stream.register_users(spark, src, users, out, 1).awaitTermination()
    assert_same(stream.user_registry(spark, out), odd, stream.CHAT_INGEST_STREAM_SQL)
    _same(spark.read.parquet(f"{out}/events"), read_table(spark, odd, "chat_actions"))


def test_upsert_replaces_rows_and_survives_a_stop(spark):
    path = tempfile.mkdtemp(prefix="upsert-") + "/table"

    def put(rows, batch_id):
        upsert.upsert_partitions(spark.createDataFrame(rows, "k int, v int, p int"), path, ["k"], "p", batch_id)

    def stored():
        return sorted((r["k"], r["v"]) for r in spark.read.parquet(path).collect())
    put([(1, 1, 0), (2, 1, 0), (3, 1, 1)], 0)
    put([(2, 5, 0)], 1)
    assert stored() == [(1, 1), (2, 5), (3, 1)]
    # Stop after partition 0 was stored apart and then lost: the repeated batch brings it back whole.
    apart = f"{path}_next/batch=2"
    spark.createDataFrame([(1, 1, 0), (2, 9, 0)], "k int, v int, p int").write.parquet(apart)
    spark.createDataFrame([(7, 7, 0)], "k int, v int, p int").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("p").parquet(path)
    put([(2, 9, 0)], 2)
    assert stored() == [(1, 1), (2, 9), (3, 1)] and upsert.path_exists(spark, apart)


def test_late_event_removes_pair(spark):
    from tessera.sources.tables import SCHEMAS
    t0 = dt.datetime(2026, 3, 1, 10, 0, 0)
    src, out = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="late-out-")
    rows = [[(1, 7, t0, "question: x", "DE"), (2, 7, t0 + dt.timedelta(seconds=5), "answer", "DE")],
            [(3, 7, t0 + dt.timedelta(seconds=2), "help", "DE")]]
    for part, pairs in zip(rows, (1, 0)):
        spark.createDataFrame(part, SCHEMAS["chat_actions"]).coalesce(1).write.mode("append").parquet(f"{src}/log")
        stream.pair_questions(spark, f"{src}/log", out).awaitTermination()
        assert stream.current_pairs(spark, out).count() == pairs


def test_late_event_pairs_only_the_periods_around_it_anew(spark):
    """What a batch costs must not grow with all that a user ever did."""
    from tessera.sources.tables import SCHEMAS
    t0 = dt.datetime(2026, 1, 1)
    src, out = tempfile.mkdtemp(prefix="periods-"), tempfile.mkdtemp(prefix="periods-out-")
    # Made-up events for the test: a question every 100 days, each answered 50 days later; then a late event.
    log = [(i, 7, t0 + dt.timedelta(days=50 * i), "answer" if i % 2 else "question: x", "DE") for i in range(8)]
    late = [(9, 7, t0 + dt.timedelta(days=240), "help", "DE")]
    for rows, want, paired in ((log, {(0, 1), (2, 3), (4, 5), (6, 7)}, 8), (late, {(0, 1), (2, 3), (6, 7)}, 2)):
        spark.createDataFrame(rows, SCHEMAS["chat_actions"]).coalesce(1).write.mode("append").parquet(f"{src}/log")
        stream.pair_questions(spark, f"{src}/log", out).awaitTermination()
        assert {(r["question_id"], r["answer_id"]) for r in stream.current_pairs(spark, out).collect()} == want
        spans = spark.read.parquet(f"{out}/spans")
        assert spans.where("paired").where(F.col("batch") == spans.agg(F.max("batch")).first()[0]).count() == paired
