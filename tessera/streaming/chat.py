"""Structured Streaming jobs over the chat event log.

A source is the table's own path: one Parquet file, or a folder that part files arrive in.
Events go to Spark's own file sink, which stores each batch exactly once; question-answer pairs are stored
by batch, and a replay overwrites its own. Hourly statistics and
the user registry are tables that each batch brings up to date: Spark keeps the running values as state,
and only partitions with changed rows are written anew. The analytics refresh stores each batch's rows in
a folder named by the batch id, which a replay overwrites; readers take the latest.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans import chat
from tessera.session import scratch_path
from tessera.sources.tables import SCHEMAS, read_table, table_path
from tessera.streaming import pairs
from tessera.streaming.upsert import keep_state_on_disk, path_exists, upsert_partitions


def _write_part(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one batch's partial result; a replay replaces it."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def action_stream(spark: SparkSession, source: str, files_per_trigger: int = 64) -> DataFrame:
    """The chat event log at ``source``, a file or a folder of files, as a stream with an explicit schema."""
    source = source.rstrip("/")
    pattern = f"{source[:-1]}[{source[-1]}]"  # a stream takes a plain path for a folder only, a pattern for either
    return spark.readStream.schema(SCHEMAS["chat_actions"]).option("maxFilesPerTrigger", files_per_trigger).parquet(pattern)


def _run(query_builder, checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    w = query_builder.option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=available_now)
    return w.start()


def _to_files(stream: DataFrame, out_dir: str, name: str) -> StreamingQuery:
    """Append a stream's rows to the table ``out_dir/name``, each exactly once."""
    sink = stream.writeStream.format("parquet").option("path", f"{out_dir}/{name}")
    return _run(sink, f"{out_dir}/_checkpoint_{name}")


# --------------------------------------------------------------------------- ingest and user registry

#: Parts of the registry; a batch rewrites those with new users only.
REGISTRY_PARTS = 64


def ingest_actions(spark: SparkSession, source: str, out_dir: str, files_per_trigger: int = 64) -> StreamingQuery:
    """Append events, columns unchanged, to ``out_dir/events``."""
    return _to_files(action_stream(spark, source, files_per_trigger), out_dir, "events")


def _registry_rows(rows: DataFrame, before: bool) -> DataFrame:
    part = F.pmod(F.xxhash64("user_id"), F.lit(REGISTRY_PARTS)).cast("int")
    return rows.select("user_id", "first_seen", F.lit(before).alias("registered_before"), part.alias("part"))


def register_users(spark: SparkSession, source: str, users: DataFrame, out_dir: str, files_per_trigger: int = 64) -> StreamingQuery:
    """Keep the registry ``out_dir/users``: all of ``users``, and whoever the events show for the first time.

    Registered users keep their first_seen; others have their earliest event's time, however late it arrives.
    """
    keep_state_on_disk(spark)
    path = f"{out_dir}/users"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        _registry_rows(users, True).write.mode("overwrite").partitionBy("part").parquet(path)

    def unknown(changed: DataFrame, stored: DataFrame) -> DataFrame:
        settled = stored.select("user_id", "registered_before", F.col("first_seen").alias("stored"))
        return changed.join(settled, (changed.user_id == settled.user_id) & (
            settled.registered_before | (settled.stored == changed.first_seen)), "left_anti")

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(_registry_rows(batch, False), path, ["user_id"], "part", batch_id, unknown)
    firsts = action_stream(spark, source, files_per_trigger).groupBy("user_id").agg(F.min("timestamp").alias("first_seen"))
    return _run(firsts.writeStream.outputMode("update").foreachBatch(handle), f"{out_dir}/_checkpoint_users")


def user_registry(spark: SparkSession, out_dir: str) -> DataFrame:
    """All users with the time they were first seen."""
    return spark.read.parquet(f"{out_dir}/users").drop("part")


def chat_ingest_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the ingest streams over the event log to completion; return the user registry."""
    out_dir, source = out_dir or scratch_path(spark, "chat-ingest"), table_path(root, "chat_actions")
    for stream in (ingest_actions(spark, source, out_dir), register_users(spark, source, read_table(spark, root, "chat_users"), out_dir)):
        stream.awaitTermination()
    return user_registry(spark, out_dir)


CHAT_INGEST_STREAM_SQL = """
SELECT coalesce(u.user_id, a.user_id) AS user_id, coalesce(u.first_seen, a.f) AS first_seen,
       u.user_id IS NOT NULL AS registered_before
FROM chat_users u FULL JOIN (SELECT user_id, min(timestamp) AS f FROM chat_actions GROUP BY user_id) a
  ON u.user_id = a.user_id
"""

# --------------------------------------------------------------------------- hourly statistics


def hourly_stats_stream_to(spark: SparkSession, source: str, out_dir: str, files_per_trigger: int = 64) -> StreamingQuery:
    """Keep the table ``out_dir/hourly_stats`` current; late events count in their own hour."""
    keep_state_on_disk(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch.withColumn("day", F.to_date("hour")), f"{out_dir}/hourly_stats", ["user_id", "hour"], "day", batch_id)
    counts = chat.hourly_action_stats_df(action_stream(spark, source, files_per_trigger))
    return _run(counts.writeStream.outputMode("update").foreachBatch(handle), f"{out_dir}/_checkpoint_hourly")


def current_hourly_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counts per user and hour of all events so far."""
    counts = [f"{c} long" for c in ("action_count", "questions_count", "answers_count", "errors_count")]
    schema = ", ".join(["user_id long", "hour timestamp_ntz", *counts, "day date"])
    path = f"{out_dir}/hourly_stats"
    return (spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)).drop("day")


def hourly_stats_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the hourly statistics stream over the event log to completion."""
    out_dir = out_dir or scratch_path(spark, "hourly-stats")
    hourly_stats_stream_to(spark, table_path(root, "chat_actions"), out_dir).awaitTermination()
    return current_hourly_stats(spark, out_dir)


# --------------------------------------------------------------------------- question/answer pairs


def pair_questions(spark: SparkSession, source: str, out_dir: str, files_per_trigger: int = 64) -> StreamingQuery:
    """Keep the pairs in ``out_dir/pairs`` current."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        pairs.pair_batch(batch, out_dir, batch_id)
    return _run(action_stream(spark, source, files_per_trigger).writeStream.foreachBatch(handle), f"{out_dir}/_checkpoint_pairs")


def current_pairs(spark: SparkSession, out_dir: str) -> DataFrame:
    """The pairs among all events so far."""
    return pairs.standing_pairs(spark, out_dir)


def qa_pairs_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Read the event log as a stream and pair its questions with answers."""
    out_dir = out_dir or scratch_path(spark, "qa-pairs")
    pair_questions(spark, table_path(root, "chat_actions"), out_dir).awaitTermination()
    return current_pairs(spark, out_dir)


# --------------------------------------------------------------------------- analytics refresh


def refresh_once(spark: SparkSession, events: DataFrame, users: DataFrame, target_dir: str, now: dt.datetime,
                 version: int, lookback: dt.timedelta = dt.timedelta(hours=24), since: dt.datetime | None = None) -> DataFrame:
    """Upsert analytics rows of events in ``[now - lookback, now]``, or from ``since`` on if that is earlier.

    Each user's events at their last timestamp before the window are refreshed as well,
    so a question answered inside the window gets its latency however long it waited.

    Versions count up from 0. Each stores only the rows that it refreshed; a replay writes them again.
    """
    start = min(now - lookback, since or now)
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(now).cast("timestamp_ntz")
    in_window = events.filter((F.col("timestamp") >= lo) & (F.col("timestamp") <= hi))
    # A question before the window pairs with the window's first event of its user only
    # if it sits at that user's last timestamp before the window: refresh those rows too.
    active = in_window.select("user_id").distinct()
    last_before = (events.filter(F.col("timestamp") < lo).join(active, "user_id", "left_semi")
                   .groupBy("user_id").agg(F.max("timestamp").alias("__prev")))
    edge = (events.join(last_before, "user_id")
            .filter(F.col("timestamp") == F.col("__prev")).drop("__prev"))
    _write_part(chat.analytics_rows(in_window.unionByName(edge), users), target_dir, version)
    return current_analytics(spark, target_dir)


def current_analytics(spark: SparkSession, target_dir: str) -> DataFrame:
    """The analytics table: of each (user, timestamp, type), the row that was refreshed last."""
    keys, names = ["user_id", "timestamp", "action_type"], chat.ANALYTICS_SCHEMA.fieldNames()
    latest = F.max_by(F.struct(*[c for c in names if c not in keys]), "batch")
    return spark.read.parquet(target_dir).groupBy(*keys).agg(latest.alias("row")).select(*keys, "row.*").select(*names)


def refresh_analytics_stream(spark: SparkSession, source: str, users: DataFrame, out_dir: str,
                             interval: str | None = "300 seconds", lookback: dt.timedelta = dt.timedelta(hours=24),
                             clock=None, files_per_trigger: int = 1000) -> StreamingQuery:
    """Every ``interval``: append new events, then refresh the last ``lookback`` of the table.

    The window reaches back to the earliest new event, so a long stop or a late delivery loses none.
    Without an ``interval``, all waiting events are handled and the stream ends. ``clock`` gives the
    refresh time (UTC wall clock by default). A replay at a later time refreshes the same new events.
    """
    events_dir, target = f"{out_dir}/events", f"{out_dir}/analytics"
    clock = clock or (lambda: dt.datetime.now(dt.UTC).replace(tzinfo=None))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_part(batch, events_dir, batch_id)
        events = spark.read.parquet(events_dir)
        since = events.where(F.col("batch") == batch_id).agg(F.min("timestamp")).first()[0]
        refresh_once(spark, events.drop("batch"), users, target, clock(), batch_id, lookback, since)

    _write_part(spark.createDataFrame([], chat.ANALYTICS_SCHEMA), target, -1)
    return _run(action_stream(spark, source, files_per_trigger).writeStream.foreachBatch(handle),
                f"{out_dir}/_checkpoint_refresh", processing_time=interval)


def refresh_analytics(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the analytics table with all waiting events of the log, and return it."""
    out_dir = out_dir or scratch_path(spark, "chat-analytics")
    refresh_analytics_stream(spark, table_path(root, "chat_actions"), read_table(spark, root, "chat_users"), out_dir, None,
                             clock=lambda: chat.REPORT_NOW).awaitTermination()
    return current_analytics(spark, out_dir + "/analytics")


def monitor_freshness(spark: SparkSession, out_dir: str, poll_seconds: int = 60, iterations: int | None = None,
                      now_fn=None, report=print, sleep=time.sleep) -> None:
    """Poll the hourly statistics every ``poll_seconds`` and report their freshness."""
    now_fn = now_fn or (lambda: dt.datetime.utcnow().replace(microsecond=0))
    done = 0
    while iterations is None or done < iterations:
        report(chat.freshness_df(current_hourly_stats(spark, out_dir), now_fn()).collect())
        done += 1
        if iterations is None or done < iterations:
            sleep(poll_seconds)
