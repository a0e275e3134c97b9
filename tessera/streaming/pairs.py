"""Question-answer pairs of a chat log that arrives as a stream, late events included.

A question pairs with the answers at its user's next event time, which a late event can move forward. Time
is cut into periods of 30 days. A batch of events can only change the pairs of its users' own periods, and of
the last period before each: those are paired anew, as a distributed join that also spreads a very active
user. Tables hold the events, the pairs of each batch, and which periods each batch paired; readers take a
period's pairs from the last batch that did so. A repeated batch replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.chat import qa_pairs_df
from tessera.streaming.upsert import path_exists

PERIOD_DAYS = 30
_SPAN = ["user_id", "period"]


def _period(time: str) -> Column:
    return F.floor(F.unix_date(F.to_date(time)) / PERIOD_DAYS).cast("int")


def _touched_spans(fresh: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Periods of users (user_id, period) to read for the events ``fresh``; ``paired`` marks those to pair anew."""
    spans = fresh.select(*_SPAN, F.lit(True).alias("touched")).distinct()
    if path_exists(fresh.sparkSession, f"{path}/spans"):
        earlier = fresh.sparkSession.read.parquet(f"{path}/spans").where(F.col("batch") < batch_id)
        earlier = earlier.join(spans.select("user_id").distinct(), "user_id", "left_semi")
        spans = spans.unionByName(earlier.select(*_SPAN, F.lit(False).alias("touched")))
    in_time = Window.partitionBy("user_id").orderBy("period")  # a row for each period, not for each event
    return (spans.groupBy(*_SPAN).agg(F.max("touched").alias("touched"))
            .withColumn("paired", F.col("touched") | F.lead("touched", 1, False).over(in_time))
            .withColumn("read", F.col("paired") | F.lag("paired", 1, False).over(in_time))
            .where("read").select(*_SPAN, "paired"))


def pair_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Add a batch of events to the tables below ``path`` and bring the pairs up to date."""
    spark, part = batch.sparkSession, f"batch={batch_id}"
    batch.withColumn("period", _period("timestamp")).write.mode("overwrite").parquet(f"{path}/paired_events/{part}")
    events = spark.read.parquet(f"{path}/paired_events")
    spans = _touched_spans(events.where(F.col("batch") == batch_id), path, batch_id).persist()
    periods = [r[0] for r in spans.select("period").distinct().collect()]  # as many as the calendar has
    near = events.where(F.col("period").isin(periods)).join(spans, _SPAN, "left_semi").drop("period", "batch")
    found = qa_pairs_df(near).withColumn("period", _period("question_time"))
    found.join(spans.where("paired"), _SPAN, "left_semi").write.mode("overwrite").parquet(f"{path}/pairs/{part}")
    spans.write.mode("overwrite").parquet(f"{path}/spans/{part}")  # last: from now on, readers take the new pairs
    spans.unpersist()


def standing_pairs(spark: SparkSession, path: str) -> DataFrame:
    """The pairs among all events so far, with their latency."""
    latest = spark.read.parquet(f"{path}/spans").where("paired").groupBy(*_SPAN).agg(F.max("batch").alias("batch"))
    return spark.read.parquet(f"{path}/pairs").join(latest, [*_SPAN, "batch"], "left_semi").drop("period", "batch")
