"""How learners develop: recent correctness before each attempt, and the effect of lectures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.sequence import with_prior_sums
from tessera.plans import quiz
from tessera.sources.tables import read_table

WEEK_MS = 7 * 24 * 3600 * 1000


def user_recent_accuracy_df(answers: DataFrame, lengths: tuple[int, ...] = (10, 30)) -> DataFrame:
    """Correct rate over the learner's latest earlier attempts, for each of ``lengths``.

    Each attempt gets its place in the learner's history and the correct answers up to there. The
    sum over the latest ``k`` is then a difference of two such totals, found by an equi-join on
    learner and place, so a learner with very many attempts is spread over all tasks.
    """
    attempts = answers.where("content_type_id = 0 AND answered_correctly IN (0, 1)").select(
        "row_id", "user_id", "timestamp", F.lit(1).alias("n"), F.col("answered_correctly").cast("int").alias("c"))
    rows = with_prior_sums(attempts, ["user_id"], "timestamp", ["n", "c"], WEEK_MS)
    batch = Window.partitionBy("user_id", "timestamp").orderBy("row_id").rowsBetween(Window.unboundedPreceding, 0)
    totals = rows.select(F.col("user_id").alias("owner"), (F.col("prior_n") + F.sum("n").over(batch)).alias("place"),
                         (F.col("prior_c") + F.sum("c").over(batch)).alias("total"))
    for k in lengths:
        start = totals.select("owner", (F.col("place") + k).alias("place"), F.col("total").alias(f"total_{k}"))
        rows = rows.join(start, (F.col("user_id") == F.col("owner")) & (F.col("prior_n") == F.col("place")), "left").drop("owner", "place")
    return rows.select("row_id", "user_id", *[
        F.when(F.col("prior_n") > 0, (F.col("prior_c") - F.coalesce(f"total_{k}", F.lit(0))) / F.least("prior_n", F.lit(k))).alias(f"rate_{k}")
        for k in lengths])


def user_recent_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return user_recent_accuracy_df(read_table(spark, root, "quiz_answers"))


USER_RECENT_ACCURACY_SQL = """
WITH a AS (SELECT row_id, user_id, timestamp, answered_correctly AS c,
                  row_number() OVER (PARTITION BY user_id ORDER BY timestamp, row_id) AS rn
           FROM quiz_answers WHERE content_type_id = 0 AND answered_correctly IN (0, 1)),
f AS (SELECT *, min(rn) OVER (PARTITION BY user_id, timestamp) AS lead FROM a)
SELECT f.row_id, f.user_id, avg(a.c) FILTER (WHERE a.rn >= f.lead - 10) AS rate_10, avg(a.c) AS rate_30
FROM f LEFT JOIN a ON a.user_id = f.user_id AND a.rn BETWEEN f.lead - 30 AND f.lead - 1
GROUP BY f.row_id, f.user_id
"""


def lecture_effect_df(answers: DataFrame, questions: DataFrame, lectures: DataFrame) -> DataFrame:
    """Correctness per part before and after each learner's first lecture of it."""
    first = answers.where("content_type_id = 1").join(lectures.select("lecture_id", "part"), F.col("content_id").cast("long") == F.col("lecture_id")) \
        .groupBy("user_id", "part").agg(F.min("timestamp").alias("first_lecture"))
    rows = quiz.question_rows(answers, questions).select("user_id", "part", "timestamp", "answered_correctly")
    sides = rows.join(first, ["user_id", "part"])
    before, after = F.col("timestamp") < F.col("first_lecture"), F.col("timestamp") > F.col("first_lecture")
    rates = sides.groupBy("part").agg(
        F.count_if(before).alias("before"), F.avg(F.when(before, F.col("answered_correctly"))).alias("before_rate"),
        F.count_if(after).alias("after"), F.avg(F.when(after, F.col("answered_correctly"))).alias("after_rate"))
    return first.groupBy("part").agg(F.count("*").alias("learners")).join(rates, "part", "left").select(
        "part", "learners", F.coalesce("before", F.lit(0)).cast("long").alias("before_attempts"), "before_rate",
        F.coalesce("after", F.lit(0)).cast("long").alias("after_attempts"), "after_rate")


def lecture_effect(spark: SparkSession, root: str) -> DataFrame:
    return lecture_effect_df(*(read_table(spark, root, name) for name in ("quiz_answers", "quiz_questions", "quiz_lectures")))


LECTURE_EFFECT_SQL = """
WITH f AS (SELECT a.user_id, l.part, min(a.timestamp) AS t FROM quiz_answers a JOIN quiz_lectures l ON a.content_id = l.lecture_id
           WHERE a.content_type_id = 1 GROUP BY 1, 2),
q AS (SELECT a.user_id, q.part, a.timestamp AS t, a.answered_correctly AS y
      FROM quiz_answers a JOIN quiz_questions q ON a.content_id = q.question_id WHERE a.content_type_id = 0)
SELECT f.part, count(DISTINCT f.user_id) AS learners,
       count(*) FILTER (WHERE q.t < f.t) AS before_attempts, avg(q.y) FILTER (WHERE q.t < f.t) AS before_rate,
       count(*) FILTER (WHERE q.t > f.t) AS after_attempts, avg(q.y) FILTER (WHERE q.t > f.t) AS after_rate
FROM f LEFT JOIN q ON q.user_id = f.user_id AND q.part = f.part GROUP BY f.part
"""
