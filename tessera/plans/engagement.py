"""How chat users come back and what they ask: sessions of events, weekly retention of new users, and frequent questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import seconds_between
from tessera.functions.text import nfc_lower
from tessera.plans.chat import CLASSIFY_ACTIONS_SQL, ERROR_PREFIX, QA_PAIRS_SQL, QUESTION_PREFIX, questions_and_answers
from tessera.sources.tables import read_table


def chat_sessions_df(actions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each user: a pause longer than the gap starts a new one.

    Events in one slot as long as the gap always share a session. So they are summed per slot
    first, and only these sums, not the events, are ordered per user.
    """
    a, gap = F.col("action"), gap_minutes * 60_000_000
    micros = F.unix_micros(F.col("timestamp").cast("timestamp"))
    slots = actions.groupBy("user_id", (micros - F.pmod(micros, F.lit(gap))).alias("slot")).agg(
        F.min("timestamp").alias("start"), F.max("timestamp").alias("end"), F.count("*").alias("events"),
        F.count_if(a.startswith(QUESTION_PREFIX)).alias("questions"), F.count_if(a == "answer").alias("answers"),
        F.count_if(a.startswith(ERROR_PREFIX)).alias("errors"))
    by_time = Window.partitionBy("user_id").orderBy("slot")
    pause = seconds_between(F.lag("end").over(by_time), "start")
    numbered = slots.withColumn("opens", F.coalesce((pause > gap_minutes * 60).cast("int"), F.lit(1))) \
        .withColumn("session", F.sum("opens").over(by_time))
    return (numbered.groupBy("user_id", "session")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("events").alias("event_count"),
                 F.sum("questions").alias("questions_count"), F.sum("answers").alias("answers_count"), F.sum("errors").alias("errors_count"))
            .select("user_id", "session_start", "session_end", seconds_between("session_start", "session_end").alias("duration_seconds"),
                    "event_count", "questions_count", "answers_count", "errors_count"))


def chat_sessions(spark: SparkSession, root: str) -> DataFrame:
    return chat_sessions_df(read_table(spark, root, "chat_actions"))


CHAT_SESSIONS_SQL = """
WITH e AS (SELECT *, lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS before FROM chat_actions),
s AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR timestamp > before + INTERVAL 30 MINUTES)
                OVER (PARTITION BY user_id ORDER BY timestamp) AS session FROM e)
SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6 AS duration_seconds, count(*) AS event_count,
       count(*) FILTER (WHERE starts_with(action, 'question:')) AS questions_count,
       count(*) FILTER (WHERE action = 'answer') AS answers_count,
       count(*) FILTER (WHERE starts_with(action, 'error:')) AS errors_count
FROM s GROUP BY user_id, session
"""


def weekly_retention_df(users: DataFrame, actions: DataFrame) -> DataFrame:
    """Active users of each cohort in each week from its first, up to the last week with an event."""
    def monday(column: str):
        return F.date_trunc("week", column).cast("date")

    cohorts = users.select("user_id", monday("first_seen").alias("cohort_week"))
    weeks = actions.select("user_id", monday("timestamp").alias("active_week")).distinct()
    last = weeks.agg(F.max("active_week")).scalar()
    week = (F.datediff("active_week", "cohort_week") / 7).cast("int")
    active = weeks.join(cohorts, "user_id").select("cohort_week", week.alias("week")).where("week >= 0") \
        .groupBy("cohort_week", "week").agg(F.count("*").alias("active"))
    grid = cohorts.groupBy("cohort_week").agg(F.count("*").alias("cohort_size")).where(F.col("cohort_week") <= last) \
        .withColumn("week", F.explode(F.sequence(F.lit(0), (F.datediff(last, "cohort_week") / 7).cast("int"))))
    return grid.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", "week", "cohort_size", F.coalesce("active", F.lit(0)).cast("long").alias("active_users"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retention"))


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    return weekly_retention_df(read_table(spark, root, "chat_users"), read_table(spark, root, "chat_actions"))


WEEKLY_RETENTION_SQL = """
WITH c AS (SELECT user_id, date_trunc('week', first_seen)::DATE AS w0 FROM chat_users),
l AS (SELECT max(date_trunc('week', timestamp))::DATE AS last FROM chat_actions),
g AS (SELECT w0, count(*) AS size, unnest(range(0, 1 + (any_value(last) - w0) // 7)) AS k FROM c, l WHERE w0 <= last GROUP BY w0),
a AS (SELECT c.w0, (date_trunc('week', e.timestamp)::DATE - c.w0) // 7 AS k, count(DISTINCT c.user_id) AS n
      FROM c JOIN chat_actions e USING (user_id) GROUP BY 1, 2)
SELECT g.w0 AS cohort_week, g.k::INTEGER AS week, g.size AS cohort_size, coalesce(a.n, 0) AS active_users,
       coalesce(a.n, 0) / g.size AS retention
FROM g LEFT JOIN a ON a.w0 = g.w0 AND a.k = g.k
"""


def frequent_questions_df(actions: DataFrame) -> DataFrame:
    """How often each question is asked and answered, and how fast; spelling variants of case and white space count as one.

    Counts are taken per question and user first, so a question that everybody asks is spread over all tasks.
    """
    questions, answers = questions_and_answers(actions)
    text = F.trim(F.regexp_replace(nfc_lower(F.col("content")), r"\p{IsWhite_Space}+", " "))
    # All pairs of a question have the same answer time.
    waits = F.when(F.col("answered"), F.unix_micros(F.col("next_time").cast("timestamp")) - F.unix_micros(F.col("timestamp").cast("timestamp")))
    marked = questions.join(answers.select("user_id", "next_time", F.lit(True).alias("answered")).distinct(), ["user_id", "next_time"], "left")
    per_user = marked.groupBy(text.alias("question"), "user_id").agg(
        F.count("*").alias("asked"), F.count("answered").alias("answered"), F.sum(waits).alias("micros"))
    return per_user.groupBy("question").agg(
        F.sum("asked").alias("asked"), F.count("user_id").alias("users"), F.sum("answered").alias("answered"), F.sum("micros").alias("micros")) \
        .select("question", "asked", "users", "answered", (F.col("answered") / F.col("asked")).alias("answer_rate"),
                F.try_divide("micros", F.col("answered") * 1e6).alias("mean_response_seconds")) \
        .orderBy(F.desc("asked"), "question")


def frequent_questions(spark: SparkSession, root: str) -> DataFrame:
    return frequent_questions_df(read_table(spark, root, "chat_actions"))


FREQUENT_QUESTIONS_SQL = f"""
WITH p AS (SELECT question_id AS id, any_value(response_time_seconds) AS s FROM ({QA_PAIRS_SQL}) GROUP BY 1),
q AS (SELECT trim(regexp_replace(lower(nfc_normalize(content)), '[\\s\\x0B\\x85\\p{{Z}}]+', ' ', 'g'), ' ') AS question, user_id, s
      FROM ({CLASSIFY_ACTIONS_SQL}) LEFT JOIN p USING (id) WHERE action_type = 'question')
SELECT question, count(*) AS asked, count(DISTINCT user_id) AS users, count(s) AS answered, count(s) / count(*) AS answer_rate,
       sum(round(s * 1e6)) / nullif(count(s) * 1e6, 0) AS mean_response_seconds FROM q GROUP BY 1
"""
