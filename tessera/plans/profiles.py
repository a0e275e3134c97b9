"""History of the chat users' profiles: which country and language were valid when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.sequence import with_next_later_time
from tessera.sources.tables import read_table

FIELDS = ("country", "language_code")
#: Stands for an unknown time, before every other.
UNKNOWN = dt.datetime(1, 1, 1)


def user_profile_history_df(users: DataFrame, updates: DataFrame, bucket_unit: str = "month") -> DataFrame:
    """One row per user and longest period in which neither country nor language changes.

    An update sets the fields that it has a value for; of updates at one instant, the larger value counts.
    Before the first one, the registered value holds. The history starts when the user was first seen or
    updated, whichever is earlier, and a user without any time has one row without start.

    Values are carried forward within (user, bucket of time) first, and from one bucket to the next by a
    small table of each bucket's last values. So a user with very many updates is spread over many tasks.
    """
    text = F.lit(None).cast("string")
    changes = updates.select("user_id", F.col("updated_at").alias("at"), *[F.nullif(f, F.lit("")).alias(f) for f in FIELDS],
                             *[text.alias(f"first_{f}") for f in FIELDS])
    registered = users.select("user_id", F.col("first_seen").alias("at"), *[text.alias(f) for f in FIELDS],
                              *[F.col(f).alias(f"first_{f}") for f in FIELDS])
    every = [*FIELDS, *[f"first_{f}" for f in FIELDS]]
    instants = changes.unionByName(registered).withColumn("at", F.coalesce("at", F.lit(UNKNOWN).cast("timestamp_ntz"))) \
        .groupBy("user_id", "at").agg(*[F.max(c).alias(c) for c in every]) \
        .withColumn("bucket", F.date_trunc(bucket_unit, "at"))

    inside = Window.partitionBy("user_id", "bucket").orderBy("at")
    known = F.col("at") > F.lit(UNKNOWN).cast("timestamp_ntz")
    buckets = instants.groupBy("user_id", "bucket").agg(
        F.min(F.when(known, F.col("at"))).alias("start"), *[F.max(f"first_{f}").alias(f"first_{f}") for f in FIELDS],
        *[F.max_by(f, F.when(F.col(f).isNotNull(), F.col("at"))).alias(f) for f in FIELDS])
    user = Window.partitionBy("user_id")
    earlier = user.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select(
        F.col("user_id").alias("owner"), F.col("bucket").alias("owner_bucket"), F.min("start").over(user).alias("start"),
        *[F.coalesce(F.last(f, True).over(earlier), F.max(f"first_{f}").over(user)).alias(f"carried_{f}") for f in FIELDS])

    def value(field: str, rows_back: int):
        return F.coalesce(F.last(field, True).over(inside.rowsBetween(Window.unboundedPreceding, -rows_back)), F.col(f"carried_{field}"))
    rows = instants.join(carried, F.col("user_id").eqNullSafe(F.col("owner")) & (F.col("bucket") == F.col("owner_bucket"))).select(
        "user_id", "at", "start", *[value(f, 0).alias(f) for f in FIELDS], *[value(f, 1).alias(f"before_{f}") for f in FIELDS])
    same = [F.col(f).eqNullSafe(F.col(f"before_{f}")) for f in FIELDS]
    periods = rows.where(F.col("start").isNull() | (F.col("at") == F.col("start")) | ((F.col("at") > F.col("start")) & ~(same[0] & same[1])))
    return with_next_later_time(periods, ["user_id"], "at", "valid_to", bucket_unit).select(
        "user_id", F.when(known, F.col("at")).alias("valid_from"), "valid_to", *FIELDS)


def user_profile_history(spark: SparkSession, root: str) -> DataFrame:
    return user_profile_history_df(read_table(spark, root, "chat_users"), read_table(spark, root, "chat_user_updates"))


# Independent formulation: look both values up at every instant, then merge equal neighbours.
USER_PROFILE_HISTORY_SQL = """
WITH t AS (SELECT user_id, first_seen AS since FROM chat_users UNION SELECT user_id, updated_at FROM chat_user_updates),
c AS (SELECT t.user_id, t.since, arg_max(u.country, (u.updated_at, u.country)) AS v FROM t JOIN chat_user_updates u
      ON u.user_id = t.user_id AND u.updated_at <= t.since AND u.country <> '' GROUP BY 1, 2),
l AS (SELECT t.user_id, t.since, arg_max(u.language_code, (u.updated_at, u.language_code)) AS v FROM t JOIN chat_user_updates u
      ON u.user_id = t.user_id AND u.updated_at <= t.since AND u.language_code <> '' GROUP BY 1, 2),
v AS (SELECT t.user_id, t.since, coalesce(c.v, r.country) AS country, coalesce(l.v, r.language_code) AS language_code
      FROM t LEFT JOIN c USING (user_id, since) LEFT JOIN l USING (user_id, since) LEFT JOIN chat_users r USING (user_id)),
p AS (SELECT *, row_number() OVER w AS n, lag(country) OVER w AS pc, lag(language_code) OVER w AS pl
      FROM v WINDOW w AS (PARTITION BY user_id ORDER BY since))
SELECT user_id, since AS valid_from, lead(since) OVER (PARTITION BY user_id ORDER BY since) AS valid_to, country, language_code
FROM p WHERE n = 1 OR country IS DISTINCT FROM pc OR language_code IS DISTINCT FROM pl
"""
