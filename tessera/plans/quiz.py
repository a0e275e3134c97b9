"""Learning-platform analytics over the answer log (``quiz_answers``) and its catalogues.

Question rows are answer-log rows with ``content_type_id = 0`` matched to
``quiz_questions``; lecture rows carry ``answered_correctly = -1``.  Jobs profile
the log, score a question-difficulty baseline, split learners reproducibly and
derive per-learner features and their collinearity.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.numeric import md5_bucket
from tessera.operators import metrics
from tessera.operators.ranking import cumulative_sums
from tessera.sources.tables import read_table

SEED = 42
ELAPSED = "prior_question_elapsed_time"


def _answers(spark, root):
    return read_table(spark, root, "quiz_answers")


def question_rows(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Question attempts joined to the catalogue (unmatched attempts drop out)."""
    q = questions.select(F.col("question_id").alias("content_id_l"), "part", "correct_answer", "tags", "bundle_id")
    return (answers.filter(F.col("content_type_id") == 0)
            .join(q, F.col("content_id").cast("long") == F.col("content_id_l")).drop("content_id_l"))


def _question_rows(spark, root):
    return question_rows(_answers(spark, root), read_table(spark, root, "quiz_questions"))


_QROWS_SQL = """SELECT a.*, q.part, q.correct_answer, q.tags FROM quiz_answers a
JOIN quiz_questions q ON a.content_id = q.question_id WHERE a.content_type_id = 0"""

# --------------------------------------------------------------------------- per question, part and learner


def question_accuracy_df(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(F.col("content_id").cast("long").alias("question_id"))
            .agg(F.first("part").alias("part"), F.count("*").alias("attempts"),
                 F.count_if(F.col("answered_correctly") == 1).alias("correct_count"))
            .withColumn("correct_rate", F.col("correct_count") / F.col("attempts")))


def question_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return question_accuracy_df(_question_rows(spark, root))


QUESTION_ACCURACY_SQL = f"""
SELECT content_id::BIGINT AS question_id, any_value(part) AS part, count(*) AS attempts,
       count(*) FILTER (WHERE answered_correctly = 1) AS correct_count,
       count(*) FILTER (WHERE answered_correctly = 1) / count(*) AS correct_rate
FROM ({_QROWS_SQL}) GROUP BY content_id
"""


def user_correct_rate_df(answers: DataFrame) -> DataFrame:
    return (answers.filter(F.col("answered_correctly") != -1).groupBy("user_id")
            .agg(F.count("*").alias("answered"), F.avg("answered_correctly").alias("correct_rate")))


def user_correct_rate(spark: SparkSession, root: str) -> DataFrame:
    return user_correct_rate_df(_answers(spark, root))


USER_CORRECT_RATE_SQL = """
SELECT user_id, count(*) AS answered, avg(answered_correctly) AS correct_rate
FROM quiz_answers WHERE answered_correctly <> -1 GROUP BY user_id
"""


def accuracy_by_part_df(rows: DataFrame) -> DataFrame:
    return rows.groupBy("part").agg(F.count("*").alias("attempts"), F.avg("answered_correctly").alias("mean_correct"),
                                    F.stddev_samp("answered_correctly").alias("std_correct"),
                                    F.count_distinct("user_id").alias("users"))


def accuracy_by_part(spark: SparkSession, root: str) -> DataFrame:
    return accuracy_by_part_df(_question_rows(spark, root))


ACCURACY_BY_PART_SQL = f"""
SELECT part, count(*) AS attempts, avg(answered_correctly) AS mean_correct,
       stddev_samp(answered_correctly) AS std_correct, count(DISTINCT user_id) AS users
FROM ({_QROWS_SQL}) GROUP BY part
"""


def explanation_effect_df(answers: DataFrame) -> DataFrame:
    return (answers.filter(F.col("content_type_id") == 0)
            .groupBy(F.col("prior_question_had_explanation").alias("had_explanation"))
            .agg(F.count("*").alias("n"), F.avg("answered_correctly").alias("mean_correct"),
                 F.percentile(F.col(ELAPSED).cast("double"), 0.5).alias("median_elapsed")))


def explanation_effect(spark: SparkSession, root: str) -> DataFrame:
    return explanation_effect_df(_answers(spark, root))


EXPLANATION_EFFECT_SQL = f"""
SELECT prior_question_had_explanation AS had_explanation, count(*) AS n, avg(answered_correctly) AS mean_correct,
       quantile_cont({ELAPSED}::DOUBLE, 0.5) AS median_elapsed
FROM quiz_answers WHERE content_type_id = 0 GROUP BY 1
"""


def answer_modes_df(rows: DataFrame) -> DataFrame:
    counts = rows.groupBy("part", "user_answer").agg(F.count("*").alias("times_chosen"))
    top = counts.groupBy("part").agg(F.max("times_chosen").alias("times_chosen"))
    return counts.join(top, ["part", "times_chosen"]).select("part", "user_answer", "times_chosen")


def answer_modes(spark: SparkSession, root: str) -> DataFrame:
    return answer_modes_df(_question_rows(spark, root))


ANSWER_MODES_SQL = f"""
WITH c AS (SELECT part, user_answer, count(*) AS times_chosen FROM ({_QROWS_SQL}) GROUP BY 1, 2)
SELECT part, user_answer, times_chosen FROM c
WHERE times_chosen = (SELECT max(times_chosen) FROM c c2 WHERE c2.part = c.part)
"""


def binned_mean(df: DataFrame, x: str, y: str, bins: int = 10) -> DataFrame:
    """Mean of ``y`` in equal-width, right-closed bins of ``x``; the minimum goes to bin 1."""
    xs = F.col(x).cast("double")
    valid = df.filter(xs.isNotNull())
    lo = valid.agg(F.min(xs)).scalar()
    hi = valid.agg(F.max(xs)).scalar()
    width = (hi - lo) / bins
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.lit(bins), F.greatest(F.lit(1), F.ceil((xs - lo) / width).cast("int"))))
    return (valid.groupBy(b.alias("bin"))
            .agg(F.count("*").alias("n"), F.avg(F.col(y).cast("double")).alias("mean_correct"))
            .select("bin", (lo + (F.col("bin") - 1) * width).alias("bin_low"), (lo + F.col("bin") * width).alias("bin_high"),
                    "n", "mean_correct"))


def binned_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return binned_mean(_answers(spark, root).filter(F.col("content_type_id") == 0), ELAPSED, "answered_correctly")


BINNED_ACCURACY_SQL = f"""
WITH r AS (SELECT {ELAPSED}::DOUBLE AS x, answered_correctly AS y FROM quiz_answers
           WHERE content_type_id = 0 AND {ELAPSED} IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 10 AS w FROM r),
t AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(10, greatest(1, ceil((x - lo) / w)::INTEGER)) END AS bin, y, lo, w
      FROM r, b)
SELECT bin::INTEGER AS bin, any_value(lo) + (bin - 1) * any_value(w) AS bin_low, any_value(lo) + bin * any_value(w) AS bin_high,
       count(*) AS n, avg(y) AS mean_correct
FROM t GROUP BY bin
"""


def histogram(df: DataFrame, x: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram with left-closed bins, the last closed on both ends; empty bins kept."""
    xs = F.col(x).cast("double")
    valid = df.filter(xs.isNotNull())
    lo = valid.agg(F.min(xs)).scalar()
    hi = valid.agg(F.max(xs)).scalar()
    width = (hi - lo) / bins
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.lit(bins), (F.floor((xs - lo) / width) + 1).cast("int")))
    counts = valid.groupBy(b.alias("bin")).agg(F.count("*").alias("count"))
    spark = df.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (lo + (F.col("bin") - 1) * width).alias("bin_low"), (lo + F.col("bin") * width).alias("bin_high"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def elapsed_histogram(spark: SparkSession, root: str) -> DataFrame:
    return histogram(_answers(spark, root), ELAPSED, 20)


ELAPSED_HISTOGRAM_SQL = f"""
WITH r AS (SELECT {ELAPSED}::DOUBLE AS x FROM quiz_answers WHERE {ELAPSED} IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20 AS w FROM r),
t AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(20, (floor((x - lo) / w) + 1)::INTEGER) END AS bin FROM r, b),
g AS (SELECT range::INTEGER AS bin FROM range(1, 21))
SELECT g.bin, b.lo + (g.bin - 1) * b.w AS bin_low, b.lo + g.bin * b.w AS bin_high,
       (SELECT count(*) FROM t WHERE t.bin = g.bin) AS count
FROM g, b
"""


def tag_frequency_df(questions: DataFrame) -> DataFrame:
    tagged = questions.filter(F.col("tags").isNotNull())
    n = tagged.agg(F.count("*")).scalar()
    tokens = tagged.select(F.explode(F.array_distinct(F.filter(F.split("tags", " "), lambda t: t != ""))).alias("tag"))
    return (tokens.groupBy("tag").agg(F.count("*").alias("questions"))
            .select("tag", "questions", (F.col("questions") / n).alias("share"))
            .orderBy(F.desc("questions"), "tag"))


def tag_frequency(spark: SparkSession, root: str) -> DataFrame:
    return tag_frequency_df(read_table(spark, root, "quiz_questions"))


TAG_FREQUENCY_SQL = """
WITH t AS (SELECT DISTINCT question_id, unnest(string_split(tags, ' ')) AS tag FROM quiz_questions WHERE tags IS NOT NULL)
SELECT tag, count(*) AS questions,
       count(*) / (SELECT count(*) FROM quiz_questions WHERE tags IS NOT NULL) AS share
FROM t WHERE tag <> '' GROUP BY tag ORDER BY questions DESC, tag
"""

# Valid ranges of the coded answer columns.
VALUE_RANGES = {"answered_correctly": (-1, 1), "user_answer": (-1, 3)}


def quiz_profile_df(answers: DataFrame, categorical_limit: int = 10) -> DataFrame:
    cols = answers.columns

    def num(c):
        f = answers.schema[c].dataType
        return F.col(c).cast("int").cast("double") if isinstance(f, T.BooleanType) else F.col(c).cast("double")

    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"nn_{c}"), F.count_distinct(c).alias(f"nd_{c}"),
                 F.min(num(c)).alias(f"mn_{c}"), F.max(num(c)).alias(f"mx_{c}")]
    row = answers.agg(*aggs)
    structs = []
    for c in cols:
        rng = VALUE_RANGES.get(c)
        oor = ((F.col(f"mn_{c}") < rng[0]) | (F.col(f"mx_{c}") > rng[1])) if rng else F.lit(False)
        structs.append(F.struct(F.lit(c).alias("column_name"), F.col(f"nn_{c}").alias("non_null"),
                                F.col(f"nd_{c}").alias("distinct_values"), F.col(f"mn_{c}").alias("min_value"),
                                F.col(f"mx_{c}").alias("max_value"),
                                (F.col(f"nd_{c}") < categorical_limit).alias("is_categorical"),
                                F.coalesce(oor, F.lit(False)).alias("out_of_range")))
    return row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def quiz_profile(spark: SparkSession, root: str) -> DataFrame:
    return quiz_profile_df(_answers(spark, root))


_PROFILE_COLS = ["row_id", "timestamp", "user_id", "content_id", "content_type_id", "task_container_id",
                 "user_answer", "answered_correctly", ELAPSED, "prior_question_had_explanation"]


def _profile_sql(c):
    v = f"{c}::INTEGER::DOUBLE" if c == "prior_question_had_explanation" else f"{c}::DOUBLE"
    rng = VALUE_RANGES.get(c)
    oor = f"coalesce(min({v}) < {rng[0]} OR max({v}) > {rng[1]}, false)" if rng else "false"
    return (f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(DISTINCT {c}) AS distinct_values, "
            f"min({v}) AS min_value, max({v}) AS max_value, count(DISTINCT {c}) < 10 AS is_categorical, "
            f"{oor} AS out_of_range FROM quiz_answers")


QUIZ_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(c) for c in _PROFILE_COLS)

# --------------------------------------------------------------------------- sampling and folds


def user_folds_df(answers: DataFrame, k: int = 5, test_percent: int = 20, seed: int = SEED) -> DataFrame:
    h = md5_bucket("user_id", seed)
    return (answers.select("user_id").distinct()
            .select("user_id", (h % k).cast("int").alias("fold"),
                    F.when(h % 100 < test_percent, "test").otherwise("train").alias("split")))


def user_folds(spark: SparkSession, root: str) -> DataFrame:
    return user_folds_df(_answers(spark, root))


USER_FOLDS_SQL = """
SELECT user_id, (h % 5)::INTEGER AS fold, CASE WHEN h % 100 < 20 THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT user_id, ('0x' || substr(md5('42:' || user_id::VARCHAR), 1, 8))::BIGINT AS h FROM quiz_answers)
"""


def stratified_sample_df(rows: DataFrame, per: str, n: int = 100, seed: int = SEED) -> DataFrame:
    """The ``n`` rows with the smallest hash per group.

    ``row_number() <= n`` over a group lets Spark insert a partial group limit before
    the shuffle, so each task ships at most ``n`` rows per group.
    """
    w = Window.partitionBy(per).orderBy(md5_bucket("row_id", seed), "row_id")
    return rows.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n).drop("__rn")


def stratified_sample_quiz(spark: SparkSession, root: str) -> DataFrame:
    return stratified_sample_df(_question_rows(spark, root), "part").select(
        "row_id", "part", "user_id", "content_id", "answered_correctly")


STRATIFIED_SAMPLE_QUIZ_SQL = f"""
SELECT row_id, part, user_id, content_id, answered_correctly FROM (
  SELECT *, row_number() OVER (PARTITION BY part ORDER BY ('0x' || substr(md5('42:' || row_id::VARCHAR), 1, 8))::BIGINT,
                               row_id) AS rn
  FROM ({_QROWS_SQL})) WHERE rn <= 100
"""


def elapsed_outliers_df(answers: DataFrame, left: float = 3.0, right: float = 3.0) -> DataFrame:
    valid = answers.filter(F.col(ELAPSED).isNotNull())
    z = F.log(F.col(ELAPSED).cast("double") + 1)
    m = valid.agg(F.avg(z)).scalar()
    s = valid.agg(F.stddev_samp(z)).scalar()
    return valid.select("row_id", ELAPSED, ((z < m - left * s) | (z > m + right * s)).alias("is_outlier"))


def elapsed_outliers(spark: SparkSession, root: str) -> DataFrame:
    return elapsed_outliers_df(_answers(spark, root))


ELAPSED_OUTLIERS_SQL = f"""
WITH r AS (SELECT row_id, {ELAPSED}, ln({ELAPSED}::DOUBLE + 1) AS z FROM quiz_answers WHERE {ELAPSED} IS NOT NULL),
s AS (SELECT avg(z) AS m, stddev_samp(z) AS s FROM r)
SELECT row_id, {ELAPSED}, z < m - 3 * s OR z > m + 3 * s AS is_outlier FROM r, s
"""

# --------------------------------------------------------------------------- difficulty baseline


def baseline_scores(rows: DataFrame) -> DataFrame:
    """Question rows scored with their question's correct rate."""
    rates = question_accuracy_df(rows).select(F.col("question_id"), F.col("correct_rate").alias("p"))
    return rows.join(rates, F.col("content_id").cast("long") == F.col("question_id")).select(
        "row_id", F.col("answered_correctly").cast("int").alias("y"), "p")


def _baseline(spark, root):
    return baseline_scores(_question_rows(spark, root))


def baseline_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_auc(_baseline(spark, root), "y", "p")


_SCORED_SQL = f"""SELECT r.row_id, r.answered_correctly AS y, a.correct_rate AS p
FROM ({_QROWS_SQL}) r JOIN ({QUESTION_ACCURACY_SQL}) a ON r.content_id = a.question_id"""

BASELINE_ROC_AUC_SQL = f"""
WITH s AS ({_SCORED_SQL}),
c AS (SELECT p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg FROM s GROUP BY p),
r AS (SELECT p, pos, neg, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc,
       sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg FROM r
"""


def baseline_score_curves(spark: SparkSession, root: str) -> DataFrame:
    return metrics.score_curves(_baseline(spark, root), "y", "p")


BASELINE_SCORE_CURVES_SQL = f"""
WITH c AS (SELECT p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg FROM ({_SCORED_SQL}) GROUP BY p),
r AS (SELECT p, row_number() OVER w AS position, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp FROM c WINDOW w AS (ORDER BY p DESC))
SELECT position, p AS threshold, (tp + fp)::BIGINT AS predicted_positive, tp / nullif((SELECT sum(pos) FROM c), 0) AS true_positive_rate,
       fp / nullif((SELECT sum(neg) FROM c), 0) AS false_positive_rate, tp / (tp + fp) AS precision
FROM r
"""


def baseline_average_precision(spark: SparkSession, root: str) -> DataFrame:
    return metrics.average_precision(_baseline(spark, root), "y", "p")


BASELINE_AVERAGE_PRECISION_SQL = f"""
WITH s AS ({_SCORED_SQL}),
c AS (SELECT p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg FROM s GROUP BY p),
r AS (SELECT p, pos, sum(pos) OVER (ORDER BY p DESC) AS tp, sum(pos + neg) OVER (ORDER BY p DESC) AS pp FROM c)
SELECT CASE WHEN sum(pos) > 0 THEN sum(pos * tp / pp) / sum(pos) END AS average_precision FROM r
"""

SWEEP_THRESHOLDS = [round(0.1 * i, 1) for i in range(1, 10)]


def baseline_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return metrics.threshold_sweep(_baseline(spark, root), "y", "p", SWEEP_THRESHOLDS)


BASELINE_THRESHOLD_SWEEP_SQL = f"""
WITH s AS ({_SCORED_SQL}), t AS (SELECT unnest({SWEEP_THRESHOLDS}) AS threshold)
SELECT t.threshold::DOUBLE AS threshold,
       coalesce(count(*) FILTER (WHERE s.p > t.threshold AND s.y = 1) / nullif(count(*) FILTER (WHERE s.p > t.threshold), 0), 0.0) AS precision,
       coalesce(count(*) FILTER (WHERE s.p > t.threshold AND s.y = 1) / nullif(count(*) FILTER (WHERE s.y = 1), 0), 0.0) AS recall
FROM t, s GROUP BY t.threshold
"""


def baseline_log_loss(spark: SparkSession, root: str) -> DataFrame:
    return metrics.log_loss(_baseline(spark, root), "y", "p")


BASELINE_LOG_LOSS_SQL = f"""
WITH s AS (SELECT y, least(greatest(p, 1e-15), 1 - 1e-15) AS q FROM ({_SCORED_SQL}))
SELECT -avg(y * ln(q) + (1 - y) * ln(1 - q)) AS log_loss, count(*) AS n FROM s
"""


def _predicted(spark, root):
    return _baseline(spark, root).withColumn("pred", (F.col("p") >= 0.5).cast("int"))


def baseline_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_matrix(_predicted(spark, root), "y", "pred")


BASELINE_CONFUSION_MATRIX_SQL = f"""
SELECT y::INTEGER AS actual, (p >= 0.5)::INTEGER AS predicted, count(*) AS n FROM ({_SCORED_SQL}) GROUP BY 1, 2
"""


def baseline_classification_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.classification_report(_predicted(spark, root), "y", "pred", [0, 1])


BASELINE_CLASSIFICATION_REPORT_SQL = f"""
WITH s AS (SELECT y, (p >= 0.5)::INTEGER AS pr FROM ({_SCORED_SQL})),
k AS (SELECT c, count(*) FILTER (WHERE y = c AND pr = c) AS tp, count(*) FILTER (WHERE pr = c) AS pp,
             count(*) FILTER (WHERE y = c) AS ap FROM s, (SELECT unnest([0, 1]) AS c) GROUP BY c),
m AS (SELECT c, coalesce(tp / nullif(pp, 0), 0.0) AS precision, coalesce(tp / nullif(ap, 0), 0.0) AS recall, ap FROM k),
f AS (SELECT c::VARCHAR AS class, precision, recall,
             coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1, ap AS support FROM m),
a AS (SELECT count(*) FILTER (WHERE y = pr) / count(*) AS accuracy, count(*) AS n FROM s)
SELECT class, precision, recall, f1, support, accuracy FROM f, a
UNION ALL
SELECT 'macro', avg(precision), avg(recall), avg(f1), any_value(a.n), any_value(accuracy) FROM f, a
"""

# --------------------------------------------------------------------------- impurity and splits


def impurity_by_part_df(rows: DataFrame, label: str = "answered_correctly") -> DataFrame:
    per_class = rows.groupBy("part", F.col(label).alias("c")).agg(F.count("*").alias("k"))
    classes = per_class.groupBy("part").agg(F.collect_list("k").alias("ks"), F.sum("k").alias("n"))
    overall_classes = rows.groupBy(F.col(label).alias("c")).agg(F.count("*").alias("k")).agg(
        F.collect_list("k").alias("ks"), F.sum("k").alias("n")).select(F.lit(None).cast("tinyint").alias("part"), "ks", "n")

    def scored(df):
        n = F.col("n").cast("double")
        ent = F.aggregate("ks", F.lit(0.0), lambda acc, k: acc - (k / n) * F.log2(k / n))
        gini = F.lit(1.0) - F.aggregate("ks", F.lit(0.0), lambda acc, k: acc + (k / n) * (k / n))
        return df.select("part", F.col("n").cast("long").alias("n"), ent.alias("entropy"), gini.alias("gini"))

    parts = scored(classes)
    total = scored(overall_classes)
    weighted = parts.agg((F.sum(F.col("n") * F.col("entropy")) / F.sum("n")).alias("w")).scalar()
    total = total.withColumn("info_gain", F.col("entropy") - weighted)
    return parts.withColumn("info_gain", F.lit(None).cast("double")).unionByName(total)


def impurity_by_part(spark: SparkSession, root: str) -> DataFrame:
    return impurity_by_part_df(_question_rows(spark, root))


IMPURITY_BY_PART_SQL = f"""
WITH r AS ({_QROWS_SQL}),
k AS (SELECT part, answered_correctly AS c, count(*) AS k FROM r GROUP BY GROUPING SETS ((part, c), (c))),
g AS (SELECT part, sum(k) AS n, -sum(k / t * log2(k / t)) AS entropy, 1 - sum((k / t) ^ 2) AS gini
      FROM (SELECT *, sum(k) OVER (PARTITION BY part) AS t FROM k) GROUP BY part)
SELECT part, n::BIGINT AS n, entropy, gini,
       CASE WHEN part IS NULL THEN entropy - (SELECT sum(n * entropy) / sum(n) FROM g WHERE part IS NOT NULL) END AS info_gain
FROM g
"""


def best_split_df(rows: DataFrame, features: list[str], label: str) -> DataFrame:
    """Best ``x <= t`` split by Gini gain over every distinct value of each feature.

    Counts per (feature, value) feed global running sums per feature, so each
    candidate's left/right class counts come from one pass, not one scan per threshold.
    """
    y = F.col(label).cast("int")
    long = rows.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("fi"), F.lit(f).alias("feature"), F.col(f).cast("double").alias("x"))
        for i, f in enumerate(features)])).alias("f"), y.alias("y")).select("f.*", "y")
    counts = long.groupBy("fi", "feature", "x").agg(F.count("*").alias("n"), F.sum("y").alias("p"))
    N = rows.agg(F.count("*")).scalar()
    P = rows.agg(F.sum(y)).scalar()
    cum = cumulative_sums(counts, "x", ["n", "p"], partition=["fi", "feature"])

    def gini(n, p):
        return F.when(n > 0, 1 - (p / n) ** 2 - ((n - p) / n) ** 2).otherwise(0.0)

    nl, pl = F.col("cum_n").cast("double"), F.col("cum_p").cast("double")
    nr, pr = N - nl, P - pl
    gain = gini(N.cast("double"), P.cast("double")) - (nl * gini(nl, pl) + nr * gini(nr, pr)) / N
    scored = cum.select("fi", "feature", F.col("x").alias("threshold"), gain.alias("gain"))
    best = scored.orderBy(F.desc("gain"), "fi", "threshold").limit(1)
    return best.filter(F.col("gain") > 1e-12).select("feature", "threshold", "gain")


def best_split(spark: SparkSession, root: str) -> DataFrame:
    rows = _answers(spark, root).filter((F.col("content_type_id") == 0) & F.col(ELAPSED).isNotNull())
    return best_split_df(rows, [ELAPSED, "task_container_id"], "answered_correctly")


BEST_SPLIT_SQL = f"""
WITH r AS (SELECT {ELAPSED}::DOUBLE AS f0, task_container_id::DOUBLE AS f1, answered_correctly AS y
           FROM quiz_answers WHERE content_type_id = 0 AND {ELAPSED} IS NOT NULL),
t AS (SELECT count(*)::DOUBLE AS n, sum(y)::DOUBLE AS p FROM r),
l AS (SELECT 0 AS fi, '{ELAPSED}' AS feature, f0 AS x, y FROM r UNION ALL
      SELECT 1, 'task_container_id', f1, y FROM r),
c AS (SELECT fi, feature, x, count(*) AS n, sum(y) AS p FROM l GROUP BY 1, 2, 3),
s AS (SELECT fi, feature, x, sum(n) OVER w AS nl, sum(p) OVER w AS pl FROM c
      WINDOW w AS (PARTITION BY fi ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
g AS (SELECT fi, feature, x AS threshold,
        (1 - (t.p / t.n) ^ 2 - ((t.n - t.p) / t.n) ^ 2)
        - (nl * (1 - (pl / nl) ^ 2 - ((nl - pl) / nl) ^ 2)
           + CASE WHEN t.n - nl > 0 THEN (t.n - nl) * (1 - ((t.p - pl) / (t.n - nl)) ^ 2
                  - ((t.n - nl - t.p + pl) / (t.n - nl)) ^ 2) ELSE 0 END) / t.n AS gain
      FROM s, t)
SELECT feature, threshold, gain FROM (SELECT * FROM g ORDER BY gain DESC, fi, threshold LIMIT 1) WHERE gain > 1e-12
"""

# --------------------------------------------------------------------------- per-learner features

USER_FEATURES = ["n_rows", "correct_rate", "mean_elapsed", "explanation_rate", "lecture_share"]


def user_features(answers: DataFrame) -> DataFrame:
    return answers.groupBy("user_id").agg(
        F.count("*").cast("double").alias("n_rows"),
        F.avg(F.when(F.col("answered_correctly") != -1, F.col("answered_correctly"))).alias("correct_rate"),
        F.avg(F.col(ELAPSED).cast("double")).alias("mean_elapsed"),
        F.avg(F.col("prior_question_had_explanation").cast("int")).alias("explanation_rate"),
        F.avg((F.col("content_type_id") == 1).cast("int")).alias("lecture_share"))


def user_feature_correlations_df(features: DataFrame, names: list[str] = USER_FEATURES) -> DataFrame:
    aggs, structs = [], []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if i >= j:
                continue
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
            aggs += [F.count(xa).alias(f"n_{i}_{j}"), F.covar_samp(xa, xb).alias(f"c_{i}_{j}"),
                     F.stddev_samp(xa).alias(f"sa_{i}_{j}"), F.stddev_samp(xb).alias(f"sb_{i}_{j}")]
    row = features.agg(*aggs)
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if i == j:
                continue
            lo, hi = min(i, j), max(i, j)
            cov = F.col(f"c_{lo}_{hi}")
            den = F.col(f"sa_{lo}_{hi}") * F.col(f"sb_{lo}_{hi}")
            r = F.when(den > 0, cov / den)
            structs.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                                    F.col(f"n_{lo}_{hi}").alias("n_users"), cov.alias("covariance"), r.alias("r")))
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def user_feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    return user_feature_correlations_df(user_features(_answers(spark, root)))


_USER_FEATURES_SQL = f"""SELECT user_id, count(*)::DOUBLE AS n_rows,
  avg(CASE WHEN answered_correctly <> -1 THEN answered_correctly END) AS correct_rate,
  avg({ELAPSED}::DOUBLE) AS mean_elapsed, avg(prior_question_had_explanation::INTEGER) AS explanation_rate,
  avg((content_type_id = 1)::INTEGER) AS lecture_share FROM quiz_answers GROUP BY user_id"""

USER_FEATURE_CORRELATIONS_SQL = f"""
WITH u AS ({_USER_FEATURES_SQL}),
l AS (UNPIVOT u ON {", ".join(USER_FEATURES)} INTO NAME f VALUE v),
p AS (SELECT a.f AS feature_a, b.f AS feature_b, a.v AS x, b.v AS y FROM l a JOIN l b ON a.user_id = b.user_id AND a.f <> b.f)
SELECT feature_a, feature_b, count(*) AS n_users, covar_samp(x, y) AS covariance,
       CASE WHEN stddev_samp(x) * stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS r
FROM p GROUP BY 1, 2
"""


def correlation_matrix(features: DataFrame, names: list[str]) -> tuple[np.ndarray, int]:
    """Pearson correlation matrix of complete rows, from one aggregate (a d×d driver result)."""
    complete = features.dropna(subset=names)
    aggs = [F.count("*").alias("n")]
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if i < j:
                aggs.append(F.covar_samp(a, b).alias(f"c_{i}_{j}"))
        aggs.append(F.var_samp(a).alias(f"v_{i}"))
    row = complete.agg(*aggs).first()
    d = len(names)
    m = np.eye(d)
    for i in range(d):
        for j in range(i + 1, d):
            vi, vj = row[f"v_{i}"], row[f"v_{j}"]
            c = row[f"c_{i}_{j}"]
            m[i, j] = m[j, i] = (c / np.sqrt(vi * vj)) if (vi and vj and c is not None) else np.nan
    return m, int(row["n"])


def user_feature_vif(spark: SparkSession, root: str, threshold: float = 10.0) -> DataFrame:
    corr, _ = correlation_matrix(user_features(_answers(spark, root)), USER_FEATURES)
    rows = []
    if np.isnan(corr).any():
        rank, det, vif = None, None, [None] * len(USER_FEATURES)
    else:
        rank = int(np.linalg.matrix_rank(corr))
        det = float(np.linalg.det(corr))
        vif = list(np.diag(np.linalg.inv(corr))) if rank == len(USER_FEATURES) else [None] * len(USER_FEATURES)
    for f, v in zip(USER_FEATURES, vif):
        rows.append((f, None if v is None else float(v), None if v is None else bool(v > threshold), rank, det))
    schema = "feature string, vif double, is_collinear boolean, rank int, det double"
    return spark.createDataFrame(rows, schema)
