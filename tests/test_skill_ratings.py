import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import functions as F

from tessera.plans import skill_ratings
from tessera.sources.tables import read_table

SCHEMA = "user_id long, content_id int, content_type_id int, answered_correctly int"


def by_id(df):
    return {(r["kind"], r["id"]): (r["attempts"], r["rating"]) for r in df.collect()}


def test_ratings_minimise_the_penalised_loss(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [(int(u), int(q), 0, int(rng.random() < 1 / (1 + np.exp((q - u) / 4)))) for u, q in rng.integers(0, 12, (400, 2))]
    rows += [(20, q, 0, 1) for q in range(12)] + [(21, q, 0, 1) for q in range(12)] + [(30, 40, 0, 0), (1, 2, 1, -1), (None, 3, 0, 1), (5, None, 0, 1)]
    got = by_id(skill_ratings.learner_skill_ratings_df(spark.createDataFrame(rows, SCHEMA), str(tmp_path)))
    kept = [r for r in rows if r[2] == 0 and None not in r]
    people, questions = sorted({r[0] for r in kept}), sorted({r[1] for r in kept})
    a = np.zeros((len(kept), len(people) + len(questions)))
    for i, (u, q, _, _) in enumerate(kept):
        a[i, people.index(u)], a[i, len(people) + questions.index(q)] = 1, -1
    y, w = np.array([r[3] for r in kept]), np.zeros(a.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-a @ w))
        w -= np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + np.eye(len(w)), a.T @ (p - y) + w)
    keys = [("learner", u) for u in people] + [("question", q) for q in questions]
    assert set(got) == set(keys)
    assert [got[k][1] for k in keys] == pytest.approx(w, abs=1e-3)
    assert got["learner", 20] == got["learner", 21]
    assert sum(n for (kind, _), (n, _) in got.items() if kind == "learner") == len(kept)


def test_ratings_of_the_answer_log_match_a_logistic_regression(spark, sf001, tmp_path):
    answers = read_table(spark, sf001, "quiz_answers")
    got = by_id(skill_ratings.learner_skill_ratings_df(answers, str(tmp_path)))
    rows = answers.where("content_type_id = 0 AND answered_correctly IN (0, 1)").select("user_id", "content_id", F.col("answered_correctly").alias("label"))
    people, questions = ([i for k, i in sorted(got) if k == kind] for kind in ("learner", "question"))
    places = lambda ids, name: spark.createDataFrame(list(zip(ids, range(len(ids)))), f"{name} long, {name}_at int")
    rows = rows.join(places(people, "user_id"), "user_id").join(places(questions, "content_id"), "content_id")
    coded = OneHotEncoder(inputCols=["user_id_at", "content_id_at"], outputCols=["u", "q"], dropLast=False).fit(rows).transform(rows)
    data = VectorAssembler(inputCols=["u", "q"], outputCol="features").transform(coded)
    model = LogisticRegression(regParam=1 / rows.count(), standardization=False, fitIntercept=False, tol=1e-12, maxIter=500).fit(data)
    want = model.coefficients.toArray() * np.repeat([1, -1], [len(people), len(questions)])
    keys = [("learner", u) for u in people] + [("question", q) for q in questions]
    assert np.abs(np.array([got[k][1] for k in keys]) - want).max() < 2e-3


def test_no_attempts(spark, tmp_path):
    assert by_id(skill_ratings.learner_skill_ratings_df(spark.createDataFrame([], SCHEMA), str(tmp_path))) == {}
