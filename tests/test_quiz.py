import numpy as np
import pytest

from tessera.plans import quiz
from tests.oracle import assert_same, duck

CASES = [
    ("question_accuracy", quiz.question_accuracy, quiz.QUESTION_ACCURACY_SQL),
    ("user_correct_rate", quiz.user_correct_rate, quiz.USER_CORRECT_RATE_SQL),
    ("accuracy_by_part", quiz.accuracy_by_part, quiz.ACCURACY_BY_PART_SQL),
    ("explanation_effect", quiz.explanation_effect, quiz.EXPLANATION_EFFECT_SQL),
    ("answer_modes", quiz.answer_modes, quiz.ANSWER_MODES_SQL),
    ("binned_accuracy", quiz.binned_accuracy, quiz.BINNED_ACCURACY_SQL),
    ("elapsed_histogram", quiz.elapsed_histogram, quiz.ELAPSED_HISTOGRAM_SQL),
    ("tag_frequency", quiz.tag_frequency, quiz.TAG_FREQUENCY_SQL),
    ("quiz_profile", quiz.quiz_profile, quiz.QUIZ_PROFILE_SQL),
    ("user_folds", quiz.user_folds, quiz.USER_FOLDS_SQL),
    ("stratified_sample_quiz", quiz.stratified_sample_quiz, quiz.STRATIFIED_SAMPLE_QUIZ_SQL),
    ("elapsed_outliers", quiz.elapsed_outliers, quiz.ELAPSED_OUTLIERS_SQL),
    ("baseline_roc_auc", quiz.baseline_roc_auc, quiz.BASELINE_ROC_AUC_SQL),
    ("baseline_average_precision", quiz.baseline_average_precision, quiz.BASELINE_AVERAGE_PRECISION_SQL),
    ("baseline_threshold_sweep", quiz.baseline_threshold_sweep, quiz.BASELINE_THRESHOLD_SWEEP_SQL),
    ("baseline_log_loss", quiz.baseline_log_loss, quiz.BASELINE_LOG_LOSS_SQL),
    ("baseline_confusion_matrix", quiz.baseline_confusion_matrix, quiz.BASELINE_CONFUSION_MATRIX_SQL),
    ("baseline_classification_report", quiz.baseline_classification_report,
     quiz.BASELINE_CLASSIFICATION_REPORT_SQL),
    ("impurity_by_part", quiz.impurity_by_part, quiz.IMPURITY_BY_PART_SQL),
    ("best_split", quiz.best_split, quiz.BEST_SPLIT_SQL),
    ("user_feature_correlations", quiz.user_feature_correlations, quiz.USER_FEATURE_CORRELATIONS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quiz_matches_sql(spark, request, which, name, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql)


def test_vif_matches_numpy(spark, sf001):
    con = duck(sf001)
    rows = con.execute(quiz._USER_FEATURES_SQL).fetchall()
    a = np.array([r[1:] for r in rows if all(v is not None for v in r[1:])], dtype=float)
    corr = np.corrcoef(a, rowvar=False)
    want = np.diag(np.linalg.inv(corr))
    got = {r["feature"]: r for r in quiz.user_feature_vif(spark, sf001).collect()}
    assert np.allclose([got[f]["vif"] for f in quiz.USER_FEATURES], want, rtol=1e-6)
    assert got["n_rows"]["rank"] == np.linalg.matrix_rank(corr)
    assert np.isclose(got["n_rows"]["det"], np.linalg.det(corr), rtol=1e-6)


def test_impurity_golden_values(spark):
    rows = spark.createDataFrame([(1, 5), (1, 5), (1, 2), (1, 1)], "part tinyint, answered_correctly int")
    r = {x["part"]: x for x in quiz.impurity_by_part_df(rows).collect()}
    assert r[1]["entropy"] == pytest.approx(1.5) and r[1]["gini"] == pytest.approx(0.625)


def test_best_split_golden(spark):
    x = [[2, 3], [1, 4], [2, 6], [3, 3], [2, 5], [1, 6]]
    y = [0, 0, 1, 1, 1, 0]
    df = spark.createDataFrame([(float(a), float(b), c) for (a, b), c in zip(x, y)], "f0 double, f1 double, y int")
    best = quiz.best_split_df(df, ["f0", "f1"], "y").first()
    assert best["feature"] == "f0" and best["threshold"] == 1.0
    const = spark.createDataFrame([(1.0, 1.0, 1)] * 4, "f0 double, f1 double, y int")
    assert quiz.best_split_df(const, ["f0", "f1"], "y").count() == 0
