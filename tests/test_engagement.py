import pytest

from tessera.plans import engagement, forecast, learning, profiles, quiz, retail
from tests.oracle import assert_same

CASES = [
    ("chat_sessions", engagement.chat_sessions, engagement.CHAT_SESSIONS_SQL),
    ("weekly_retention", engagement.weekly_retention, engagement.WEEKLY_RETENTION_SQL),
    ("frequent_questions", engagement.frequent_questions, engagement.FREQUENT_QUESTIONS_SQL),
    ("user_profile_history", profiles.user_profile_history, profiles.USER_PROFILE_HISTORY_SQL),
    ("product_recommendations", retail.product_recommendations, retail.PRODUCT_RECOMMENDATIONS_SQL),
    ("user_recent_accuracy", learning.user_recent_accuracy, learning.USER_RECENT_ACCURACY_SQL),
    ("lecture_effect", learning.lecture_effect, learning.LECTURE_EFFECT_SQL),
    ("baseline_score_curves", quiz.baseline_score_curves, quiz.BASELINE_SCORE_CURVES_SQL),
    ("products_bought_together", retail.products_bought_together, retail.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("rain_event_study", forecast.rain_event_study, forecast.RAIN_EVENT_STUDY_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql)


def test_a_pause_of_exactly_the_gap_continues_a_session(spark):
    rows = spark.sql("""SELECT 1L AS user_id, timestamp_ntz'2026-03-01 00:29:59.999999' + make_dt_interval(0, 0, m, s) AS timestamp, 'start' AS action
                        FROM VALUES (0, 0), (30, 0), (60, 0.000001), (60, 0.000001) AS t(m, s)""")
    assert sorted(r["event_count"] for r in engagement.chat_sessions_df(rows).collect()) == [2, 2]


def test_recent_accuracy_ignores_an_attempts_own_batch(spark):
    rows = [(i, 7, i // 2, 0, i % 3 % 2) for i in range(100)]  # batches of two
    frame = lambda r: spark.createDataFrame(r, "row_id long, user_id long, timestamp long, content_type_id int, answered_correctly int")
    got = {r["row_id"]: r["rate_10"] for r in learning.user_recent_accuracy_df(frame(rows)).collect()}
    for i in range(100):
        before = [r[4] for r in rows[:i // 2 * 2]][-10:]
        assert got[i] == (pytest.approx(sum(before) / len(before)) if before else None)
    changed = [(*r[:4], 1 - r[4]) if r[0] == 51 else r for r in rows]
    again = {r["row_id"]: r["rate_10"] for r in learning.user_recent_accuracy_df(frame(changed)).collect()}
    assert again[50] == got[50] and again[51] == got[51] and again[52] != got[52]


def test_question_variants_count_as_one(spark):
    # Made-up log: two spellings of one question, a combining accent, an empty question, and an answer delivered twice.
    log = [("question: Wo ist  das Café?", 1, 0), ("answer", 1, 3), ("answer", 1, 3), ("question:  WO ist das CAFÉ? ", 2, 5),
           ("help", 2, 6), ("answer", 2, 7), ("question:", 2, 8), ("Question: no", 2, 9), (None, 3, 1)]
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate(log)], "id long, action string, user_id long, s int").selectExpr(
        "id", "user_id", "action", "timestamp_ntz'2026-03-01 00:00:00' + make_dt_interval(0, 0, 0, s) AS timestamp", "'DE' AS country")
    assert [tuple(r) for r in engagement.frequent_questions_df(rows).collect()] == [
        ("wo ist das café?", 2, 2, 1, 0.5, 3.0), ("", 1, 1, 0, 0.0, None)]


def test_profile_history_keeps_changes_back_and_forth(spark):
    at = lambda month: f"2026-{month:02d}-01 00:00:00"
    users = spark.createDataFrame([(1, "DE", None, at(2)), (2, "FR", "fr", None), (3, None, None, at(5))],
                                  "user_id long, country string, language_code string, t string")
    updates = spark.createDataFrame([(1, "AT", "", at(3)), (1, "DE", None, at(4)), (1, "DE", None, at(4)), (1, "", None, at(1)), (1, "DE", "de", at(6)),
                                     (4, None, "en", at(7)), (3, "IT", "it", at(5)), (3, "CH", None, at(5))],
                                    "user_id long, country string, language_code string, t string")
    history = profiles.user_profile_history_df(users.selectExpr("*", "CAST(t AS timestamp_ntz) AS first_seen"),
                                               updates.selectExpr("*", "CAST(t AS timestamp_ntz) AS updated_at"))
    got = sorted(((r[0], r[1] and r[1].month, r[2] and r[2].month, r[3], r[4]) for r in history.collect()), key=str)
    assert got == [(1, 1, 3, "DE", None), (1, 3, 4, "AT", None), (1, 4, 6, "DE", None), (1, 6, None, "DE", "de"),
                   (2, None, None, "FR", "fr"), (3, 5, None, "IT", "it"), (4, 7, None, None, "en")]


def test_recommendations_skip_what_a_customer_has(spark):
    rows = [(1, 1), (1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 3), (3, 4), (4, 9), (None, 1), (5, None)]
    got = retail.product_recommendations_df(spark.createDataFrame(rows, "customer_id long, product_id int")).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 3, 1.0), (2, 1, 4, 0.707107), (3, 1, 1, 0.5), (3, 2, 2, 0.5)]
