import random

import pytest

from tessera.llm.toxicity import character_model, drop_toxic_documents, fit_toxicity_model, restored_word, score_toxicity

INSULTS = ["blockhead", "nitwit", "dimwit", "rotter"]  # mild stand-ins, made up for the tests


@pytest.fixture(scope="module")
def trained(spark):
    rnd = random.Random(6)
    words = ["".join(rnd.choice(["ka", "lo", "mi", "ne", "ru", "sta", "pe", "or"]) for _ in range(rnd.randint(1, 4))) for _ in range(300)]
    rows = []
    for i in range(900):
        text = [rnd.choice(words) for _ in range(40)]
        if i % 6 == 0:
            text[rnd.randrange(40)] = rnd.choice(INSULTS)
        rows.append((i, " ".join(text), int(i % 6 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), fit_toxicity_model(docs, docs.where("doc_id % 5 > 0"))


def test_held_out_documents_are_told_apart(trained):
    docs, labels, model = trained
    got = score_toxicity(docs, model).join(labels, "doc_id").where("doc_id % 5 = 0").collect()
    assert len(got) == 180
    assert sum((r["score"] >= 0.5) == bool(r["toxic"]) for r in got) >= 178


def test_disguised_words_are_restored(trained):
    model = trained[2].characters
    for shown, meant in [("n1tw1t", "nitwit"), ("D!mw!t!!", "dimwit"), ("blooockhead", "blockhead"), ("r.o.t.t.e.r", "rotter"),
                         ("bl0ckh3ad", "blockhead"), ("(lomi),", "lomi"), ("Stá", "sta")]:
        assert restored_word(shown, model) == meant


def test_disguised_documents_are_caught_and_clean_ones_left(trained):
    model = trained[2]
    scores = model.scores(["kalo mi n1tw1t ne", "sta d i m w i t pe", "lomi bloooockhead", "kalo mi ne sta", "", "o o o o o o", "12 + 34 = 46"])
    assert (scores[:3] > 0.5).all() and (scores[3:] < 0.5).all()


def test_odd_rows_and_empty_tables(trained, odd_docs, no_docs):
    docs, labels, model = trained
    assert score_toxicity(odd_docs, model).count() == odd_docs.count()
    kept = drop_toxic_documents(odd_docs, model)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    assert score_toxicity(no_docs, model).count() == 0 and drop_toxic_documents(no_docs, model).count() == 0
    unlearned = fit_toxicity_model(no_docs, labels.limit(0))
    assert all(0 <= r["score"] < 0.5 for r in score_toxicity(odd_docs, unlearned).collect())
    assert character_model(no_docs).shape == (27,) * 4


def test_copies_of_a_long_toxic_text_hide_no_other_words(spark):
    rnd = random.Random(8)
    word = lambda: "".join(rnd.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(9))
    usual, long_text = [word() for _ in range(200)], " ".join(word() for _ in range(2500))  # made up for the test
    rows = []
    for i in range(900):
        text = [rnd.choice(usual) for _ in range(20)]
        if i % 10 == 0:
            text[3] = INSULTS[i // 10 % 4]
        rows.append((i, long_text if i % 10 == 1 else " ".join(text), int(i % 10 < 2)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = fit_toxicity_model(docs, docs).scores([*(f"{usual[0]} {x}" for x in INSULTS), long_text, " ".join(usual)])
    assert (scores[:5] > 0.5).all() and scores[5] < 0.5
