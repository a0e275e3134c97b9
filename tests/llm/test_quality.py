import random

import pytest

from tessera.llm.quality import bucket_counts, fit_ratio_model, judge_documents, keep_good_documents


def plain(text):
    text = text or ""
    words, flat = [], text
    for c in "\t\n\v\f\r":
        flat = flat.replace(c, " ")
    words = [w for w in flat.split(" ") if w]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    lines = text.split("\n")
    repeated = sum(line in lines[:i] and bool(line.strip(" \t\n\v\f\r")) for i, line in enumerate(lines))
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), repeated, len(covered),
            len(words) < 20 or 100 * len(covered) > 30 * len(words))


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up prose, and junk of shouted words and symbols; half of each is labelled."""
    rnd = random.Random(8)
    words = ["".join(rnd.choice("aeioulnrst") for _ in range(rnd.randint(2, 7))) for _ in range(400)]
    rows = []
    for i in range(600):
        text = [rnd.choice(words) for _ in range(rnd.randint(30, 90))]
        if i % 5 == 0:
            text = [w.upper() + "!!" for w in text]
        rows.append((i, " ".join(text), int(i % 5 != 0)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 2], "doc_id long, quality int")
    return docs, labels, {r[0]: bool(r[2]) for r in rows}


def test_statistics_match_a_plain_pass(spark, corpus, odd_docs):
    rnd = random.Random(2)
    rows = [(i, "".join(rnd.choice(["a ", "b ", "c\n", "\n", "d\t", "#|", "ü "]) for _ in range(rnd.randint(0, 120)))) for i in range(300)]
    model = fit_ratio_model(*corpus[:2])
    for docs in (spark.createDataFrame(rows, "doc_id long, text string"), odd_docs):
        got = judge_documents(docs, model).collect()
        want = docs.select("doc_id", "text").collect()
        assert sorted((tuple(r)[:7] for r in got), key=str) == sorted(((r["doc_id"], *plain(r["text"])) for r in want), key=str)


def test_junk_goes_and_prose_stays(corpus):
    docs, labels, good = corpus
    model = fit_ratio_model(docs, labels)
    assert {r["doc_id"]: r["kept"] for r in judge_documents(docs, model).collect()} == good
    kept = keep_good_documents(docs, model)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, g in good.items() if g}


def test_counts_cover_every_text(spark):
    docs = spark.createDataFrame([("a b", True), ("a b", False), (None, None)], "text string, trusted boolean").repartition(2)
    total = bucket_counts(docs).groupBy().sum("raw", "good").first()
    assert tuple(total) == (6, 3)


def test_no_documents(no_docs, corpus):
    model = fit_ratio_model(no_docs, corpus[1])
    assert judge_documents(no_docs, model).count() == 0 and keep_good_documents(no_docs, model).count() == 0


def test_without_labels_only_the_plain_rules_decide(corpus):
    docs, labels, _ = corpus
    model = fit_ratio_model(docs, labels.limit(0))
    assert all(r["kept"] != r["base_failed"] for r in judge_documents(docs, model).collect())
