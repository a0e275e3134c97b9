import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.fingerprints import document_fingerprints, edited_fingerprints, winnow


@settings(max_examples=60, deadline=None)
@given(st.text("ab ", max_size=60), st.integers(1, 6), st.integers(1, 9))
def test_winnow_keeps_the_rightmost_minimum_of_each_window(text, gram, window):
    hashes, positions = winnow(text, gram, window)
    if not text:
        assert not len(hashes)
        return
    gram = min(gram, len(text))
    grams = [text[i:i + gram] for i in range(len(text) - gram + 1)]
    every = {g: int(winnow(g, gram, 1)[0][0]) for g in set(grams)}
    values = [every[g] for g in grams]
    window = min(window, len(values))
    want = sorted({max(j for j in range(i, i + window) if values[j] == min(values[i:i + window]))
                   for i in range(len(values) - window + 1)})
    assert positions.tolist() == want
    assert hashes.tolist() == [values[i] for i in want]


def test_shared_passage_is_always_found():
    rnd = random.Random(3)
    word = lambda n: "".join(rnd.choice("abcdefgh ") for _ in range(n))
    for _ in range(50):
        passage = word(80)
        a, b = winnow(word(200) + passage + word(100))[0], winnow(word(31) + passage)[0]
        assert len(np.intersect1d(a, b))


def brute(rows):
    rows = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    out = []
    for i, (doc_id, text) in enumerate(rows):
        text, other = text or "", rows[(i + 1) % len(rows)][1] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + other[:third]
        sets = [set(winnow(t)[0].tolist()) for t in (text, edited, other)]
        like = [len(sets[0] & s) / len(sets[0] | s) if sets[0] | s else 1.0 for s in sets[1:]]
        out.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), *like))
    return sorted(out, key=str)


def test_edited_fingerprints_match_a_plain_pass(spark, odd_docs):
    many = spark.createDataFrame([(i * i, f"text {i} " * (i % 40)) for i in range(500)], "doc_id long, text string")
    for docs in (odd_docs, many, many.limit(1)):
        got = edited_fingerprints(docs).select("doc_id", "n_chars", "edited_sha256", "near_edited", "near_next")
        assert sorted((tuple(r) for r in got.collect()), key=str) == brute([tuple(r) for r in docs.select("doc_id", "text").collect()])


def test_no_documents(no_docs):
    assert edited_fingerprints(no_docs).count() == 0
    assert document_fingerprints(no_docs).count() == 0


def test_document_fingerprints_keep_positions(odd_docs):
    for r in document_fingerprints(odd_docs).collect():
        assert len(r["hashes"]) == len(r["positions"])


def test_short_texts_match_their_edited_text(spark):
    rnd = random.Random(4)
    rows = [(i, "".join(rnd.choice("abcdefghijklmnop ") for _ in range(30 + i % 130))) for i in range(390)]  # made up for the test
    got = edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.where("near_edited = 0").count() == 0
