import hashlib
import random

import numpy as np
import pytest

from tessera.llm.fm_index import WordIndex, repeated_intervals
from tessera.llm.substrings import remove_repeats, repeat_statistics, with_repeats
from tests.llm.conftest import rows_of


def brute(rows, window):
    """(doc_id, words, removed, digest) by comparing every window."""
    split = [((1 << 63) - 1 if i is None else i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for doc_id, words in split:
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for (given, _), (doc_id, words) in zip(rows, split):
        gone = {j for i in range(len(words) - window + 1) if first[tuple(words[i:i + window])] < doc_id for j in range(i, i + window)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((given, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_index_finds_what_all_windows_find():
    rnd = random.Random(0)
    for _ in range(400):
        size, window = rnd.randint(1, 5), rnd.randint(1, 6)
        base = [rnd.randrange(size) for _ in range(30)]
        spans = [(a, a + rnd.randint(1, 25)) for a in (rnd.randrange(20) for _ in range(rnd.randint(1, 8)))]
        texts = [[x if rnd.random() > 0.1 else rnd.randrange(size + 2) for x in base[a:b]] for a, b in spans]
        owners = np.array([rnd.randrange(5) for _ in texts])
        words, lengths = np.array([x for t in texts for x in t], np.uint64), np.array([len(t) for t in texts])
        found = [set() for _ in texts]
        for q, a, b in zip(*(x.tolist() for x in repeated_intervals(WordIndex(words, lengths, owners), words, lengths, owners, window))):
            found[q] |= set(range(a, b))
        first = {}
        for t, o in zip(texts, owners):
            for i in range(len(t) - window + 1):
                first[tuple(t[i:i + window])] = min(first.get(tuple(t[i:i + window]), o), o)
        assert found == [{j for i in range(len(t) - window + 1) if first[tuple(t[i:i + window])] < o for j in range(i, i + window)}
                         for t, o in zip(texts, owners)]


def test_index_needs_few_steps_where_matches_keep_breaking():
    rnd = random.Random(1)
    texts = [[rnd.choice((1, 1, 1, 2)) for _ in range(90)] for _ in range(60)]
    texts += [t[:30] + [2] + t[31:] for t in texts]
    words, lengths, owners = np.array(texts, np.uint64).ravel(), np.full(120, 90), np.arange(120)
    index, steps = WordIndex(words, lengths, owners), []
    extend = index.extend
    index.extend = lambda *a: steps.append(1) or extend(*a)
    found = [set() for _ in texts]
    for q, a, b in zip(*(x.tolist() for x in repeated_intervals(index, words, lengths, owners, 50))):
        found[q] |= set(range(a, b))
    assert len(steps) <= 150
    assert not any(found[:60]) and all(f >= set(range(31, 90)) for f in found[60:])


@pytest.fixture(scope="module")
def passages(spark):
    """Texts that share a common passage, near copies, exact copies and a text that repeats itself."""
    rnd = random.Random(5)
    word = lambda: rnd.choice("abcdefghijklmnop") + str(rnd.randrange(60))
    text = lambda n: [word() for _ in range(n)]
    common, rows = text(70), []
    for i in range(140):
        words = text(rnd.randint(0, 90)) + (common if i % 3 else common[5:40]) + text(rnd.randint(0, 90))
        rows.append((i, " ".join(words)))
        if i % 10 == 0:
            rows += [(1000 + i, "\n".join(words)), (2000 + i, "  ".join(words[:60] + ["edit"] + words[61:]))]
    rows += [(5000, " ".join(common[:55] * 3)), (5001, " ".join(text(3000))), (None, rows[0][1]), (None, rows[1][1])]
    rnd.shuffle(rows)
    return rows


def test_removal_matches_all_windows(spark, passages, odd_docs):
    docs = spark.createDataFrame(passages, "doc_id long, text string").repartition(5)
    for window in (50, 12):
        assert rows_of(repeat_statistics(docs, window)) == brute(passages, window)
    assert rows_of(repeat_statistics(odd_docs)) == brute([tuple(r) for r in odd_docs.select("doc_id", "text").collect()], 50)


def test_texts_that_repeat_themselves_lose_every_copy(spark):
    """An earlier document has the middle of a passage that a later one holds three times."""
    rnd = random.Random(3)
    text = lambda n: [rnd.choice("abcdefgh") + str(rnd.randrange(90)) for _ in range(n)]
    rows = []
    for i in range(0, 200, 10):
        middle = text(60)
        long = text(60) + middle + text(60)
        rows += [(i, " ".join(text(5) + middle + text(9))), (i + 1, " ".join(long + text(30) + long + text(7) + long)),
                 (None, " ".join(long + text(3))), (None, " ".join(long + long)), (i + 2, "a b c " * (20 + i))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert rows_of(repeat_statistics(docs)) == brute(rows, 50)
    words = lambda df: sorted((str(r["doc_id"]), r["text"], sorted({j for x in r["__repeats"] or () for j in range(x["start"], x["stop"])}))
                              for r in df.collect())
    assert words(with_repeats(docs, 50, 300)) == words(with_repeats(docs, 50))


def test_crowded_anchors_give_the_same(spark, passages):
    docs = spark.createDataFrame(passages, "doc_id long, text string")
    words = lambda df: {(r["doc_id"], r["text"]): {j for x in r["__repeats"] or () for j in range(x["start"], x["stop"])} for r in df.collect()}
    assert words(with_repeats(docs, 50, 600)) == words(with_repeats(docs, 50))


def test_rows_and_columns_stay(spark, odd_docs, no_docs):
    cut = remove_repeats(odd_docs)
    assert cut.columns == odd_docs.columns and cut.count() == odd_docs.count()
    texts = sorted((r["text"] for r in cut.where("doc_id in (25, 28)").collect()), key=len)
    assert texts == ["", "one two three " * 40]
    assert remove_repeats(no_docs).count() == 0
