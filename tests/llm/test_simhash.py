import random

import xxhash

from tessera.llm.simhash import drop_near_duplicates, fingerprint_links, near_duplicates, simhash
from tessera.operators.graph import connected_components


def plain(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(values, most=4):
    label = list(range(len(values)))
    for i, x in enumerate(values):
        for j in range(i):
            if (x ^ values[j]).bit_count() <= most and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if v == old else v for v in label]
    return label


def near_texts():
    rnd = random.Random(9)
    texts = []
    for g in range(25):
        base = [rnd.choice("abcdefghijk") + str(rnd.randrange(40)) for _ in range(150)]
        for _ in range(8):
            words = list(base)
            for _ in range(rnd.randrange(4)):
                words[rnd.randrange(150)] = "edit" + str(rnd.randrange(99))
            texts.append(" ".join(words))
    return texts + ["", None, " ", "one", "ONE", "one two", "Ünï two three four"]


def test_groups_match_all_pairs(spark):
    texts = near_texts()
    order = list(range(len(texts)))
    random.Random(1).shuffle(order)
    docs = spark.createDataFrame([(i, texts[i]) for i in order], "doc_id long, text string")
    values = [plain(t) for t in texts]
    assert [simhash(t or "") for t in texts] == values
    want = groups(values)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == want
    kept = sorted(r["doc_id"] for r in drop_near_duplicates(docs).collect())
    assert kept == sorted(set(want))


def test_crowded_segments_give_the_same_groups(spark):
    rnd = random.Random(7)
    values = sorted({rnd.getrandbits(64) for _ in range(30)} | {
        base ^ sum(1 << rnd.randrange(64) for _ in range(rnd.randrange(1, 9))) for base in (5 << 40, 77) for _ in range(150)})
    values = [v for v in values if v < 1 << 63]
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    want = {v: values[g] for v, g in zip(values, groups(values))}
    for joined in (10, 1024):
        found = connected_components(fingerprint_links(distinct, 4, joined)).collect()
        assert {v: v for v in values} | {r["v"]: r["component"] for r in found} == want


def test_odd_rows(odd_docs, no_docs):
    assert near_duplicates(odd_docs).count() == odd_docs.count()
    assert drop_near_duplicates(odd_docs).columns == odd_docs.columns
    kept = [r["doc_id"] for r in drop_near_duplicates(odd_docs).collect()]
    assert kept.count(1000) == 1 and kept.count(None) == 1 and kept.count(1) == 1 and 4 not in kept
    assert near_duplicates(no_docs).count() == 0 and drop_near_duplicates(no_docs).count() == 0
