import zlib

from tessera.llm.sharding import deal_documents, token_counts
from tessera.llm.token_ids import vocabulary_path

VOCABULARY = vocabulary_path("byte_bpe_50k.json")


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(i, ("hot copy " * 20) if i % 3 == 0 else ("twin " * (i // 7 % 90) + str(i // 2))) for i in range(30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = deal_documents(docs, VOCABULARY, 6).collect()
    assert len(got) == len(rows)
    texts, size, slots, homes = dict(rows), {}, {}, {}
    for r in got:
        text = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
        size[r["shard"]] = size.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        homes.setdefault(text, set()).add(r["shard"])
    assert set(size) == set(range(6))
    assert max(size.values()) <= min(size.values()) * 1.005
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert [t[:3] for t, h in homes.items() if len(h) > 1] == [b"hot"]


def test_odd_rows_all_stay(odd_docs, no_docs):
    got = deal_documents(odd_docs, VOCABULARY, 4).collect()
    assert sorted(str(r["doc_id"]) for r in got) == sorted(str(r["doc_id"]) for r in odd_docs.collect())
    assert deal_documents(no_docs, VOCABULARY, 4).count() == 0


def test_rows_and_tokens_are_even_too(spark):
    docs = spark.createDataFrame([(i, f"{i} " + "word " * (i % 40) if i % 2 else f"{i}" + "x1" * (i % 900)) for i in range(20_000)], "doc_id long, text string")
    tokens = {r["doc_id"]: r["tokens"] for r in token_counts(docs, VOCABULARY).collect()}
    loads = {}
    for r in deal_documents(docs, VOCABULARY, 5).collect():
        loads.setdefault(r["shard"], []).append((r["size"], tokens[r["doc_id"]], 1))
    for parts in zip(*[[sum(x) for x in zip(*rows)] for rows in loads.values()]):
        assert max(parts) <= 1.02 * sum(parts) / 5
