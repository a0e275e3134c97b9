import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm.bpe import BytePairCoder
from tessera.llm.packing import _Bins, pack_documents, pack_lengths, tokenised_pieces
from tessera.llm.token_files import BLOCK, decode_block, encode_block, read_token_files, write_token_files
from tessera.llm.token_ids import encode_documents, vocabulary_path
from tessera.session import scratch_path
from tests.llm.conftest import rows_of

NAMES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@pytest.fixture(scope="module", params=NAMES)
def both(request):
    path = vocabulary_path(request.param)
    return Tokenizer.from_file(path), BytePairCoder(path)


def test_ids_equal_the_library(both):
    library, coder = both
    rnd = random.Random(5)
    texts = ["".join(rnd.choice(" '  \n\tsstrevml!d1A.é́Σ") for _ in range(rnd.randint(0, 40))) for _ in range(2000)]
    texts += ["ab" * 600, "!" * 700, "a" * 100 + "é" * 90, "<|endoftext|>", "x<|endoftext|><|startoftext|> y", "\x1c\x85　z", "日本語 🙂🙂"]
    ids, bounds = coder.encode(texts)
    for i, found in enumerate(library.encode_batch(texts, add_special_tokens=False)):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == found.ids, texts[i]


def test_long_text_is_cut_between_words_only(both):
    library, coder = both
    text = "Some words, it's 1234 of them! " * 50_000
    assert coder.encode([text, "end"])[0].tolist() == library.encode(text, add_special_tokens=False).ids \
        + library.encode("end", add_special_tokens=False).ids


def test_decoded_text_equals_the_library(odd_docs):
    path = vocabulary_path(NAMES[0])
    library = Tokenizer.from_file(path)
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    found = encode_documents(odd_docs, path).collect()
    assert len(found) == odd_docs.count()
    for r in found:
        want = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert r["token_ids"] == want
        assert r["decoded"] == library.decode(want, skip_special_tokens=False)


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=300) | st.lists(st.integers(5, 40), min_size=1, max_size=300))
def test_block_round_trip(ids):
    data = encode_block(np.array(ids, np.uint32))
    assert decode_block(memoryview(data)).tolist() == ids


def test_token_files_give_back_every_document(spark, odd_docs):
    path = vocabulary_path(NAMES[1])
    library = Tokenizer.from_file(path)
    big = spark.createDataFrame([(5000, "words of a long text " * 3 * BLOCK)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(big)
    files = write_token_files(docs, path, scratch_path(spark, "files"))
    start, want = 0, []
    order = lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["text"] is not None, r["text"] or "")
    for r in sorted(docs.collect(), key=order):
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids + [1]
        want.append((r["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = [(r["doc_id"], r["start"], r["n_tokens"], zlib.crc32(r["ids"])) for r in read_token_files(files).collect()]
    assert sorted(got, key=lambda r: r[1]) == want


def test_no_documents(spark, no_docs):
    path = vocabulary_path(NAMES[1])
    assert read_token_files(write_token_files(no_docs, path, scratch_path(spark, "files"))).count() == 0
    assert pack_documents(no_docs, path).count() == 0


def test_pieces_hold_all_ids_and_only_the_first_is_short(odd_docs):
    path = vocabulary_path(NAMES[0])
    library = Tokenizer.from_file(path)
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect() if r["doc_id"] != 1000}
    pieces = {}
    for r in tokenised_pieces(odd_docs, path, capacity=50).collect():
        pieces.setdefault(r["doc_id"], []).append(r)
    for doc_id, text in texts.items():
        own = sorted(pieces[doc_id], key=lambda r: r["piece"])
        ids = library.encode(text, add_special_tokens=False).ids + [0]
        assert [i for r in own for i in np.frombuffer(r["ids"], "<u4").tolist()] == ids
        assert all(r["length"] == 50 for r in own[1:]) and 0 < own[0]["length"] <= 50
        assert [r["start"] for r in own] == [sum(x["length"] for x in own[:i]) for i in range(len(own))]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 40), max_size=120))
def test_bins_are_gapless_and_never_overfull(lengths):
    where, offset = pack_lengths(lengths, 40)
    fill = {}
    for b, at, size in sorted(zip(where, offset, lengths)):
        assert at == fill.get(b, 0)
        fill[b] = at + size
    assert all(f <= 40 for f in fill.values())


def test_local_search_saves_bins():
    rnd = random.Random(2)
    lengths = [rnd.randint(300, 900) for _ in range(3000)]
    plain = _Bins(lengths, 2048)
    plain.best_fit()
    found = len(set(pack_lengths(lengths)[0]))
    assert -(-sum(lengths) // 2048) <= found < len(plain.items) - 10


def test_packed_rows_are_the_pieces(odd_docs):
    path = vocabulary_path(NAMES[0])
    packed = pack_documents(odd_docs, path, capacity=64)
    keys = ["doc_id", "piece", "start", "length"]
    assert rows_of(packed.select(keys)) == rows_of(tokenised_pieces(odd_docs, path, 64).select(keys))
    fill = {}
    for r in sorted(packed.collect(), key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == fill.get(r["sequence_id"], 0)
        fill[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(fill.values()) <= 64
