"""Quality rules: plain text statistics and a likelihood ratio between trusted and raw text.

Words and pairs of words, split where letters, digits and symbols meet, are hashed into
buckets; a word that repeats one of the two before it also counts in a bucket for repeats. Two multinomials over the buckets are estimated: one from documents that people
marked as good, one from the whole corpus. A document's score is the log-likelihood ratio
of its n-grams, divided by their number. It is kept if the score reaches a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrays import code_points, column_texts, prefix_hash, span_hashes, text_chunks, word_spans
from tessera.llm.bpe import character_classes
from tessera.sources.tables import read_table

BUCKET_BITS = 16
#: Lowest mean log-likelihood ratio of a kept document, and the pseudo-count of each bucket.
THRESHOLD, SMOOTHING = -0.15, 5.0
#: Most documents marked as good that the trusted side is estimated from.
TRUSTED_DOCUMENTS = 50_000
_REPEAT = np.uint64((1 << 64) - 1)
SYMBOLS = "#*$%&|<>"
FEWEST_WORDS, WINDOW_WORDS, MOST_REPEATED_PERCENT = 20, 8, 30


@dataclass
class RatioModel:
    """Log ratio of trusted to raw probability for each bucket."""
    ratios: np.ndarray
    threshold: float = THRESHOLD


def ngram_buckets(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every single piece and pair of neighbours, and the text that each belongs to."""
    if not len(codes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    kind = character_classes()[codes]
    cut = np.ones(len(codes) + 1, bool)
    cut[1:-1] = kind[1:] != kind[:-1]
    cut[bounds] = True
    cut = np.flatnonzero(cut)
    starts, ends = cut[:-1], cut[1:]
    text = kind[starts] != 2  # white space
    starts, ends = starts[text], ends[text]
    single = span_hashes(prefix_hash(codes), starts, ends)
    owner = np.searchsorted(bounds, starts, "right") - 1
    together = owner[1:] == owner[:-1]
    at = np.flatnonzero(together)
    pair = span_hashes(prefix_hash(single), at, at + 2)
    again = np.zeros(len(single), bool)
    for back in (1, 2):
        again[back:] |= (single[back:] == single[:-back]) & (owner[back:] == owner[:-back])
    again &= kind[starts] == 0  # letters
    shift = np.uint64(64 - BUCKET_BITS)
    buckets = np.concatenate([single, pair, np.full(int(again.sum()), _REPEAT)]) >> shift
    return buckets.astype(np.int64), np.concatenate([owner, owner[at], owner[again]])


def bucket_counts(docs: DataFrame, trusted: str = "trusted") -> DataFrame:
    """bucket, raw and trusted n-gram counts over all rows; ``trusted`` names a boolean column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            texts, marked = column_texts(batch.column(0)), np.array(batch.column(1).to_pylist(), bool)
            for a, b in text_chunks(texts):
                buckets, owner = ngram_buckets(*code_points(texts[a:b]))
                raw += np.bincount(buckets, minlength=len(raw))
                good += np.bincount(buckets[marked[a:b][owner]], minlength=len(raw))
        used = np.flatnonzero(raw)
        yield pa.record_batch({"bucket": pa.array(used, pa.int32()), "raw": raw[used], "good": good[used]})
    return docs.select("text", trusted).mapInArrow(run, "bucket int, raw long, good long") \
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good"))


def log_ratios(good: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of trusted over raw probability; a bucket seen rarely stays near 0, its value for no evidence."""
    expected = raw * (good.sum() / max(raw.sum(), 1))
    return np.log((good + SMOOTHING) / (expected + SMOOTHING)).astype(np.float32)


def fit_ratio_model(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                    most_trusted: int = TRUSTED_DOCUMENTS) -> RatioModel:
    """Estimate both multinomials in one pass over all documents.

    Trusted are documents with label quality 1: all of them, or the ``most_trusted`` with the
    smallest id hashes. Their ids, 8 bytes each, are broadcast. The counts that reach the driver
    fill one row per bucket, whatever the size of the corpus.
    """
    good = labels.where("quality = 1").select("doc_id").distinct().sort(F.xxhash64("doc_id")).limit(most_trusted)
    marked = docs.join(F.broadcast(good.withColumn("trusted", F.lit(True))), "doc_id", "left") \
        .select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    counts = np.zeros((2, 1 << BUCKET_BITS))
    for r in bucket_counts(marked).collect():
        counts[:, r["bucket"]] = r["good"], r["raw"]
    return RatioModel(log_ratios(*counts), threshold)


STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, kept boolean, score double")


def repeated_words(hashes: np.ndarray, first: np.ndarray, window: int = WINDOW_WORDS) -> np.ndarray:
    """How many words of each text lie in a window of words that the text has more than once."""
    n = len(hashes)
    at = np.arange(max(0, n - window + 1))
    owner = np.searchsorted(first, at, "right") - 1
    inside = at + window <= first[owner + 1] if len(at) else np.zeros(0, bool)
    at, owner = at[inside], owner[inside]
    keys = span_hashes(prefix_hash(hashes), at, at + window) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at) + 1, bool)
    twice[:-1][order[1:][same]] = True
    twice[:-1][order[:-1][same]] = True
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, at[twice[:-1]], 1)
    np.add.at(change, at[twice[:-1]] + window, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    return np.diff(covered[first])


def _repeated_lines(text: str) -> int:
    lines = text.split("\n")
    if len(set(lines)) == len(lines):
        return 0
    seen, repeated = set(), 0
    for line in lines:
        repeated += line in seen and bool(line.encode("utf-8", "surrogatepass").strip())
        seen.add(line)
    return repeated


def text_statistics(texts: list[str], model: RatioModel) -> dict[str, np.ndarray]:
    """The columns of STATISTICS for each text."""
    codes, bounds = code_points(texts)
    starts, ends, first = word_spans(codes, bounds)
    n_words = np.diff(first)
    symbol = np.isin(codes, [ord(c) for c in SYMBOLS])
    before = lambda values: np.concatenate([[0], np.cumsum(values)])
    repeated = repeated_words(span_hashes(prefix_hash(codes), starts, ends), first)
    buckets, owner = ngram_buckets(codes, bounds)
    total = np.bincount(owner, weights=model.ratios[buckets], minlength=len(texts))
    score = total / np.maximum(np.bincount(owner, minlength=len(texts)), 1)
    failed = (n_words < FEWEST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n_words)
    return {"n_words": n_words, "word_chars": np.diff(before(ends - starts)[first]), "n_symbols": np.diff(before(symbol)[bounds]),
            "n_dup_lines": np.array([_repeated_lines(t) for t in texts], np.int64), "n_repeat_words": repeated,
            "base_failed": failed, "kept": ~failed & (score >= model.threshold), "score": score}


def judge_documents(docs: DataFrame, model: RatioModel) -> DataFrame:
    """doc_id, the statistics, score and verdict of each row; a null text has no words and fails."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = column_texts(batch.column(1))
            for a, b in text_chunks(texts):
                yield pa.record_batch({"doc_id": batch.column(0).slice(a, b - a)} | {
                    k: pa.array(v) for k, v in text_statistics(texts[a:b], shared.value).items()})
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {STATISTICS}")


def keep_good_documents(docs: DataFrame, model: RatioModel) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns."""
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = column_texts(batch.column(place))
            kept = [text_statistics(texts[a:b], shared.value)["kept"] for a, b in text_chunks(texts)]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))
    return docs.mapInArrow(run, docs.schema)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document; trusted text comes from the quality labels."""
    docs = read_table(spark, root, "documents")
    return judge_documents(docs, fit_ratio_model(docs, read_table(spark, root, "labels")))
