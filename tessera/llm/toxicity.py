"""Toxicity scores for texts whose words may be disguised.

Words can hide behind digits and symbols (l0s3r), spaced or dotted letters (l o s e r) and
repetition (loooser). Such a word is read as a lattice of the letters that each character may
stand for, and a Viterbi search finds the likeliest reading under a character language model
of the corpus. The restored words and their beginnings are then scored with weights learned
from labelled documents.
"""

from __future__ import annotations

import re
import string
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrays import SpanTable, code_points, column_texts, prefix_hash, ragged, span_hashes, text_chunks, word_spans
from tessera.sources.tables import read_table

#: Most labelled documents that the weights are learned from.
TRAINING_DOCUMENTS = 20_000
BUCKETS = 1 << 20
#: What a toxic document still counts for once a feature explains it.
EXPLAINED = 0.4
PREFIXES = range(4, 8)
#: Letters that a character may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
              "!": "i", "|": "il", "+": "t", "*": string.ascii_lowercase}
SEPARATORS = ".-_'/~,"
#: Log-probabilities of the channel: a look-alike, a wildcard, a character that says nothing.
_SWAP, _WILD, _DROP, _SILENT = -0.5, -2.0, -0.3, -6.0
_SYMBOLS = 27  # a word's edge and 26 letters
_LETTERS = string.ascii_lowercase


def plain_word(word: str) -> str:
    """Lower case without accents."""
    word = word.lower()
    if not word.isascii():
        word = "".join(c for c in unicodedata.normalize("NFKD", word) if not unicodedata.combining(c))
    return word


def _letter_table() -> np.ndarray:
    """Number of the plain letter of each code point up to U+024F; 0 for all else."""
    table = np.zeros(0x250, np.int64)
    for c in range(0x250):
        plain = plain_word(chr(c))
        if len(plain) == 1 and plain in _LETTERS:
            table[c] = _LETTERS.index(plain) + 1
    return table


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each letter (or word end) after the three before it, from all texts.

    Every task counts its own letters; no more rows than there are sequences of four
    symbols (27**4) reach the driver.
    """
    size = _SYMBOLS ** 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, counts = _letter_table(), np.zeros(size, np.int64)
        for batch in batches:
            texts = column_texts(batch.column(0))
            for a, b in text_chunks(texts):
                codes = np.frombuffer(("   " + " ".join(texts[a:b]) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
                x = np.where(codes < len(table), table[np.minimum(codes, len(table) - 1)], 0)
                last, third, second, first = x[3:], x[2:-1], x[1:-2], x[:-3]
                second = np.where(third > 0, second, 0)
                first = np.where(second > 0, first, 0)
                grams = ((first * _SYMBOLS + second) * _SYMBOLS + third) * _SYMBOLS + last
                counts += np.bincount(grams[(last > 0) | (third > 0)], minlength=size)
        used = np.flatnonzero(counts)
        yield pa.record_batch({"gram": pa.array(used, pa.int32()), "n": counts[used]})

    found = docs.select("text").mapInArrow(run, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size)
    counts[found.column("gram").to_numpy()] = found.column("n").to_numpy()
    counts = counts.reshape((_SYMBOLS,) * 4)
    likely = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for before in ((0, 1, 2), (0, 1), (0,), ()):  # longer contexts lean on the shorter ones
        n = counts.sum(before) if before else counts
        likely = (n + 5 * likely) / (n.sum(-1, keepdims=True) + 5)
    return np.log(likely).astype(np.float32)


def lattice(word: str) -> list[list[tuple[str, float]]]:
    """For each run of equal characters, the letters it may stand for, with their log-probability."""
    out, i = [], 0
    while i < len(word):
        c, n = word[i], 1
        while i + n < len(word) and word[i + n] == c:
            n += 1
        if c in _LETTERS:
            readings = [(c * n, 0.0)] if n < 3 else [(c, _DROP), (c * 2, _DROP)]
        elif c in LOOKALIKES:
            cost = _WILD if c == "*" else _SWAP
            readings = [(x * k, cost * k) for x in LOOKALIKES[c] for k in {1, min(n, 2)}] + [("", _SILENT)]
        else:
            readings = [("", _DROP if c in SEPARATORS else _SILENT)]
        out.append(readings)
        i += n
    return out


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest letters behind a word, by Viterbi search over its lattice."""
    number = {c: i + 1 for i, c in enumerate(_LETTERS)}
    best = {(0, 0, 0): (0.0, "")}
    for readings in lattice(word):
        after: dict[tuple, tuple[float, str]] = {}
        for state, (score, text) in best.items():
            for letters, cost in readings:
                now, total = state, score + cost
                for c in letters:
                    total += float(model[now][number[c]])
                    now = (now[1], now[2], number[c])
                if now not in after or total > after[now][0]:
                    after[now] = (total, text + letters)
        best = after
    return max((score + float(model[state][0]), text) for state, (score, text) in best.items())[1]


_TRAILING, _LEADING = string.punctuation, "".join(c for c in string.punctuation if c not in "@$")
_DISGUISED = re.compile(r"[a-z].*[^a-z]|[^a-z].*[a-z]|([a-z])\1\1")


def restored_word(word: str, model: np.ndarray) -> str:
    """A word in plain letters, without the punctuation around it."""
    word = plain_word(word).strip(_LEADING).rstrip(_TRAILING)
    return restore(word, model) if _DISGUISED.search(word) else word


def word_features(word: str) -> list[int]:
    """Buckets of a restored word and of its beginnings."""
    data = word.encode("utf-8", "surrogatepass")
    return [zlib.crc32(data) % BUCKETS] * (len(word) > 1) + [zlib.crc32(data[:n], n) % BUCKETS for n in PREFIXES if len(data) >= n]


@dataclass
class WordFeatures:
    """Finds the features of texts; each distinct word is restored once per worker."""
    model: np.ndarray
    wanted: np.ndarray | None = None
    _table: SpanTable = field(default_factory=SpanTable)

    def __post_init__(self):
        self._clear()

    def _clear(self) -> None:
        self._starts, self._lengths, self._found = (np.empty(0, np.int64) for _ in range(3))

    def _chosen(self, features: list[int]) -> list[int]:
        return features if self.wanted is None else [f for f in features if self.wanted[f]]

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, feature) pairs, as two arrays."""
        codes, bounds = code_points(texts)
        starts, ends, first = word_spans(codes, bounds)
        if not len(starts):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        whole = "".join(texts)

        def add(at: np.ndarray) -> None:
            new = [self._chosen(word_features(restored_word(whole[a:b], self.model)))
                   for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            lengths = np.array([len(f) for f in new], np.int64)
            self._starts = np.concatenate([self._starts, len(self._found) + np.cumsum(lengths) - lengths])
            self._lengths = np.concatenate([self._lengths, lengths])
            self._found = np.concatenate([self._found, np.array([x for f in new for x in f], np.int64)])

        rows = self._table.lookup(span_hashes(prefix_hash(codes), starts, ends), add, self._clear)
        owner = np.searchsorted(first, np.arange(len(starts)), "right") - 1
        lengths = self._lengths[rows]
        pairs = [np.repeat(owner, lengths) * BUCKETS + self._found[ragged(self._starts[rows], lengths)]]
        # Letters that stand alone, several in a row, may spell a word from any of them on.
        single = np.zeros(len(starts) + 2, np.int8)
        single[1:-1] = (ends - starts == 1) & (codes[starts] > 32)
        turns = np.flatnonzero(np.diff(single))
        for a, b in zip(turns[::2].tolist(), turns[1::2].tolist()):
            for t in range(owner[a], owner[b - 1] + 1):
                i, j = max(a, first[t]), min(b, first[t + 1])
                if j - i >= 4:
                    spelled = restored_word("".join(whole[k] for k in starts[i:j].tolist()), self.model)
                    features = {f for k in range(max(1, len(spelled) - 3)) for f in self._chosen(word_features(spelled[k:]))}
                    pairs.append(np.array(sorted(features), np.int64) + t * BUCKETS)
        return np.divmod(np.unique(np.concatenate(pairs)), BUCKETS)


@dataclass
class ToxicityModel:
    """Character model, weight of each feature bucket and intercept."""
    characters: np.ndarray
    weights: np.ndarray
    intercept: float

    def __post_init__(self):
        self._features = None

    def scores(self, texts: list[str]) -> np.ndarray:
        if self._features is None:
            self._features = WordFeatures(self.characters, self.weights != 0)
        owner, feature = self._features(texts)
        total = np.bincount(owner, weights=self.weights[feature], minlength=len(texts)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def strengths(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """How far each feature's documents are from the usual ``share`` of toxic ones; 0 unless two in three are toxic."""
    n = toxic + clean
    strength = toxic * np.log(np.maximum(toxic, 1) / np.maximum(n * share, 1e-9)) \
        + clean * np.log(np.maximum(clean, 1) / np.maximum(n * (1 - share), 1e-9))
    return np.where(toxic < 2 * clean, 0, strength)


def choose_features(rows: list[np.ndarray], clean: np.ndarray, share: float, least: float) -> tuple[list[int], int]:
    """Features that mark the toxic documents, and how many of these have none.

    ``rows`` has the features of each toxic document. The strongest feature is taken, its
    documents count for less from then on, and so on, so that words which merely stand in
    copies of a toxic text are not taken too. It ends when none has the strength ``least``.
    """
    weight, chosen, toxic = np.ones(len(rows)), [], np.zeros(len(clean))
    for row in rows:
        toxic[row] += 1
    owner = np.repeat(np.arange(len(rows), dtype=np.int32), [len(row) for row in rows])
    places = np.concatenate([np.empty(0, np.int32), *rows])
    owner, ends = owner[np.argsort(places, kind="stable")], np.cumsum(toxic).astype(np.int64)
    while len(chosen) < len(clean):
        strength = strengths(toxic, clean, share)
        strength[chosen] = 0
        best = int(strength.argmax())
        if strength[best] < least:
            break
        chosen.append(best)
        for i in owner[ends[best - 1] if best else 0:ends[best]].tolist():
            toxic[rows[i]] -= weight[i] * (1 - EXPLAINED)
            weight[i] *= EXPLAINED
    return chosen, int((weight == 1).sum())


def fit_toxicity_model(docs: DataFrame, labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from ``labelled`` (doc_id, toxic): all its rows, or the ``most`` with the smallest id hashes.

    A document's log-odds are the sum of the weights of the features it has. The character
    model counts every text of ``docs``. Every feature stronger than chance would make the
    best of all that are tried can get a weight. Features of exactly the same documents, such
    as the words that only copies of one text have, are a single trial.
    """
    spark = docs.sparkSession
    characters = character_model(docs)
    chosen = labelled.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")) \
        .sort(F.xxhash64("doc_id")).limit(most)
    shared = spark.sparkContext.broadcast(WordFeatures(characters))
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("long"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, toxic = column_texts(batch.column(0)), batch.column(1)
            for a, b in text_chunks(texts):
                owner, feature = shared.value(texts[a:b])
                bounds = np.searchsorted(owner, np.arange(b - a + 1))
                yield pa.record_batch({"label": toxic.slice(a, b - a), "features": pa.ListArray.from_arrays(
                    pa.array(bounds, pa.int32()), pa.array(feature, pa.int32()))})
    rows = marked.mapInArrow(run, "label long, features array<int>").withColumn("row", F.monotonically_increasing_id()).persist()
    try:
        n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
        tried = rows.select("label", F.xxhash64("row").alias("mark"), F.explode("features").alias("feature")).groupBy("feature") \
            .agg(F.sum("label").alias("t"), F.count("*").alias("n"), F.bit_xor("mark").alias("documents")) \
            .where((F.col("t") >= 3) & (F.col("n") < 2 * F.col("t"))).toArrow()
        feature, t, having, documents = (tried.column(c).to_numpy() for c in ("feature", "t", "n", "documents"))
        share, least = toxic / max(n, 1), np.log(20 * max(len(np.unique(documents)), 1))
        strength = strengths(t.astype(float), (having - t).astype(float), share)
        order = np.lexsort((feature, -strength))
        order = order[strength[order] >= least]
        feature, t, clean = feature[order], t[order], (having - t)[order].astype(float)
        marks = spark.createDataFrame(pa.table({"feature": pa.array(feature, pa.int32()), "place": pa.array(np.arange(len(feature)), pa.int32())}))
        held = rows.where("label = 1").select("row", F.explode("features").alias("feature")) \
            .join(F.broadcast(marks), "feature").groupBy("row").agg(F.collect_list("place").alias("places")).sort("row").toArrow()
    finally:
        rows.unpersist()
    places = [part.values.to_numpy()[a:b] for part in held.column("places").chunks
              for a, b in zip(part.offsets.to_numpy()[:-1], part.offsets.to_numpy()[1:])]
    chosen, unexplained = choose_features(places, clean, share, least)
    base = float(np.log((unexplained + toxic - len(places) + 0.5) / (n - toxic + 10)))
    weights = np.zeros(BUCKETS)
    weights[feature[chosen]] = np.log((t[chosen] + 0.5) / (clean[chosen] + 0.5)) - base
    return ToxicityModel(characters, weights, base)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score of each row, 0 to 1; a text without words gets the model's base score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = column_texts(batch.column(1))
            for a, b in text_chunks(texts):
                yield pa.record_batch({"doc_id": batch.column(0).slice(a, b - a), "score": shared.value.scores(texts[a:b])})
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def drop_toxic_documents(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below the threshold, with all their columns."""
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = column_texts(batch.column(place))
            kept = [shared.value.scores(texts[a:b]) < threshold for a, b in text_chunks(texts)]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))
    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by its id, is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    docs = read_table(spark, root, "documents")
    model = fit_toxicity_model(docs, read_table(spark, root, "labels").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))
