"""Removal of long passages that an earlier document already has.

A window of ``WINDOW`` consecutive words is removed where the same words also start in a
document with a smaller id. Each window is filed under its anchor, the smallest hash of the
short runs of words in it, so equal windows meet under one anchor wherever they stand.
Neighbouring windows with one anchor form a segment. A text that repeats itself lists each of its
segments once, with every place where it starts. Equal segments are settled by their hashes.
Those that differ under one anchor are sent to shards; each shard builds a compressed word
index and matches its segments against it backwards.

Document order is by doc_id; a null id counts as the largest. A null text has no words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrays import code_points, column_texts, prefix_hash, span_hashes, text_chunks, word_spans
from tessera.llm.fm_index import WordIndex, repeated_intervals
from tessera.session import scratch_path
from tessera.sources.tables import read_table

WINDOW, ANCHOR_WORDS = 50, 8
#: Words that one shard indexes; an anchor with more is settled window by window.
SHARD_WORDS = 400_000

_KEYS = "__id long, __hash long"
_LAST = np.uint64((1 << 32) - 1)


def _word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes, bounds = code_points(texts)
    starts, ends, first = word_spans(codes, bounds)
    return span_hashes(prefix_hash(codes), starts, ends), first


def text_segments(texts: list[str], window: int = WINDOW, anchor: int = ANCHOR_WORDS) -> dict[str, np.ndarray | pa.Array]:
    """Different segments of all texts: text number, first and last word (exclusive), anchor and content hash.

    ``others`` lists the later starts of the same words in the same text; it is null where there are none.
    """
    hashes, first = _word_hashes(texts)
    anchor = min(anchor, window)
    if len(hashes) < window:
        return dict.fromkeys(("text", "start", "stop", "anchor", "content"), np.empty(0, np.int64)) | {
            "others": pa.array([], pa.list_(pa.int64()))}
    prefix = prefix_hash(hashes)
    at = np.arange(len(hashes) - anchor + 1)
    runs = span_hashes(prefix, at, at + anchor)
    least = (runs >> np.uint64(32)) << np.uint64(32) | (_LAST - at.astype(np.uint64))
    width, wanted = 1, window - anchor + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.arange(len(least))
    owner = np.searchsorted(first, starts, "right") - 1
    starts = np.flatnonzero(starts + window <= first[owner + 1])
    chosen = (_LAST - (least[starts] & _LAST)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1)
    new = np.flatnonzero(new)
    begin, stop = starts[new], starts[np.append(new[1:], len(starts)) - 1] + window if len(new) else starts
    owner = owner[begin]
    content = span_hashes(prefix, begin, stop)
    order = np.lexsort((content, owner))  # stable: equal segments of a text stay in the order of their starts
    lead = np.ones(len(order), bool)
    lead[1:] = (owner[order[1:]] != owner[order[:-1]]) | (content[order[1:]] != content[order[:-1]])
    at, later = order[lead], order[~lead]
    ends = np.cumsum(~lead)[np.append(np.flatnonzero(lead)[1:], len(order)) - 1] if len(order) else np.empty(0, np.int64)
    bounds = np.concatenate([[0], ends])
    others = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array((begin - first[owner])[later], pa.int64()),
                                      mask=pa.array(bounds[1:] == bounds[:-1]))
    return {"text": owner[at], "start": (begin - first[owner])[at], "stop": (stop - first[owner])[at],
            "anchor": runs[chosen[new]][at].view(np.int64), "content": content[at].view(np.int64), "others": others}


def _segment_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = column_texts(batch.column(2))
            for a, b in text_chunks(texts):
                found = text_segments(texts[a:b], window)
                rows, others = pa.array(found.pop("text") + a), found.pop("others")
                yield pa.record_batch({"__id": batch.column(0).take(rows), "__hash": batch.column(1).take(rows)}
                                      | {k: pa.array(v, pa.int64()) for k, v in found.items()} | {"others": others})
    return run


def _sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle equal segments in rows sorted by anchor, content and id.

    ``known`` marks segments that an earlier document has. Those of the earliest document are
    returned unmarked, but for an anchor's first row where the anchor has no other content.
    Only one such row is held at a time.
    """
    held, last = None, (None, None, None)  # first content of the anchor; anchor, content and smallest id so far
    for batch in batches:
        anchor, content, ids = (batch.column(i).to_numpy() for i in (4, 5, 0))
        n = len(anchor)
        new_anchor = np.concatenate([[anchor[0] != last[0]], anchor[1:] != anchor[:-1]]) if n else np.empty(0, bool)
        new = new_anchor | np.concatenate([[content[0] != last[1]], content[1:] != content[:-1]]) if n else new_anchor
        at = np.maximum.accumulate(np.where(new, np.arange(n), -1))
        smallest = np.where(at >= 0, ids[at], last[2] if last[2] is not None else 0)
        known = ids > smallest
        group = np.cumsum(new_anchor)
        several = np.bincount(group, weights=new, minlength=n + 1 if n else 1)  # contents of each anchor in this batch
        if held is not None and n and not new_anchor[0]:
            if several[0]:
                yield held
                held = None
        if n and group[-1] and held is not None:
            held = None  # its anchor has no other content
        leads = np.flatnonzero(new_anchor)
        lead_kept = several[group[leads]] > 1
        chosen = ~new_anchor
        chosen[leads[lead_kept]] = True
        if len(leads) and not lead_kept[-1]:
            held = batch.slice(int(leads[-1]), 1).append_column("known", pa.array([False]))
        if chosen.any():
            yield batch.append_column("known", pa.array(known)).filter(pa.array(chosen))
        if n:
            last = (anchor[-1], content[-1], smallest[-1])


def _words_of_segments(window: int, single: bool):
    """Words of the listed segments: whole, or the hash of every window in them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            texts, wanted = column_texts(batch.column(names.index("text"))), batch.column(names.index("__segments")).to_pylist()
            for a, b in text_chunks(texts):
                hashes, first = _word_hashes(texts[a:b])
                rows, starts, anchors, words = [], [], [], []
                prefix = prefix_hash(hashes) if single else None
                for i in range(a, b):
                    own = first[i - a]
                    for s in wanted[i]:
                        if single:
                            for start in s["starts"]:
                                at = np.arange(own + start, own + start + s["length"] - window + 1)
                                rows += [i] * len(at)
                                starts += (at - own).tolist()
                                anchors += span_hashes(prefix, at, at + window).view(np.int64).tolist()
                        else:
                            rows.append(i)
                            starts.append(s["starts"])
                            anchors.append(s["anchor"])
                            words.append(hashes[own + s["starts"][0]:own + s["starts"][0] + s["length"]].tobytes())
                rows = pa.array(rows, pa.int64())
                out = {k: batch.column(names.index(k)).take(rows) for k in ("__id", "__hash")} | {"anchor": pa.array(anchors, pa.int64())}
                yield pa.record_batch(out | ({"start": pa.array(starts, pa.int64())} if single else {
                    "starts": pa.array(starts, pa.list_(pa.int64())), "words": pa.array(words, pa.binary())}))
    return run


def _search_shard(window: int):
    def run(table: pa.Table) -> pa.Table:
        lengths = np.array([len(w) // 8 for w in table.column("words").to_pylist()], np.int64)
        words = np.frombuffer(b"".join(table.column("words").to_pylist()), np.uint64)
        owners = np.unique(table.column("__id").to_numpy(), return_inverse=True)[1]
        query, start, stop = repeated_intervals(WordIndex(words, lengths, owners), words, lengths, owners, window)
        places = table.column("starts").combine_chunks()
        n = places.value_lengths().to_numpy()
        each = np.repeat(np.arange(len(query)), n[query])  # a finding counts at every start of its segment
        nth = np.arange(len(each)) - np.repeat(np.cumsum(n[query]) - n[query], n[query])
        query, start, stop = query[each], start[each], stop[each]
        offset = places.flatten().to_numpy()[(np.cumsum(n) - n)[query] + nth]
        return pa.table({"__id": table.column("__id").take(pa.array(query)), "__hash": table.column("__hash").take(pa.array(query)),
                         "start": pa.array(offset + start, pa.int64()), "stop": pa.array(offset + stop, pa.int64())})
    return run


def with_repeats(docs: DataFrame, window: int = WINDOW, shard_words: int = SHARD_WORDS) -> DataFrame:
    """All rows and columns of ``docs`` with ``__repeats``: the (start, stop) word ranges to remove, or null."""
    spark = docs.sparkSession
    base = docs.withColumns({"__id": F.coalesce("doc_id", F.lit((1 << 63) - 1)), "__hash": F.xxhash64("text")})
    path, parts = scratch_path(spark, "segments"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = f"{_KEYS}, start long, stop long, anchor long, content long, others array<long>"
    base.select("__id", "__hash", "text").mapInArrow(_segment_rows(window), columns) \
        .repartition(parts, "anchor").sortWithinPartitions("anchor", "content", "__id", "__hash", "start") \
        .mapInArrow(_sift, f"{columns}, known boolean").write.parquet(path)
    sifted = spark.read.parquet(path).select(
        "__id", "__hash", "anchor", "known", (F.col("stop") - F.col("start")).alias("length"),
        F.when(F.col("others").isNull(), F.array("start")).otherwise(F.concat(F.array("start"), "others")).alias("starts"))
    repeats = sifted.where("known").select("__id", "__hash", F.explode("starts").alias("start"), "length").select(
        "__id", "__hash", "start", (F.col("start") + F.col("length")).alias("stop"))
    unsettled = sifted.where("not known")
    anchors = unsettled.groupBy("anchor").agg(F.sum("length").alias("n"))
    total, largest = anchors.agg(F.sum("n"), F.max("n")).first()

    def extracted(segments: DataFrame, single: bool) -> DataFrame:
        listed = segments.groupBy("__id", "__hash").agg(F.collect_list(F.struct("starts", "length", "anchor")).alias("__segments"))
        kind = f"{_KEYS}, anchor long, " + ("start long" if single else "starts array<long>, words binary")
        return base.join(listed, ["__id", "__hash"]).mapInArrow(_words_of_segments(window, single), kind)

    if total:
        if largest > shard_words:
            crowded = anchors.where(F.col("n") > shard_words).select("anchor")
            windows = extracted(unsettled.join(crowded, "anchor"), True)
            first = windows.groupBy("anchor").agg(F.min("__id").alias("first_id"), F.max("__id").alias("last_id")).where("first_id < last_id")
            repeats = repeats.unionByName(windows.join(first, "anchor").where("__id > first_id").select(
                "__id", "__hash", "start", (F.col("start") + window).alias("stop")))
            unsettled = unsettled.join(crowded, "anchor", "left_anti")
        shards = -(-total // shard_words)
        repeats = repeats.unionByName(
            extracted(unsettled, False).groupBy(F.pmod("anchor", F.lit(shards)).alias("shard"))
            .applyInArrow(_search_shard(window), f"{_KEYS}, start long, stop long"))
    ranges = repeats.groupBy("__id", "__hash").agg(F.collect_list(F.struct("start", "stop")).alias("__repeats"))
    return base.join(ranges, ["__id", "__hash"], "left").drop("__id", "__hash")


def kept_words(text: str, repeats: list[dict] | None) -> tuple[list[bytes], np.ndarray]:
    """The words of a text, and which of them stay."""
    words = text.encode("utf-8", "surrogatepass").split()
    change = np.zeros(len(words) + 1, np.int64)
    for r in repeats or ():
        change[r["start"]] += 1
        change[r["stop"]] -= 1
    return words, np.cumsum(change[:-1]) == 0


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut from their texts.

    A text without any stays as it is; of others, the kept words are joined by blanks.
    """
    found = with_repeats(docs, window)
    names = docs.columns
    place, last = names.index("text"), len(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, repeats = batch.column(place).to_pylist(), batch.column(last).to_pylist()
            for i, r in enumerate(repeats):
                if r:
                    words, kept = kept_words(texts[i], r)
                    texts[i] = b" ".join(w for w, k in zip(words, kept.tolist()) if k).decode("utf-8", "surrogatepass")
            columns = batch.columns[:last]
            columns[place] = pa.array(texts, pa.string())
            yield pa.record_batch(columns, names)
    return found.select(*(F.col(f"`{c}`") for c in names), "__repeats").mapInArrow(run, docs.schema)


def repeat_statistics(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, words, removed words and a digest of the kept words for each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, digests = [], [], []
            for text, repeats in zip(column_texts(batch.column(1)), batch.column(2).to_pylist()):
                words, kept = kept_words(text, repeats)
                if repeats:
                    words = [w for w, k in zip(words, kept.tolist()) if k]
                counts.append(len(kept))
                removed.append(len(kept) - len(words))
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
            yield pa.record_batch({"doc_id": batch.column(0), "n_words": pa.array(counts, pa.int64()),
                                   "n_removed": pa.array(removed, pa.int64()), "kept_sha256": pa.array(digests, pa.string())})
    return with_repeats(docs.select("doc_id", "text"), window).select("doc_id", "text", "__repeats").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def repeated_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """What removal of repeated passages leaves of every document."""
    return repeat_statistics(read_table(spark, root, "documents"))
