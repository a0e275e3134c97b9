"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents are placed best fit first, longest first. Then a local search works on the
bins that are not full: it moves a document, exchanges one for one, or two for one, always
so that the sum of squared fills grows, emptiest bin first, until no exchange with it helps.
Bins that run empty this way are saved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrays import column_texts, text_chunks
from tessera.llm.bpe import BytePairCoder
from tessera.llm.token_ids import vocabulary_path
from tessera.session import scratch_path
from tessera.sources.tables import read_table

CAPACITY = 2048
#: Pieces that one task packs; each task leaves at most a few bins partly filled.
GROUP_ROWS = 40_000


def tokenised_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Ids of every document with an end id, whole or, where too long, cut into full pieces.

    Only the first piece of a long document may be shorter. Ids are little-endian unsigned
    32-bit integers. A null text counts as empty and yields the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(BytePairCoder(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = column_texts(batch.column(1))
            for a, b in text_chunks(texts):
                ids, bounds = shared.value.encode(texts[a:b])
                ids = np.insert(ids, bounds[1:], end_id)
                sizes = np.diff(bounds) + 1
                pieces = -(-sizes // capacity)
                owner = np.repeat(np.arange(b - a), pieces)
                number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = sizes - (pieces - 1) * capacity
                start = np.where(number == 0, 0, first[owner] + (number - 1) * capacity)
                length = np.where(number == 0, first[owner], capacity)
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
                data = pa.Array.from_buffers(pa.binary(), len(owner), [
                    None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(ids, np.uint32))])
                yield pa.record_batch({"doc_id": batch.column(0).slice(a, b - a).take(pa.array(owner)),
                                       "piece": pa.array(number, pa.int32()), "start": pa.array(start, pa.int64()),
                                       "length": pa.array(length, pa.int64()), "ids": data})
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


class _Bins:
    """Bins of one task, and an index of the room that each document would leave."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.items: list[list[int]] = []
        self.gap: list[int] = []

    def best_fit(self) -> None:
        """Place documents, longest first, into the bin with the least sufficient room."""
        by_gap: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        open_gaps = 0  # bit g is set while some bin has exactly g tokens of room
        for i in sorted(range(len(self.lengths)), key=lambda i: -self.lengths[i]):
            size = self.lengths[i]
            fitting = open_gaps >> size
            if fitting:
                gap = size + (fitting & -fitting).bit_length() - 1
                b = by_gap[gap].pop()
                if not by_gap[gap]:
                    open_gaps &= ~(1 << gap)
                self.items[b].append(i)
            else:
                b, gap = len(self.items), self.capacity
                self.items.append([i])
                self.gap.append(gap)
            self.gap[b] = gap - size
            by_gap[gap - size].append(b)
            open_gaps |= 1 << (gap - size)

    def local_search(self) -> None:
        """Empty the least filled bins into the others by moves and exchanges."""
        # Where r tokens fit: room[r][back] lists bins, with the document of that length to give back for it
        # (-1: none). Bit sets say which r and which lengths exist.
        room: list[dict[int, list[tuple[int, int]]]] = [{} for _ in range(self.capacity + 1)]
        backs = [0] * (self.capacity + 1)
        rooms = 0

        def enter(b: int) -> None:
            nonlocal rooms
            if self.gap[b]:
                for i in (-1, *self.items[b]):
                    back = self.lengths[i] if i >= 0 else 0
                    r = self.gap[b] + back
                    room[r].setdefault(back, []).append((b, i))
                    backs[r] |= 1 << back
                    rooms |= 1 << r

        def target(source: int, size: int) -> tuple[int, int] | None:
            """The tightest place for ``size`` tokens that gives back fewer and raises the sum of squared fills.

            The fuller of the two bins then gets fuller still: less room is left there than in ``source`` now.
            """
            nonlocal rooms
            fitting = (rooms >> size) & ((1 << self.gap[source]) - 1)
            while fitting:
                r = size + (fitting & -fitting).bit_length() - 1
                smaller = backs[r] & ((1 << size) - 1)
                while smaller:
                    back = (smaller & -smaller).bit_length() - 1
                    places, own, found = room[r][back], [], None
                    while places and not found:
                        b, i = places.pop()
                        if self.gap[b] + back != r or i >= 0 and i not in self.items[b]:
                            continue  # no longer true
                        if b == source:
                            own.append((b, i))
                        else:
                            found = (b, i)
                    places += own
                    if found:
                        places.append(found)
                        return found
                    if not places:
                        backs[r] &= ~(1 << back)
                    smaller &= smaller - 1
                if not backs[r]:
                    rooms &= ~(1 << r)
                fitting &= fitting - 1
            return None

        def parts(source: int) -> dict[int, tuple[int, ...]]:
            """One or two documents of the bin for every size that they can have, single ones and large sizes first."""
            single = {self.lengths[i]: (i,) for i in sorted(self.items[source], key=lambda i: -self.lengths[i])}
            twice = {self.lengths[i]: i for i in self.items[source] if single[self.lengths[i]] != (i,)}
            double = {a + b: (i, j) for a, (i,) in single.items() for b, (j,) in single.items() if a > b}
            double |= {2 * a: (*single[a], i) for a, i in twice.items()}
            return single | {size: double[size] for size in sorted(double, reverse=True) if size not in single}

        order = sorted((b for b in range(len(self.items)) if self.gap[b]), key=lambda b: -self.gap[b])
        for b in order:
            enter(b)
        for source in order:
            moved = True
            while moved and self.items[source]:
                moved = False
                for size, out in parts(source).items():
                    if place := target(source, size):
                        b, back = place
                        for i in out:
                            self.items[source].remove(i)
                            self.items[b].append(i)
                        if back >= 0:
                            self.items[b].remove(back)
                            self.items[source].append(back)
                            size -= self.lengths[back]
                        self.gap[source] += size
                        self.gap[b] -= size
                        enter(b)
                        enter(source)
                        moved = True
                        break


def pack_lengths(lengths: list[int], capacity: int = CAPACITY) -> tuple[list[int], list[int]]:
    """Bin and offset of each length; every bin is filled from 0 without gaps."""
    bins = _Bins(lengths, capacity)
    bins.best_fit()
    bins.local_search()
    where, offset = [0] * len(lengths), [0] * len(lengths)
    for b, items in enumerate(x for x in bins.items if x):
        at = 0
        for i in items:
            where[i], offset[i] = b, at
            at += lengths[i]
    return where, offset


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Add sequence_id and offset to each row, given its ``length`` (1 to ``capacity``).

    Rows are dealt to tasks of about ``group_rows`` rows by a hash; each task packs its own.
    ``pieces`` is read twice and should be a stored table with small columns.
    """
    groups = max(1, round(pieces.count() / group_rows))
    kinds = f"{pieces.schema.simpleString()[7:-1]},sequence_id:bigint,offset:bigint"

    def run(table: pa.Table) -> pa.Table:
        group = table.column("__group")[0].as_py()
        where, offset = pack_lengths(table.column("length").to_pylist(), capacity)
        out = table.drop_columns(["__group"])
        return out.append_column("sequence_id", pa.array(np.array(where, np.int64) + (group << 32))) \
            .append_column("offset", pa.array(offset, pa.int64()))
    return pieces.withColumn("__group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).cast("int")) \
        .groupBy("__group").applyInArrow(run, kinds.replace(",", ", "))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Where every piece of every document goes: sequence and offset, with a checksum of its ids."""
    path = scratch_path(docs.sparkSession, "pieces")
    tokenised_pieces(docs, vocabulary, capacity, end_id) \
        .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).write.parquet(path)
    return pack(docs.sparkSession.read.parquet(path), capacity)


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"), vocabulary_path("byte_bpe_50k.json"))
