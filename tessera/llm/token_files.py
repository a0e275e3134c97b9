"""Write token ids to compact binary files and read them back.

A file holds blocks of ids, packed as patched frames of reference: the block's minimum is
subtracted, the rest is packed at the width that suits most of its values, and the high
bits of the few larger ones stand in an exception list. After the blocks come the start
of each block and the length of each document, so that any document can be found without
reading the blocks before it.

Layout, all little-endian: blocks; int64 block starts; int64 document ids (the lowest
int64 for null); int64 document lengths; int64 counts of blocks and documents. A block is
int64 minimum, width, number of values and number of exceptions; the packed words; the
uint16 exception positions; their uint32 high bits.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrays import column_texts, text_chunks
from tessera.llm.bpe import BytePairCoder
from tessera.llm.token_ids import vocabulary_path
from tessera.session import scratch_path
from tessera.sources.tables import read_table

BLOCK = 4096
#: Share of a block's values that fit the packed width.
FITTING = 0.95
_NULL_ID = -(1 << 63)


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Values below 2**width, 64 to a row, as ``width`` 64-bit words a row."""
    rows = values.astype(np.uint64).reshape(-1, 64)
    words = np.zeros((len(rows), width), np.uint64)
    for i in range(64 if width else 0):
        word, shift = divmod(i * width, 64)
        words[:, word] |= rows[:, i] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= rows[:, i] >> np.uint64(64 - shift)
    return words


def unpack_bits(words: np.ndarray, width: int) -> np.ndarray:
    """The values that ``pack_bits`` packed."""
    words = words.reshape(-1, max(width, 1))
    values = np.zeros((len(words), 64), np.uint64)
    for i in range(64 if width else 0):
        word, shift = divmod(i * width, 64)
        values[:, i] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            values[:, i] |= words[:, word + 1] << np.uint64(64 - shift)
    return (values & np.uint64((1 << width) - 1)).ravel()


def encode_block(ids: np.ndarray) -> bytes:
    """One block of at most BLOCK ids."""
    least = int(ids.min())
    rest = (ids.astype(np.int64) - least).astype(np.uint64)
    width = int(np.partition(rest, k := int((len(rest) - 1) * FITTING))[k]).bit_length()
    above = np.flatnonzero(rest >> np.uint64(width))
    low = np.zeros(-(-len(rest) // 64) * 64, np.uint64)
    low[:len(rest)] = rest & np.uint64((1 << width) - 1)
    packed = pack_bits(low, width).tobytes() if width else b""
    return (np.array([least, width, len(rest), len(above)], "<i8").tobytes() + packed
            + above.astype("<u2").tobytes() + (rest[above] >> np.uint64(width)).astype("<u4").tobytes())


def decode_block(data: memoryview) -> np.ndarray:
    """Ids of the block that starts ``data``."""
    least, width, count, outliers = np.frombuffer(data, "<i8", 4).tolist()
    words = -(-count // 64) * width
    at = 32 + 8 * words
    rest = unpack_bits(np.frombuffer(data, "<u8", words, 32), width)[:count] if width else np.zeros(count, np.uint64)
    places = np.frombuffer(data, "<u2", outliers, at)
    rest[places] |= np.frombuffer(data, "<u4", outliers, at + 2 * outliers).astype(np.uint64) << np.uint64(width)
    return (rest.astype(np.int64) + least).astype(np.uint32)


class TokenFileWriter:
    """Writes one file; keeps less than one block of ids, and two numbers a document, in memory."""

    def __init__(self, sink):
        self.sink, self.size = sink, 0
        self.held = np.empty(0, np.uint32)
        self.starts: list[int] = []
        self.doc_ids: list[np.ndarray] = []
        self.lengths: list[np.ndarray] = []

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.doc_ids.append(doc_ids)
        self.lengths.append(lengths)
        ids = np.concatenate([self.held, ids.astype(np.uint32)])
        whole = len(ids) // BLOCK * BLOCK
        for i in range(0, whole, BLOCK):
            self._write(ids[i:i + BLOCK])
        self.held = ids[whole:]

    def _write(self, ids: np.ndarray) -> None:
        data = encode_block(ids)
        self.starts.append(self.size)
        self.size += self.sink.write(data)

    def finish(self) -> tuple[int, int]:
        """Write the index; returns how many documents and ids the file has."""
        if len(self.held):
            self._write(self.held)
        doc_ids, lengths = np.concatenate(self.doc_ids), np.concatenate(self.lengths)
        for part in (self.starts, doc_ids, lengths, [len(self.starts), len(doc_ids)]):
            self.sink.write(np.asarray(part, "<i8").tobytes())
        return len(doc_ids), int(lengths.sum())


def read_token_file(source) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, lengths and token ids of the documents of an open file, in runs of whole documents."""
    size = source.size()
    source.seek(size - 16)
    blocks, docs = np.frombuffer(source.read(16), "<i8").tolist()
    index = size - 16 - 8 * (blocks + 2 * docs)
    source.seek(index)
    table = np.frombuffer(source.read(8 * (blocks + 2 * docs)), "<i8")
    starts, doc_ids, lengths = np.append(table[:blocks], index), table[blocks:blocks + docs], table[blocks + docs:]
    ends, done, held = np.cumsum(lengths), 0, np.empty(0, np.uint32)
    for first in range(0, max(blocks, 1), 256):
        last = min(first + 256, blocks)
        source.seek(int(starts[first]))
        data = memoryview(source.read(int(starts[last] - starts[first])))
        ids = np.concatenate([held, *(decode_block(data[a - int(starts[first]):]) for a in starts[first:last].tolist())])
        before = int(ends[done - 1]) if done else 0
        upto = docs if last == blocks else int(np.searchsorted(ends, before + len(ids), "right"))
        used = (int(ends[upto - 1]) if upto else 0) - before
        yield doc_ids[done:upto], lengths[done:upto], ids[:used]
        done, held = upto, ids[used:]


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 1) -> DataFrame:
    """Write the ids of all documents, each with an end id, in ascending doc_id order.

    Null ids come first, repeated ones by text; a null text counts as empty. Each task
    writes one file of its own name, so a repeated task leaves no mixed file. Returns the
    files in order: path, number of documents and ids, and the ids in all files before.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(BytePairCoder(vocabulary))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer = TaskContext.get().partitionId(), None
        for batch in batches:
            if writer is None:
                system, top = fs.FileSystem.from_uri(folder)
                system.create_dir(top, recursive=True)
                name = f"part-{part:05d}-{uuid.uuid4().hex}.tokens"
                sink = system.open_output_stream(f"{top}/{name}")
                writer = TokenFileWriter(sink)
            texts, doc_ids = column_texts(batch.column(1)), batch.column(0).fill_null(_NULL_ID).to_numpy()
            for a, b in text_chunks(texts):
                ids, bounds = shared.value.encode(texts[a:b])
                writer.add(doc_ids[a:b], np.insert(ids, bounds[1:], end_id), np.diff(bounds) + 1)
        if writer is not None:
            docs_written, ids_written = writer.finish()
            sink.close()
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "path": [f"{folder}/{name}"],
                                   "n_docs": pa.array([docs_written], pa.int64()), "n_ids": pa.array([ids_written], pa.int64())})

    files = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text") \
        .mapInArrow(run, "part int, path string, n_docs long, n_ids long").collect()
    rows, before = [], 0
    for f in sorted(files):
        rows.append((f["part"], f["path"], f["n_docs"], f["n_ids"], before))
        before += f["n_ids"]
    return spark.createDataFrame(rows, "part int, path string, n_docs long, n_ids long, ids_before long")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document in the files: doc_id, start among all ids, n_tokens, token ids as uint32 bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, place = fs.FileSystem.from_uri(path)
                with system.open_input_file(place) as source:
                    for doc_ids, lengths, ids in read_token_file(source):
                        ends = np.concatenate([[0], np.cumsum(lengths)])
                        data = pa.Array.from_buffers(pa.binary(), len(lengths), [
                            None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(ids))])
                        yield pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64(), mask=doc_ids == _NULL_ID),
                                               "start": pa.array(start + ends[:-1], pa.int64()),
                                               "n_tokens": pa.array(lengths, pa.int64()), "ids": data})
                        start += int(ends[-1])
    parts = max(1, files.count())
    return files.select("path", "ids_before").repartition(parts).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary")


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and report, from the files, where each one lies."""
    files = write_token_files(read_table(spark, root, "documents"), vocabulary_path("word_bpe_49k.json"),
                              scratch_path(spark, "token-files"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
