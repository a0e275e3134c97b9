"""Vectorised text helpers: code points, word spans, span hashes and ragged gathers.

The text operators work on a few megabytes of concatenated text at a time, as
NumPy arrays over code points, so that Python never loops over characters or words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Code points handled at once; bounds a task's working memory to about 150 MB.
CHUNK = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i up to n."""
    if len(_powers["up"]) <= n:
        size = max(n + 1, CHUNK + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can serve as a hash."""
    x = values ^ (values >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def prefix_hash(codes: np.ndarray) -> np.ndarray:
    """Running polynomial hash: entry i covers the first i codes."""
    up, _ = _power_tables(len(codes))
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[:len(codes)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end); equal contents have equal hashes anywhere."""
    _, down = _power_tables(len(prefix))
    return mixed((prefix[ends] - prefix[starts]) * down[starts])


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in one array, and the bounds of each text in it."""
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=bounds[1:])
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), bounds


def word_spans(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without blanks or \\t to \\r), and how many
    words lie before each text bound."""
    inside = (codes != 32) & ((codes < 9) | (codes > 13))
    first = np.empty(len(codes) + 1, bool)
    first[0], first[-1] = True, True
    np.logical_not(inside[:-1], out=first[1:-1]) if len(codes) else None
    first[bounds] = True
    starts = np.flatnonzero(inside & first[:-1])
    last = np.empty(len(codes) + 1, bool)
    last[-1] = True
    last[:-1] = ~inside
    last[bounds] = True
    ends = np.flatnonzero(inside & last[1:]) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every run, one run after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


def text_chunks(texts: list[str], limit: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``limit`` code points each (one long text alone may hold more)."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def column_texts(column: pa.Array) -> list[str]:
    """A text column as strings, null as empty."""
    return [t or "" for t in column.to_pylist()]


class SpanTable:
    """Values computed once per distinct span content and kept between batches.

    ``lookup`` maps span hashes to row numbers of whatever the owner keeps in
    parallel arrays; it calls ``add`` with one position per content not seen before.
    The table starts anew when it outgrows ``most`` entries, which costs time only.
    """

    def __init__(self, most: int = 1 << 20):
        self.most = most
        self.reset()

    def reset(self) -> None:
        self.keys, self.rows = np.empty(0, np.uint64), np.empty(0, np.int64)

    def lookup(self, hashes: np.ndarray, add, clear) -> np.ndarray:
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) + len(distinct) > self.most and len(self.keys):
            self.reset()
            clear()
        at = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        if len(self.keys):
            known = self.keys[np.minimum(at, len(self.keys) - 1)] == distinct
        rows = np.empty(len(distinct), np.int64)
        rows[known] = self.rows[at[known]]
        if not known.all():
            fresh = ~known
            rows[fresh] = len(self.keys) + np.arange(int(fresh.sum()))
            add(first[fresh])
            self.keys = np.insert(self.keys, at[fresh], distinct[fresh])
            self.rows = np.insert(self.rows, at[fresh], rows[fresh])
        return rows[inverse]
