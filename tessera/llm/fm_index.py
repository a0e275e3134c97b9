"""A compressed full-text index over words, searched backwards for many queries at once.

The Burrows-Wheeler transform of the indexed texts is stored as a wavelet matrix: one row of
packed bits for each bit of a word's number. Counting a word before a position takes one
look-up a row, and each such count extends a match by one word to the left.
"""

from __future__ import annotations

import numpy as np


class WordIndex:
    """Index of several texts, given as one array of word hashes with the length of each text.

    ``owners`` numbers the document of each text; a match counts for a query only if some
    document with a smaller number has it.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray, owners: np.ndarray):
        self.known = np.unique(words)
        texts = len(lengths)
        size = len(words) + texts
        ends = np.cumsum(lengths + 1) - 1
        is_word = np.ones(size, bool)
        is_word[ends] = False
        symbol = np.zeros(size, np.int64)  # 0 ends a text
        symbol[is_word] = np.searchsorted(self.known, words) + 1
        order = self._suffix_order(symbol, ends)
        before = symbol[order - 1]
        self.size = size
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbol, minlength=len(self.known) + 1))])[:-1]
        self._build_matrix(before)
        self._build_minima(np.repeat(owners, lengths + 1)[order].astype(np.int64))

    @staticmethod
    def _suffix_order(symbol: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Start positions of all suffixes in order, by doubling the compared length."""
        rank = symbol + len(ends) - 1
        rank[ends] = np.arange(len(ends))  # every end differs, so no comparison passes one
        step, size = 1, len(symbol)
        while True:
            key = rank * (int(rank.max()) + 2)
            key[:-step] += rank[step:] + 1 if step < size else 0
            order = np.argsort(key)
            new = np.empty(size, np.int64)
            new[order] = np.cumsum(np.concatenate([[False], key[order][1:] != key[order][:-1]]))
            rank = new
            if rank[order[-1]] == size - 1:
                return order
            step *= 2

    def _build_matrix(self, values: np.ndarray) -> None:
        self.bits, self.before, self.zeros = [], [], []
        self.levels = range(max(1, int(values.max()).bit_length()) - 1, -1, -1)
        padded = (len(values) // 64 + 1) * 64
        for level in self.levels:
            bit = (values >> level & 1).astype(bool)
            row = np.zeros(padded, bool)
            row[:len(bit)] = bit
            packed = np.packbits(row, bitorder="little").view("<u8")
            self.bits.append(packed)
            self.before.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])[:-1])
            self.zeros.append(len(bit) - int(bit.sum()))
            values = np.concatenate([values[~bit], values[bit]])
        every = np.arange(len(self.first))
        self.offset = self.first - self._walk(every, np.zeros(len(every), np.int64))

    def _build_minima(self, owners: np.ndarray) -> None:
        self.minima = [owners.astype(np.int32)]
        width = 1
        while 2 * width <= len(owners):
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def _walk(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits, before, zeros in zip(self.levels, self.bits, self.before, self.zeros):
            word = at >> 6
            mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(bits[word] & mask)
            at = np.where(symbols >> level & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with one more word on the left."""
        both = self._walk(np.concatenate([symbols, symbols]), np.concatenate([low, high]))
        shift = self.offset[symbols]
        return both[:len(low)] + shift, both[len(low):] + shift

    def smallest_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest document number in each range that isn't empty; the largest int32 in others."""
        out = np.full(len(low), 2**31 - 1, np.int64)
        length = high - low
        level = np.zeros(len(low), np.int64)
        some = length > 0
        level[some] = np.frexp(length[some].astype(float))[1] - 1
        for n in np.unique(level[some]).tolist():
            rows = np.flatnonzero(some & (level == n))
            out[rows] = np.minimum(self.minima[n][low[rows]], self.minima[n][high[rows] - (1 << n)])
        return out


def _repeated_windows(index: WordIndex, symbols: np.ndarray, base: np.ndarray, owners: np.ndarray, query: np.ndarray,
                      last: np.ndarray, size: int) -> np.ndarray:
    """Windows of ``size`` words that end at ``last`` or earlier and that an earlier document has: query, start, end."""
    each = last - size + 1
    end = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + size
    query = np.repeat(query, each)
    low, high = np.zeros(len(query), np.int64), np.full(len(query), index.size)
    for back in range(1, size + 1):
        symbol = symbols[base[query] + end - back]
        low, high = index.extend(np.maximum(symbol, 0), low, high)
        good = (symbol > 0) & (index.smallest_owner(low, high) < owners[query])
        query, end, low, high = query[good], end[good], low[good], high[good]
        if not len(query):
            break
    return np.stack([query, end - size, end])


def repeated_intervals(index: WordIndex, words: np.ndarray, lengths: np.ndarray, owners: np.ndarray,
                       shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of at least ``shortest`` words that an earlier document has: query, start, end.

    Together they cover every such stretch. Each query is matched backwards from its end. Where
    a match breaks, a short probe around that place finds out how far the next
    search can jump, since no later match may contain what the probe shows to be absent.
    A few queries break again and again; what is left of them is searched from all ends at once,
    so the number of steps depends on ``shortest`` alone.
    """
    place = np.searchsorted(index.known, words)
    found = index.known[np.minimum(place, len(index.known) - 1)] == words if len(index.known) else np.zeros(len(words), bool)
    symbols = np.where(found, place + 1, -1)
    base = np.cumsum(lengths) - lengths
    query = np.flatnonzero(lengths >= shortest)
    end = lengths[query].copy()          # the search in hand ends here
    at = end.copy()                      # and has matched from here
    low, high = np.zeros(len(query), np.int64), np.full(len(query), index.size)
    limit = np.full(len(query), -1)      # a probe stops here; -1: no probe
    outer = end.copy()                   # end of the search that a probe belongs to
    out = []
    for _ in range(2 * shortest):
        if not len(query):
            break
        symbol = symbols[base[query] + at - 1]
        a, b = index.extend(np.maximum(symbol, 0), low, high)
        good = (symbol > 0) & (index.smallest_owner(a, b) < owners[query])
        at = at - good
        low, high = np.where(good, a, low), np.where(good, b, high)
        probing = limit >= 0
        stop = ~good
        full = ~probing & (stop | (at == 0)) & (end - at >= shortest)
        if full.any():
            out.append(np.stack([query[full], at[full], end[full]]))
        done = ~probing & good & (at == 0)

        # Where a search breaks, later ones end before it. A probe from the break on, of two words
        # at first, looks for something shorter that is absent: then they end even earlier.
        broken = ~probing & stop
        absent = probing & stop
        passed = probing & good & (at == limit)
        outer = np.where(broken, end, outer)
        limit = np.where(broken, at - 1, limit)
        adopted = passed & (end == outer - 1)  # the probe has become the next search
        single = broken & (outer - 1 == limit)  # the break is one absent word
        wider = passed & ~adopted
        reach = np.where(broken, 2, 4 * (end - limit))
        end = np.where(single | absent, np.where(single, outer, end) - 1,
                       np.where(broken | wider, np.minimum(limit + reach, outer - 1), end))
        fresh = broken | wider | absent
        at = np.where(fresh, end, at)
        low, high = np.where(fresh, 0, low), np.where(fresh, index.size, high)
        limit = np.where(single | absent | adopted, -1, limit)
        ended = adopted & (at == 0)
        if (full := ended & (end >= shortest)).any():
            out.append(np.stack([query[full], at[full], end[full]]))
        done |= ended | (np.where(limit >= 0, outer - 1, end) < shortest)
        if done.any():
            left = ~done
            query, end, at, low, high, limit, outer = (x[left] for x in (query, end, at, low, high, limit, outer))
    if len(query):
        out.append(_repeated_windows(index, symbols, base, owners, query, np.where(limit >= 0, outer - 1, end), shortest))
    return tuple(np.concatenate(out, 1)) if out else (np.empty(0, np.int64),) * 3
