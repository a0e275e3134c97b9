"""Byte-pair encoding and decoding with a public tokenizer's vocabulary file.

Text is cut into pieces by character class, each distinct piece is merged once and
its ids are reused. Merging keeps, for many short words at a time, one row of parts
and one row of the ranks of adjacent parts: the smallest rank of each row is found by
a scan, the boundary it names is deleted, and the two neighbouring ranks are looked up
again, until no row has a pair that the vocabulary merges.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata

import numpy as np

from tessera.llm.arrays import CHUNK, SpanTable, code_points, prefix_hash, ragged, span_hashes, text_chunks

_NONE = np.int32(2**31 - 1)
_LETTER, _NUMBER, _SPACE, _OTHER = 0, 1, 2, 3
#: Widest row of parts that is merged together with others; longer words go one by one.
_WIDEST = 64

_classes: list[np.ndarray] = []


def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    if not _classes:
        table = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
        kinds = {"L": _LETTER, "N": _NUMBER}
        for c in range(sys.maxunicode + 1):
            kind = kinds.get(unicodedata.category(chr(c))[0])
            if kind is not None:
                table[c] = kind
            elif chr(c).isspace() and not 0x1C <= c <= 0x1F:
                table[c] = _SPACE
        _classes.append(table)
    return _classes[0]


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


class BytePairCoder:
    """Encodes and decodes texts exactly as the vocabulary file prescribes.

    Supported are byte-level vocabularies, with or without a word-end suffix (with
    one, white space is dropped and text is normalised and lower-cased first). Special
    tokens that occur in a text become their own ids. Instances can be sent to tasks.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, symbols = spec["model"], byte_symbols()
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.splits_words = bool(suffix)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.first_ids = np.array([vocab[s] for s in symbols], np.int32)
        self.last_ids = np.array([vocab[s + suffix] for s in symbols], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        order = np.argsort(left << 32 | right, kind="stable")
        self.pair_keys, self.pair_ranks = (left << 32 | right)[order], order.astype(np.int32)
        self.merged_ids = np.array([vocab[a + b] for a, b in pairs], np.int32)
        code = {s: b for b, s in enumerate(symbols)}
        size = max([*vocab.values(), *self.special.values()]) + 1
        tokens = [b""] * size
        for token, i in vocab.items():
            body = token[:-len(suffix)] + " " if suffix and token.endswith(suffix) else token
            tokens[i] = b"".join(bytes([code[c]]) if c in code else c.encode() for c in body)
        for token, i in self.special.items():
            tokens[i] = token.encode()
        self.token_lengths = np.array([len(t) for t in tokens], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._start_cache()

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start_cache()

    def _start_cache(self) -> None:
        self._table = SpanTable()
        self._clear()

    def _clear(self) -> None:
        self._ids, self._starts, self._lengths = ([np.empty(0, np.int32)], [np.empty(0, np.int64)],
                                                  [np.empty(0, np.int64)])
        self._size = 0

    # --- merging -------------------------------------------------------------

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of parts, or _NONE."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NONE)

    def _merge_rows(self, parts: np.ndarray) -> np.ndarray:
        """Merge every row of parts (padded with -1); the results are padded alike."""
        done = np.full_like(parts, -1)
        rows = np.arange(len(parts))
        ranks = np.full(parts.shape, _NONE, np.int32)
        ranks[:, :-1] = self._ranks(parts[:, :-1], parts[:, 1:])
        while len(rows):
            at = ranks.argmin(1)
            every = np.arange(len(rows))
            best = ranks[every, at]
            live = best != _NONE
            if not live.all():
                done[rows[~live], :parts.shape[1]] = parts[~live]
                rows, parts, ranks, at, best = rows[live], parts[live], ranks[live], at[live], best[live]
                if not len(rows):
                    break
                widest = int((parts >= 0).sum(1).max())
                parts, ranks = parts[:, :widest], ranks[:, :widest]
                every = np.arange(len(rows))
            columns = np.arange(parts.shape[1])
            later = np.minimum(columns + (columns > at[:, None]), parts.shape[1] - 1)
            ends = parts[:, -1] >= 0
            parts[every, at] = self.merged_ids[best]
            parts = np.take_along_axis(parts, later, 1)
            ranks = np.take_along_axis(ranks, np.minimum(columns + (columns >= at[:, None]), parts.shape[1] - 1), 1)
            parts[ends, -1] = -1
            ranks[:, -1] = _NONE
            right = np.minimum(at + 1, parts.shape[1] - 1)
            after = self._ranks(parts[every, at], np.where(right > at, parts[every, right], -1))
            ranks[every, at] = after
            left = np.flatnonzero(at > 0)
            ranks[left, at[left] - 1] = self._ranks(parts[left, at[left] - 1], parts[left, at[left]])
        return done

    def _merge_long(self, parts: np.ndarray) -> np.ndarray:
        """Merge one long word, deleting all boundaries of the smallest rank in one scan."""
        while len(parts) > 1:
            ranks = self._ranks(parts[:-1], parts[1:])
            best = ranks.min()
            if best == _NONE:
                break
            found = np.flatnonzero(ranks == best)
            run = np.cumsum(np.diff(found, prepend=-2) != 1)
            place = np.arange(len(found)) - np.searchsorted(run, run)
            found = found[place % 2 == 0]  # of overlapping pairs, the leftmost are merged
            parts[found] = self.merged_ids[best]
            parts = np.delete(parts, found + 1)
        return parts

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every word in one array, and how many each has."""
        lengths = np.array([len(w) for w in words], np.int64)
        starts = np.cumsum(lengths) - lengths
        codes = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.first_ids[codes]
        symbols[starts + lengths - 1] = self.last_ids[codes[starts + lengths - 1]]
        counts, found, width = np.zeros(len(words), np.int64), [], 2
        order = []
        while width <= _WIDEST:
            rows = np.flatnonzero((lengths <= width) & (lengths > (width // 2 if width > 2 else 0)))
            if len(rows):
                parts = np.full((len(rows), width), -1, np.int32)
                n = lengths[rows]
                parts[np.repeat(np.arange(len(rows)), n), ragged(np.zeros(len(rows), np.int64), n)] = \
                    symbols[ragged(starts[rows], n)]
                merged = self._merge_rows(parts)
                counts[rows] = (merged >= 0).sum(1)
                found.append(merged[merged >= 0])
                order.append(rows)
            width *= 2
        for row in np.flatnonzero(lengths > _WIDEST):
            merged = self._merge_long(symbols[starts[row]:starts[row] + lengths[row]].copy())
            counts[row] = len(merged)
            found.append(merged)
            order.append(np.array([row]))
        rows = np.concatenate(order)
        held = np.empty(len(words), np.int64)
        held[rows] = np.cumsum(counts[rows]) - counts[rows]
        return np.concatenate(found)[ragged(held, counts)], counts

    # --- cutting text into pieces ---------------------------------------------

    def _pieces(self, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the pieces that are merged on their own."""
        n = len(codes)
        kind = character_classes()[codes]
        edge = np.zeros(n + 1, bool)  # a text begins or ends here
        edge[bounds] = True
        turn = edge.copy()
        turn[1:-1] |= kind[1:] != kind[:-1]
        cut = turn.copy()
        space = kind == _SPACE
        # The last of several white-space characters before other text stands apart, and a
        # blank there joins the text after it.
        before_text = np.zeros(n, bool)
        before_text[:-1] = space[:-1] & turn[1:-1] & ~edge[1:-1]
        joined = before_text & (codes == 32)
        if self.splits_words:
            cut[:-1] |= kind == _NUMBER
        else:
            cut[:-1] |= before_text
            cut[1:] &= ~joined
            cut |= edge
        # An apostrophe that begins a piece takes the ending s, t, m, d, re, ve or ll with it.
        quote = np.flatnonzero((codes == 39) & cut[:-1] & turn[1:] & ~edge[1:])
        quote = quote[kind[quote + 1] == _LETTER] if len(quote) else quote
        if len(quote):
            one = codes[quote + 1]
            has_two = (quote + 2 < n) & ~edge[np.minimum(quote + 2, n)]
            two = np.where(has_two, codes[np.minimum(quote + 2, n - 1)], 0)
            size = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
            for a, b in ("re", "ve", "ll"):
                size[(one == ord(a)) & (two == ord(b))] = 2
            quote, size = quote[size > 0], size[size > 0]
            cut[quote + 1] = False
            cut[quote + 1 + size] = True
        starts = np.flatnonzero(cut)
        starts, ends = starts[:-1], starts[1:]
        if self.splits_words:
            kept = ~space[starts]
            starts, ends = starts[kept], ends[kept]
        return starts, ends

    def _encode_parts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        codes, bounds = code_points(texts)
        if not len(codes):
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        starts, ends = self._pieces(codes, bounds)
        whole = "".join(texts)

        def add(first: np.ndarray) -> None:
            words = [whole[a:b].encode("utf-8", "surrogatepass") for a, b in zip(starts[first].tolist(), ends[first].tolist())]
            ids, counts = self.merge(words)
            self._ids.append(ids)
            self._starts.append(self._size + np.cumsum(counts) - counts)
            self._lengths.append(counts)
            self._size += len(ids)

        rows = self._table.lookup(span_hashes(prefix_hash(codes), starts, ends), add, self._clear) \
            if len(starts) else np.empty(0, np.int64)
        for name in ("_ids", "_starts", "_lengths"):
            parts = getattr(self, name)
            if len(parts) > 1:
                setattr(self, name, [np.concatenate(parts)])
        lengths = self._lengths[0][rows]
        ids = self._ids[0][ragged(self._starts[0][rows], lengths)]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(before[np.searchsorted(starts, bounds)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the bounds of each text in it."""
        parts, owners, fixed = [], [], []
        marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        for i, text in enumerate(texts):
            for part in marks.split(text) if marks and any(s in text for s in self.special) else [text]:
                special = self.special.get(part, -1)
                if special < 0 and self.splits_words:
                    part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                while special < 0 and len(part) > CHUNK:  # a blank between two words always ends a piece
                    found = _BETWEEN_WORDS.search(part, CHUNK // 2)
                    if not found:
                        break
                    parts.append(part[:found.start()])
                    owners.append(i)
                    fixed.append(-1)
                    part = part[found.start():]
                parts.append(part if special < 0 else "")
                owners.append(i)
                fixed.append(special)
        ids, counts = [np.empty(0, np.int32)], []
        for a, b in text_chunks(parts):
            found, sizes = self._encode_parts(parts[a:b])
            ids.append(found)
            counts.append(sizes)
        every, sizes = np.concatenate(ids), np.concatenate(counts) if counts else np.zeros(0, np.int64)
        marked = np.flatnonzero(np.array(fixed, np.int64) >= 0)
        if len(marked):
            every = np.insert(every, (np.cumsum(sizes) - sizes)[marked], np.array(fixed, np.int32)[marked])
            sizes[marked] = 1
        bounds = np.zeros(len(texts) + 1, np.int64)
        np.cumsum(np.bincount(np.array(owners, np.int64), weights=sizes, minlength=len(texts)).astype(np.int64), out=bounds[1:])
        return every, bounds

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids, special tokens included."""
        spans = ragged(self.token_starts[ids], self.token_lengths[ids])
        return self.token_bytes[spans].tobytes().decode("utf-8", "replace")


_BETWEEN_WORDS = re.compile(r"(?<=[^\s]) (?=[^\s])")
