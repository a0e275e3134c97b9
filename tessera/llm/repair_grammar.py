"""Cheapest repairs of message sequences, with work shared through a grammar.

A message is a symbol: its role's initial and its fault. Sequences are compressed by recursive
pairing: a pair of neighbouring symbols that occurs often becomes a rule, again and again. Each symbol
and rule has one table of transfers between the four states below: the lowest cost of leading from
one state to another, and which state lies between the rule's halves. Tables are built bottom-up, once
for all sequences; a sequence then needs one step per symbol that is left in it.

Audits, the letters of the edits, are never joined while tables are built. An entry points to the
entries of its two halves, and carries its audit's place in alphabetical order. Inserted messages are
written before the message that follows, so no audit of a symbol is the beginning of another one, and
places of halves give the place of the whole.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

#: States: nothing yet, after a system message, after a user message, after an assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
_STATES = range(4)
#: State after a message with a role's initial, from each state that allows it.
_NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: State after an inserted or rerolled message: the only role that fits.
_FORCED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

#: Symbols 0 to 7: role initial s, u, a or another one, whole or truncated; 8: must be deleted.
_ROLES, DEAD = "sua", 8


def message_symbol(initial: str, truncated: bool) -> int:
    return 2 * (_ROLES.index(initial) if initial and initial in _ROLES else 3) + truncated


class _Transfers:
    """Cost, audit place and pointer for each pair of states; ``None`` where there is no way."""

    def __init__(self, options: dict[tuple[int, int], tuple]):
        # An option is (cost, order of its audit, pointer); the pointer is an audit or a middle state.
        places = {order: i for i, order in enumerate(sorted({o[1] for o in options.values()}))}
        self.entry = [[None] * 4 for _ in _STATES]
        for (p, q), (cost, order, pointer) in options.items():
            self.entry[p][q] = (cost, places[order], pointer)


def _single(symbol: int) -> _Transfers:
    """Transfers over one message, after any messages inserted before it."""
    options: dict[tuple[int, int], tuple] = {}
    extra = TRUNCATED if symbol < DEAD and symbol % 2 else 0
    for p in _STATES:
        state = p
        for inserted in range(3):  # a third one would lead back to a state already seen
            edits = [("D", state, DELETE)]
            if symbol != DEAD:
                edits.append(("R", _FORCED[state], REROLE + extra))
                role = (_ROLES + "?")[symbol // 2]
                if state in _NEXT.get(role, {}):
                    edits.append(("K", _NEXT[role][state], KEEP + extra))
            for letter, q, cost in edits:
                audit = "I" * inserted + letter
                options[p, q] = min(options.get((p, q), (np.inf,)), (cost + INSERT * inserted, audit, audit))
            state = _FORCED[state]
    return _Transfers(options)


def _joined(left: _Transfers, right: _Transfers) -> _Transfers:
    options = {}
    for p in _STATES:
        for q in _STATES:
            ways = [(a[0] + b[0], (a[1], b[1]), m) for m in _STATES
                    if (a := left.entry[p][m]) and (b := right.entry[m][q])]
            if ways:
                options[p, q] = min(ways)
    return _Transfers(options)


def pair_up(sequences: list[list[int]], first_rule: int) -> tuple[list[list[int]], list[tuple[int, int]]]:
    """Replace pairs that occur at least twice by rules, most frequent first, until none is left.

    Rules are numbered from ``first_rule`` on. Each pass takes all frequent pairs that share no symbol.
    """
    text = np.array([s for seq in sequences for s in (*seq, -1)], np.int64)
    rules: list[tuple[int, int]] = []
    while True:
        size = first_rule + len(rules)
        pairs = np.where((text[:-1] >= 0) & (text[1:] >= 0), text[:-1] * size + text[1:], -1)
        codes, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        used: set[int] = set()
        for i in np.lexsort((codes, -counts)):
            left, right = divmod(int(codes[i]), size)
            if counts[i] < 2:
                break
            if left in used or right in used:
                continue
            used |= {left, right}
            at = np.flatnonzero(pairs == codes[i])
            if left == right:  # of overlapping pairs in a run, every other one
                new_run = np.append(True, np.diff(at) > 1)
                start = np.maximum.accumulate(np.where(new_run, at, 0))
                at = at[(at - start) % 2 == 0]
            text[at], text[at + 1] = first_rule + len(rules), -2
            rules.append((left, right))
        if not used:
            break
        text = text[text != -2]
    ends = np.flatnonzero(text == -1)
    return [text[a:b].tolist() for a, b in zip(np.append(0, ends[:-1] + 1), ends)], rules


class Repairs:
    """Costs and audits of sequences; known ones are kept, up to ``most`` symbols of them."""

    def __init__(self, most: int = 1 << 22):
        self.most, self.size = most, 0
        self.known: dict[tuple[int, ...], tuple[int, str]] = {}
        self.singles = [_single(s) for s in range(DEAD + 1)]

    def solve(self, sequences: Iterable[tuple[int, ...]]) -> None:
        """Make sure that ``known`` has the cost and audit of each sequence."""
        if self.size > self.most:
            self.known, self.size = {}, 0
        fresh = [s for s in dict.fromkeys(sequences) if s not in self.known]
        if not fresh:
            return
        short, rules = pair_up([list(s) for s in fresh], DEAD + 1)
        tables = list(self.singles)
        for left, right in rules:
            tables.append(_joined(tables[left], tables[right]))
        for sequence, symbols in zip(fresh, short):
            self.known[sequence] = self._cheapest(symbols, tables, rules)
            self.size += len(sequence)

    @staticmethod
    def _cheapest(symbols: list[int], tables: list[_Transfers], rules: list[tuple[int, int]]) -> tuple[int, str]:
        reached: list[tuple | None] = [(0, 0), None, None, None]
        came_from = []
        for symbol in symbols:
            entry = tables[symbol].entry
            ways = [min(((r[0] + e[0], (r[1], e[1]), p) for p in _STATES if (r := reached[p]) and (e := entry[p][q])),
                        default=None) for q in _STATES]
            places = {o: i for i, o in enumerate(sorted({w[1] for w in ways if w}))}
            reached = [w and (w[0], places[w[1]]) for w in ways]
            came_from.append([w and w[2] for w in ways])
        missing = {START: 0, ASSISTANT: 0, USER: 1, SYSTEM: 2}
        cost, _, last, state = min((r[0] + INSERT * missing[q], r[1], missing[q], q) for q in _STATES if (r := reached[q]))
        steps = []
        for symbol, before in zip(reversed(symbols), reversed(came_from)):
            steps.append((symbol, before[state], state))
            state = before[state]
        audit = []
        while steps:  # the last one is the next to be written out
            symbol, p, q = steps.pop()
            pointer = tables[symbol].entry[p][q][2]
            if symbol <= DEAD:
                audit.append(pointer)
            else:
                left, right = rules[symbol - DEAD - 1]
                steps += [(right, pointer, q), (left, p, pointer)]
        return cost, "".join(audit) + "I" * last


def apply_audit(audit: str, messages: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The repaired (role, text) pairs."""
    out, state, rows = [], START, iter(messages)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rows)
        if letter == "D":
            continue
        if letter == "K":
            state = _NEXT[role[0]][state]
        else:
            state = _FORCED[state]
            role = "user" if state == USER else "assistant"
        out.append((role, text))
    return out
