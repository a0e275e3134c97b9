"""Repair of the turn order of conversations.

A repaired conversation is empty, or an optional system message followed by pairs of a user and an
assistant message. Blank messages and repetitions must go; a cut-off message costs extra if it stays.
Of all ways to get there the cheapest is taken, see ``repair_grammar`` for the costs.

A conversation is one training example, and one task holds its messages, as it holds a long document.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.repair_grammar import DEAD, Repairs, apply_audit, message_symbol

_BLANKS = " \t\n\x0b\f\r"
_LEGAL = {"su", "ua", "au"}
#: Messages that are repaired at once.
BATCH = 20_000

_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_MESSAGES = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[tuple]]]:
    """Conversations from rows that are sorted by conv_id."""
    current, rows = None, []
    for batch in batches:
        for conv_id, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if rows and conv_id != current:
                yield current, rows
                rows = []
            current = conv_id
            rows.append(row)
    if rows:
        yield current, rows


def _inspect(rows: list[tuple]) -> tuple[list[int], tuple[int, ...]]:
    """Counts of gaps and faults, and the symbols of the messages."""
    turns = {turn for turn, *_ in rows if turn is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    blank = duplicate = truncated = 0
    seen, symbols = set(), []
    for _, role, text, is_blank, is_truncated in rows:
        repeated = (role, text) in seen
        seen.add((role, text))
        if is_blank or repeated:
            blank += is_blank
            duplicate += not is_blank
            symbols.append(DEAD)
        else:
            truncated += is_truncated
            symbols.append(message_symbol(role[:1], is_truncated))
    initials = [role[:1] for _, role, *_ in rows]
    illegal = sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:]))
    return [gaps, blank, duplicate, truncated, illegal], tuple(symbols)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    repairs = Repairs()

    def finish(held: list[tuple]) -> pa.RecordBatch:
        found = [_inspect(rows) for _, rows in held]
        repairs.solve(symbols for _, symbols in found)
        solved = [repairs.known[symbols] for _, symbols in found]
        counts = zip(*([*c, cost] for (c, _), (cost, _) in zip(found, solved)))
        fixed = [[{"role": r, "text": t} for r, t in apply_audit(audit, [(row[1], row[2]) for row in rows])]
                 for (_, rows), (_, audit) in zip(held, solved)]
        return pa.record_batch({"conv_id": pa.array([c for c, _ in held], pa.int64())}
                               | {n: pa.array(v, pa.int64()) for n, v in zip(_COUNTS, counts)}
                               | {"audit": pa.array([a for _, a in solved]), "messages": pa.array(fixed, _MESSAGES)})
    held, size = [], 0
    for conversation in _conversations(batches):
        held.append(conversation)
        size += len(conversation[1])
        if size >= BATCH:
            yield finish(held)
            held, size = [], 0
    if held:
        yield finish(held)


def repair_conversations(messages: DataFrame) -> DataFrame:
    """One row per conv_id: counts of faults, cost and letters of the edits, and the repaired messages.

    Messages (conv_id, turn, role, text) are taken by turn, null turns first; those of one turn by role
    and text. Roles count by their first letter. A null role or text is an empty one.

    * ``gaps``: turn numbers missing between the first and the last.
    * ``blank``, ``duplicate``, ``truncated``: messages by their first fault: only white space; the same
      role and text as an earlier message; no full stop, exclamation or question mark at the end.
    * ``illegal``: neighbours other than system-user, user-assistant and assistant-user.
    * ``audit``: K (keep), R (new role), D (delete) for each message, and I before inserted empty
      messages; of equally cheap ones the first in alphabetical order.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    body = F.btrim("text", F.lit(_BLANKS))
    unfinished = ~F.right(body, F.lit(1)).isin(".", "!", "?")
    rows = messages.select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "conv_id", "turn", "role", "text", (body == "").alias("is_blank"), unfinished.alias("is_truncated"))
    schema = f"conv_id long, {', '.join(c + ' long' for c in _COUNTS)}, audit string, messages array<struct<role: string, text: string>>"
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text").mapInArrow(_repair, schema)
