import itertools
import random
import re

from tessera.llm.conversations import repair_conversations
from tessera.llm.repair_grammar import DEAD, Repairs, apply_audit, message_symbol, pair_up

INSERTS = ["", "I", "II"]


def plain_repair(messages):
    """Cheapest edits among all; messages are (role initial, fault) with fault '', 'dead' or 'truncated'."""
    best = None
    for edits in itertools.product(*[[i + e for i in INSERTS for e in "DRK"] for _ in messages], INSERTS):
        audit, cost, options = "".join(edits), 0, [""]
        rows = iter(messages)
        for letter in audit:
            if letter == "I":
                cost, options = cost + 5, [o + r for o in options for r in "ua"]
                continue
            initial, fault = next(rows)
            if letter == "D":
                cost += 2
            elif fault == "dead":
                options = []
            else:
                cost += 5 * (fault == "truncated") + (letter == "R")
                options = [o + r for o in options for r in ("ua" if letter == "R" else initial)]
        if any(re.fullmatch("(s?(ua)+)?", o) for o in options):
            best = min(best or (cost, audit), (cost, audit))
    return best


def as_symbols(messages):
    return tuple(DEAD if f == "dead" else message_symbol(r, f == "truncated") for r, f in messages)


def test_cheapest_edits_equal_all_tried(spark):
    rng = random.Random(5)
    cases = [[(rng.choice("suatu"), rng.choice(["", "", "dead", "truncated"])) for _ in range(n)] for n in (1, 2, 2, 3, 3, 3, 4) for _ in range(5)]
    repairs = Repairs()
    repairs.solve(as_symbols(c) for c in cases)
    for case in cases:
        assert repairs.known[as_symbols(case)] == plain_repair(case), case


def test_rules_do_not_change_results():
    """Long sequences: many rules at once against one sequence at a time, and the repaired roles fit."""
    rng = random.Random(6)
    cases = [tuple(rng.choice([0, 2, 2, 4, 4, 5, 6, 8]) for _ in range(rng.randrange(1, 200))) for _ in range(60)]
    cases += [(2, 4) * 3000, (8,) * 1001, (2,) * 777]
    together = Repairs()
    together.solve(cases)
    for case in cases:
        alone = Repairs()
        alone.known[case] = alone._cheapest(list(case), alone.singles, [])
        assert together.known[case] == alone.known[case]
        roles = "".join(r[0] for r, _ in apply_audit(together.known[case][1], [("suat"[min(s // 2, 3)], "") for s in case]))
        assert re.fullmatch("(s?(ua)+)?", roles)


def test_rules_expand_to_the_sequences():
    sequences = [[1, 1, 1, 1, 1], [1, 2, 1, 2, 3], [], [3], [1, 2, 1, 2, 3]]
    short, rules = pair_up(sequences, 10)

    def expand(s):
        return [s] if s < 10 else expand(rules[s - 10][0]) + expand(rules[s - 10][1])
    assert [[x for s in seq for x in expand(s)] for seq in short] == sequences
    assert sum(map(len, short)) < 10


def test_conversations_with_faults(spark):
    rows = [  # made-up chat turns
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 4, "user", "Why?"), (1, 5, "assistant", "Because"),
        (2, 0, "system", "Be kind."), (2, 1, "assistant", "Yes."), (2, 1, "assistant", "Yes."), (2, None, None, None),
        (3, 7, "user", " \n"), (4, None, "tool", "x."), (4, None, "user", "a."), (5, 0, "user", "x" * 100_000 + ". \t")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, cost int").repartition(3)
    got = {r["conv_id"]: r for r in repair_conversations(docs).collect()}
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert [got[1][n] for n in names] == [2, 0, 0, 1, 0, 4, "KKDD"]
    assert [got[2][n] for n in names] == [0, 1, 1, 0, 3, 5, "DRKD"]
    assert [got[3][n] for n in names] == [0, 1, 0, 0, 0, 2, "D"]
    assert [got[4][n] for n in names] == [0, 0, 0, 0, 1, 2, "RR"]
    assert [tuple(m) for m in got[4]["messages"]] == [("user", "x."), ("assistant", "a.")]
    assert [got[5][n] for n in names] == [0, 0, 0, 0, 0, 2, "D"]
    assert repair_conversations(docs.limit(0)).count() == 0
