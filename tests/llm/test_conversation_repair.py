import hashlib
import random

import pytest

from vitalspark.llm import conversation_repair
from vitalspark.llm.conversation_repair import CLOSED, CUT, CUT_OFF, DEAD, FOLLOWS, NEXT, ROLES, SOUND, cheapest, repair_report


def by_layers(turns):
    """The cheapest edits of turns (role, text, fault), by trying all edits turn after turn."""
    ways = {0: (0, "", ())}

    def better(into, role, way):
        into[role] = min(into.get(role, way), way)

    def with_inserts(ways):
        for _ in range(2):
            for role, (cost, audit, out) in list(ways.items()):
                better(ways, NEXT[role], (cost + 5, audit + "I", (*out, f"{ROLES[NEXT[role]]}:")))
        return ways

    for role, text, fault in turns:
        after = {}
        for last, (cost, audit, out) in with_inserts(ways).items():
            better(after, last, (cost + 2, audit + "D", out))
            if fault not in ("blank", "duplicate"):
                more = CUT_OFF if fault else 0
                better(after, NEXT[last], (cost + 1 + more, audit + "R", (*out, f"{ROLES[NEXT[last]]}:{text}")))
                if ((role or " ")[:1], last) in FOLLOWS:
                    better(after, FOLLOWS[role[0], last], (cost + more, audit + "K", (*out, f"{role}:{text}")))
        ways = after
    return min(way for last, way in with_inserts(ways).items() if last in CLOSED)


def test_both_ends_meet_at_the_least_edits():
    rng = random.Random(1)
    roles = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
    for _ in range(4000):
        codes = "".join(rng.choice(SOUND[:3] * 3 + SOUND + CUT + DEAD) for _ in range(rng.randint(0, 9)))
        turns = [(roles["suax"["0123".find(c)] if c in DEAD else c.lower()], "", "blank" if c in DEAD else "truncated" if c in CUT else None) for c in codes]
        assert cheapest(codes, 0, CLOSED, True) == by_layers(turns)[:2]


def expected(turns):
    seen, faulty, numbers = set(), [], {t for t, _, _ in turns if t is not None}
    for _, role, text in turns:
        visible = (text or "").rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else None if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faulty.append((role, text or "", fault))
    cost, audit, out = by_layers(faulty)
    initials = [(r or " ")[:1] for r, _, _ in faulty]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    count = [sum(f == k for _, _, f in faulty) for k in ("blank", "duplicate", "truncated")]
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *count, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


@pytest.mark.parametrize("segment", [512, 4])
def test_report_equals_trying_all_edits(spark, monkeypatch, segment):
    """Made-up turns with every fault, in conversations that one search or several have to cover."""
    monkeypatch.setattr(conversation_repair, "SEGMENT", segment)
    rng = random.Random(segment)
    rows, want = [], {}
    for conv in range(60):
        turns, number = [], rng.randint(-2, 3)
        for k in range(rng.choice([0, 1, 3, 8, 40])):
            role = ["user", "assistant"][k % 2] if rng.random() < 0.8 else rng.choice(["system", "user", "assistant", "tool", None, ""])
            text = rng.choice([f"Point {k}.", f"Is {k} it? \n", "Yes!", f"And {k}", " \t", "", None, "é…"])
            turns.append((None if not k and conv % 7 == 0 else number, role, text))
            number += rng.choice([1, 1, 1, 3])
        rows += [(conv, *t, "x") for t in turns]
        want[conv] = expected(turns)
    table = spark.createDataFrame([*rows, (None, 1, "user", "No one's.", "x")], "conv_id int, turn int, role string, text string, cost string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in want], "conv_id int")
    assert {r.conv_id: tuple(r)[1:] for r in repair_report(table, ids).collect()} == want


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    got = repair_report(turns, spark.createDataFrame([(1,)], "conv_id long")).collect()
    assert [tuple(r) for r in got] == [(1, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())]
    assert repair_report(turns, turns).count() == 0
