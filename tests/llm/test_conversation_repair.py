"""Cheapest repairs against all ways to edit small conversations."""

import hashlib
import random
import re
from functools import cache

import pytest

from storelens.llm import conversation_repair
from storelens.llm.conversation_repair import repair_report

SCHEMA = "conv_id long, turn long, role string, text string, place int, cost int"
SPACE = " \t\n\x0b\f\r"


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        end = text.strip(SPACE)[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows, found):
    """The best of all edits, tried one by one from the end of the conversation."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def rest(read, last, inserted=0):
        ways = [(0, "", ())] if read == len(rows) and last in ("", "a") else []
        add = lambda cost, edit, lines, more: ways.append((cost + more[0], edit + more[1], lines + more[2]))
        if inserted < 2:
            for role in follows[last].replace("s", ""):
                add(5, "I", ({"u": "user:", "a": "assistant:"}[role],), rest(read, role, inserted + 1))
        if read < len(rows):
            _, role, text = rows[read]
            add(2, "D", (), rest(read + 1, last))
            if found[read] in ("", "truncated"):
                extra = 5 * (found[read] == "truncated")
                for next_ in follows[last]:
                    if role[:1] == next_:
                        add(extra, "K", (f"{role}:{text}",), rest(read + 1, next_))
                    elif next_ != "s":
                        add(extra + 1, "R", ({"u": "user:", "a": "assistant:"}[next_] + text,), rest(read + 1, next_))
        return min(ways, key=lambda w: w[:2], default=(10**9, "", ()))

    return rest(0, "")


def expected(rows):
    out = {}
    for conv in {r[0] for r in rows} - {None}:
        mine = sorted(((t, role or "", text or "") for c, t, role, text in rows if c == conv), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        found, turns = faults(mine), [t for t, _, _ in mine if t is not None]
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(mine, mine[1:], strict=False))
        cost, audit, lines = cheapest(mine, found)
        out[conv] = (conv, gaps, *map(found.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


def broken_conversations(n, seed=6):
    """Made up: turns in any order of roles, with missing, repeated and cut texts."""
    rng = random.Random(seed)
    roles, texts = ["user", "assistant", "system", "tool", None, "", "under"], ["Yes.", "No!", "cut", " ", None, "é?\n", "Why?", "well \x0b", "So.", "Then."]
    for conv in range(n):
        for turn in range(rng.randint(1, 9)):
            for _ in range(rng.choice([1, 1, 1, 2])):
                yield conv, rng.choice([turn, turn, turn * 3, None]), rng.choices(roles, [6, 6, 2, 1, 1, 1, 1])[0], rng.choice(texts)


@pytest.mark.parametrize("bits", [conversation_repair.PIECE_BITS, 1])
def test_equals_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(conversation_repair, "PIECE_BITS", bits)
    rows = [*broken_conversations(250), (None, 1, "user", "lost.")]
    turns = spark.createDataFrame([(*r, 1, 1) for r in rows], SCHEMA)
    got = {r.conv_id: tuple(r) for r in repair_report(turns, turns).collect()}
    assert got == expected(rows)


def test_long_conversation(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"turn {i}.") for i in range(1, 9001)]
    turns = spark.createDataFrame(rows[:4000] + rows[4001:], "conv_id long, turn long, role string, text string")
    (row,) = repair_report(turns, turns).collect()
    assert (row.gaps, row.illegal, row.cost) == (1, 1, 2) and re.fullmatch("K*DK*", row.audit) and len(row.audit) == 8999


def test_nothing_left(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    (row,) = repair_report(none, spark.createDataFrame([(4,), (4,), (None,)], "conv_id long")).collect()
    assert tuple(row) == (4, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert repair_report(none, none).collect() == []
