"""Conversation repair against all ways to edit short conversations.

All turns below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

import pytest

from reelscore.llm import turns
from reelscore.llm.conversations import conversation_hashes, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, place string, cost string, content int"
SPACE = " \t\n\x0b\x0c\r"


def faults(rows):
    """Each turn's fault by its definition."""
    found, seen = [], set()
    for role, text in rows:
        body = text.strip(SPACE)
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def brute_repair(rows):
    """(cost, audit, repaired) of the cheapest edits, by trying all of them."""
    found = faults(rows)
    best = None
    for edits in product("KRD", repeat=len(rows)):
        if any(f in ("blank", "duplicate") and e != "D" for f, e in zip(found, edits)):
            continue
        base = sum({"K": 0, "R": 3, "D": 4}[e] + 3 * (f == "truncated" and e != "D") for f, e in zip(found, edits))
        for gaps in product(range(3), repeat=len(rows) + 1):
            cost = base + 3 * sum(gaps)
            if best and cost > best[0]:
                continue
            audit = "".join("I" * g + e for g, e in zip(gaps, (*edits, "")))
            n = len(audit) - audit.count("D")
            wanted = ("s" if n % 2 else "") + "ua" * (n // 2)
            if n == 1:
                continue
            left = iter([r for r, e in zip(rows, edits) if e != "D"])
            lines, legal = [], True
            for initial, edit in zip(wanted, audit.replace("D", "")):
                role, text = ("", "") if edit == "I" else next(left)
                if edit == "K":
                    legal &= role[:1] == initial
                else:
                    legal &= initial != "s"
                    role = {"u": "user", "a": "assistant"}.get(initial)
                lines.append(f"{role}:{text}")
            if legal and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, "\n".join(lines)
    return best


def short_conversations(n=60, seed=3):
    rng = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", " ", "User"]
    texts = ["Yes.", "No!", "What now?", "and then", "", " \t", "Well. \n", "so"]
    made = {}
    for i in range(n):
        made[i] = [(rng.choice(roles[: rng.choice([2, 5, 8])]), rng.choice(texts)) for _ in range(rng.randrange(1, 6))]
    return made


def test_repairs_match_all_ways_to_edit(spark):
    made = short_conversations()
    rows = [(i, t, role, text, "p", "c", 0) for i, own in made.items() for t, (role, text) in enumerate(own)]
    repaired, report = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4))
    said = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        said[r.conv_id].append(f"{r.role}:{r.text}")
    hashes = {r.conv_id: r.sha256 for r in conversation_hashes(repaired).collect()}
    got = {r.conv_id: r for r in report.collect()}
    assert set(got) == set(made)
    for i, own in made.items():
        cost, audit, text = brute_repair(own)
        assert (got[i].cost, got[i].audit, "\n".join(said[i])) == (cost, audit, text), own
        assert hashes.get(i) == (hashlib.sha256(text.encode()).hexdigest() if text else None)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(own, own[1:])]
        found = faults(own)
        assert got[i].illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert (got[i].blank, got[i].duplicate, got[i].truncated) == tuple(found.count(f) for f in ("blank", "duplicate", "truncated"))


def test_order_gaps_and_nulls(spark):
    rows = [
        (1, 9, "assistant", "Late."), (1, None, "system", "First."), (1, 4, "user", "Hm?"), (1, 4, "user", "Hm?"),
        (2, None, None, None), (2, None, "user", None),
        (None, 3, "user", "Nobody's?"), (None, 5, "assistant", "Yes."),
    ]
    repaired, report = repair_conversations(spark.createDataFrame([(*r, "", "", 0) for r in rows], SCHEMA))
    got = {r.conv_id: r for r in report.collect()}
    assert (got[1].audit, got[1].gaps, got[1].duplicate, got[1].illegal) == ("KKDK", 4, 1, 1)
    assert (got[2].audit, got[2].gaps, got[2].blank, got[2].cost) == ("DD", 0, 2, 8)
    assert (got[None].audit, got[None].gaps) == ("KK", 1)
    assert repaired.where("conv_id is null").count() == 2


def test_very_long_conversations_spill_and_come_back(monkeypatch):
    monkeypatch.setattr(turns, "SPOOLED_BYTES", 1000)
    repair = turns.Repair(width=8)
    n = 50_000
    for i in range(n):
        repair.add("tool"[0], turns.SOUND, i.to_bytes(8))
    edits = list(repair.edits())
    assert [int.from_bytes(name) for *_, name in edits[1:]] == list(range(n - 1, -1, -1))
    assert repair.cost == 3 * n
    assert re.fullmatch("R+", "".join(e for _, e, _, _ in edits))
    with pytest.raises(ValueError):
        repair.steps.read()


def test_empty_tables(spark):
    repaired, report = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repaired.count() == report.count() == conversation_hashes(repaired).count() == 0
