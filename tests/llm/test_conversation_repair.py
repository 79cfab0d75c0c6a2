"""Conversation repair against trying all edits; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import re

import numpy as np

from trainlytics.llm.conversation_repair import Repair, repair_summary, repaired_turns

NAMES = {"s": "system", "u": "user", "a": "assistant"}


def fault_list(turns):
    seen, out = set(), []
    for role, text in turns:
        last = text.rstrip(" \t\n\x0b\f\r")[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """The least (cost, edits, roles written) over all repairs, by trying edits in order of cost."""
    faults = fault_list(turns)
    heap, done = [(0, "", "", 0)], set()
    while heap:
        cost, edits, roles, at = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, roles
        if (edits, roles, at) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((edits, roles, at))
        if len(roles) < len(turns) + 4:
            for r in "ua":
                heapq.heappush(heap, (cost + 5, edits + "I", roles + r, at))
        if at < len(turns):
            heapq.heappush(heap, (cost + 2, edits + "D", roles, at + 1))
            if faults[at] not in ("blank", "duplicate"):
                more = 5 if faults[at] else 0
                if turns[at][0][:1] in ("s", "u", "a"):
                    heapq.heappush(heap, (cost + more, edits + "K", roles + turns[at][0][0], at + 1))
                for r in "ua":
                    heapq.heappush(heap, (cost + more + 1, edits + "R", roles + r, at + 1))


def repaired(turns, edits, roles):
    lines, at, place = [], 0, 0
    for e in edits:
        if e in "KR":
            lines.append(f"{turns[at][0] if e == 'K' else NAMES[roles[place]]}:{turns[at][1]}")
        elif e == "I":
            lines.append(f"{NAMES[roles[place]]}:")
        place += e != "D"
        at += e != "I"
    return "\n".join(lines)


def random_turns(rng):
    roles = rng.choice(["system", "user", "assistant", "tool", ""], rng.integers(0, 8), p=[0.15, 0.4, 0.35, 0.07, 0.03])
    return [(str(r), str(rng.choice(["Yes.", "No!", "cut off", " ", f"Turn {i}?", f"Turn {i}."], p=[0.05, 0.05, 0.15, 0.05, 0.35, 0.35]))) for i, r in enumerate(roles)]


def test_repairs_are_the_cheapest_and_first():
    rng = np.random.default_rng(1)
    for _ in range(1500):
        turns = random_turns(rng)
        out = []
        repair = Repair(lambda edit, role, text: out.append((edit, role, text)))
        for (role, text), fault in zip(turns, fault_list(turns), strict=True):
            repair.add(role, text, fault)
        cost = repair.finish()
        want_cost, edits, roles = cheapest(turns)
        assert (cost, "".join(e for e, _, _ in out)) == (want_cost, edits), turns
        assert "\n".join(f"{r}:{t}" for e, r, t in out if e != "D") == repaired(turns, edits, roles)


def test_settled_edits_leave_memory():
    out = []
    repair = Repair(lambda *turn: out.append(turn))
    for i in range(5000):
        repair.add("assistant" if i % 2 else "user", f"Turn {i}.", None)
        assert i - len(out) < 10
    assert repair.finish() == 0 and len(out) == 5000


def test_conversations_in_a_table(spark):
    rng = np.random.default_rng(2)
    talks = {i: random_turns(rng) for i in range(60)} | {None: [("user", "Hello."), ("assistant", "Hi.")]}
    rows = [(c, 3 * t if t else None, r or None, x, "extra") for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    order = rng.permutation(len(rows))
    table = spark.createDataFrame([rows[i] for i in order], "conv_id long, turn long, role string, text string, fault string")
    found = {r["conv_id"]: r for r in repair_summary(table).collect()}
    assert set(found) == {c for c, turns in talks.items() if turns}
    edits = {}
    for r in repaired_turns(table).orderBy("conversation", "step").collect():
        edits[r["conversation"]] = edits.get(r["conversation"], "") + r["edit"]
    for key, row in found.items():
        turns = talks[key]
        cost, audit, roles = cheapest(turns)
        faults = fault_list(turns)
        assert (row["cost"], row["audit"], edits[key]) == (cost, audit, audit)
        assert row["repaired_sha256"] == hashlib.sha256(repaired(turns, audit, roles).encode()).hexdigest()
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        # Turn numbers are 3, 6, 9 ...; the first one is missing.
        assert row["gaps"] == max(0, 2 * (len(turns) - 2))


def test_an_empty_table_has_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_summary(table).isEmpty() and repaired_turns(table).isEmpty()
