"""Conversation repair against an exhaustive search, on small made-up conversations."""

from __future__ import annotations

import itertools
import random
import re

from triphase.llm import structure

COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}


def _sound_edits(initials: str, faults: list[str], longest: int):
    """Every sequence of edits that gives a sound order of roles, with its cost."""
    for n in range(longest + 1):
        for edits in itertools.product("DIKR", repeat=n):
            if n - edits.count("I") != len(initials):
                continue
            at, written, cost = 0, "", 0
            for edit in edits:
                cost += COSTS[edit]
                fault = "" if edit == "I" else faults[at]
                if edit != "D" and fault in ("blank", "duplicate"):
                    break
                cost += 3 if fault == "truncated" and edit != "D" else 0
                written += {"D": "", "K": initials[at:at + 1]}.get(edit, "?")
                at += edit != "I"
            else:
                # A changed or inserted turn can be the user's or the assistant's, whichever is due.
                if any(re.fullmatch("(s?(ua)+)?", "".join(x)) for x in itertools.product(
                        *["ua" if c == "?" else c for c in written])):
                    yield cost, "".join(edits)


def test_the_cheapest_edits_are_found():
    rng = random.Random(4)
    for _ in range(150):
        initials = "".join(rng.choice("suuaax") for _ in range(rng.randint(0, 4)))
        faults = [rng.choice(["", "", "blank", "duplicate", "truncated"]) for _ in initials]
        want = min(_sound_edits(initials, faults, len(initials) + 2))
        assert structure.cheapest_edits(list(initials), faults) == want, (initials, faults)


def test_repaired_conversations(spark):
    rows = [  # made-up chat turns with every fault
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "Hi."), (2, 1, "user", "Hi."), (2, 4, "assistant", "I was going to"), (2, None, "user", " \t"),
        (3, 5, "assistant", "Yes?"), (4, None, None, None), (5, 1, "tool", "é."), (5, 1, "user", "So?"),
        (None, 0, "user", "lost")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, turns string")
    got = {r.conv_id: r for r in structure.repair_conversations(df).collect()}
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {k: tuple(r[c] for c in counts) for k, r in got.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 2, 11, "DKDK"), 3: (0, 0, 0, 0, 0, 3, "IK"),
        4: (0, 1, 0, 0, 0, 4, "D"), 5: (0, 0, 0, 0, 1, 6, "RR")}
    assert [tuple(t) for t in got[3].repaired] == [("user", ""), ("assistant", "Yes?")]
    assert [tuple(t) for t in got[5].repaired] == [("user", "é."), ("assistant", "So?")]
    assert structure.repair_conversations(df.limit(0)).collect() == []


def test_a_long_conversation():
    turns = ["u", "a"] * 1500
    del turns[::97]
    cost, edits = structure.cheapest_edits(turns, [""] * len(turns))
    assert cost == sum(COSTS[e] for e in edits) and len(turns) == len(edits) - edits.count("I")
