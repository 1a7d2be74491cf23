"""Repair of conversations whose turns are blank, repeated, cut short or out of order.

A sound conversation has an optional system turn and then user and assistant
in turn. The cheapest edits that lead there are found by iterative-deepening
A*: a depth-first search in the alphabetical order of the edits, under a cost
bound that rises until a path is accepted. What a failed search learns about
the cost still to come is kept per state, so no state fails twice under the
same bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
_COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
CUT_SHORT = 3  # for a truncated turn that stays
#: What has been written so far: nothing, a system, user or assistant turn; and what each role then leads to.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
_DONE = (_START, _ASSISTANT)
_LEGAL = {"su", "ua", "au"}
_SPACE = " \t\n\x0b\x0c\r"
_ROLES = {"u": "user", "a": "assistant"}


def find_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn (role, text): ``blank``, ``duplicate`` of an earlier one, ``truncated``, or none."""
    seen, out = set(), []
    for turn in turns:
        text = turn[1].rstrip(_SPACE)
        out.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return out


def _least_costs(initials: list[str], faults: list[str]) -> list[int]:
    """A lower bound of the cost from each turn on: its faults, and neighbours that can't both stay as they are."""
    out, following, free = [0], None, False
    for initial, fault in zip(reversed(initials), reversed(faults)):
        if fault in ("blank", "duplicate"):
            out.append(out[-1] + _COST[DELETE])
            continue
        clash = not fault and free and initial + following not in _LEGAL
        out.append(out[-1] + (CUT_SHORT if fault else 0) + (min(_COST[INSERT], _COST[REROLE]) if clash else 0))
        following, free = initial, not fault and not clash
    return out[::-1]


def cheapest_edits(initials: list[str], faults: list[str]) -> tuple[int, str]:
    """The least cost of a sound conversation and its edits, the first in ASCII order among equally cheap ones."""
    floor, least, n = {}, _least_costs(initials, faults), len(initials)

    def moves(at: int, state: int) -> Iterator[tuple[str, int, tuple[int, int]]]:
        if at < n:
            yield DELETE, _COST[DELETE], (at + 1, state)
        role, after = list(_NEXT[state].items())[-1]
        yield INSERT, _COST[INSERT], (at, after)
        if at < n and faults[at] not in ("blank", "duplicate"):
            more = CUT_SHORT if faults[at] else 0
            if initials[at] in _NEXT[state]:
                yield KEEP, more, (at + 1, _NEXT[state][initials[at]])
            if initials[at] != role:
                yield REROLE, _COST[REROLE] + more, (at + 1, after)

    def need(node: tuple[int, int]) -> int:
        return floor.get(node, least[node[0]])

    root = (0, _START)
    while True:
        bound = need(root)
        path, stack = [], [(root, bound, moves(*root))]
        while stack:
            node, left, open_moves = stack[-1]
            if node[0] == n and node[1] in _DONE:
                return bound - left, "".join(path)
            for letter, cost, after in open_moves:
                if cost + need(after) <= left:
                    path.append(letter)
                    stack.append((after, left - cost, moves(*after)))
                    break
            else:
                floor[node] = max(need(node), min(cost + need(after) for _, cost, after in moves(*node)))
                stack.pop()
                del path[-1:]


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns that ``edits`` leave: kept ones as they are, inserted ones with an empty text."""
    out, rest, state = [], iter(turns), _START
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        initial = role[:1] if edit == KEEP else list(_NEXT[state])[-1]
        out.append((role if edit == KEEP else _ROLES[initial], text))
        state = _NEXT[state][initial]
    return out


def _repair(rows: list[dict]) -> dict:
    turns = [(r["role"], r["text"]) for r in rows]
    numbers, faults = [r["turn"] for r in rows if r["turn"] is not None], find_faults(turns)
    initials = [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(initials, faults)
    return {"gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:])), "cost": cost, "audit": audit,
            "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)]}


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Repair each conversation of ``conv_id``, ``turn``, ``role`` and ``text``; one row each.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and
    the last), the turns that are ``blank``, ``duplicate`` or ``truncated``
    (each by its first fault), ``illegal`` neighbours, and the ``cost``,
    ``audit`` (one letter per edit: Delete, Insert, Keep, Rerole) and
    ``repaired`` turns of the cheapest repair.

    Turns go by ``turn``, a null one first, then by role and text. A null
    role or text reads as one space. Rows without ``conv_id`` are left out;
    no rows give no conversations. One conversation is one row, so it has to
    fit a task.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    whole = conversations.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))
    id_type = conversations.schema["conv_id"].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_repair(rows.as_py()) for rows in batch["turns"]]
            yield pa.record_batch(
                {"conv_id": batch["conv_id"]} | {c: pa.array([f[c] for f in found], pa.int64()) for c in _COUNTS}
                | {"audit": pa.array([f["audit"] for f in found], pa.string()),
                   "repaired": pa.array([f["repaired"] for f in found], _TURNS)})

    counts = ", ".join(f"{c} long" for c in _COUNTS)
    return whole.mapInArrow(repair, f"conv_id {id_type}, {counts}, audit string, repaired array<struct<role: string, text: string>>")
