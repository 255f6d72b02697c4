"""Cheapest repair of conversations whose turns do not follow each other as they should.

A sound conversation is empty, or an optional system turn and then pairs of a user and an assistant turn.  Turns can be
kept (free), given another role (3), deleted (4) or inserted with an empty text (3).  Blank turns and repeats
of an earlier turn must go; a truncated turn that stays costs 3 more.  The repair is written as the initials of its edits
(Delete, Insert, Keep, Rerole) in the order of the turns; of equally cheap repairs the least string in ASCII order counts.

The search is iterative-deepening A*: depth first in ASCII order, within a cost bound that
rises until a path fits.  A table keeps for every state (turn reached, role of the last turn) the least cost that
is not yet ruled out, so no state is tried twice with too little left.  Long conversations are searched
from their end, ``STRIDE`` turns at a time, which keeps the work in proportion to their length.

The turns of a conversation are taken by number, null first, then by role and text.  Null roles and texts count as empty, and
a null conv_id is a conversation like any other.  A conversation is one row of the result and so must fit a task; an empty table
gives an empty result.  Other columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondmart.llm.words import bound_batches

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
STRIDE = 8
#: What came last: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_LAST_SIGN = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")
FINDINGS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
REPAIRS = ("conv_id long, " + "".join(f"{name} long, " for name in FINDINGS) + "audit string, turns array<struct<role: string, text: string>>")


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate, truncated or none."""
    seen, out = set(), []
    for turn in turns:
        last = _LAST_SIGN.search(turn[1])
        out.append("blank" if not last else "duplicate" if turn in seen else "truncated" if last[0] not in ".!?" else "")
        seen.add(turn)
    return out


class _Search:
    """Cheapest edits for the initials and faults of one conversation's turns."""

    def __init__(self, initials: list[str], found: list[str]):
        self.initials, self.found, self.size = initials, found, len(initials)
        rest = 0
        self.least = [[0, 2 * INSERT, INSERT, 0]]
        for fault in reversed(found):
            rest += DELETE if fault in ("blank", "duplicate") else TRUNCATED if fault else 0
            self.least.append([rest] * 4)
        self.least.reverse()

    def _moves(self, at: int, last: int) -> Iterator[tuple[str, int, int, int]]:
        """(edit, its cost, turn reached, role of the last turn) in ASCII order."""
        then = ASSISTANT if last == USER else USER
        if at < self.size:
            yield "D", DELETE, at + 1, last
        yield "I", INSERT, at, then
        if at < self.size and self.found[at] in ("", "truncated"):
            more = TRUNCATED if self.found[at] else 0
            role = _INITIALS.get(self.initials[at])
            if role == then or role == SYSTEM and last == START:
                yield "K", more, at + 1, role
            yield "R", REROLE + more, at + 1, then

    def _within(self, at: int, last: int, bound: int, stop: int) -> tuple[str, int] | None:
        """First edits that lead to turn ``stop`` within the bound, counting what is known to follow; None if there are none."""
        path, stack = [], [(at, last, bound, self._moves(at, last))]
        while stack:
            at, last, left, moves = stack[-1]
            if at == stop and (stop < self.size or last in (START, ASSISTANT)):
                return "".join(path), last
            for edit, cost, to, role in moves:
                if cost + self.least[to][role] <= left:
                    path.append(edit)
                    stack.append((to, role, left - cost, self._moves(to, role)))
                    break
            else:
                self.least[at][last] = max(self.least[at][last], min(c + self.least[t][r] for _, c, t, r in self._moves(at, last)))
                stack.pop()
                if path:
                    path.pop()
        return None

    def _deepen(self, at: int, last: int, stop: int) -> tuple[str, int]:
        while (found := self._within(at, last, self.least[at][last], stop)) is None:
            pass
        return found

    def cheapest(self) -> tuple[int, str]:
        """Cost and initials of the cheapest edits."""
        starts = range(0, max(self.size, 1), STRIDE)
        stops = [*starts[1:], self.size]
        faults_from = [least[START] for least in self.least]
        for at, stop in reversed(list(zip(starts, stops))):
            # Every path goes on from ``stop``, so what that costs at least is known for the turns before it.
            follows = min(self.least[stop]) - faults_from[stop]
            for turn in range(at, stop):
                self.least[turn] = [faults_from[turn] + follows] * 4
            for last in range(4):
                self._deepen(at, last, stop)
        edits, last = [], START
        for at, stop in zip(starts, stops):
            part, last = self._deepen(at, last, stop)
            edits.append(part)
        return self.least[0][START], "".join(edits)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits that ``audit`` names."""
    out, rest = [], iter(turns)
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(rest)
        if edit != "D":
            then = _ROLES[ASSISTANT if out and out[-1][0][:1] == "u" else USER]
            out.append((role if edit == "K" else then, text))
    return out


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """Findings, cheapest edits and repaired turns of one conversation."""
    found, initials = faults(turns), [role[:1] for role, _ in turns]
    known = {n for n in numbers if n is not None}
    cost, audit = _Search(initials, found).cheapest()
    return {"gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "turns": [{"role": r, "text": t} for r, t in apply_edits(turns, audit)]}


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    kinds = [("conv_id", pa.int64()), *((name, pa.int64()) for name in FINDINGS), ("audit", pa.string()), ("turns", _TURNS)]
    for conv_id, group in groupby(rows, itemgetter(0)):
        _, numbers, roles, texts = zip(*group)
        row = {"conv_id": conv_id} | repair(list(numbers), list(zip(roles, texts)))
        yield pa.RecordBatch.from_arrays([pa.array([row[name]], kind) for name, kind in kinds], names=[name for name, _ in kinds])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Findings, cost, edits (``audit``) and repaired ``turns`` of every conversation in rows of (conv_id, turn, role, text)."""
    bound_batches()
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return rows.mapInArrow(_repairs, REPAIRS)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``repair_conversations`` with a hash for the repaired turns, for every conv_id of ``conversations``.

    Conversations without any row in ``turns`` are sound and empty.
    """
    repaired = repair_conversations(turns)
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    repaired = repaired.select(F.col("conv_id").alias("id"), *FINDINGS, "audit", text.alias("text"))
    rows = conversations.select("conv_id").distinct().join(repaired, F.col("conv_id").eqNullSafe(F.col("id")), "left")
    return rows.select("conv_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in FINDINGS],
                       F.coalesce("audit", F.lit("")).alias("audit"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("repaired_sha256"))
