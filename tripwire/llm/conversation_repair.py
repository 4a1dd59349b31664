"""Repairing the turn structure of conversations at the least cost.

A well-formed conversation is empty, or has an optional system turn and then pairs of a user
and an assistant turn. A faulty one is repaired by edits: keep, delete or re-role a row, or
insert an empty turn. Rows times the role of the last turn form a lattice in which every way from
the first row to the end is a repair.

The cheapest way is found by the auction algorithm for shortest paths. Every node has a price. A path
grows from a node along its cheapest arc while the prices along it add up; where they
don't, the price of its last node rises and the path shrinks by that node. Paths start from the last rows
first and stop at nodes whose price is final, so each row is worked on once. A final price is the exact
cost to the end. Arcs whose cost equals the difference of their prices therefore
make up all cheapest repairs, and the walk that takes the first such arc by name gives the least.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
TRUNCATED = 5
#: What the last turn can be, with the states that a user, assistant or system turn leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The role of an inserted or changed turn after each state.
WANTED = ("user", "user", "assistant", "user")
BLANK = re.compile(r"[\x20\x09-\x0D]*")
ENDS_WELL = re.compile(r"[.!?][\x20\x09-\x0D]*\Z")
FAULTS = ("blank", "duplicate", "truncated")
RESULT = pa.schema([
    *((name, pa.int64()) for name in ("conv_id", "gaps", *FAULTS, "illegal", "cost")), ("audit", pa.string()),
    ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


class Arc(NamedTuple):
    """An edit: its initial, cost, the rows it uses up and the state after it."""

    edit: str
    cost: int
    rows: int
    state: int


def arcs_of(row: str) -> list[list[Arc]]:
    """The edits possible at a row in each state, by name.

    A row is the initial of its role, in upper case if it is truncated; ``-`` if it must go, and
    ``$`` stands for the end of the conversation.
    """
    out = []
    for state in range(4):
        changed = NEXT[state][WANTED[state][0]]
        arcs = [Arc("I", INSERT, 0, changed)]
        if row != "$":
            arcs.append(Arc("D", DELETE, 1, state))
        if row not in "$-":
            extra = TRUNCATED if row.isupper() else 0
            arcs.append(Arc("R", REROLE + extra, 1, changed))
            if row.lower() in NEXT[state]:
                arcs.append(Arc("K", KEEP + extra, 1, NEXT[state][row.lower()]))
        out.append(sorted(arcs))
    return out


ARCS = {row: arcs_of(row) for row in "suaxSUAX-$"}


def settle_prices(rows: str) -> list[list[int]]:
    """The exact cost from every row and state to the end, by auction."""
    prices = [[0] * 4 for _ in range(len(rows) + 1)]
    for at in range(len(rows), -1, -1):
        price, arcs = prices[at], ARCS[rows[at] if at < len(rows) else "$"]
        final = {START, ASSISTANT} if at == len(rows) else set()
        for origin in range(4):
            path = [origin]
            while path[-1] not in final:
                state = path[-1]
                offer, arc = min((arc.cost + prices[at + arc.rows][arc.state], arc) for arc in arcs[state])
                if price[state] < offer:
                    price[state] = offer
                    if len(path) > 1:
                        path.pop()
                elif arc.rows:
                    break
                else:
                    path.append(arc.state)
            final.update(path)
    return prices


@lru_cache(maxsize=100_000)
def cheapest_repair(rows: str) -> tuple[int, str]:
    """The least cost and, of the edits that reach it, the first in alphabetical order."""
    prices, at, state, edits = settle_prices(rows), 0, START, []
    while at < len(rows) or state not in (START, ASSISTANT):
        arcs = ARCS[rows[at] if at < len(rows) else "$"][state]
        arc = next(a for a in arcs if prices[at][state] == a.cost + prices[at + a.rows][a.state])
        edits.append(arc.edit)
        at, state = at + arc.rows, arc.state
    return prices[0][START], "".join(edits)


def describe_rows(turns: list[dict]) -> tuple[str, list[int], int]:
    """The rows as ``arcs_of`` takes them, how many have each fault, and the adjacent roles that don't fit."""
    seen, counts, rows, initials = set(), [0, 0, 0], [], []
    for role, text in ((t["role"], t["text"]) for t in turns):
        fault = (0 if BLANK.fullmatch(text) else 1 if (role, text) in seen else 2 if not ENDS_WELL.search(text) else None)
        seen.add((role, text))
        initials.append(role[:1])
        row = role[:1] if role[:1] in ("s", "u", "a") else "x"
        if fault is not None:
            counts[fault] += 1
            row = row.upper() if fault == 2 else "-"
        rows.append(row)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    return "".join(rows), counts, illegal


def apply_edits(turns: list[dict], edits: str) -> list[dict]:
    out, left, state = [], iter(turns), START
    for edit in edits:
        turn = {"role": WANTED[state], "text": ""} if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit == "R":
            turn = {"role": WANTED[state], "text": turn["text"]}
        out.append(turn)
        state = NEXT[state][turn["role"][0]]
    return out


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (``turn``, ``role``, ``text``) with its faults and cheapest repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count rows by
    their first fault: no text, a role and text seen before, or no closing punctuation. ``illegal``
    counts neighbours whose roles don't follow each other. Blank and repeated rows are always
    deleted; a truncated row that stays costs 5. ``audit`` lists the edits by initial, and ``repaired`` holds the turns after them.

    Rows are taken by turn, nulls first, then by role and text. A null role or text counts as one space, so
    such a role is never kept and such a text is blank; rows without ``conv_id`` form one conversation. Long texts are
    kept whole. A conversation is worked on in one task, which holds its rows. Other columns are ignored.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.struct(
        F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text")).alias("row"))
    turn = F.col("row.turn")
    gaps = F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0))
    conversations = rows.groupBy("conv_id").agg(gaps.alias("gaps"), F.sort_array(F.collect_list("row")).alias("turns"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conversation in batch.to_pylist():
                turns = conversation.pop("turns")
                described, faults, illegal = describe_rows(turns)
                cost, audit = cheapest_repair(described)
                out.append({**conversation, **dict(zip(FAULTS, faults, strict=True)), "illegal": illegal, "cost": cost,
                            "audit": audit, "repaired": apply_edits(turns, audit)})
            yield pa.RecordBatch.from_pylist(out, RESULT)

    return conversations.mapInArrow(repair, from_arrow_schema(RESULT))
