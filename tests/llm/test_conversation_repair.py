"""Repairs against a search through all edits. All conversations here are made up."""

import random
import re

import pytest

from tripwire.llm.conversation_repair import cheapest_repair, repair_conversations

FORM = re.compile(r"(s?(ua)+)?")
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}


def every_repair(rows, inserts=3):
    """All ways to edit ``rows``, as cost, edits and the roles that are left."""
    if not rows:
        return [(0, "", "")] + ([(5 + c, "I" + e, r + left) for r in "ua" for c, e, left in every_repair("", inserts - 1)]
                                if inserts else [])
    row, out = rows[0], []
    for cost, edits, left in every_repair(rows[1:], inserts):
        out.append((cost + 2, "D" + edits, left))
        if row != "-":
            extra = 5 * row.isupper()
            out.append((cost + extra, "K" + edits, row.lower() + left))
            out += [(cost + 1 + extra, "R" + edits, role + left) for role in "ua"]
    if inserts:
        out += [(cost + 5, "I" + edits, role + left) for role in "ua" for cost, edits, left in every_repair(rows, inserts - 1)]
    return out


def test_repairs_match_a_full_search():
    rng = random.Random(4)
    cases = ["", "s", "u", "a", "-", "ua", "sua", "X", "UA"] + ["".join(rng.choices("ssuuaaxUA-", k=rng.randint(1, 5))) for _ in range(60)]
    for rows in cases:
        found = min((cost, edits) for cost, edits, left in every_repair(rows, 2) if FORM.fullmatch(left))
        assert cheapest_repair(rows) == found, rows


def test_long_conversations_are_repaired():
    cost, edits = cheapest_repair("ua" * 20_000 + "a")
    assert (cost, len(edits)) == (2, 40_001)


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Yes. "),
        (2, 0, "user", "One."), (2, 1, "user", "Two"), (2, None, None, "Zero."), (2, 3, "assistant", "\t"),
        (3, 0, "assistant", None), (None, 0, "user", "é" * 3_000_000 + "!"), (None, 1, "assistant", "Done!"),
    ]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, turns string")
    got = {r.conv_id: r for r in repair_conversations(frame.repartition(4)).collect()}
    numbers = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert numbers(got[1]) == (2, 0, 1, 0, 1, 2, "KKDK")
    assert [(t.role, t.text) for t in got[1].repaired] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Yes. ")]
    assert numbers(got[2]) == (1, 1, 0, 1, 2, 6, "RRDD")
    assert numbers(got[3]) == (0, 1, 0, 0, 0, 2, "D") and got[3].repaired == []
    assert numbers(got[None])[-2:] == (0, "KK") and len(got[None].repaired[0].text) == 3_000_001
    assert repair_conversations(frame.where("false")).count() == 0


@pytest.mark.parametrize("rows", ["uxa", "aua", "suu", "UUU"])
def test_edits_use_up_every_row(rows):
    assert len(cheapest_repair(rows)[1].replace("I", "")) == len(rows)
