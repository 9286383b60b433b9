"""Conversation repair against a plain search over all plans. All turns here are made up for these tests."""

import hashlib
import random
from itertools import product

import pytest

from tessera.llm import conversations as cv

FORM = "conv_id bigint, turn bigint, role string, text string, place string, edit int"  # clashes with inner names
FULL = {"u": "user", "a": "assistant"}


def sound(initials):
    rest = initials[1:] if initials[:1] == "s" else initials
    return initials == "" or (rest != "" and rest == "ua" * (len(rest) // 2))


def plain_plan(codes):
    """The least (cost, edits) over every combination of edits, with at most one turn inserted at each place."""
    best = None
    choices = [["D"] if code % 3 == 2 else ["K", "Ru", "Ra", "D"] for code in codes]
    for edits in product(*choices):
        for added in product(["", "Iu", "Ia"], repeat=len(codes) + 1):
            steps = [s for pair in zip(added, (*edits, "")) for s in pair if s]
            given = iter(codes)
            roles, cost, audit = "", 0, ""
            for step in steps:
                code = None if step[0] == "I" else next(given)
                roles += "" if step == "D" else "sua-"[code // 3] if step == "K" else step[1]
                cost += cv.COST[step[0]] + (cv.CUT_COST if step[0] in "KR" and code % 3 == 1 else 0)
                audit += step[0]
            if sound(roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_plans_are_the_cheapest_and_first_of_all(monkeypatch):
    for codes in [(), *product(range(12), repeat=1), *product(range(12), repeat=2), *random.Random(2).sample([*product(range(12), repeat=3)], 20)]:
        want = plain_plan(codes)
        for part in (1, 2, 128):
            monkeypatch.setattr(cv, "PART", part)
            cost, parts = cv.cheapest_edits(bytes(codes))
            assert (cost, "".join(parts)) == want


def test_long_conversations_have_the_same_plan_in_parts_of_any_size(monkeypatch):
    pick = random.Random(3)
    for _ in range(30):
        codes, plans = bytes(pick.randrange(12) for _ in range(pick.randrange(150, 400))), set()
        for part in (7, 40, 128):
            monkeypatch.setattr(cv, "PART", part)
            cost, parts = cv.cheapest_edits(codes)
            plans.add((cost, "".join(parts)))
        assert len(plans) == 1


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "Why?"), (2, 1, "user", "Because."), (2, 1, "user", "Because."), (2, 5, "user", "And so"),
        (3, None, "assistant", "First."), (3, 4, None, "Odd."), (3, 7, "user", None),
        (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
    ]
    long = [(4, i, ("user", "assistant")[i % 2], f"{'words ' * 50}{i}.") for i in range(3001)]
    return spark.createDataFrame([(*r, "x", 1) for r in random.Random(1).sample(rows + long, len(rows + long))], FORM)


def test_repairs_follow_their_plan(turns):
    report = {r.conv_id: r for r in cv.repair_report(turns).collect()}
    assert [report[1][k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [0, 0, 0, 0, 0, 0, "KKK"]
    assert [report[2][k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [3, 0, 1, 1, 3, 5, "KRDD"]
    assert [report[3][k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [2, 1, 0, 0, 2, 4, "RRD"]
    assert report[None].audit == "KK" and report[4].audit == "K" * 3000 + "D"
    lines = {}
    for r in cv.repair(turns).orderBy("conv_id", "place").collect():
        if r.edit != "D":
            lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for conv, row in report.items():
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines.get(conv, [])).encode()).hexdigest()
        assert sound("".join(line[0] for line in lines.get(conv, [])))


def test_repaired_conversations_need_no_repair(turns):
    again = cv.repair(turns).where("edit <> 'D'").selectExpr("conv_id", "place AS turn", "role", "text")
    assert cv.repair_report(again).where("cost > 0 OR audit RLIKE '[^K]'").count() == 0


def test_an_empty_table_stays_empty(turns):
    assert cv.repair(turns.where("false")).count() == cv.repair_report(turns.where("false")).count() == 0
