"""Repair of conversations whose turns are damaged: the cheapest edits that restore the order of roles.

A sound conversation may open with a system turn and then alternates between user and assistant, who has
the last word. Its turns can be kept, given another role or deleted, and empty ones inserted. The
cheapest edits are found by depth-first branch and bound: the cheapest edit is tried first, the search
turns back where the cost so far and the least cost of the remaining turns exceed the best solution
known, and where the same turn was reached in the same state by better edits. What remains is optimal.

Spark sorts each conversation's turns twice into one stream, first without and then with their texts.
A task plans from the first, in one byte a turn, and edits the second as it passes, so texts are never
held together. Long conversations are planned in parts, which keeps their cost in proportion.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
COST = {"K": 0, "R": 1, "D": 2, "I": 5}  # keep, give another role, delete, insert an empty turn
CUT_COST = 5  # of a truncated turn that stays
PART = 16  # turns that are planned together
SPACE = " \t\n\x0b\x0c\r"

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ADDED = ("user", "user", "assistant", "user")  # the role that an edit can give to the next turn
COMPLETE = (0, 3)
LEGAL = {"su", "ua", "au"}


def turn_code(role: str, fault: str | None) -> int:
    """What the search needs to know of a turn: its role's initial, and whether it must go or costs more to keep."""
    return "sua".find(role[:1] or "-") % 4 * 3 + (0 if fault is None else 1 if fault == TRUNCATED else 2)


def edits_of(state: int, code: int) -> list[tuple[int, str, int]]:
    """The edits (cost, name, next state) open to a turn, dearest first."""
    initial, kind = "sua-"[code // 3], code % 3
    found = [(COST["D"], "D", state)]
    if kind < 2:
        found.append((COST["R"] + CUT_COST * kind, "R", FOLLOWS[state][ADDED[state][0]]))
        if initial in FOLLOWS[state]:
            found.append((COST["K"] + CUT_COST * kind, "K", FOLLOWS[state][initial]))
    return sorted(found, reverse=True)


EDITS = [[edits_of(state, code) for code in range(12)] for state in range(4)]
INSERTED = [FOLLOWS[state][ADDED[state][0]] for state in range(4)]


def search(codes: bytes, entries: dict[int, tuple[int, int]], last: bool) -> dict[int, tuple[int, int, str]]:
    """The best edits of a run of turns for each state that it can end in; of the last run, for a complete end.

    ``entries`` has the cost so far and the rank among equal costs of each state that the run can start
    in. Results are (cost, rank, edits), and the least one is best. Edits at the end of a run are left to
    the next, so that of two plans for the same turns neither is the beginning of the other.
    """
    n = len(codes)
    rest = [*accumulate((COST["D"] if code % 3 else 0 for code in reversed(codes)), initial=0)][::-1]
    ends = {-1} if last else {0, 1, 2, 3}
    found: dict[int, tuple[int, int, str]] = {}
    worst = None  # of the solutions known, once there is one for each end
    reached: dict[tuple[int, int], tuple[int, int, str]] = {}
    stack = []

    def visit(i: int, state: int, plan: tuple[int, int, str]) -> None:
        known = reached.get((i, state))
        if (known is None or plan < known) and (worst is None or (plan[0] + rest[i], *plan[1:]) <= worst):
            reached[i, state] = plan
            stack.append((i, state, plan))

    for state, (cost, rank) in entries.items():
        visit(0, state, (cost, rank, ""))
    while stack:
        i, state, plan = stack.pop()
        if reached[i, state] < plan or (worst is not None and (plan[0] + rest[i], *plan[1:]) > worst):
            continue
        cost, rank, edits = plan
        if i == n:
            end = -1 if last and state in COMPLETE else None if last else state
            if end in ends and (end not in found or plan < found[end]):
                found[end] = plan
                worst = max(found.values()) if len(found) == len(ends) else None
        if i < n or last:
            visit(i, INSERTED[state], (cost + COST["I"], rank, edits + "I"))
        if i < n:
            for more, edit, after in EDITS[state][codes[i]]:
                visit(i + 1, after, (cost + more, rank, edits + edit))
    return found


def cheapest_edits(codes: bytes) -> tuple[int, list[str]]:
    """Cost and edits of the cheapest repair, the first in order of letters among equal ones."""
    entries, plans = {0: (0, 0)}, {0: None}
    for at in range(0, max(len(codes) - PART, 0), PART):
        ranked = sorted((rank, edits, cost, end) for end, (cost, rank, edits) in search(codes[at : at + PART], entries, False).items())
        by_rank = {rank: plans[state] for state, (_, rank) in entries.items()}
        entries = {end: (cost, place) for place, (_, _, cost, end) in enumerate(ranked)}
        plans = {end: (by_rank[rank], edits) for rank, edits, _, end in ranked}
    at = len(range(0, max(len(codes) - PART, 0), PART)) * PART
    cost, rank, edits = search(codes[at:], entries, True)[-1]
    parts, plan = [edits], next(plans[state] for state, entry in entries.items() if entry[1] == rank)
    while plan:
        plan, edits = plan
        parts.append(edits)
    return cost, parts[::-1]


@lru_cache(100_000)
def short_edits(codes: bytes) -> tuple[int, list[str]]:
    """The same, remembered: most conversations are short and many are alike."""
    return cheapest_edits(codes)


class Turns:
    """Collects the repaired conversations turn by turn."""

    columns = "turn bigint, old_role string, fault string, edit string, role string, text string"

    def __init__(self):
        self.rows = []

    def begin(self, conversation) -> None:
        self.conversation, self.place = conversation, 0

    def add(self, turn, old_role, fault, edit, role, text) -> None:
        self.rows.append((self.conversation, self.place, turn, old_role, fault, edit, role, text))
        self.place += 1

    def end(self, cost: int, parts: list[str]) -> None:
        pass


class Report:
    """Collects one row for each conversation: what was wrong with it and what the repair did."""

    columns = (
        "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"
    )

    def __init__(self):
        self.rows = []

    def begin(self, conversation) -> None:
        self.conversation, self.digest, self.started = conversation, hashlib.sha256(), False
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.first = self.turn = self.initial = None
        self.turns = self.illegal = 0

    def add(self, turn, old_role, fault, edit, role, text) -> None:
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            if self.initial is not None and self.initial + old_role[:1] not in LEGAL:
                self.illegal += 1
            self.initial = old_role[:1]
            if turn is not None and turn != self.turn:
                self.first, self.turn, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if edit != "D":
            self.digest.update(f"{chr(10) if self.started else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.started = True

    def end(self, cost: int, parts: list[str]) -> None:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        self.rows.append((self.conversation, gaps, *self.faults.values(), self.illegal, cost, "".join(parts), self.digest.hexdigest()))


def mended(turns: DataFrame, collector: Callable, names: tuple[str, str, str, str], more: str) -> DataFrame:
    """Plan and apply the repair of every conversation, and return what ``collector`` makes of it."""
    conv, turn, role, text = (F.col(name) for name in names)
    kind = turns.schema[names[0]].dataType
    rows = turns.select(
        conv.alias("conv"), turn.cast("bigint").alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
    ).repartition("conv")
    # All windows and the sort keep to the first distribution, so the texts are shuffled once.
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = rows.withColumn("place", F.row_number().over(order))
    again = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("place")) > 1
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    rows = rows.withColumn("again", again).withColumn("end", end)
    fault = F.when(F.col("end") == "", BLANK).when(F.col("again"), DUPLICATE).when(~F.col("end").isin(*".!?"), TRUNCATED)
    twice = rows.select("conv", "turn", "role", "text", "place", fault.alias("fault"), F.explode(F.array(F.lit(0), F.lit(1))).alias("pass"))
    twice = twice.withColumn("text", F.when(F.col("pass") == 1, F.col("text"))).sortWithinPartitions("conv", "pass", "place")
    form = StructType([StructField(names[0], kind), *StructType.fromDDL(more + collector.columns).fields])
    schema = to_arrow_schema(form)

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, codes, steps = collector(), bytearray(), None
        for batch in batches:
            for conv, turn, role, text, place, fault, planned in zip(*(column.to_pylist() for column in batch.columns)):
                if not planned:
                    if place == 1:
                        codes = bytearray()
                    codes.append(turn_code(role, fault))
                    continue
                if place == 1:
                    out.begin(conv)
                    cost, parts = (short_edits if len(codes) <= PART else cheapest_edits)(bytes(codes))
                    steps, state, left = (edit for part in parts for edit in part), 0, len(codes)
                    state, edit = insert(out, steps, state)
                new = None if edit == "D" else role if edit == "K" else ADDED[state]
                out.add(turn, role, fault, edit, new, None if edit == "D" else text)
                state = state if edit == "D" else FOLLOWS[state][new[0]]
                state, edit = insert(out, steps, state)
                left -= 1
                if not left:
                    out.end(cost, parts)
            columns = zip(*out.rows) if out.rows else [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
            out.rows = []

    def insert(out, steps: Iterator[str], state: int) -> tuple[int, str | None]:
        """Add the turns that the plan inserts here; returns the edit of the next given turn."""
        for edit in steps:
            if edit != "I":
                return state, edit
            out.add(None, None, None, "I", ADDED[state], "")
            state = INSERTED[state]
        return state, None

    return twice.mapInArrow(mend, form)


def repair(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every turn of every conversation with what the repair makes of it, in order.

    Columns: the conversation, place (from 0, deleted turns included), turn, old_role, fault, edit (K kept,
    R given another role, D deleted, I inserted), role and text, both NULL for deleted turns. A turn's
    fault is the first that holds: blank (no text but white space), duplicate (same role and text as an
    earlier turn) or truncated (doesn't end in a full stop, question or exclamation mark).

    Turns are ordered by number, those without one first, then by role and text. A NULL role or text
    counts as empty, and rows with a NULL conversation are one conversation. An empty table stays empty.
    """
    return mended(turns, Turns, (conv_col, turn_col, role_col, text_col), "place bigint, ")


def repair_report(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cost and edits of its repair, and a digest of the result.

    gaps counts the turn numbers missing between the first and the last, illegal the neighbours whose roles
    may not follow each other. audit has a letter for each edit, as in ``repair``, and repaired_sha256 is
    the digest of the repaired turns as lines ``role:text``. Odd rows are treated as in ``repair``.
    """
    return mended(turns, Report, (conv_col, turn_col, role_col, text_col), "")
