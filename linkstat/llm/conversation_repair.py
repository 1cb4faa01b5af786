"""Repair of the turn structure of conversations with the fewest changes.

A sound conversation is empty, or an optional system turn followed by pairs
of a user's and an assistant's turn.  Edits have costs: keeping a turn 0,
giving it another role 3, inserting an empty turn 3, deleting one 4, and 3
more for leaving a truncated text in.  Blank and repeated turns are always
deleted.  Of the cheapest ways the one whose edit initials (``D``, ``I``,
``K``, ``R``) come first in ASCII order is taken.

The least costs to the end of a conversation are worked out backward, but
kept only at every square-root-th turn; walking forward, each block of
turns is worked out again from the next kept costs.  One byte a turn and
these few costs are all that is held of a conversation.  To make this
possible each turn is sent twice, first without and then with its text, so
texts stream through the task in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from math import inf, isqrt
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkstat.llm.tables import text_slices

FAULTS = (None, "truncated", "blank", "duplicate")
#: Roles by initial, and at the same time the places where a conversation can stand after them.
OTHER, SYSTEM, USER, ASSISTANT = range(4)
START = 0
#: Role that a new turn takes at each place.
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
RELABEL, INSERT, DELETE, TRUNCATED = 3, 3, 4, 3
#: Output rows, and characters of their texts, that are put together.
ROWS_AT_ONCE, CHARS_AT_ONCE = 10_000, 4_000_000


class Edit(NamedTuple):
    """One step of a repair; an inserted turn has no number, old role or fault."""

    id: Any
    step: int
    turn: int | None
    old_role: str | None
    fault: str | None
    edit: str
    cost: int
    role: str | None
    text: str | None


def _with_inserts(costs: list[float]) -> list[float]:
    """Costs from each place when turns may first be inserted; two are always enough."""
    return [min(cost, INSERT + costs[NEXT[at]], 2 * INSERT + costs[NEXT[NEXT[at]]])
            for at, cost in enumerate(costs)]


def _choices(after: list[float], at: int, mark: int) -> dict[str, tuple[float, int]]:
    """Least cost to the end, and the next place, for each way to treat a turn."""
    fault, role = divmod(mark, 4)
    choices = {"D": (DELETE + after[at], at)}
    if FAULTS[fault] in (None, "truncated"):
        extra = fault * TRUNCATED
        if role == NEXT[at] or (role == SYSTEM and at == START):
            choices["K"] = (extra + after[role], role)
        choices["R"] = (RELABEL + extra + after[NEXT[at]], NEXT[at])
    return choices


def _before(after: list[float], mark: int) -> list[float]:
    """Least costs from each place before a turn, given those after it."""
    return _with_inserts([min(_choices(after, at, mark).values())[0] for at in range(4)])


def plan_edits(marks: bytes) -> Iterator[tuple[str, int]]:
    """Each edit and the place it leads to, for turns given as ``4 * fault + role``."""
    size = len(marks)
    block = isqrt(size) + 1
    costs = end = _with_inserts([0, inf, inf, 0])
    checkpoints = {size: end}
    for i in reversed(range(size)):
        costs = _before(costs, marks[i])
        if i % block == 0:
            checkpoints[i] = costs
    at = START
    for first in range(0, size, block):
        last = min(first + block, size)
        ahead = [checkpoints[last]]
        for i in reversed(range(first, last)):
            ahead.append(_before(ahead[-1], marks[i]))
        for i in range(first, last):
            here = ahead.pop()
            choices = _choices(ahead[-1], at, marks[i])
            while here[at] < choices["D"][0] and here[at] == INSERT + here[NEXT[at]]:
                at = NEXT[at]
                yield "I", at
                choices = _choices(ahead[-1], at, marks[i])
            edit = next(e for e, (cost, _) in choices.items() if cost == here[at])
            at = choices[edit][1]
            yield edit, at
    while at not in (START, ASSISTANT):
        at = NEXT[at]
        yield "I", at


def _edits(turns: Iterator[tuple]) -> Iterator[Edit]:
    """The repair of every conversation, from turns in the order of ``_turns_twice``."""
    for key, rows in groupby(turns, itemgetter(0)):
        steps = count()
        marks = bytearray()
        plan = None
        for _, with_text, turn, role, mark, text in rows:
            if not with_text:
                marks.append(mark)
                continue
            if plan is None:
                plan, marked = plan_edits(bytes(marks)), iter(marks)
            fault = next(marked) // 4
            edit, at = next(plan)
            while edit == "I":
                yield Edit(key, next(steps), None, None, None, "I", INSERT, NAMES[at], "")
                edit, at = next(plan)
            cost = {"D": DELETE, "K": 0, "R": RELABEL}[edit] + (fault == 1 and edit != "D") * TRUNCATED
            new = {"D": None, "K": role, "R": NAMES.get(at)}[edit]
            yield Edit(key, next(steps), turn, role, FAULTS[fault], edit, cost, new, text)
        for _, at in plan:
            yield Edit(key, next(steps), None, None, None, "I", INSERT, NAMES[at], "")


def _reports(edits: Iterator[Edit]) -> Iterator[tuple]:
    """One row per conversation from its edits."""
    for key, rows in groupby(edits, itemgetter(0)):
        faults = dict.fromkeys(FAULTS, 0)
        audit, digest, joint = [], hashlib.sha256(), b""
        first = last = initial = None
        turns = cost = illegal = 0
        for row in rows:
            audit.append(row.edit)
            cost += row.cost
            if row.edit != "I":
                faults[row.fault] += 1
                before, initial = initial, (row.old_role or " ")[0]
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                if row.turn is not None and row.turn != last:
                    first = row.turn if first is None else first
                    last, turns = row.turn, turns + 1
            if row.edit != "D":
                digest.update(joint + f"{row.role}:{row.text}".encode())
                joint = b"\n"
        yield (key, last - first + 1 - turns if turns else 0, faults["blank"], faults["duplicate"],
               faults["truncated"], illegal, cost, "".join(audit), digest.hexdigest())


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    chars = 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*map(pa.array, zip(*held), schema.types)], schema=schema)

    for row in rows:
        held.append(row)
        chars += len(row[-1] or "")
        if len(held) >= ROWS_AT_ONCE or chars >= CHARS_AT_ONCE:
            yield batch()
            held, chars = [], 0
    if held:
        yield batch()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in text_slices(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _turns_twice(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns in the order of each conversation, first with a mark and then with their texts."""
    # Space and the characters from tab to carriage return separate words.
    end = F.rtrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r"))
    initial = F.left("role", F.lit(1))
    rows = turns.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{turn_col}`").cast("long").alias("turn"),
        F.col(f"`{role_col}`").alias("role"), F.col(f"`{text_col}`").alias("text"))
    rows = rows.withColumns({"beginning": F.left("text", F.lit(32)), "hash": F.unhex(F.md5("text"))})
    same = Window.partitionBy("id", "role", "hash").orderBy(F.asc_nulls_first("turn"))
    marks = rows.select(
        "id", "turn", "role", "beginning", "hash",
        F.when(end == "", 2).when(F.right(end, F.lit(1)).isin(".", "!", "?"), 0).otherwise(1).alias("fault"),
        F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT)
        .otherwise(OTHER).alias("initial"))
    fault = F.when((F.col("fault") != 2) & (F.row_number().over(same) > 1), 3).otherwise(F.col("fault"))
    marks = marks.withColumns({"with_text": F.lit(False), "mark": 4 * fault + F.col("initial"),
                               "text": F.lit(None).cast("string")})
    texts = rows.withColumns({"with_text": F.lit(True), "mark": F.lit(None).cast("int")})
    order = ["id", "with_text", "turn", "role", "beginning", "hash", "mark"]
    return (marks.select(*order, "text").union(texts.select(*order, "text"))
            .repartition("id").sortWithinPartitions(*order)
            .select("id", "with_text", "turn", "role", "mark", "text"))


def repair(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The edits that repair every conversation, one row each, in order within a partition.

    ``step`` numbers the edits of a conversation.  ``edit`` is ``K`` (keep),
    ``R`` (another role), ``D`` (delete) or ``I`` (insert), and ``role`` and
    ``text`` are what the turn becomes; rows with ``edit`` other than ``D``
    are the repaired conversation.  Turns are taken by ``turn_col``, null
    first; of equal ones by role and text.  Null texts are blank, null roles
    fit nowhere, rows without an id are one conversation, and repeated rows
    are duplicates.  An empty table gives no rows; further columns are ignored.
    """
    ordered = _turns_twice(turns, id_col, turn_col, role_col, text_col)
    schema = StructType().add("id", ordered.schema["id"].dataType)
    for name in Edit._fields[1:]:
        schema = schema.add(name, "long" if name in ("step", "turn", "cost") else "string")
    arrow = to_arrow_schema(schema)
    return ordered.mapInArrow(lambda batches: _batches(_edits(_rows(batches)), arrow), schema)


def report(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row per conversation about its faults and what ``repair`` does to it.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` turns by their first fault, and ``illegal`` neighbours whose
    roles may not follow each other.  ``audit`` joins the edits, and
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    """
    ordered = _turns_twice(turns, id_col, turn_col, role_col, text_col)
    schema = StructType().add("id", ordered.schema["id"].dataType)
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        schema = schema.add(name, "long")
    schema = schema.add("audit", "string").add("repaired_sha256", "string")
    arrow = to_arrow_schema(schema)
    return ordered.mapInArrow(lambda batches: _batches(_reports(_edits(_rows(batches))), arrow), schema)
