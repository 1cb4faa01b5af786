"""The repair against a search through all edit sequences."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import groupby

from linkstat.llm import conversation_repair as repair

SOUND = re.compile(r"(s?(ua)+)?")
NAMES = {"u": "user", "a": "assistant"}


def faults(turns):
    """First fault of each (role, text)."""
    found, seen = [], set()
    for role, text in turns:
        bare = (text or "").strip(" \t\n\x0b\f\r")
        found.append("blank" if not bare else "duplicate" if (role, text) in seen
                     else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns):
    """Cost, audit and repaired turns of the best of all edit sequences, tried in order of cost and audit."""
    found = faults(turns)
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit, lines
        if (at, roles[-1:], len(roles) == 1) in done:
            continue
        done.add((at, roles[-1:], len(roles) == 1))
        steps = [(3, "I", 0, r, (f"{NAMES[r]}:",)) for r in "ua"]
        if at < len(turns):
            role, text = turns[at]
            steps.append((4, "D", 1, "", ()))
            if found[at] in (None, "truncated"):
                more = 3 * (found[at] == "truncated")
                steps.append((more, "K", 1, (role or " ")[:1], (f"{role}:{text}",)))
                steps += [(3 + more, "R", 1, r, (f"{NAMES[r]}:{text}",)) for r in "ua"]
        for more, edit, on, role, line in steps:
            if re.fullmatch(r"s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + more, audit + edit, at + on, roles + role, lines + line))


def check(spark, conversations):
    rows = [(i, n, role, text) for i, turns in enumerate(conversations) for n, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv int, n int, role string, text string").selectExpr("*", "1 AS id", "2 AS mark")
    reports = {r.id: r for r in repair.report(df, "conv", "n", "role", "text").collect()}
    edits = sorted(repair.repair(df, "conv", "n", "role", "text").collect(), key=lambda r: (r.id, r.step))
    edits = {i: list(group) for i, group in groupby(edits, key=lambda r: r.id)}
    for i, turns in enumerate(conversations):
        if turns:
            cost, audit, lines = cheapest(turns)
            assert (reports[i].cost, reports[i].audit) == (cost, audit), turns
            assert reports[i].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
            assert [f"{r.role}:{r.text}" for r in edits[i] if r.edit != "D"] == [*lines]
            assert [r.fault for r in edits[i] if r.edit != "I"] == faults(turns)


def test_repair_is_the_cheapest_and_first(spark):
    # Made-up turns over few roles and texts, so that every fault occurs.
    rng = random.Random(5)
    roles = ["system", "user", "assistant", "tool", None, ""]
    texts = ["Yes.", "No!", "so", "", " \n", None, "One? ", "end\t", "x" * 50 + "1.", "x" * 50 + "2."]
    check(spark, [[(rng.choices(roles, [2, 6, 6, 1, 1, 1])[0], rng.choice(texts))
                   for _ in range(rng.randint(1, 9))] for _ in range(400)])


def test_long_conversation_and_hot_id(spark):
    turns = [("user" if n % 2 else "assistant", f"turn {n}{'.' * (n % 7 > 0)}") for n in range(20_000)]
    df = spark.createDataFrame([(None, n, *turn) for n, turn in enumerate(turns)],
                               "conv string, n long, role string, text string")
    row, = repair.report(df, "conv", "n", "role", "text").collect()
    assert row.id is None and row.truncated == 2_858 and row.illegal == 0 and row.gaps == 0
    assert len(row.audit) - row.audit.count("I") == 20_000
    assert repair.repair(df.limit(0), "conv", "n", "role", "text").count() == 0


def test_order_gaps_and_repeated_rows(spark):
    rows = [("a", 7, "assistant", "Fine."), ("a", None, "system", "Be kind."), ("a", 2, "user", "How?"),
            ("a", 2, "user", "How?"), ("a", 4, "user", "And you?")]
    df = spark.createDataFrame(rows, "conv string, n long, role string, text string")
    row, = repair.report(df, "conv", "n", "role", "text").collect()
    assert (row.gaps, row.duplicate, row.illegal) == (3, 1, 2)
    assert (row.cost, row.audit) == (7, "KKDIKK")
