"""Repaired conversations against every possible list of edits. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from waymark.llm import conversation_repair as repairs

TURNS = "conv_id long, turn long, role string, text string, place string"
IN_ORDER = re.compile(r"(s?(ua)+)?")


def faults_of(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def cheapest(rows):
    """Try all edits of every turn, with up to two inserted turns before each and at the end."""
    ways = []
    for (_, role, text), fault in zip(rows, faults_of(rows)):
        more = 3 if fault == "truncated" else 0
        keep = [] if fault in ("blank", "duplicate") else [("K", more, role, text), ("R", 3 + more, "user", text), ("R", 3 + more, "assistant", text)]
        ways += [("insert",), [("D", 4, None, None), *keep]]
    ways.append(("insert",))
    added = [[], *([("I", 3, r, "")] for r in ("user", "assistant")), *([("I", 3, a, ""), ("I", 3, b, "")] for a, b in (("user", "assistant"), ("assistant", "user")))]
    options = [added if way == ("insert",) else [[edit] for edit in way] for way in ways]
    best = None
    for choice in itertools.product(*options):
        edits = [edit for part in choice for edit in part]
        left = [(role, text) for _, _, role, text in edits if role is not None]
        if IN_ORDER.fullmatch("".join(role[:1] or "?" for role, _ in left)):
            found = (sum(e[1] for e in edits), "".join(e[0] for e in edits), "\n".join(f"{r}:{t}" for r, t in left))
            best = min(best or found, found)
    return best


def invented(rng, size):
    texts = ["Where is the mill?", "By the river.", "It opens at", "", " \t", "Thanks!"]
    return [(turn, rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice(texts)) for turn in range(size)]


def test_repairs_are_the_cheapest_of_all(spark, monkeypatch):
    rng = random.Random(4)
    given = {i: invented(rng, i % 4) for i in range(60)}
    rows = [(i, *row, "extra") for i, turns in given.items() for row in turns]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    ids = spark.range(60).withColumnRenamed("id", "conv_id")
    found = {r.conv_id: r for r in repairs.report_repairs(repairs.repair_conversations(turns), ids).collect()}
    assert len(found) == 60
    for i, rows in given.items():
        cost, audit, text = cheapest(rows)
        initials = [role[:1] for _, role, _ in rows]
        assert (found[i].cost, found[i].audit) == (cost, audit)
        assert found[i].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert found[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert [found[i][name] for name in ("blank", "duplicate", "truncated")] == [faults_of(rows).count(n) for n in ("blank", "duplicate", "truncated")]


def edits_of(rows):
    turns = [repairs.Turn(turn, role, text, fault, False) for (turn, role, text), fault in zip(rows, faults_of(rows))]
    return [(edit.name, edit.role) for edit in repairs.repair(turns)]


def test_long_conversations_are_settled_on_the_way(monkeypatch):
    rows = [(turn, role, f"{turn} {text}") for turn, role, text in invented(random.Random(5), 3000)]
    whole = edits_of(rows)
    monkeypatch.setattr(repairs, "WAITING", 7)
    assert edits_of(rows) == whole


def test_colliding_hashes_change_nothing(monkeypatch):
    rows = [(turn, role, f"{turn} {text}") for turn, role, text in invented(random.Random(6), 300)]
    whole = edits_of(rows)
    monkeypatch.setattr(repairs, "MODULUS", 3)
    assert edits_of(rows) == whole


def test_odd_rows(spark):
    hello = "Hello."
    rows = [(1, None, "user", hello), (1, 5, "assistant", "Hi."), (1, 5, "assistant", "Hi."), (1, 9, None, None), (None, 1, "user", hello), (2, 1, "user", None)]
    turns = spark.createDataFrame([(*row, "extra") for row in rows], TURNS)
    repaired = repairs.repair_conversations(turns)
    found = {r.conv_id: r for r in repairs.report_repairs(repaired, turns).collect()}
    assert set(found) == {1, 2}
    assert (found[1].audit, found[1].gaps, found[1].duplicate, found[1].blank, found[1].cost) == ("KKDD", 3, 1, 1, 8)
    assert (found[2].audit, found[2].repaired_sha256) == ("D", hashlib.sha256().hexdigest())
    assert repaired.filter("edit = 'K'").count() == 2
    none = turns.limit(0)
    assert repairs.report_repairs(repairs.repair_conversations(none), none).count() == 0
    report = repairs.report_repairs(repairs.repair_conversations(none), turns).filter("conv_id = 1").first()
    assert (report.cost, report.audit, report.gaps) == (0, "", 0)
    assert repaired.filter(F.col("role").isNull() | F.col("text").isNull()).count() == 0
