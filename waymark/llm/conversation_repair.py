"""Repairing the structure of conversations with the cheapest edits, by dynamic programming over shared edit prefixes."""

import hashlib
from typing import Iterable, Iterator, NamedTuple, Optional

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waymark.llm.text import WORD

# What the roles so far may be: nothing, a system message, a question, an answer. From
# each, the initials of the roles that may follow, and what they lead to.
NOTHING, SYSTEM, QUESTION, ANSWER = range(4)
FOLLOWS = ({"s": SYSTEM, "u": QUESTION}, {"u": QUESTION}, {"a": ANSWER}, {"u": QUESTION})
COMPLETE = (NOTHING, ANSWER)
LEGAL_PAIRS = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# Turns are settled, and leave memory, once so many wait for their final edit.
WAITING = 1000
MODULUS, FACTOR = (1 << 61) - 1, 1_000_003
TURNS = "conv_id bigint, place bigint, turn bigint, fault string, misplaced boolean, edit string, cost int, role string, text string"


class Edit:
    """The last edit of a list of edits, linked to the list before it, which others may share.

    ``up`` holds the lists 1, 2, 4 and so on edits shorter; ``code`` is a hash of all edits so far.
    """

    __slots__ = ("name", "depth", "up", "code", "turn", "role")

    def __init__(self, before: Optional["Edit"], name: str = "", turn: Optional[tuple] = None, role: str = ""):
        self.name, self.turn, self.role = name, turn, role
        self.depth, self.code, self.up = 0, 0, []
        if before is not None:
            self.depth = before.depth + 1
            self.code = (before.code * FACTOR + ord(name)) % MODULUS
            while before is not None:
                self.up.append(before)
                k = len(self.up) - 1
                before = before.up[k] if k < len(before.up) else None

    def cut(self, depth: int) -> "Edit":
        """The list of the first ``depth`` edits."""
        node = self
        while node.depth > depth:
            node = node.up[(node.depth - depth).bit_length() - 1]
        return node

    def since(self, start: "Edit") -> list["Edit"]:
        """The edits after ``start``, in order."""
        found, node = [], self
        while node is not start:
            found.append(node)
            node = node.up[0]
        return found[::-1]


def fork(a: Edit, b: Edit, same) -> tuple[Edit, Edit]:
    """The shortest lists within ``a`` and ``b``, equally long, that differ; or ``a`` and ``b`` cut alike, if none do."""
    depth = min(a.depth, b.depth)
    a, b = a.cut(depth), b.cut(depth)
    if same(a, b):
        return a, b
    for k in reversed(range(len(a.up))):
        if k < len(a.up) and not same(a.up[k], b.up[k]):
            a, b = a.up[k], b.up[k]
    return a, b


def spells_the_same(a: Edit, b: Edit) -> bool:
    """Compare two equally long lists edit by edit, as far as they share no link."""
    while a is not b:
        if a.name != b.name:
            return False
        a, b = a.up[0], b.up[0]
    return True


def comes_first(a: Edit, b: Edit) -> bool:
    """True if the edits of ``a``, read as text, come before those of ``b``.

    The hashes find where the lists part; what they call equal is then compared in full.
    """
    x, y = fork(a, b, lambda p, q: p.code == q.code)
    if x.code == y.code or not spells_the_same(x.up[0], y.up[0]):
        x, y = fork(a, b, spells_the_same)
    return (x.name, a.depth) < (y.name, b.depth)


class Turn(NamedTuple):
    turn: Optional[int]
    role: str
    text: str
    fault: Optional[str]
    misplaced: bool


def offer(paths: dict, state: int, cost: int, before: Edit, name: str, turn: Optional[Turn], role: str) -> None:
    """Keep the edit as the best way to ``state`` if it is cheaper than what is known, or as cheap and first in order."""
    known = paths.get(state)
    if known and known[0] < cost:
        return
    edit = Edit(before, name, turn, role)
    if not known or cost < known[0] or comes_first(edit, known[1]):
        paths[state] = (cost, edit)


def with_inserts(paths: dict) -> dict:
    """Add the ways that insert one or two empty turns."""
    for _ in range(2):
        for state, (cost, edit) in list(paths.items()):
            for initial, then in FOLLOWS[state].items():
                if initial in ROLES:
                    offer(paths, then, cost + INSERT, edit, "I", None, ROLES[initial])
    return paths


def after(paths: dict, turn: Turn) -> dict:
    """The best ways after one more turn was kept, given another role or deleted."""
    found: dict = {}
    extra = TRUNCATED if turn.fault == "truncated" else 0
    for state, (cost, edit) in paths.items():
        offer(found, state, cost + DELETE, edit, "D", turn, turn.role)
        if turn.fault in ("blank", "duplicate"):
            continue
        for initial, then in FOLLOWS[state].items():
            if turn.role[:1] == initial:
                offer(found, then, cost + extra, edit, "K", turn, turn.role)
            elif initial in ROLES:
                offer(found, then, cost + REROLE + extra, edit, "R", turn, ROLES[initial])
    return with_inserts(found)


def settle(paths: dict, start: Edit) -> tuple[list[Edit], dict, Edit]:
    """Edits that all ways have in common, and the ways without them."""
    edits = [edit for _, edit in paths.values()]
    common = edits[0]
    for edit in edits[1:]:
        a, b = fork(common, edit, lambda p, q: p is q)
        common = a if a is b else a.up[0]
    root, copies = Edit(None), {}
    copies[common] = root
    for edit in edits:
        for node in edit.since(common):
            if node not in copies:
                copies[node] = Edit(copies[node.up[0]], node.name, node.turn, node.role)
    return common.since(start), {state: (cost, copies[edit]) for state, (cost, edit) in paths.items()}, root


def repair(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The cheapest edits that make the roles an optional system message and whole pairs of question and answer.

    Of equally cheap ones, those whose names read as text come first. Edits are given
    out as soon as no other way is left, so a long conversation isn't held in memory.
    """
    start = Edit(None)
    paths, waiting = with_inserts({NOTHING: (0, start)}), 0
    for turn in turns:
        paths, waiting = after(paths, turn), waiting + 1
        if waiting >= WAITING:
            settled, paths, start = settle(paths, start)
            yield from settled
            waiting = 0
    best = None
    for state in COMPLETE:
        way = paths.get(state)
        if way and (best is None or way[0] < best[0] or way[0] == best[0] and comes_first(way[1], best[1])):
            best = way
    yield from best[1].since(start)


def cost_of(edit: Edit) -> int:
    if edit.name == "D":
        return DELETE
    extra = TRUNCATED if edit.turn and edit.turn.fault == "truncated" else 0
    return extra + {"K": 0, "R": REROLE, "I": INSERT}[edit.name]


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, 1000).columns))


def conversations(rows: Iterator[tuple]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Runs of rows with the same first value; each run has to be read before the next one."""
    row = next(rows, None)

    def run(conversation: int) -> Iterator[tuple]:
        nonlocal row
        while row is not None and row[0] == conversation:
            yield row[1:]
            row = next(rows, None)

    while row is not None:
        yield row[0], run(row[0])


def with_place(rows: Iterator[tuple]) -> Iterator[Turn]:
    """The turns of one conversation, marked where a role may not follow the one before."""
    before = None
    for turn, role, text, fault in rows:
        pair = None if before is None else before + role[:1]
        yield Turn(turn, role, text, fault, pair is not None and pair not in LEGAL_PAIRS)
        before = role[:1]


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*held), schema)], schema=schema)


def repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.string(), pa.int32(), pa.string(), pa.string())
    schema = pa.schema([(column.split()[0], kind) for column, kind in zip(TURNS.split(", "), kinds)])

    def edited() -> Iterator[tuple]:
        for conversation, rows in conversations(rows_of(batches)):
            for place, edit in enumerate(repair(with_place(rows))):
                given = edit.turn or Turn(None, "", "", None, False)
                yield (conversation, place, given.turn, given.fault, given.misplaced, edit.name, cost_of(edit), edit.role, given.text)

    yield from in_batches(edited(), schema)


def find_faults(turns: DataFrame) -> DataFrame:
    """Add ``fault``, the first that applies: 'blank', 'duplicate' (role and text seen earlier) or 'truncated'."""
    seen = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (
        F.when(~F.col("text").rlike(WORD), "blank")
        .when(F.row_number().over(seen) > 1, "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")
    )
    return turns.withColumn("fault", fault)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Edit every conversation at the least cost until its roles are in order.

    In order is an optional system message and then questions and answers in turn, the
    last one an answer; or nothing. Keeping a turn is free, another role costs 3,
    deleting 4, inserting an empty turn 3, and a truncated turn that stays 3 more. Blank
    and repeated turns have to go. Of equally cheap repairs, the one whose edits, read
    as K, R, D and I, come first as text is taken.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored
    and rows without ``conv_id`` left out. A NULL role or text counts as one space. Turns
    are taken by ``turn``, NULL first, and equal ones by role and text. Returns a row for
    every given or inserted turn: ``conv_id``, its ``place`` from 0, ``turn``, ``fault``,
    ``misplaced`` (the given role may not follow the one before), ``edit``, ``cost``, and
    ``role`` and ``text`` as repaired; deleted turns have the edit D.

    One task reads a conversation from start to end, holding only turns whose edit is open.
    The rows of a conversation stay together and in order for steps that don't shuffle.
    """
    space = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    given = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), space("role"), space("text"))
    found = find_faults(given.filter("conv_id is not null"))
    # Of equal rows, the one that isn't marked as a duplicate comes first.
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text", F.asc_nulls_first("fault")]
    ordered = found.repartition("conv_id").sortWithinPartitions(*order)
    return ordered.select("conv_id", "turn", "role", "text", "fault").mapInArrow(repair_batches, TURNS)


REPORT = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, repaired_sha256 string"
)


def report_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in REPORT.split(", ")]
    schema = pa.schema([(name, pa.int64()) for name in names[:-2]] + [(name, pa.string()) for name in names[-2:]])

    def reports() -> Iterator[tuple]:
        for conversation, rows in conversations(rows_of(batches)):
            faults = {"blank": 0, "duplicate": 0, "truncated": 0}
            low, high, distinct, illegal, cost, audit, digest, between = None, None, 0, 0, 0, [], hashlib.sha256(), b""
            for _, turn, fault, misplaced, edit, paid, role, text in rows:
                if fault:
                    faults[fault] += 1
                if turn is not None and turn != high:
                    low, high, distinct = turn if low is None else low, turn, distinct + 1
                illegal, cost = illegal + misplaced, cost + paid
                audit.append(edit)
                if edit != "D":
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
            gaps = 0 if low is None else high - low + 1 - distinct
            yield (conversation, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest())

    yield from in_batches(reports(), schema, 500)


def report_repairs(repaired: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """A row for each of ``conv_ids``: what was wrong, what the repair cost, and a hash of the result.

    ``repaired`` is the direct output of ``repair_conversations``. ``gaps`` counts the
    numbers missing between the lowest and the highest turn, ``audit`` joins the edits, and
    ``repaired_sha256`` is the hash of the turns left, as ``role:text`` lines. Conversations
    without turns have zeros, an empty audit and the hash of nothing.
    """
    reports = repaired.mapInArrow(report_batches, REPORT)
    every = conv_ids.select(F.col("conv_id").cast("long")).filter("conv_id is not null").distinct()
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    numbers = {name: 0 for name in reports.columns[1:-2]}
    return every.join(reports, "conv_id", "left").fillna(numbers | nothing)
