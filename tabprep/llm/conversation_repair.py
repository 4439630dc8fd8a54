"""Repairing the structure of conversations with the fewest edits.

A repaired conversation has at most one system turn, at its start, and then user and assistant turns
in alternation, ending with the assistant. Turns may be kept, given another role, deleted, or
inserted without text; a dynamic programme over the turns finds the cheapest edits, and among equally
cheap ones the first in the order of their letters.

The programme only remembers where the output stands: nothing written yet, after the system turn,
after a user, after an assistant. For each of these it holds the edits so far as a linked trail that
shares its start with the others. Trails of equal cost are compared by searching for the length of
their common start with rolling hashes.

A long conversation is cut into segments. Tasks solve all segments side by side, for every state in
which one may begin, and the solutions are then joined in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.sources.tables import work_dir

#: Letters of the edits, and their costs. A kept or renamed turn whose text breaks off costs 1 more.
DELETE, INSERT, KEEP, RENAME = "D", "I", "K", "R"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, RENAME: 2}
CUT_OFF = 1
#: Turns of a segment.
SEGMENT = 1000

START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
#: The state that a user or assistant turn, the only ones that may be inserted, leads to.
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_WHITE_SPACE = " \t\n\x0b\f\r"
_PRIME = 10**18 + 9


class Trail:
    """Edits as a linked list of pieces, with the hash of all edits up to here.

    ``jumps[k]`` is the trail 2 ** k pieces back, so any earlier place is found in few steps.
    """

    __slots__ = ("parent", "piece", "length", "code", "jumps")

    def __init__(self, parent: Trail | None = None, piece: str = ""):
        self.parent, self.piece = parent, piece
        self.length = (parent.length if parent else 0) + len(piece)
        self.code = _joined(parent.code if parent else 0, piece)
        self.jumps = [parent] if parent else []
        while self.jumps and len(self.jumps) <= len(self.jumps[-1].jumps):
            self.jumps.append(self.jumps[-1].jumps[len(self.jumps) - 1])

    def holding(self, size: int) -> Trail:
        """The earliest trail with at least ``size`` edits."""
        trail = self
        for k in range(len(self.jumps) - 1, -1, -1):
            if k < len(trail.jumps) and trail.jumps[k].length >= size:
                trail = trail.jumps[k]
        return trail

    def start_code(self, size: int) -> int:
        """Hash of the first ``size`` edits."""
        last = self.holding(size)
        return last.code if last.length == size else _joined(last.parent.code, last.piece[: size - last.parent.length])

    def text(self, until: Trail | None = None) -> str:
        """The edits, or those after ``until``."""
        pieces, trail = [], self
        while trail is not until and trail is not None:
            pieces.append(trail.piece)
            trail = trail.parent
        return "".join(reversed(pieces))


def _joined(code: int, piece: str) -> int:
    return (code * pow(256, len(piece), _PRIME) + int.from_bytes(piece.encode(), "big")) % _PRIME


def comes_first(a: Trail, b: Trail) -> bool:
    """Whether the edits of ``a`` precede those of ``b`` in alphabetical order.

    The common start found by hashes is checked: both trails must share its last link or, where they
    were put together from other pieces, its text.
    """
    low, high = 0, min(a.length, b.length)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a.start_code(middle) == b.start_code(middle) else (low, middle - 1)
    one, other = a.holding(low), b.holding(low)
    if one is not other or one.length != low:
        while one is not other:
            one, other = (one.parent, other) if one.length >= other.length else (one, other.parent)
        rest = a.text(one), b.text(one)
        if rest[0][: low - one.length] != rest[1][: low - one.length]:
            return rest[0] < rest[1]
    if low == min(a.length, b.length):
        return a.length < b.length
    next_edit = [t.holding(low + 1) for t in (a, b)]
    first, second = (t.piece[low - t.parent.length] for t in next_edit)
    return first < second


Best = dict[int, tuple[int, Trail]]


def _offer(best: Best, state: int, cost: int, trail: Trail, piece: str) -> bool:
    """Take over a way to reach ``state`` if it is cheaper, or as cheap and earlier in order."""
    if state in best and best[state][0] < cost:
        return False
    longer = Trail(trail, piece)
    if state in best and best[state][0] == cost and not comes_first(longer, best[state][1]):
        return False
    best[state] = (cost, longer)
    return True


def _insert(best: Best) -> None:
    """Try insertions until none improves a state."""
    changed = True
    while changed:
        steps = [(_NEXT[s], cost + COSTS[INSERT], trail) for s, (cost, trail) in best.items()]
        changed = any([_offer(best, *step, INSERT) for step in steps if step[0] not in best or best[step[0]][0] >= step[1]])


def _turn(best: Best, role: str, fault: str) -> Best:
    """All ways to go on after one more turn."""
    after: Best = {}
    _insert(best)
    for state, (cost, trail) in best.items():
        _offer(after, state, cost + COSTS[DELETE], trail, DELETE)
        if fault in ("blank", "duplicate"):
            continue
        extra = CUT_OFF if fault == "truncated" else 0
        if role[:1] == "s" and state == START:
            _offer(after, SYSTEM, cost + COSTS[KEEP] + extra, trail, KEEP)
        elif role[:1] == _ROLES[_NEXT[state]][0]:
            _offer(after, _NEXT[state], cost + COSTS[KEEP] + extra, trail, KEEP)
        _offer(after, _NEXT[state], cost + COSTS[RENAME] + extra, trail, RENAME)
    return after


def solve(turns: list[dict], entry: int) -> list[dict]:
    """The cheapest edits of some turns for each state that they can end in, beginning in ``entry``."""
    best: Best = {entry: (0, Trail())}
    for turn in turns:
        best = _turn(best, turn["role"], turn["fault"])
    return [{"entry": entry, "exit": state, "cost": cost, "edits": trail.text()} for state, (cost, trail) in best.items()]


def apply_edits(turns: list[dict], edits: str, state: int) -> Iterator[str]:
    """The repaired turns as ``role:text``, from ``state`` on."""
    rows = iter(turns)
    for edit in edits:
        turn = {"role": "", "text": ""} if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        state = SYSTEM if edit == KEEP and state == START and turn["role"][:1] == "s" else _NEXT[state]
        yield f"{turn['role'] if edit == KEEP else _ROLES[state]}:{turn['text']}"


class Repair:
    """A conversation taken in segment by segment."""

    def __init__(self):
        self.best: Best = {START: (0, Trail())}
        self.hashes = {START: hashlib.sha256()}
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.turns = 0
        self.first = self.last = self.role = None

    def add(self, turns: list[dict], ways: list[dict]) -> None:
        """Continue with the solutions ``ways`` of a segment's ``turns``."""
        best: Best = {}
        origin = {}
        for way in ways:
            if way["entry"] in self.best:
                cost, trail = self.best[way["entry"]]
                if _offer(best, way["exit"], cost + way["cost"], trail, way["edits"]):
                    origin[way["exit"]] = way
        hashes = {}
        for state, way in origin.items():
            hashes[state] = self.hashes[way["entry"]].copy()
            text = "\n".join(apply_edits(turns, way["edits"], way["entry"]))
            if text:
                hashes[state].update((("\n" if way["entry"] != START else "") + text).encode())
        self.best, self.hashes = best, hashes
        for turn in turns:
            number, role = turn["turn"], turn["role"][:1]
            if turn["fault"]:
                self.faults[turn["fault"]] += 1
            if number is not None and number != self.last:
                self.first, self.last, self.turns = number if self.first is None else self.first, number, self.turns + 1
            self.illegal += self.role is not None and self.role + role not in ("su", "ua", "au")
            self.role = role

    def result(self) -> dict:
        """Counts, cost, edits and the hash of the repaired conversation."""
        ends = dict(self.best)
        _insert(ends)
        cost, trail = ends.get(ASSISTANT, ends.get(START))
        if START in ends and (ends[START][0] < cost or ends[START][0] == cost and comes_first(ends[START][1], trail)):
            cost, trail = ends[START]
        # only insertions at the very end come after a state that the last turn led to
        audit = trail.text()
        before = audit.rstrip(INSERT)
        state = next(s for s, (_, reached) in self.best.items() if reached.text() == before)
        whole = self.hashes[state]
        added = "\n".join(apply_edits([], audit[len(before) :], state))
        if added:
            whole.update((("\n" if state != START else "") + added).encode())
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return {"gaps": gaps, **self.faults, "illegal": self.illegal, "cost": cost, "audit": audit, "repaired_sha256": whole.hexdigest()}


_RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
_TURNS = "array<struct<turn:long,role:string,text:string,fault:string>>"
_WAYS = "array<struct<entry:int,exit:int,cost:long,edits:string>>"


def with_faults(turns: DataFrame) -> DataFrame:
    """Add ``fault``, the first that holds: blank, duplicate (role and text seen earlier), truncated, or none."""
    content = F.sha2(F.concat_ws("\0", "role", "text"), 256)
    place = F.struct(F.col("turn").isNotNull().alias("later"), F.coalesce("turn", F.lit(0)).alias("turn"))
    marked = turns.withColumn("content", content).withColumn("place", place)
    copies = marked.groupBy("conv_id", "content").agg(F.min("place").alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = copies.select(F.col("conv_id").alias("in_conv"), F.col("content").alias("copied"), "earliest")
    marked = marked.join(copies, F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("content") == F.col("copied")), "left")
    bare = F.rtrim("text", F.lit(_WHITE_SPACE))
    fault = F.when(bare == "", "blank").when(F.col("place") > F.col("earliest"), "duplicate")
    fault = fault.when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    return marked.select("conv_id", "turn", "role", "text", "content", fault.alias("fault"))


def repair(
    conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """Repair every conversation; one row each with its faults, the edits and a hash of the outcome.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the faulty turns,
    ``illegal`` the neighbours whose roles do not follow each other. ``audit`` spells the edits: keep,
    rename, delete, insert. ``repaired_sha256`` is the hash of the repaired turns as ``role:text`` lines.

    Turns follow their numbers, those without a number first; turns with the same number follow role
    and text. A NULL role or text counts as one space. Rows without an id form one conversation.
    """
    spark = conversations.sparkSession
    text = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(n) for c, n in ((role_column, "role"), (text_column, "text"))]
    turns = with_faults(conversations.select(F.col(id_column).alias("conv_id"), F.col(turn_column).cast("long").alias("turn"), *text))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "content"]
    schema = f"conv_id {id_type}, {_RESULT}, place long, turns {_TURNS}, ways {_WAYS}"

    def solve_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, key, copied, begun = TaskContext.get().partitionId() << 32, [], None, None, False
        kinds = None

        def segment(complete: bool) -> dict:
            # only the first conversation of a task may have begun in another one
            ways = [way for entry in (STATES if not begun else (START,)) for way in solve(held, entry)]
            if complete:
                whole = Repair()
                whole.add(held, ways)
                return {"conv_id": key, **whole.result()}
            return {"conv_id": key, "place": place, "turns": held, "ways": ways}

        for batch in batches:
            out = []
            kinds = kinds or batch.schema.field("conv_id").type
            for row in batch.to_pylist():
                conv_id, content = row.pop("conv_id"), (row["turn"], row.pop("content"))
                if held and (conv_id != key or len(held) == SEGMENT):
                    out.append(segment(begun and conv_id != key))
                    place, begun, held = place + 1, conv_id != key, []
                if conv_id == key and content == copied and row["fault"] != "blank":
                    row["fault"] = "duplicate"
                key, copied = conv_id, content
                held.append(row)
            yield _batch(out, kinds)
        if held:
            yield _batch([segment(False)], kinds)

    def join_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, key, kinds = None, None, None
        for batch in batches:
            out = []
            kinds = kinds or batch.schema.field("conv_id").type
            for k in range(batch.num_rows):
                (row,) = batch.slice(k, 1).to_pylist()
                if whole is None or row["conv_id"] != key:
                    out += [{"conv_id": key, **whole.result()}] if whole else []
                    whole, key = Repair(), row["conv_id"]
                whole.add(row["turns"], row["ways"])
            yield _batch(out, kinds).select(names)
        if whole:
            yield _batch([{"conv_id": key, **whole.result()}], kinds).select(names)

    def _batch(rows: list[dict], id_kind: pa.DataType) -> pa.RecordBatch:
        turn = pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("fault", pa.string())])
        way = pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])
        counts = [(name, pa.int64()) for name in names[1:7]]
        fields = [("conv_id", id_kind), *counts, ("audit", pa.string()), ("repaired_sha256", pa.string())]
        return pa.RecordBatch.from_pylist(rows, pa.schema([*fields, ("place", pa.int64()), ("turns", pa.list_(turn)), ("ways", pa.list_(way))]))

    names = ["conv_id", *[part.split()[0] for part in _RESULT.split(", ")]]
    folder = work_dir(spark, "conversations")
    turns.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(solve_segments, schema).write.parquet(f"{folder}/segments")
    solved = spark.read.parquet(f"{folder}/segments")
    parts = solved.where("place is not null").select("conv_id", "place", "turns", "ways").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return solved.where("place is null").select(names).unionByName(parts.mapInArrow(join_segments, f"conv_id {id_type}, {_RESULT}"))
