"""Repair of damaged conversations: the cheapest edits that make the speakers alternate again.

A sound conversation has an optional system message and then turns of a user and an assistant in
alternation, or no message at all. Each row is kept, given another role or deleted, and empty messages
can be inserted. Blank rows and repeats have to go. Rows that stop in mid-sentence cost extra if they
stay.

The decoder is a Viterbi search over the roles read so far. For each of them the cheapest path survives;
of equally cheap ones, that whose edits come first in the alphabet. The survivors are a tree of steps
that counts its references. A step that no survivor uses is dropped. Once a row has a single step left,
all survivors share it, and the row is passed on. So the memory holds the rows since the last common
ancestor, however long a conversation is. Survivors carry their rank among each other. It compares the
whole undecided parts of tied paths without reading them again.

The rows of a conversation are read in order by one task, since each row's edit depends on the rows before it.
Spark sorts them on disk where they exceed the memory.

Defined cases: rows of one turn are taken in the order of role and text, null turns come first; a null
role or text is empty; a null conv_id is a conversation of its own; a role counts by its first letter;
an empty table gives no row.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
PRICE = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a truncated row costs more if it stays.
TRUNCATED_PRICE = 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE_SPACE = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}

START, SYSTEM, USER, ASSISTANT = range(4)
#: The role initials that may come next, and where they lead.
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: Inserted messages that complete a conversation.
ENDING = {START: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}
#: The most that the state on the right pays in addition to follow any course of the state on the left.
DETOUR = {
    START: {SYSTEM: 6, USER: 7, ASSISTANT: 4}, SYSTEM: {START: 0, USER: 3, ASSISTANT: 0},
    USER: {START: 3, SYSTEM: 3, ASSISTANT: 3}, ASSISTANT: {START: 0, SYSTEM: 6, USER: 3},
}

REPAIRED = "conv_id long, turn long, found_role string, fault string, edit string, role string, text string"
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
BATCH_CHARS = 4_000_000


def inserted_role(state: int) -> str:
    """The initial of the message that can be inserted after `state`."""
    return next(x for x in ROLES if x in NEXT[state])


@cache
def row_edits(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, edits) of the best way between two states across one row."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for begin in NEXT:
        state, cost, edits = begin, 0, ""
        for _ in range(3):
            ways = [(PRICE[DELETE], DELETE, state)]
            if fault not in (BLANK, DUPLICATE):
                extra = TRUNCATED_PRICE if fault == TRUNCATED else 0
                ways += [(extra, KEEP, NEXT[state][initial])] if initial in NEXT[state] else []
                ways += [(extra + PRICE[REROLE], REROLE, NEXT[state][inserted_role(state)])]
            for price, edit, end in ways:
                way = (cost + price, edits + edit)
                best[begin, end] = min(best.get((begin, end), way), way)
            state, cost, edits = NEXT[state][inserted_role(state)], cost + PRICE[INSERT], edits + INSERT
    return [(*states, *way) for states, way in best.items()]


class Step:
    """The edits of one path at one row. `uses` counts the steps that build on it."""

    __slots__ = ("before", "edits", "row", "uses")

    def __init__(self, before: Step | None, edits: str, row: set[Step]):
        self.before, self.edits, self.row, self.uses = before, edits, row, 0
        row.add(self)
        if before:
            before.uses += 1


class Survivors:
    """The best path to each state, and the steps of all rows on which these paths still differ."""

    def __init__(self) -> None:
        self.rows: deque[set[Step]] = deque()
        self.paths: dict[int, tuple[int, int, Step | None]] = {START: (0, 0, None)}

    def append(self, initial: str, fault: str | None) -> Iterator[str]:
        """Take the next row; return the edits of rows that are decided now, oldest first."""
        found: dict[int, tuple[int, int, str, int]] = {}
        for begin, end, price, edits in row_edits(initial, fault):
            if begin in self.paths:
                cost, rank, _ = self.paths[begin]
                way = (cost + price, rank, edits, begin)
                found[end] = min(found.get(end, way), way)
        able = [x for x in found if all(found[x][0] <= found[y][0] + DETOUR[x][y] for y in found if y != x)]
        row: set[Step] = set()
        before, self.paths = self.paths, {}
        for rank, end in enumerate(sorted(able, key=lambda x: found[x][1:3])):
            cost, _, edits, begin = found[end]
            self.paths[end] = (cost, rank, Step(before[begin][2], edits, row))
        self.rows.append(row)
        for _, _, step in before.values():
            while step and not step.uses:
                step.row.discard(step)
                step = step.before
                if step:
                    step.uses -= 1
        return self._decided()

    def _decided(self) -> Iterator[str]:
        while self.rows and len(self.rows[0]) == 1:
            step = self.rows.popleft().pop()
            step.before = None
            yield step.edits

    def finish(self) -> list[str]:
        """The edits of all rows that are left, and last the insertions that complete the conversation."""
        ends = ((cost + PRICE[INSERT] * len(ENDING[x]), rank, ENDING[x], x) for x, (cost, rank, _) in self.paths.items())
        *_, ending, state = min(ends)
        step, edits = self.paths[state][2], [ending]
        for _ in self.rows:
            edits.append(step.edits)
            step = step.before
        return edits[::-1]


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bool, tuple]]:
    """Each row of a sorted partition, and whether a conversation begins with it."""
    last: object = ()
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            yield row[0] != last, row
            last = row[0]


class _Writer:
    """Collects repaired rows and hands them on in batches of a bounded size."""

    names = [x.split()[0] for x in REPAIRED.split(", ")]
    schema = pa.schema([(x, pa.int64() if x in ("conv_id", "turn") else pa.string()) for x in names])

    def __init__(self) -> None:
        self.rows: list[tuple] = []
        self.chars = 0
        self.state = START

    def apply(self, edits: str, conv_id: int | None, row: tuple | None) -> None:
        """Write the messages that one step makes of its row."""
        for edit in edits:
            if edit == INSERT:
                out = (None, None, None, edit, ROLES[inserted_role(self.state)], "")
            else:
                _, turn, role, text, fault = row
                kept = {KEEP: role, REROLE: ROLES[inserted_role(self.state)], DELETE: None}[edit]
                out = (turn, role, fault, edit, kept, None if edit == DELETE else text)
            if out[4] is not None:
                self.state = NEXT[self.state][out[4][:1]]
            self.rows.append((conv_id, *out))
            self.chars += 50 + len(out[5] or "")

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [[]] * len(self.names)
        self.rows, self.chars = [], 0
        return pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, self.schema.types, strict=True)], schema=self.schema)


def _repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out, search, waiting, conv_id = _Writer(), Survivors(), deque(), None

    def finish() -> None:
        for edits in search.finish():
            out.apply(edits, conv_id, waiting.popleft() if waiting else None)

    for begins, row in _conversations(batches):
        if begins:
            finish()
            out.state, search, conv_id = START, Survivors(), row[0]
        waiting.append(row)
        for edits in search.append(row[2][:1], row[4]):
            out.apply(edits, conv_id, waiting.popleft())
        if out.chars > BATCH_CHARS:
            yield out.batch()
    finish()
    yield out.batch()


def find_faults(messages: DataFrame) -> DataFrame:
    """`messages` with the first `fault` of each row, in order and with each conversation in one partition."""
    rows = messages.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                           *[F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("role", "text")]).repartition("conv_id")
    uses = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    bare = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = F.when(bare == "", BLANK).when(F.col("uses") > 1, DUPLICATE).when(~F.right(bare, F.lit(1)).isin(*".!?"), TRUNCATED)
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "uses"]
    return rows.withColumn("uses", uses).sortWithinPartitions(*order).select("conv_id", "turn", "role", "text", fault.alias("fault"))


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The repaired conversations of `messages` (conv_id, turn, role, text), in order within each partition.

    One row per message found or inserted: `found_role` and `fault` of the message as it was, the `edit`
    (K keep, R another role, D delete, I insert), and the `role` and `text` it has now, null if it was deleted.
    """
    return find_faults(messages).mapInArrow(_repair, REPAIRED)


def _report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done: list[tuple] = []
    now: _Tally | None = None
    for begins, (conv_id, *row) in _conversations(batches):
        if begins:
            done += [now.result()] if now else []
            now = _Tally(conv_id)
        now.add(*row)
        if len(done) > 10_000:
            yield _reports(done)
            done = []
    yield _reports(done + ([now.result()] if now else []))


def _reports(rows: list[tuple]) -> pa.RecordBatch:
    fields = [x.split() for x in REPORT.split(", ")]
    columns = list(zip(*rows, strict=True)) or [[]] * len(fields)
    return pa.record_batch({name: pa.array(x, pa.int64() if kind == "long" else pa.string()) for (name, kind), x in zip(fields, columns, strict=True)})


class _Tally:
    """Figures of one conversation, summed up message by message."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.first, self.last, self.turns = conv_id, None, None, 0
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.illegal = self.cost = 0
        self.before, self.edits, self.text = None, [], hashlib.sha256()
        self.empty = True

    def add(self, turn: int | None, found_role: str | None, fault: str | None, edit: str, role: str | None, text: str | None) -> None:
        self.edits.append(edit)
        self.cost += PRICE[edit] + (TRUNCATED_PRICE if fault == TRUNCATED and edit != DELETE else 0)
        if fault:
            self.faults[fault] += 1
        if edit != INSERT:
            initial = found_role[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
        if edit != DELETE:
            self.text.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def result(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.text.hexdigest()


def repair_report(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation of `messages` or `conversations` (conv_id): what was wrong, and its repair.

    `gaps` counts missing turns, `illegal` pairs of neighbours whose roles can't follow each other, `audit` has
    the edits in order, and `repaired_sha256` is the hash of the repaired messages, one `role:text` a line.
    """
    report = repair_conversations(messages).mapInArrow(_report, REPORT)
    known = conversations.select(F.col("conv_id").cast("long").alias("known")).distinct()
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    columns = [F.coalesce(x, F.lit(empty.get(x, 0))).alias(x) for x in report.columns[1:]]
    return report.join(known, F.col("conv_id").eqNullSafe(F.col("known")), "full").select(F.coalesce("conv_id", "known").alias("conv_id"), *columns)
