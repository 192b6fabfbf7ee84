"""Repair of chat conversations: the cheapest edits that make the roles take turns.

A conversation may open with a system turn and then consists of user-assistant pairs.  Turns are read from
left to right by a generalised LR parser that follows all promising edits at once.  Its stacks share their
lower parts, and of equal stacks only the cheapest one goes on, so the work for a turn is constant.  Edits on
which all stacks agree are released at once, so a conversation is not held in memory as a whole.
"""

from __future__ import annotations

import hashlib
import os
from collections import deque
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
ROLES = {"u": "user", "a": "assistant"}
SPACE = " \t\n\x0b\f\r"
RELEASE_ROWS = 256
OUTPUT_ROWS = 5000

# States of the parser.  A stack is (state, stack below); stacks with a common lower part share it.
START, SYSTEM, USER, PAIRS = "start", "system", "user", "pairs"
EMPTY = (START, None)


@cache
def shift(stack: tuple, role: str) -> tuple | None:
    """The stack after a turn of ``role`` (its initial), or None where the grammar forbids it.

    The grammar is ``Chat = [s] Pairs | nothing``, ``Pairs = [Pairs] Pair``, ``Pair = u a``.  An assistant turn
    completes a pair, which is reduced at once together with the pairs before it.
    """
    state, below = stack
    if role == "s" and state == START:
        return SYSTEM, stack
    if role == "u" and state != USER:
        return USER, stack
    if role == "a" and state == USER:
        return below if below[0] == PAIRS else (PAIRS, below)
    return None


def accepts(stack: tuple) -> bool:
    return stack[0] in (START, PAIRS)


# A path is (cost, edits, role initials of the edits).  Paths compare by cost, then by edits.
def _offer(paths: dict, stack: tuple | None, path: tuple) -> bool:
    if stack is None or stack in paths and paths[stack] <= path:
        return False
    paths[stack] = path
    return True


def with_inserts(paths: dict) -> dict:
    """All stacks that inserted turns can reach, equal ones merged."""
    paths, open_stacks = dict(paths), list(paths)
    while open_stacks:
        stack = open_stacks.pop()
        cost, edits, roles = paths[stack]
        for role in ROLES:
            after = shift(stack, role)
            if _offer(paths, after, (cost + COSTS[INSERT], edits + INSERT, roles + role)):
                open_stacks.append(after)
    return paths


def read_turn(paths: dict, role: str, fault: str | None) -> dict:
    """The paths after one more turn; a blank or repeated turn can only go."""
    after: dict = {}
    extra = TRUNCATED_COST if fault == "truncated" else 0
    for stack, (cost, edits, roles) in with_inserts(paths).items():
        _offer(after, stack, (cost + COSTS[DELETE], edits + DELETE, roles + "-"))
        if fault not in ("blank", "duplicate"):
            _offer(after, shift(stack, role), (cost + COSTS[KEEP] + extra, edits + KEEP, roles + "-"))
            for other in ROLES:
                _offer(after, shift(stack, other), (cost + COSTS[REROLE] + extra, edits + REROLE, roles + other))
    return after


class Repair:
    """The parser over one conversation; gives out edited turns as soon as they are settled."""

    def __init__(self) -> None:
        self.paths: dict = {EMPTY: (0, "", "")}
        self.waiting: deque = deque()
        self.position = 0

    def _release(self, edits: str, roles: str) -> Iterator[tuple]:
        for edit, role in zip(edits, roles):
            turn, old, text, fault = (None, None, "", None) if edit == INSERT else self.waiting.popleft()
            cost = COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
            new = None if edit == DELETE else ROLES.get(role, old)
            yield self.position, edit, cost, fault, new, None if edit == DELETE else text, turn, old
            self.position += 1

    def read(self, turn: int | None, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        self.waiting.append((turn, role, text, fault))
        self.paths = read_turn(self.paths, role[:1], fault)
        if len(self.waiting) % RELEASE_ROWS == 0:
            settled = len(os.path.commonprefix([edits for _, edits, _ in self.paths.values()]))
            _, edits, roles = next(iter(self.paths.values()))
            self.paths = {stack: (cost, e[settled:], r[settled:]) for stack, (cost, e, r) in self.paths.items()}
            yield from self._release(edits[:settled], roles[:settled])

    def finish(self) -> Iterator[tuple]:
        _, edits, roles = min(path for stack, path in with_inserts(self.paths).items() if accepts(stack))
        yield from self._release(edits, roles)


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault``: nulls as one space, and the first fault of each turn.

    ``blank``: no character but space; ``duplicate``: role and text seen earlier in the conversation;
    ``truncated``: the last other character ends no sentence.  Rows stay with their conversation.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text")).repartition("conv_id")
    said = F.rtrim("text", F.lit(SPACE))
    place = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    return rows.withColumn("place", place).withColumn(
        "fault", F.when(said == "", "blank").when(F.col("place") > 1, "duplicate").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    ).drop("place")


EDITS = (("position", LongType()), ("edit", StringType()), ("cost", LongType()), ("fault", StringType()), ("role", StringType()),
         ("text", StringType()), ("old_turn", LongType()), ("old_role", StringType()))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn of every conversation with its edit, plus the inserted turns.

    Output: conv_id, position (from 0), edit (K keep, R rerole, D delete, I insert), cost, fault, role and text (null
    if deleted), old_turn and old_role (null if inserted).  The rows of a conversation lie in one partition, in order.
    Turns are read in the order of ``turn`` (nulls first), then role and text.  Rows without a ``conv_id`` form one
    conversation.  Nulls count as one space.  Texts of any length are kept whole; an empty table gives an empty one.
    """
    schema = StructType([StructField("conv_id", turns.schema["conv_id"].dataType), *(StructField(n, t) for n, t in EDITS)])
    names = schema.names

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parser, out, arrow = None, None, [], None

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*out), arrow)]
            out.clear()
            return pa.record_batch(columns, names)

        for batch in batches:
            arrow = arrow or [batch["conv_id"].type, pa.int64(), pa.string(), pa.int64(), *[pa.string()] * 3, pa.int64(), pa.string()]
            for conv_id, turn, role, text, fault in zip(*(batch[n].to_pylist() for n in ("conv_id", "turn", "role", "text", "fault"))):
                if parser is None or conv_id != current:
                    if parser:
                        out += [(current, *row) for row in parser.finish()]
                    current, parser = conv_id, Repair()
                out += [(current, *row) for row in parser.read(turn, role, text, fault)]
                if len(out) >= OUTPUT_ROWS:
                    yield flush()
        if parser:
            out += [(current, *row) for row in parser.finish()]
        if out:
            yield flush()

    return with_faults(turns).sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text").mapInArrow(repair, schema)


class Summary:
    """Counts over the edited turns of one conversation, and a running hash of what is left of it."""

    LEGAL = ("su", "ua", "au")

    def __init__(self) -> None:
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = self.before = None
        self.distinct = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.digest, self.lines = hashlib.sha256(), 0

    def add(self, edit: str, cost: int, fault: str | None, role: str | None, text: str | None, turn: int | None, old: str | None) -> None:
        self.audit.append(edit)
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if edit != INSERT:
            self.illegal += self.before is not None and self.before + old[:1] not in self.LEGAL
            self.before = old[:1]
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.distinct = turn, self.distinct + 1
        if edit != DELETE:
            self.digest.update(("\n" * (self.lines > 0) + f"{role}:{text}").encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`, whose order it relies on.

    Output: conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal (neighbouring roles that the
    grammar forbids), cost, audit (the edits in order), repaired_sha256 (of the lines ``role:text`` that remain).
    """
    key, columns = edits.schema["conv_id"].dataType, edits.columns
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    schema = StructType([StructField("conv_id", key), *(StructField(n, LongType()) for n in names[1:7]), *(StructField(n, StringType()) for n in names[7:])])

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, summary, arrow = None, None, None
        for batch in batches:
            arrow, out = batch["conv_id"].type, []
            for conv_id, position, *turn in zip(*(batch[n].to_pylist() for n in columns)):
                if position == 0:
                    if summary:
                        out.append((current, *summary.row()))
                    current, summary = conv_id, Summary()
                summary.add(*turn)
            if out:
                yield table(out, arrow)
        if summary:
            yield table([(current, *summary.row())], arrow)

    def table(rows: list[tuple], arrow: pa.DataType) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (arrow, *[pa.int64()] * 6, pa.string(), pa.string()))], names)

    return edits.mapInArrow(summarize, schema)
