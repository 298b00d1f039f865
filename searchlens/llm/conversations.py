"""Least-cost repair of damaged conversations.

A sound conversation may open with a system message, then user and assistant
take turns, and the assistant speaks last. Messages are kept, deleted, given
the other role or inserted so that the result is sound at the least cost.

Each conversation is streamed twice through one sorted partition: first only
its messages' roles and faults, last message first, then whole messages in
order. The first pass carries the costs of repairing all later messages, one
per state, over Arrow batches, and leaves one byte per message that says which
edit is best in each state. The second pass follows these bytes and passes
repaired messages on at once. So a worker holds a byte per message, on disk
for a giant conversation, and never a conversation's texts.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.llm.common import ship_package

BLANKS = " \t\n\x0b\f\r"
DELETE, INSERT, KEEP, REROLE = EDITS = "DIKR"  # in code-point order, which settles ties
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
CUT_OFF_COST = 5  # of leaving a truncated message in
REMOVED = ("blank", "duplicate")  # faults whose message must go

# What the last message so far is: none, system, user or assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
APPENDED = (USER, USER, ASSISTANT, USER)  # state after adding the one role that may follow
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
KEPT = {(NONE, "s"): SYSTEM, (NONE, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
AT_END = (0, 2 * COST[INSERT], COST[INSERT], 0)
SOUND_PAIRS = ("su", "ua", "au")

MESSAGES = "conv_id string, place bigint, edit string, role string, text string"
REPORTS = ("conv_id string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
           "cost bigint, audit string, repaired_sha256 string")
SPILL_BYTES = 1 << 20
OUTPUT_ROWS = 2_000
OUTPUT_CHARS = 1 << 24


class Edit(NamedTuple):
    conv_id: str | None
    kind: str
    role: str  # after the edit
    text: str
    turn: str | None = None
    fault: str | None = None
    initial: str = ""  # of the role before the edit


class ByteStack:
    """Bytes, last in first out. Those below the top block lie in a temporary file."""

    def __init__(self, block: int = SPILL_BYTES):
        self.block, self.top, self.below, self.file = block, bytearray(), 0, None

    def push(self, byte: int) -> None:
        if len(self.top) == self.block:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.seek(self.below * self.block)
            self.file.write(self.top)
            self.below += 1
            self.top = bytearray()
        self.top.append(byte)

    def pop(self) -> int:
        if not self.top:
            self.below -= 1
            self.file.seek(self.below * self.block)
            self.top = bytearray(self.file.read(self.block))
        return self.top.pop()


@lru_cache(maxsize=None)
def best_edits(initial: str, fault: str | None, later: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Cost of repairing a message and all after it, for each state before it,
    and the first edit to make in each state, two bits a state. ``later`` has
    the costs after the message. Of equally cheap edits the first letter wins."""
    stays = CUT_OFF_COST if fault == "truncated" else 0
    options = []
    for state in range(4):
        costs = {DELETE: COST[DELETE] + later[state]}
        if fault not in REMOVED:
            costs[REROLE] = COST[REROLE] + stays + later[APPENDED[state]]
            if (state, initial) in KEPT:
                costs[KEEP] = COST[KEEP] + stays + later[KEPT[state, initial]]
        options.append(costs)
    least = [min(costs.values()) for costs in options]
    for state, costs in enumerate(options):  # before a message, two insertions at most are of use
        once = APPENDED[state]
        costs[INSERT] = COST[INSERT] + min(least[once], COST[INSERT] + least[APPENDED[once]])
    total = tuple(min(costs.values()) for costs in options)
    first = [min(edit for edit, cost in costs.items() if cost == total[state]) for state, costs in enumerate(options)]
    return total, sum(EDITS.index(edit) << 2 * state for state, edit in enumerate(first))


def edits(batches: Iterator[pd.DataFrame]) -> Iterator[Edit]:
    """Every edit of every conversation, in order, from its sorted rows."""
    conv, state, trail, later = None, NONE, ByteStack(), AT_END
    planning = True

    def inserted():
        nonlocal state
        state = APPENDED[state]
        return Edit(conv, INSERT, ROLE_OF[state], "")

    def finish():
        while state in (SYSTEM, USER):
            yield inserted()

    for batch in batches:
        for conv_id, replay, turn, initial, fault, role, text in zip(*[batch[c] for c in STREAMED]):
            if not replay:
                if not planning:  # the first row of the next conversation
                    yield from finish()
                    state, trail, later, planning = NONE, ByteStack(), AT_END, True
                base = min(later)  # only differences matter, of which there are few
                later, step = best_edits(initial if initial in "sua" else "", fault, tuple(c - base for c in later))
                trail.push(step)
                continue
            conv, planning, step = conv_id, False, trail.pop()
            while (kind := EDITS[step >> 2 * state & 3]) == INSERT:
                yield inserted()
            if kind == REROLE:
                state = APPENDED[state]
                role = ROLE_OF[state]
            elif kind == KEEP:
                state = KEPT[state, initial]
            yield Edit(conv, kind, role, text, turn, fault, initial)
    if not planning:
        yield from finish()


STREAMED = ["conv", "replay", "turn", "initial", "fault", "role", "text"]


def _sorted_twice(rows: DataFrame) -> DataFrame:
    """STREAMED columns of all rows, each conversation in one partition: first
    its faults from the last message on, then its messages from the first on.
    Ids and turns travel as text, since pandas has no null integers."""
    ship_package(rows.sparkSession)
    rows = (rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text")).repartition("conv_id"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    end = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    read = (rows.withColumn("place", F.row_number().over(in_order)).withColumn("copy", F.row_number().over(alike))
            .select("conv_id", "turn", "role", "text", "place", fault.alias("fault")))
    passes = F.explode(F.array(F.lit(False), F.lit(True))).alias("replay")
    both = read.select("*", passes).select(
        "conv_id", "replay", F.when(F.col("replay"), F.col("place")).otherwise(-F.col("place")).alias("at"),
        F.col("conv_id").cast("string").alias("conv"), F.col("turn").cast("string").alias("turn"),
        F.left("role", F.lit(1)).alias("initial"), "fault",
        *[F.when(F.col("replay"), F.col(c)).alias(c) for c in ("role", "text")])
    return both.sortWithinPartitions("conv_id", "replay", "at").select(*STREAMED)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The repaired messages of ``rows`` (conv_id, turn, role, text): conv_id,
    place (from 1), edit (I, K or R), role and text.

    Messages go by turn, null turns first; equal turns by role and text. Null
    roles and texts count as one space, rows with a null conv_id as one
    conversation. Blank messages and repetitions of an earlier role and text
    are always deleted, repeated rows among them. A conversation of which
    nothing is worth keeping has no rows; other columns are not read.
    """
    def write(batches):
        out, chars, conv, place = [], 0, None, 0
        for edit in edits(batches):
            place = place if edit.conv_id == conv else 0
            conv = edit.conv_id
            if edit.kind == DELETE:
                continue
            place += 1
            chars += len(edit.text)
            out.append((conv, place, edit.kind, edit.role, edit.text))
            if len(out) == OUTPUT_ROWS or chars > OUTPUT_CHARS:
                yield pd.DataFrame(out, columns=names)
                out, chars = [], 0
        yield pd.DataFrame(out, columns=names)

    names = ["conv_id", "place", "edit", "role", "text"]
    found = _sorted_twice(rows).mapInPandas(write, MESSAGES)
    return found.withColumn("conv_id", F.col("conv_id").cast(rows.schema["conv_id"].dataType))


class Report:
    """What one conversation lacked and what its repair did."""

    def __init__(self):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = self.before = None
        self.turns = self.illegal = self.cost = 0
        self.audit, self.digest, self.empty = bytearray(), hashlib.sha256(), True

    def add(self, edit: Edit) -> None:
        self.audit += edit.kind.encode()
        self.cost += COST[edit.kind]
        if edit.kind != DELETE:
            self.cost += CUT_OFF_COST * (edit.fault == "truncated")
            self.digest.update(f"{'' if self.empty else chr(10)}{edit.role}:{edit.text}".encode())
            self.empty = False
        if edit.kind == INSERT:
            return
        if edit.fault:
            self.faults[edit.fault] += 1
        if self.before is not None and self.before + edit.initial not in SOUND_PAIRS:
            self.illegal += 1
        self.before = edit.initial
        if edit.turn is not None and edit.turn != self.last:
            self.first, self.last = self.first or edit.turn, edit.turn
            self.turns += 1

    def row(self, conv_id: str | None) -> tuple:
        gaps = int(self.last) - int(self.first) + 1 - self.turns if self.turns else 0
        return (conv_id, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest())


def report_repairs(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows``: turn numbers missing (gaps),
    messages by their first fault, adjacent roles that may not follow each
    other (illegal), the repair's cost, its edits in order (audit) and the
    SHA-256 of the repaired ``role:text`` lines. Rows are read as by
    ``repair_conversations``; an empty table gives an empty result."""
    names = [c.split()[0] for c in REPORTS.split(", ")]

    def write(batches):
        out, conv, report = [], None, None
        for edit in edits(batches):
            if report is None or edit.conv_id != conv:
                if report:
                    out.append(report.row(conv))
                if len(out) == OUTPUT_ROWS:
                    yield pd.DataFrame(out, columns=names)
                    out = []
                conv, report = edit.conv_id, Report()
            report.add(edit)
        yield pd.DataFrame(out + ([report.row(conv)] if report else []), columns=names)

    found = _sorted_twice(rows).mapInPandas(write, REPORTS)
    return found.withColumn("conv_id", F.col("conv_id").cast(rows.schema["conv_id"].dataType))
