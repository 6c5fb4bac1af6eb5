"""Repairs the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Turns are kept, given another role, deleted or
inserted. The cheapest edits follow from dynamic programming over the turns from
last to first: what the rest of a conversation costs depends only on the role
that came before, so four numbers are carried from turn to turn.

Each task holds whole conversations as sorted rows that stream through. The
choices made on the way back are written into the rows themselves, one byte
each, and are read on a second way from first to last. So a conversation of any
length needs no more memory than a batch of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What an edit costs; a truncated turn that stays costs TRUNCATED more.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: What the last turn was: none yet, system, user or assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state that each role's initial leads to from each state.
ALLOWED = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The turn that can be inserted, or be made of another one, in each state.
EXPECTED = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Edits by number, in the order that decides between equally cheap ones.
DELETED, INSERTED, KEPT, REROLED = range(4)
#: Cost of ending in each state, by the turns that are still to be inserted.
ENDINGS = (0, 2 * INSERT, INSERT, 0)

WHITE = " \t\n\v\f\r"
TURN = "conv_id long, turn long, role string, text string, copy int, fault string"
REPAIRED = "conv_id long, turn long, fault string, edit string, old_role string, role string, text string, cost int"


def fault(text: Column, copy: Column) -> Column:
    """The first fault of a turn: blank, duplicate, truncated or none (NULL)."""
    last = F.substring(F.rtrim(text, F.lit(WHITE)), -1, 1)
    return F.when(last == "", "blank").when(copy > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")


def choose(initial: str, flaw: str | None, rest: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs from a turn on in each state, and the edits to begin with, two bits per state."""
    costs, edits = [], []
    for state in range(4):
        best = (DELETE + rest[state], DELETED)
        if flaw not in ("blank", "duplicate"):
            extra = TRUNCATED if flaw else 0
            after = ALLOWED[state].get(initial)
            if after is not None:
                best = min(best, (KEEP + extra + rest[after], KEPT))
            best = min(best, (REROLE + extra + rest[EXPECTED[state]], REROLED))
        costs.append(best[0])
        edits.append(best[1])
    # One inserted turn can pay off, two in a row only lead back to the same state.
    plain = tuple(costs)
    for state in range(4):
        inserted = INSERT + plain[EXPECTED[state]]
        if (inserted, INSERTED) < (plain[state], edits[state]):
            costs[state], edits[state] = inserted, INSERTED
    return tuple(costs), sum(edit << 2 * state for state, edit in enumerate(edits))


def plan_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each turn's choices; conversations come with their last turn first."""
    current, rest = object(), ENDINGS
    for batch in batches:
        choices = []
        for conv, role, flaw in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "fault"))):
            if conv != current:
                current, rest = conv, ENDINGS
            rest, choice = choose(role[:1], flaw, rest)
            choices.append(choice)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(choices, pa.int32())], [*batch.schema.names, "choices"])


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the choices from each conversation's first turn to its last."""
    kinds = (pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int32())
    names = [c.split()[0] for c in REPAIRED.split(", ")]

    def inserted(conv, state):
        return (conv, None, None, "insert", None, ROLES[state], "", INSERT)

    def missing(conv, state):
        """Turns to insert after the last one."""
        while state in (SYSTEM, USER):
            state = EXPECTED[state]
            yield inserted(conv, state)

    def table(rows):
        columns = zip(*rows) if rows else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)

    first, current, state = True, None, NOTHING
    for batch in batches:
        rows = []
        columns = ("conv_id", "turn", "role", "text", "fault", "choices")
        for conv, turn, role, text, flaw, choices in zip(*(batch.column(name).to_pylist() for name in columns)):
            if first or conv != current:
                rows += missing(current, state)
                first, current, state = False, conv, NOTHING
            edit = choices >> 2 * state & 3
            if edit == INSERTED:
                state = EXPECTED[state]
                rows.append(inserted(conv, state))
                edit = choices >> 2 * state & 3
            extra = TRUNCATED if flaw == "truncated" else 0
            if edit == DELETED:
                rows.append((conv, turn, flaw, "delete", role, None, None, DELETE))
            elif edit == KEPT:
                state = ALLOWED[state][role[:1]]
                rows.append((conv, turn, flaw, "keep", role, role, text, KEEP + extra))
            else:
                state = EXPECTED[state]
                rows.append((conv, turn, flaw, "rerole", role, ROLES[state], text, REROLE + extra))
        yield table(rows)
    yield table(list(missing(current, state)))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn with the edit it gets, and the turns to insert, in reading order.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Rows
    sort by turn (a missing number first), equal turns by role and text. Returns
    conv_id, turn, fault (blank, duplicate or truncated: the first that holds),
    edit (keep, rerole, delete or insert), old_role, the repaired role and text
    (NULL where deleted) and the cost. Inserted turns have no text, turn or
    old_role. Of the cheapest ways the one whose edits come first in the alphabet
    is taken. A missing role or text and an empty role read as one space. Rows without
    conv_id form one conversation. The partitions hold whole conversations.
    """
    plain = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.nullif("role", F.lit("")), F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    # Rows stay where this puts them: the numbering and both sorts work within partitions.
    together = plain.repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    numbered = together.withColumn("copy", copy)
    faulty = numbered.withColumn("fault", fault(F.col("text"), F.col("copy")))
    backwards = faulty.sortWithinPartitions("conv_id", *(F.desc(c) for c in ("turn", "role", "text", "copy")))
    planned = backwards.mapInArrow(plan_edits, TURN + ", choices int")
    return planned.sortWithinPartitions("conv_id", "turn", "role", "text", "copy").mapInArrow(apply_edits, REPAIRED)


#: The columns that summarize_repairs returns.
SUMMARY = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`, read in the order it gives.

    gaps counts the missing numbers between the lowest and highest turn, illegal
    the neighbouring turns whose roles cannot follow one another; audit holds the
    initials of all edits, and repaired_sha256 hashes the repaired
    ``role:text`` lines, joined by line ends.
    """
    kinds = (*[pa.int64()] * 7, pa.string(), pa.string())
    names = [c.split()[0] for c in SUMMARY.split(", ")]

    class Tally:
        def __init__(self, conv):
            self.conv, self.lowest, self.last, self.distinct = conv, None, None, 0
            self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
            self.illegal = self.cost = 0
            self.role, self.audit, self.sha, self.lines = None, [], hashlib.sha256(), 0

        def add(self, turn, flaw, edit, old_role, role, text, cost):
            if edit != "insert":
                if turn is not None and turn != self.last:
                    self.lowest = turn if self.lowest is None else self.lowest
                    self.last, self.distinct = turn, self.distinct + 1
                if self.role is not None and self.role + old_role[:1] not in ("su", "ua", "au"):
                    self.illegal += 1
                self.role = old_role[:1]
            if flaw:
                self.faults[flaw] += 1
            self.cost += cost
            self.audit.append(edit[0].upper())
            if edit != "delete":
                self.sha.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
                self.lines += 1

        def row(self):
            gaps = 0 if self.last is None else self.last - self.lowest + 1 - self.distinct
            return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.sha.hexdigest())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = None
        for batch in batches:
            done = []
            for conv, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if tally is None or conv != tally.conv:
                    if tally:
                        done.append(tally.row())
                    tally = Tally(conv)
                tally.add(*row)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*done), kinds)], names)
        if tally:
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(tally.row(), kinds)], names)

    return repaired.mapInArrow(read, SUMMARY)
