"""Repairing the order of roles in conversations with the cheapest list of edits.

A conversation is well formed when it is empty or has an optional system
message followed by pairs of a user and an assistant message. Messages are
taken by turn, nulls first, and edited one after the other:

* ``K`` keeps a message as it is,
* ``R`` makes it one of the user or the assistant,
* ``D`` deletes it, which blank and repeated messages always require,
* ``I`` inserts an empty message of the user or the assistant.

Messages without a final full stop, exclamation or question mark are cut off
and cost extra unless deleted. Of equally cheap lists of edits the first in
ASCII order is taken.

The search keeps one list of edits for each role a repaired conversation may
end in so far. These lists share their beginnings as linked nodes. Each node
knows its ancestors 1, 2, 4, ... steps back and a rolling hash of all edits up
to it, so that two lists are compared by searching for the end of their common
beginning. Equal hashes are only believed if both lists meet in one node there.
Edits that all lists share are settled, and their messages let go, while later
messages are still being read, so long conversations stream through a task.

A null role or text counts as one space. Messages of one turn are taken by
role, then text. Rows without a conversation id form one conversation. Other
columns than ``conv_id``, ``turn``, ``role`` and ``text`` are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
START, SYSTEM, USER, ASSISTANT = range(4)
REROLE_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 3, 4, 3, 3
HASH_BASE, HASH_SIZE = 1_000_003, (1 << 61) - 1
SETTLE_EVERY = 256

REPORT_COLUMNS = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
MESSAGE_COLUMNS = "position long, edit string, role string, text string"


class Edit:
    """The last edit of a list; the ones before it are reached through ``up``."""

    __slots__ = ("letter", "message", "depth", "print", "up")

    def __init__(self, before: Edit | None, letter: str, message: tuple[str, str] | None):
        self.letter, self.message = letter, message
        if before is None:
            self.depth, self.print, self.up = 0, 0, []
            return
        self.depth = before.depth + 1
        self.print = (before.print * HASH_BASE + ord(letter)) % HASH_SIZE
        self.up = [before]
        while len(self.up[-1].up) >= len(self.up):
            self.up.append(self.up[-1].up[len(self.up) - 1])


def _back_to(edit: Edit, depth: int) -> Edit:
    while edit.depth > depth:
        edit = edit.up[min(len(edit.up), (edit.depth - depth).bit_length()) - 1]
    return edit


def meeting(a: Edit, b: Edit) -> Edit:
    """The last edit that two lists share."""
    a, b = _back_to(a, b.depth), _back_to(b, a.depth)
    while a is not b:
        step = min(len(a.up), len(b.up)) - 1
        while step and a.up[step] is b.up[step]:
            step -= 1
        a, b = a.up[step], b.up[step]
    return a


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the letters of ``a``'s list come before those of ``b``'s in ASCII order."""
    x, y = _back_to(a, b.depth), _back_to(b, a.depth)
    if x is y:
        return a.depth < b.depth
    for step in range(min(len(x.up), len(y.up)) - 1, -1, -1):
        if step < min(len(x.up), len(y.up)) and x.up[step].print != y.up[step].print:
            x, y = x.up[step], y.up[step]
    if x.up[0] is y.up[0] and x.letter != y.letter:
        return x.letter < y.letter
    # Equal hashes of different lists: compare letter by letter.
    shorter, x, y = a.depth < b.depth, _back_to(a, b.depth), _back_to(b, a.depth)
    while x is not y:
        if x.letter != y.letter:
            shorter = x.letter < y.letter
        x, y = x.up[0], y.up[0]
    return shorter


class Repair:
    """The cheapest edits of one conversation, fed message by message."""

    def __init__(self):
        self.settled = Edit(None, "", None)
        self.best = {START: (0, self.settled)}
        self.read = 0
        self._insert()

    def _take_best(self, found: dict, state: int, options: list[tuple]) -> None:
        """Keep the best of ``options`` and what ``found`` has for ``state``; options are (cost, edit before, letter, message)."""
        for cost, before, letter, message in options:
            if state not in found or cost < found[state][0]:
                found[state] = cost, Edit(before, letter, message)
            elif cost == found[state][0]:
                other = Edit(before, letter, message)
                if comes_first(other, found[state][1]):
                    found[state] = cost, other

    def _insert(self) -> None:
        for state, sources, role in ((USER, (START, SYSTEM, ASSISTANT), "user"), (ASSISTANT, (USER,), "assistant")):
            froms = [self.best[s] for s in sources if s in self.best]
            self._take_best(self.best, state, [(c + INSERT_COST, e, "I", (role, "")) for c, e in froms])

    def add(self, role: str, text: str, delete: bool, cut_off: bool) -> Iterator[Edit]:
        """Take the next message; yields edits that no later message can change."""
        found: dict = {}
        extra = CUT_OFF_COST if cut_off else 0
        for state, (cost, edit) in self.best.items():
            self._take_best(found, state, [(cost + DELETE_COST, edit, "D", None)])
            if delete:
                continue
            after, other = (ASSISTANT, "assistant") if state == USER else (USER, "user")
            self._take_best(found, after, [(cost + extra + REROLE_COST, edit, "R", (other, text))])
            if role[:1] == other[0]:
                self._take_best(found, after, [(cost + extra, edit, "K", (role, text))])
            elif role[:1] == "s" and state == START:
                self._take_best(found, SYSTEM, [(cost + extra, edit, "K", (role, text))])
        self.best = found
        self._insert()
        # All that may follow these may also follow an assistant's message, but for a system message to delete.
        least = found[ASSISTANT][0]
        for state, more in ((START, DELETE_COST), (SYSTEM, 0)):
            if state in found and found[state][0] > least + more:
                del found[state]
        self.read += 1
        if self.read % SETTLE_EVERY == 0:
            edits = [edit for _, edit in self.best.values()]
            shared = edits[0]
            for edit in edits[1:]:
                shared = meeting(shared, edit)
            yield from self._settle(shared)

    def _settle(self, last: Edit) -> Iterator[Edit]:
        """Yield the edits up to ``last`` in order and let go of what lies before it."""
        path, edit = [], last
        while edit is not self.settled:
            path.append(edit)
            edit = edit.up[0]
        self.settled = last
        for edit in reversed(path):
            yield edit
            edit.up, edit.message = [], None

    def finish(self) -> tuple[int, Iterator[Edit]]:
        """The cost of the cheapest repair and its edits that were not yielded yet."""
        cost, last = self.best[ASSISTANT]
        none_cost, none = self.best.get(START, (cost + 1, last))
        if none_cost < cost or (none_cost == cost and comes_first(none, last)):
            cost, last = none_cost, none
        return cost, self._settle(last)


class Message(NamedTuple):
    """One row of a conversation; ``real`` is false for rows that only name it."""

    conv_id: object
    turn: int | None
    role: str
    text: str
    repeated: bool
    real: bool


def _in_order(messages: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Messages by conversation and turn, marked when an earlier one has the same role and text."""
    space = F.lit(" ")
    columns = messages.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", space).alias("role"),
        F.coalesce("text", space).alias("text"),
    )
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = columns.withColumns({"repeated": F.row_number().over(same) > 1, "real": F.lit(True)})
    if conversations is not None:
        named = conversations.select("conv_id").distinct()
        nothing = [F.lit(None).cast("long"), F.lit(""), F.lit(""), F.lit(False), F.lit(False)]
        rows = rows.union(named.select("conv_id", *nothing))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "repeated"]
    return rows.repartition("conv_id").sortWithinPartitions(*order)


def _by_conversation(batches) -> Iterator[tuple[object, Iterator[Message]]]:
    """Consecutive messages of each conversation, read from sorted batches as they are needed."""
    rows = (Message(*row) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    waiting = next(rows, None)

    def same(conv_id):
        nonlocal waiting
        while waiting is not None and waiting.conv_id == conv_id:
            message, waiting = waiting, next(rows, None)
            if message.real:
                yield message

    while waiting is not None:
        conv_id = waiting.conv_id
        messages = same(conv_id)
        yield conv_id, messages
        for _ in messages:
            pass


def _faults(message: Message) -> tuple[bool, bool, bool]:
    """The first fault of a message: ``(blank, repeated, cut off)``."""
    text = message.text.strip(SPACE)
    if not text:
        return True, False, False
    return False, message.repeated, not message.repeated and text[-1] not in ".!?"


def _report(messages: Iterator[Message]) -> tuple:
    """The values of ``REPORT_COLUMNS`` for one conversation."""
    repair, digest, audit = Repair(), hashlib.sha256(), []
    blank = duplicate = truncated = illegal = turns = 0
    first = last = role = None
    started = False

    def note(edits: Iterator[Edit]) -> None:
        nonlocal started
        for edit in edits:
            audit.append(edit.letter)
            if edit.message:
                digest.update(("\n" * started + ":".join(edit.message)).encode())
                started = True

    for message in messages:
        faults = _faults(message)
        blank, duplicate, truncated = blank + faults[0], duplicate + faults[1], truncated + faults[2]
        illegal += role is not None and role[:1] + message.role[:1] not in ("su", "ua", "au")
        role = message.role
        if message.turn is not None:
            first = message.turn if first is None else first
            turns += message.turn != last
            last = message.turn
        note(repair.add(role, message.text, faults[0] or faults[1], faults[2]))
    cost, edits = repair.finish()
    note(edits)
    gaps = last - first + 1 - turns if turns else 0
    return gaps, blank, duplicate, truncated, illegal, cost, "".join(audit), digest.hexdigest()


def _map(messages: DataFrame, conversations: DataFrame | None, columns: str, rows_of) -> DataFrame:
    """One output row for each tuple that ``rows_of(conv_id, messages)`` yields."""
    ordered = _in_order(messages, conversations)
    schema = StructType([ordered.schema["conv_id"], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def run(batches):
        waiting = []
        for conv_id, found in _by_conversation(batches):
            for row in rows_of(found):
                waiting.append((conv_id, *row))
                if len(waiting) == 1000:
                    yield _batch(waiting, arrow)
                    waiting = []
        if waiting:
            yield _batch(waiting, arrow)

    return ordered.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def repair_report(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation its faults, the cheapest edits and a digest of the repaired messages.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``illegal`` neighbours whose roles may not follow one another. ``audit``
    holds the letters of all edits. ``repaired_sha256`` covers the lines
    ``role:text`` joined by line feeds. Conversations that only
    ``conversations`` names are reported as empty.
    """
    return _map(messages, conversations, REPORT_COLUMNS, lambda found: [_report(found)])


def repair_messages(messages: DataFrame) -> DataFrame:
    """The messages of the repaired conversations: ``conv_id, position, edit, role, text``."""

    def repaired(found):
        repair, position = Repair(), 0
        for message in chain(found, [None]):
            if message is None:
                edits = repair.finish()[1]
            else:
                blank, repeated, cut_off = _faults(message)
                edits = repair.add(message.role, message.text, blank or repeated, cut_off)
            for edit in edits:
                if edit.message:
                    yield position, edit.letter, *edit.message
                    position += 1

    return _map(messages, None, MESSAGE_COLUMNS, repaired)
