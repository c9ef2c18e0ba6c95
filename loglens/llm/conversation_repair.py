"""Repairs the structure of chat conversations at the least cost, in one pass over their turns.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant turns. Each damaged turn can be kept, given another role or
deleted, and missing turns can be inserted. A Viterbi search follows the
cheapest edits that lead to each of four states. Its backpointers form a tree
with reference counts: dead branches vanish, and as soon as all survivors share
an ancestor, the edits up to it are final and leave the task. A conversation's
memory is its undecided end, however many turns it has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import small_batches

RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Two insertions and a deletion take any survivor to where another one stands,
#: so one that costs more than this above the cheapest can never win.
DETOUR = 2 * INSERT + DELETE
#: Space, tab, line feed, vertical tab, form feed, carriage return.
_SPACE = b" \t\n\x0b\x0c\r"
_STOPS = (b".", b"!", b"?")
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The role that each state needs next, and the state it leads to.
_NEXT = [("user", _USER), ("user", _USER), ("assistant", _ASSISTANT), ("user", _USER)]
#: Turns to insert at the end of a conversation, by state.
_MISSING = [0, 2, 1, 0]
_SOUND = {"su", "ua", "au"}


class _Edit:
    """A node of the backpointer tree: one edit, and how many later edits or survivors build on it."""

    __slots__ = ("before", "uses", "letter", "role", "turn")

    def __init__(self, before: _Edit | None, letter: str = "", role: str | None = None, turn=None):
        self.before, self.uses, self.letter, self.role, self.turn = before, 0, letter, role, turn
        if before is not None:
            before.uses += 1


def _release(edit: _Edit | None) -> None:
    while edit is not None:
        edit.uses -= 1
        if edit.uses:
            return
        edit = edit.before


def _moves(state: int, role: str, fault: str | None) -> Iterator[tuple[str, int, int, str | None]]:
    """Edits of a turn in ``state``: letters, cost, next state and role. Insertions come before the turn."""
    yield "D", DELETE, state, None
    if fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED if fault else 0
    if state == _START and role[:1] == "s":
        yield "K", extra, _SYSTEM, role
    for letters, cost in (("", 0), ("I", INSERT)):
        needed, after = _NEXT[state]
        if role[:1] == needed[0]:
            yield letters + "K", cost + extra, after, role
        else:
            yield letters + "R", cost + RELABEL + extra, after, needed
        state = after


def _append(edit: _Edit, state: int, letters: str, role: str | None, turn) -> _Edit:
    for letter in letters:
        if letter == "I":
            inserted, state = _NEXT[state]
            edit = _Edit(edit, "I", inserted)
        else:
            edit = _Edit(edit, letter, role, turn)
    return edit


def repair(turns: Iterable[tuple[str, str | None, object]]) -> Iterator[tuple[str, str | None, object]]:
    """The cheapest edits of one conversation, in order: ``(letter, role, turn)``.

    ``turns`` gives ``(role, fault, turn)``. Letters are K(eep), R(elabel),
    D(elete) and I(nsert); of equally cheap repairs, the one whose letters come
    first in the alphabet wins. Each survivor's letters end with the same turn,
    so none begins another's. Their order is thus settled at the first
    difference in their whole undecided ends, and a rank carries it on.
    """
    root = _Edit(None)
    survivors = {_START: (0, 0, root)}
    root.uses += 1
    for role, fault, turn in turns:
        best: dict[int, tuple] = {}
        for state, (cost, rank, edit) in survivors.items():
            for letters, price, after, new_role in _moves(state, role, fault):
                path = (cost + price, rank, letters)
                if after not in best or path < best[after][0]:
                    best[after] = (path, edit, state, new_role)
        limit = min(found[0][0] for found in best.values()) + DETOUR
        ranked = sorted((s for s in best if best[s][0][0] <= limit), key=lambda s: best[s][0][1:])
        new = {}
        for rank, state in enumerate(ranked):
            (cost, _, letters), edit, before, new_role = best[state]
            edit = _append(edit, before, letters, new_role, turn)
            edit.uses += 1
            new[state] = (cost, rank, edit)
        for _, _, old in survivors.values():
            _release(old)
        survivors = new
        if root.uses == 1:  # all survivors pass through the root's only successor
            root, final = _settled(root, next(iter(survivors.values()))[2])
            yield from final
    paths = {s: (cost + INSERT * _MISSING[s], rank) for s, (cost, rank, _) in survivors.items()}
    state = min(paths, key=paths.get)
    last = _append(survivors[state][2], state, "I" * _MISSING[state], None, None)
    yield from ((e.letter, e.role, e.turn) for e in _path(root, last))


def _path(root: _Edit, edit: _Edit) -> list[_Edit]:
    path = []
    while edit is not root:
        path.append(edit)
        edit = edit.before
    return path[::-1]


def _settled(root: _Edit, survivor: _Edit) -> tuple[_Edit, list[tuple]]:
    """The last edit that all survivors share, and the edits up to it."""
    final = []
    for edit in _path(root, survivor):
        root = edit
        final.append((edit.letter, edit.role, edit.turn))
        if edit.uses != 1:
            break
    root.before = None
    return root, final


def _fault(text: bytes, copy: bool) -> str | None:
    text = text.rstrip(_SPACE)
    if not text:
        return "blank"
    if copy:
        return "duplicate"
    return None if text.endswith(_STOPS) else "truncated"


_EDITS = "conv_id {}, turn {}, old_role string, fault string, edit string, role string, text binary"


def _batches(rows: Iterable[tuple], names: list[str], types: list[pa.DataType], most: int = 2000,
             size: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of up to ``most`` rows, or about ``size`` bytes of their last column."""
    part, held = [], 0
    for row in rows:
        part.append(row)
        held += len(row[-1] or b"")
        if len(part) == most or held > size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)
            part, held = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation of ``turns`` (``conv_id, turn, role, text``), each with its new turn.

    Turns stand in the order of ``turn``, null first, ties by role and text.
    Null roles and texts count as one space, and a null ``conv_id`` names one
    conversation. A turn's ``fault`` is ``blank`` (white space only),
    ``duplicate`` (its role and text came before) or ``truncated`` (ends without
    ``.``, ``!`` or ``?``). Blank and duplicate turns must go.

    Returns ``conv_id, turn, old_role, fault, edit, role, text`` with the edits
    K, R, D and I of each conversation next to each other and in order. Deleted
    turns have no ``role``, inserted ones no ``turn`` and an empty text. An empty
    table gives no rows; other columns are ignored.

    One conversation is read by one task, since each edit depends on the ones
    before. Only turns whose edit is still open stay in memory. Where two repairs
    stay open to the end (one speaker throughout), that is the conversation.
    """
    small_batches(turns)
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    content = F.sha2(F.concat("role", F.lit("\0"), "text"), 256)
    turns = turns.withColumn("_content", content)
    # Repeated turns are found by their digests in a job that spreads any conversation over all tasks.
    repeated = (turns.groupBy("conv_id", "_content").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("turn")).alias("first"))
                .where("n > 1").select(F.col("conv_id").alias("_conv"), F.col("_content").alias("_same"), "first"))
    marked = turns.join(repeated, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_content") == F.col("_same")), "left")
    later = F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))
    ordered = (marked.select("conv_id", "turn", "role", F.col("text").cast("binary").alias("text"), later.alias("later"),
                             F.when(F.col("first").isNotNull(), F.col("_content")).alias("same"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    kinds = [ordered.schema[c].dataType.simpleString() for c in ("conv_id", "turn")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """``conv_id, (role, fault, (turn, role, fault, text))`` of every turn."""
        before = None
        for batch in batches:
            for conv, turn, role, text, later, same in zip(*(c.to_pylist() for c in batch.columns)):
                here = (conv, turn, same)
                fault = _fault(text, later or (same is not None and here == before))
                before = here
                yield conv, (role, fault, (turn, role, fault, text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        types = [first.schema.field(0).type, first.schema.field(1).type, *[pa.string()] * 4, pa.binary()]

        def edits() -> Iterator[tuple]:
            rows = read(b for part in ([first], batches) for b in part)
            for conv, group in groupby(rows, key=lambda row: row[0]):
                for letter, role, turn in repair(row[1] for row in group):
                    number, old_role, fault, text = turn or (None, None, None, b"")
                    yield conv, number, old_role, fault, letter, role, text

        yield from _batches(edits(), _NAMES, types)

    return ordered.mapInArrow(run, _EDITS.format(*kinds))


_NAMES = ["conv_id", "turn", "old_role", "fault", "edit", "role", "text"]


def repair_report(edits: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repaired_turns`: what was wrong, the edits and a digest of the result.

    ``gaps`` counts the numbers missing between the first and last turn;
    ``blank``, ``duplicate`` and ``truncated`` the turns with that fault; and
    ``illegal`` the neighbouring turns whose roles cannot follow each other.
    ``cost`` and ``audit`` are the repair's price and letters. ``repaired_sha256``
    digests its turns as ``role:text``, joined by line feeds. Reads the edits as
    they come, so it must follow :func:`repaired_turns` directly.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    kind = edits.schema["conv_id"].dataType.simpleString()

    def report(conv, rows: Iterable[tuple]) -> tuple:
        n = dict.fromkeys(counts, 0)
        digest, letters, kept = sha256(), [], False
        first = last = old = None
        numbers = 0
        for _, turn, old_role, fault, letter, role, text in rows:
            letters.append(letter)
            n["cost"] += {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}[letter]
            if fault:
                n[fault] += 1
                n["cost"] += TRUNCATED if fault == "truncated" and letter != "D" else 0
            if letter != "I":
                n["illegal"] += old is not None and old[:1] + old_role[:1] not in _SOUND
                old = old_role
                if turn is not None:
                    first = turn if first is None else first
                    numbers += turn != last
                    last = turn
            if letter != "D":
                digest.update((b"\n" if kept else b"") + role.encode() + b":" + text)
                kept = True
        n["gaps"] = last - first + 1 - numbers if numbers else 0
        return conv, *n.values(), digest.hexdigest(), "".join(letters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        rows = (row for part in ([first], batches) for b in part for row in zip(*(c.to_pylist() for c in b.columns)))
        reports = (report(conv, group) for conv, group in groupby(rows, key=lambda row: row[0]))
        yield from _batches(reports, ["conv_id", *counts, "repaired_sha256", "audit"],
                            [first.schema.field(0).type, *[pa.int64()] * 6, pa.string(), pa.string()])

    columns = ", ".join(f"{c} bigint" for c in counts)
    return edits.mapInArrow(run, f"conv_id {kind}, {columns}, repaired_sha256 string, audit string")
