"""Repair of conversation structure with the cheapest edits.

A well-formed conversation has an optional system turn, then user and assistant turns
in alternation, the assistant last; an empty one is well-formed too.  Blank and
repeated turns have to go, other turns may be kept, given the other role or deleted,
and turns with empty text may be inserted.

The edits of a conversation are read off turn by turn.  For each role that may come
last, only the cheapest edits so far survive, and of equally cheap ones those whose
letters come first in ASCII order.  Survivors share their common beginnings as linked
nodes.  Each node knows its ancestors at distances of powers of two and a hash of all
letters up to it, so the first difference of two edit lists is found in a few steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VISIBLE = r"[^\x20\x09-\x0D]"
#: A text ends properly if its last visible character is one of these.
SENTENCE_END = r"[.!?][\x20\x09-\x0D]*\z"

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: After so many turns, edits that all survivors share are written out and forgotten.
SETTLE_TURNS = 1024

EDITS = "conv_id bigint, edit string, cost bigint, turn bigint, fault string, old_role string, role string, text string"

_BASE, _PRIME = 1_000_003, (1 << 61) - 1
#: Letters after which a user turn may follow; after a user turn comes the assistant's.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)


class Edit:
    """The last edit of a list of edits, linked to those before it."""

    __slots__ = ("letter", "payload", "depth", "digest", "up")

    def __init__(self, before: Edit | None, letter: str, payload: tuple = ()):
        self.letter, self.payload = letter, payload
        self.depth = before.depth + 1 if before else 0
        self.digest = (before.digest * _BASE + ord(letter)) % _PRIME if before else 0
        # up[k] is the ancestor at distance 2^k.
        self.up = [before] if before else []
        k = 0
        while k < len(self.up) and k < len(self.up[k].up):
            self.up.append(self.up[k].up[k])
            k += 1

    def at(self, depth: int) -> Edit:
        """The ancestor at a depth."""
        node = self
        while node.depth > depth:
            node = node.up[(node.depth - depth).bit_length() - 1]
        return node

    def since(self, root: Edit) -> list[Edit]:
        """The edits after ``root``, in order."""
        found, node = [], self
        while node is not root:
            found.append(node)
            node = node.up[0]
        return found[::-1]


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the letters up to ``a`` sort before those up to ``b``, a beginning before the whole."""
    depth = min(a.depth, b.depth)
    x, y = a.at(depth), b.at(depth)
    if x is y:
        return a.depth < b.depth
    # Equal hashes stand for equal beginnings: go up as long as the beginnings differ.
    for k in reversed(range(len(x.up))):
        if k < len(x.up) and x.up[k].digest != y.up[k].digest:
            x, y = x.up[k], y.up[k]
    if x.up[0] is y.up[0] and x.letter != y.letter:
        return x.letter < y.letter
    # Equal beginnings are the same nodes; if these are not, hashes collided and the letters decide.
    return [e.letter for e in a.since(a.at(0))] < [e.letter for e in b.since(b.at(0))]


def cheaper(a: tuple[int, Edit] | None, cost: int, before: tuple[int, Edit] | None, letter: str, payload: tuple) -> tuple[int, Edit] | None:
    """The better of ``a`` and the edits ``before`` with one more."""
    if before is None or a is not None and a[0] < before[0] + cost:
        return a
    new = before[0] + cost, Edit(before[1], letter, payload)
    return new if a is None or new[0] < a[0] or comes_first(new[1], a[1]) else a


class Repair:
    """The cheapest edits of one conversation, fed turn by turn."""

    def __init__(self) -> None:
        self.root = Edit(None, "")
        self.best: list[tuple[int, Edit] | None] = [(0, self.root), None, None, None]
        self.turns = 0

    def insert(self) -> None:
        """Let an empty turn follow wherever that may pay."""
        best = self.best
        for before in (_START, _SYSTEM, _ASSISTANT):
            best[_USER] = cheaper(best[_USER], INSERT, best[before], "I", (INSERT, None, None, None, "user", ""))
        best[_ASSISTANT] = cheaper(best[_ASSISTANT], INSERT, best[_USER], "I", (INSERT, None, None, None, "assistant", ""))

    def add(self, turn: int | None, fault: str | None, role: str | None, text: str | None) -> None:
        self.insert()
        old = self.best
        best = [cheaper(None, DELETE, o, "D", (DELETE, turn, fault, role, None, None)) for o in old]
        if fault not in ("blank", "duplicate"):
            more = TRUNCATED if fault == "truncated" else 0
            initial = role[:1] if role else ""
            keep, user, assistant = ((more + c, turn, fault, role, r, text) for c, r in ((0, role), (REROLE, "user"), (REROLE, "assistant")))
            if initial == "s":
                best[_SYSTEM] = cheaper(best[_SYSTEM], more, old[_START], "K", keep)
            for before in (_START, _SYSTEM, _ASSISTANT):
                if initial == "u":
                    best[_USER] = cheaper(best[_USER], more, old[before], "K", keep)
                else:
                    best[_USER] = cheaper(best[_USER], more + REROLE, old[before], "R", user)
            if initial == "a":
                best[_ASSISTANT] = cheaper(best[_ASSISTANT], more, old[_USER], "K", keep)
            else:
                best[_ASSISTANT] = cheaper(best[_ASSISTANT], more + REROLE, old[_USER], "R", assistant)
        if whole := best[_ASSISTANT]:
            # What may follow these can follow a whole conversation too, at no more than one deletion.
            for worse, lead in ((_START, DELETE), (_SYSTEM, 0)):
                if best[worse] and best[worse][0] > whole[0] + lead:
                    best[worse] = None
        self.best = best
        self.turns += 1

    def settled(self) -> list[Edit]:
        """Edits that all survivors share and that were not returned before."""
        nodes = [b[1] for b in self.best if b]
        shared = nodes[0]
        for node in nodes[1:]:
            depth = min(shared.depth, node.depth)
            shared, node = shared.at(depth), node.at(depth)
            while shared is not node:
                # The highest ancestors that still differ, then one more step.
                k = max((k for k in range(len(shared.up)) if shared.up[k] is not node.up[k]), default=0)
                shared, node = shared.up[k], node.up[k]
        done = shared.since(self.root)
        if done:
            # The rest is linked to a new beginning, so the settled nodes are free.
            root, copies = Edit(None, ""), {}
            copies[shared] = root
            for i, b in enumerate(self.best):
                if b:
                    last = root
                    for e in b[1].since(shared):
                        last = copies.get(e) or copies.setdefault(e, Edit(last, e.letter, e.payload))
                    self.best[i] = b[0], last
            self.root = root
        return done

    def finish(self) -> list[Edit]:
        """The remaining edits of the cheapest well-formed conversation."""
        self.insert()
        empty, whole = self.best[_START], self.best[_ASSISTANT]
        if empty is None or whole is not None and (whole[0] < empty[0] or whole[0] == empty[0] and comes_first(whole[1], empty[1])):
            empty = whole
        return empty[1].since(self.root)


def repair(conversations: DataFrame) -> DataFrame:
    """The edits that repair each conversation, one row for each, in order within a partition.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns come in
    the order of ``turn``, nulls first; equal ones by role and text.  The first fault
    of a turn counts: ``blank`` (nothing visible; also a null text), ``duplicate`` (an
    earlier turn has its role and text) or ``truncated`` (it doesn't end a sentence).
    ``edit`` is K (keep), R (give another role), D (delete) or I (insert an empty
    turn), and ``cost`` what it counts.  ``role`` and ``text`` are those after the edit,
    null for a deleted turn; ``turn`` and ``old_role`` are null for an inserted one.
    An empty table has no edits.

    A conversation passes through one task in a stream.  Only edits that are still
    open are held there, usually those of the last few turns.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    turns = conversations.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.col("role").cast("string"), text.alias("text")
    )
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = (
        F.when(~F.col("text").rlike(VISIBLE), "blank").when(F.col("seen") > 1, "duplicate").when(~F.col("text").rlike(SENTENCE_END), "truncated")
    )
    ordered = (
        turns.withColumn("seen", seen)
        .withColumn("fault", fault)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text", "seen")
        .select("conv_id", "turn", "fault", "role", "text")
    )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("conv_id", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()), ("turn", pa.int64())]
            + [(name, pa.string()) for name in ("fault", "old_role", "role", "text")]
        )
        rows: list[tuple] = []
        current, open_ = None, None

        def written(edits: list[Edit]) -> None:
            rows.extend((current, e.letter, *e.payload) for e in edits)

        for batch in batches:
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if open_ is None or conv_id != current:
                    if open_ is not None:
                        written(open_.finish())
                    current, open_ = conv_id, Repair()
                open_.add(*turn)
                if open_.turns % SETTLE_TURNS == 0:
                    written(open_.settled())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows = []
        if open_ is not None:
            written(open_.finish())
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return ordered.mapInArrow(task, EDITS)


REPORT = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"
)


def audit_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair`: its faults, the edits' letters and a digest of what is left.

    ``gaps`` counts the missing numbers between the first and the last turn, and
    ``illegal`` the neighbouring turns whose roles may not follow each other.
    ``repaired_sha256`` is taken over the lines ``role:text``.  Conversations without a
    turn have no row.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
        kinds = [*[pa.int64()] * 7, pa.string(), pa.string()]
        current, sums = None, None
        done: list[tuple] = []

        def close() -> None:
            gaps = sums["last"] - sums["first"] + 1 - sums["turns"] if sums["turns"] else 0
            faults = [sums[name] for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
            done.append((current, gaps, *faults, "".join(sums["audit"]), sums["sha"].hexdigest()))

        for batch in batches:
            for conv_id, edit, cost, turn, fault, old_role, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if sums is None or conv_id != current:
                    if sums is not None:
                        close()
                    current = conv_id
                    sums = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost", "turns", "lines"), 0)
                    sums |= {"first": None, "last": None, "before": None, "audit": [], "sha": hashlib.sha256()}
                sums["audit"].append(edit)
                sums["cost"] += cost
                if fault:
                    sums[fault] += 1
                if edit != "I":
                    initial = old_role[:1] if old_role else ""
                    if sums["before"] is not None and sums["before"] + initial not in ("su", "ua", "au"):
                        sums["illegal"] += 1
                    sums["before"] = initial
                    if turn is not None and turn != sums["last"]:
                        sums["first"] = turn if sums["first"] is None else sums["first"]
                        sums["last"] = turn
                        sums["turns"] += 1
                if edit != "D":
                    sums["sha"].update(f"{chr(10) if sums['lines'] else ''}{role or ''}:{text}".encode())
                    sums["lines"] += 1
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)
                done = []
        if sums is not None:
            close()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)

    return edits.mapInArrow(task, REPORT)
