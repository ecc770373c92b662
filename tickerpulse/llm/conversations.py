"""Repair of the turn structure of conversations.

A well-formed conversation may open with one system turn and then alternates
between user and assistant, ending with the assistant.  For each conversation
the cheapest edits that make it so are found by dynamic programming over its
turns.  The four states say which role came last.

Turns are repartitioned by conversation and sorted by turn, and each task
streams through its share in Arrow batches, carrying the state from batch to
batch.  So memory does not grow with the length of a conversation, but for one
letter a turn in its result: the way back through it takes four bytes a turn,
which go to an unnamed temporary file once they pass a limit.  That file ends
with the task, and a repeated task starts anew.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
#: Bytes of the way back that a conversation keeps in memory; a multiple of four.
SPILL_AT = 1 << 20

KEEP, REROLE, DELETE, INSERT = "KRDI"

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn that is kept, by the state before it and the role's initial.
_KEPT = {
    (START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER,
}
_LEGAL = ("su", "ua", "au")

EDITS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)
REPAIRED = "conv_id long, position long, role string, text string"


class Costs(NamedTuple):
    """What each edit costs.  ``truncated`` is added for every truncated turn that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Move(NamedTuple):
    """One way over a turn.  ``inserted`` are the roles of new empty turns before it;
    ``role`` is the turn's new role, "" if it keeps its own, None if it is deleted."""

    before: int
    after: int
    cost: int
    edits: str
    inserted: tuple[str, ...]
    role: str | None


def _next(state: int) -> tuple[str, int]:
    """The role that an inserted or re-roled turn takes in a state, and the state after it."""
    return ("assistant", ASSISTANT) if state == USER else ("user", USER)


def _inserts(costs: Costs) -> Iterator[Move]:
    """Up to two new turns in each state; more only go round in a circle."""
    for state, count in product(range(4), range(3)):
        at, roles = state, []
        for _ in range(count):
            role, at = _next(at)
            roles.append(role)
        yield Move(state, at, count * costs.insert, INSERT * count, tuple(roles), None)


def _moves(costs: Costs, initial: str, must_go: bool, truncated: bool) -> list[Move]:
    """Every way over a turn whose role has this initial."""
    found = []
    for start in _inserts(costs):
        before, at, spent, edits, inserted, _ = start
        found.append(Move(before, at, spent + costs.delete, edits + DELETE, inserted, None))
        if not must_go:
            spent += costs.truncated * truncated
            role, after = _next(at)
            found.append(Move(before, after, spent + costs.rerole, edits + REROLE, inserted, role))
            if (at, initial) in _KEPT:
                found.append(Move(before, _KEPT[at, initial], spent, edits + KEEP, inserted, ""))
    return found


class Repair:
    """The cheapest edits of one conversation, fed turn by turn.

    Of edits that cost the same, those whose initials come first in ASCII order
    win.  At any turn no path's initials begin another's, since each ends with the
    edit of that turn.  So it is enough to keep the order of the four best paths.
    """

    def __init__(self, costs: Costs, moves: dict, spill_at: int = SPILL_AT):
        self.costs, self.moves, self.spill_at = costs, moves, spill_at
        #: By state: cost, place among the paths, digest of the repaired text, and whether it has a turn yet.
        self.best = {START: (0, 0, hashlib.sha256(), False)}
        self.steps: dict[tuple[int, str], int] = {}
        self.way, self.spilled = bytearray(), None

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        kind = role[:1], must_go, truncated
        if kind not in self.moves:
            self.moves[kind] = _moves(self.costs, *kind)
        best: dict[int, tuple[tuple, Move]] = {}
        for move in self.moves[kind]:
            if move.before in self.best:
                cost, place = self.best[move.before][:2]
                rank = cost + move.cost, place, move.edits
                if move.after not in best or rank < best[move.after][0]:
                    best[move.after] = rank, move
        places = {state: place for place, state in enumerate(sorted(best, key=lambda state: best[state][0][1:]))}
        before, self.best, way = self.best, {}, bytearray(4)
        for state, (rank, move) in best.items():
            self.best[state] = rank[0], places[state], *self._written(before[move.before], move, role, text)
            way[state] = self.steps.setdefault((move.before, move.edits), len(self.steps))
        self.way += way
        if len(self.way) >= self.spill_at:
            self.spilled = self.spilled or tempfile.TemporaryFile()
            self.spilled.write(self.way)
            self.way = bytearray()

    @staticmethod
    def _written(path: tuple, move: Move, role: str, text: str) -> tuple:
        """Digest and begun after the turns that a move leaves."""
        *_, digest, begun = path
        turns = [f"{new}:" for new in move.inserted]
        if move.role is not None:
            turns.append(f"{move.role or role}:{text}")
        if turns:
            digest = digest.copy()
            digest.update(("\n" * begun + "\n".join(turns)).encode())
        return digest, begun or bool(turns)

    def finish(self) -> tuple[int, str, str]:
        """Cost, initials of the edits, and SHA-256 of the repaired text."""
        ends = [
            ((self.best[end.before][0] + end.cost, self.best[end.before][1], end.edits), end)
            for end in _inserts(self.costs)
            if end.before in self.best and end.after in (START, ASSISTANT)
        ]
        (cost, _, last), end = min(ends)
        digest, _ = self._written(self.best[end.before], end, "", "")
        state, edits, steps = end.before, [last], list(self.steps)
        for way in self._backwards():
            for at in range(len(way) - 4, -1, -4):
                state, taken = steps[way[at + state]]
                edits.append(taken)
        return cost, "".join(reversed(edits)), digest.hexdigest()

    def _backwards(self) -> Iterator[bytes]:
        yield bytes(self.way)
        if self.spilled:
            with self.spilled as file:
                for at in range(file.tell() - self.spill_at, -1, -self.spill_at):
                    file.seek(at)
                    yield file.read(self.spill_at)


class _Faults:
    """Counts over the turns of one conversation, in order."""

    def __init__(self) -> None:
        self.blank = self.duplicate = self.truncated = self.illegal = self.distinct = 0
        self.first = self.last = self.before = None

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> tuple[bool, bool]:
        """Whether the turn must go, and whether it is cut short."""
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        if self.before:
            self.illegal += self.before[1][:1] + role[:1] not in _LEGAL
            repeated = repeated or self.before == (turn, role, text)
        self.before = turn, role, text
        text = text.rstrip(SPACE)
        if not text:
            self.blank += 1
        elif repeated:
            self.duplicate += 1
        elif text[-1] not in ".!?":
            self.truncated += 1
            return False, True
        return not text or repeated, False

    def counts(self) -> tuple[int, ...]:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal


def _turns(conversations: DataFrame) -> DataFrame:
    return conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")],
    )


def _marked_repeats(turns: DataFrame) -> DataFrame:
    """Turns with ``repeated``: an earlier turn number has the same role and text.

    Only digests are grouped, and only those found twice are joined back."""
    digest = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    turns = turns.withColumn("digest", digest)
    twice = (
        turns.groupBy(F.col("conv_id").alias("of"), F.col("digest").alias("same"))
        .agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    joined = turns.join(twice, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("same")), "left")
    repeated = F.coalesce(F.struct("turn") > F.col("first"), F.lit(False))
    return joined.select("conv_id", "turn", "role", "text", repeated.alias("repeated"))


def conversation_edits(conversations: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    ``conversations`` has ``conv_id, turn, role, text``; other columns are ignored.
    Turns are taken in order of ``turn``, null first, then role and text.  Null roles
    and texts are read as one space.

    ``gaps`` counts missing turn numbers.  A turn is ``blank`` without a character
    other than white space, else ``duplicate`` if its role and text came before, else
    ``truncated`` if its last such character does not end a sentence.  ``illegal``
    counts neighbours whose roles may not follow each other.  ``audit`` has the
    initials of the edits in order: Keep, Rerole to user or assistant, Delete (all
    blank and duplicate turns go) and Insert an empty turn.  ``repaired_sha256`` is
    the digest of the repaired ``role:text`` lines.  An empty table gives no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in EDITS.split(", ")]
        kinds = pa.schema([(name, pa.string() if name in ("audit", "repaired_sha256") else pa.int64()) for name in names])
        moves: dict = {}
        open_, faults, repair = None, None, None
        for batch in batches:
            done = []
            for conv, turn, role, text, repeated in zip(*(column.to_pylist() for column in batch.columns)):
                if repair is None or conv != open_:
                    if repair is not None:
                        done.append((open_, *faults.counts(), *repair.finish()))
                    open_, faults, repair = conv, _Faults(), Repair(costs, moves)
                repair.add(role, text, *faults.add(turn, role, text, repeated))
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], kinds)
        if repair is not None:
            row = open_, *faults.counts(), *repair.finish()
            yield pa.RecordBatch.from_pylist([dict(zip(names, row))], kinds)

    order = ["conv_id", "turn", "role", "text"]
    return _marked_repeats(_turns(conversations)).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, EDITS)


def repaired_turns(conversations: DataFrame, edits: DataFrame) -> DataFrame:
    """``conv_id, position, role, text``: the turns after the ``audit`` of ``edits``
    (:func:`conversation_edits`), numbered from 0 in each conversation."""
    turns = _turns(conversations)
    audits = edits.select(
        "conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text")
    )
    both = audits.withColumn("is_turn", F.lit(False)).unionByName(turns.withColumn("is_turn", F.lit(True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
        conv, audit, at, state, position = None, "", 0, START, 0
        out: list[dict] = []

        def put(role: str, text: str) -> None:
            nonlocal position
            out.append({"conv_id": conv, "position": position, "role": role, "text": text})
            position += 1

        def insert() -> None:
            nonlocal at, state
            while audit[at : at + 1] == INSERT:
                role, state = _next(state)
                put(role, "")
                at += 1

        for batch in batches:
            out = []
            for key, _, role, text, is_turn in zip(*(column.to_pylist() for column in batch.columns)):
                if not is_turn:
                    insert()
                    conv, audit, at, state, position = key, text, 0, START, 0
                    continue
                insert()
                edit, at = audit[at], at + 1
                if edit == REROLE:
                    role, state = _next(state)
                elif edit == KEEP:
                    state = _KEPT[state, role[:1]]
                if edit != DELETE:
                    put(role, text)
            yield pa.RecordBatch.from_pylist(out, kinds)
        out = []
        insert()
        yield pa.RecordBatch.from_pylist(out, kinds)

    order = ["conv_id", "is_turn", "turn", "role", "text"]
    return both.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, REPAIRED)
