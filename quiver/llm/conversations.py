"""Repairing the structure of conversations: an optional system turn, then pairs of user and assistant turns.

A repair keeps, renames (the role), deletes and inserts turns at the least cost.
The turns of a conversation reach one task in their order, and the search for
the cheapest edits moves on with them from batch to batch.  It only holds, for
each possible last role, the cost so far.  Each turn leaves a pointer of two
bytes, from which the edits are read back at the conversation's end.  Pointers
and turns of a very long conversation wait in temporary files of the task, so
memory does not grow with the conversation (but for the list of its edits, one
byte a turn).

Conversations cannot be cut between tasks, as each turn's best edit depends on
all turns around it and the digest on all turns before.
"""

from __future__ import annotations

import hashlib
import pickle
from array import array
from collections.abc import Callable, Iterator
from itertools import chain
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.runtime import ship_package

WHITE = " \t\n\v\f\r"
STOPS = (".", "!", "?")
ROLES = {"u": "user", "a": "assistant"}
FOLLOWS = {"": "u", "s": "u", "a": "u", "u": "a"}  # the role that may come next, by the initial of the last one
TO_END = {"": "", "a": "", "u": "I", "s": "II"}  # inserts that complete the last pair
LEGAL = ("su", "ua", "au")

DELETE, INSERT, RENAME, TRUNCATED = 2, 5, 1, 5  # costs; a truncated turn costs TRUNCATED unless it is deleted
FAR = 20  # a last role this much dearer than the best never wins: two inserts and a delete lead from any to any other

HELD_BYTES = 8 << 20  # of a conversation in memory, beyond which it goes to a file
BATCH_ROWS, BATCH_CHARS = 10_000, 4 << 20

REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, sha256 string"
FIELDS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "sha256")


class Moves:
    """The search's step for one turn, each distinct step worked out once.

    A state has, for each possible last role, its cost above the best and its
    place in the order of the edit lists so far.  These lists differ from each
    other and none begins another, so that order also settles later ties.
    """

    def __init__(self) -> None:
        self.known: dict[tuple, tuple] = {}
        self.pointers: list[dict[str, tuple[str, str]]] = []  # new last role: the last role before, and the edits

    def step(self, state: tuple, initial: str, delete: bool, truncated: bool) -> tuple[tuple, int, int]:
        """The next state, what its best costs more, and the number of the pointer."""
        turn = (state, initial if initial in ("s", "u", "a") else "", delete, truncated)
        if turn not in self.known:
            self.known[turn] = self._step(*turn)
        return self.known[turn]

    def _step(self, state: tuple, initial: str, delete: bool, truncated: bool) -> tuple[tuple, int, int]:
        best: dict[str, tuple] = {}
        for last, cost, place in state:
            role = last
            for inserts in range(3):
                options = [("D", role, DELETE)]
                if not delete:
                    extra = TRUNCATED * truncated
                    options.append(("R", FOLLOWS[role], RENAME + extra))
                    if initial and (initial == FOLLOWS[role] or role + initial == "s"):
                        options.append(("K", initial, extra))
                for edit, after, price in options:
                    found = (cost + INSERT * inserts + price, place, "I" * inserts + edit, last)
                    best[after] = min(best.get(after, found), found)
                role = FOLLOWS[role]
        least = min(found[0] for found in best.values())
        near = {role: found for role, found in best.items() if found[0] <= least + FAR}
        places = sorted(near, key=lambda role: near[role][1:3])
        self.pointers.append({role: (found[3], found[2]) for role, found in near.items()})
        return tuple((role, near[role][0] - least, places.index(role)) for role in sorted(near)), least, len(self.pointers) - 1


START = (("", 0, 0),)


class Conversation:
    """One conversation while its turns arrive, then its edits."""

    def __init__(self, conv: str | None, moves: Moves) -> None:
        self.conv, self.moves, self.state, self.cost = conv, moves, START, 0
        self.turns, self.pointers, self.n = SpooledTemporaryFile(HELD_BYTES), SpooledTemporaryFile(HELD_BYTES), 0
        self.count = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.last, self.first_turn, self.last_turn, self.distinct = None, None, None, 0

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        """The next turn; ``seen`` tells that an earlier place holds the same role and text."""
        bare = text.rstrip(WHITE)
        repeated = seen or self.last == (turn, role, text)  # copies within a place stand side by side
        fault = "blank" if not bare else "duplicate" if repeated else "" if bare.endswith(STOPS) else "truncated"
        if fault:
            self.count[fault] += 1
        if self.last and self.last[1][:1] + role[:1] not in LEGAL:
            self.count["illegal"] += 1
        if turn is not None and turn != self.last_turn:
            self.distinct += 1
            self.first_turn, self.last_turn = turn if self.first_turn is None else self.first_turn, turn
        self.last = (turn, role, text)
        self.state, more, pointer = self.moves.step(self.state, role[:1], fault in ("blank", "duplicate"), fault == "truncated")
        self.cost += more
        self.n += 1
        self.pointers.write(pointer.to_bytes(2, "little"))
        pickle.dump((role, text), self.turns)

    def edits(self) -> tuple[int, Callable[[], Iterator[str]]]:
        """The least cost, and a function that gives the edits of each turn, inserts before it included, and those after all turns."""
        end = min((cost + INSERT * len(TO_END[role]), place, TO_END[role], role) for role, cost, place in self.state)
        names, codes, role = {}, bytearray(self.n), end[3]
        for stop in range(self.n, 0, -HELD_BYTES):
            start = max(0, stop - HELD_BYTES)
            self.pointers.seek(2 * start)
            part = array("H", self.pointers.read(2 * (stop - start)))
            for i in range(stop - start - 1, -1, -1):
                role, edit = self.moves.pointers[part[i]][role]
                codes[start + i] = names.setdefault(edit, len(names))
        edits = list(names)
        return self.cost + end[0], lambda: chain(map(edits.__getitem__, codes), [end[2]])

    def repaired(self) -> Iterator[tuple]:
        """Rows (conversation, place, edit, role, text, report); the report stands in the last row, which has no edit."""
        cost, edits = self.edits()
        self.turns.seek(0)
        digest, last, place = hashlib.sha256(), "", 0
        for edit in edits():
            for letter in edit:
                role, text = ("", "") if letter == "I" else pickle.load(self.turns)
                if letter in "IR":
                    role = ROLES[FOLLOWS[last]]
                if letter != "D":
                    digest.update(f"{role}:{text}".encode() if not last else f"\n{role}:{text}".encode())
                    last = role[:1]
                yield self.conv, place, letter, role, text, None
                place += 1
        self.turns.close()
        self.pointers.close()
        gaps = self.last_turn - self.first_turn + 1 - self.distinct if self.distinct else 0
        yield self.conv, place, None, None, None, (gaps, *self.count.values(), cost, "".join(edits()), digest.hexdigest())


def _frames(rows: Iterator[tuple], reports_only: bool) -> Iterator[pd.DataFrame]:
    held, size = [], 0

    def frame() -> pd.DataFrame:
        out = pd.DataFrame(held, columns=["conv", "place", "edit", "role", "text", "report"])
        reports = pd.DataFrame([r or [None] * len(FIELDS) for r in out.pop("report")], columns=FIELDS)
        return pd.concat([out, reports], axis=1)

    for row in rows:
        if reports_only and row[5] is None:
            continue
        held.append(row)
        size += len(row[4] or row[5] and row[5][6] or "")
        if len(held) >= BATCH_ROWS or size > BATCH_CHARS:
            yield frame()
            held, size = [], 0
    if held:
        yield frame()


def repair_conversations(turns: DataFrame, reports_only: bool = False) -> DataFrame:
    """The cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text), as rows in the order of ``place``.

    ``edit`` is K for a turn that is kept, R for one whose role changes, D for
    one to delete and I for an inserted, empty turn.  A conversation's last row
    has no edit but a report: ``gaps`` in the turn numbers; turns that are
    ``blank``, ``duplicate`` (role and text stood earlier) or ``truncated`` (no
    full stop, exclamation or question mark at the end), each counted by its
    first fault; neighbours in ``illegal`` order; the ``cost``; all edits in a
    row (``audit``); and the SHA-256 of the repaired lines ``role:text``.

    Blank and duplicate turns are always deleted.  Of equally cheap repairs, the
    one whose edits come first in the alphabet is taken.  Turns stand in the
    order of their number (none: first), role and text.  A null role or text
    counts as empty.  Rows without a conversation id form a conversation.  An
    empty table gives none.
    """
    ship_package(turns.sparkSession)
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = turns.select(
        F.col("conv_id").cast("string").alias("conv"),
        F.struct(F.col("turn").isNotNull().alias("timed"), F.coalesce(F.col("turn").cast("bigint"), F.lit(0)).alias("turn")).alias("at"),
        text("role").alias("role"),
        text("text").alias("text"),
    )
    rows = rows.withColumn("same", F.sha2(F.to_json(F.struct("conv", "role", "text")), 256))
    repeats = rows.groupBy("same").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    told = rows.join(repeats, "same", "left").select("conv", "at.*", "role", "text", F.coalesce(F.col("at") > F.col("first"), F.lit(False)).alias("seen"))

    def repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        moves = Moves()

        def finished() -> Iterator[tuple]:
            current = None
            for frame in frames:
                for conv, timed, turn, role, said, seen in zip(*(frame[c].tolist() for c in frame.columns), strict=True):
                    conv = conv if isinstance(conv, str) else None
                    if current is None or current.conv != conv:
                        if current is not None:
                            yield from current.repaired()
                        current = Conversation(conv, moves)
                    current.add(turn if timed else None, role, said, seen)
            if current is not None:
                yield from current.repaired()

        return _frames(finished(), reports_only)

    ordered = told.repartition("conv").sortWithinPartitions("conv", "timed", "turn", "role", "text")
    repaired = ordered.mapInPandas(repair, f"conv string, place bigint, edit string, role string, text string, {REPORT}")
    return repaired.select(F.col("conv").cast(turns.schema["conv_id"].dataType).alias("conv_id"), "place", "edit", "role", "text", *FIELDS)
