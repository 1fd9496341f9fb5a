"""Repairing the turns of chat conversations at the least cost.

A repaired conversation has an optional system turn and then pairs of a user and an assistant turn, or no turn at all.
Turns may be kept, given another role, deleted or inserted. Which of all scripts is the cheapest, and first in
alphabetical order among equals, is the shortest path through a graph of (turn, role expected next) whose weights are
single large integers: the high digits hold the cost, the low ones the letters of the script, three bits each from the
first position on, with zeros after its end. Comparing integers then decides cost and ties at once.

Turns of one place are ordered by role, then by text. A null role or text counts as one space: such a text is blank, and
no role starts with a space, so such a turn is given a role or deleted. Null conversation ids are one conversation.

Texts are ordered and streamed, never held by conversation. A conversation of any length takes a few bytes a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake.llm.tables import kept

KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 3, 4, 3, 3
LETTERS = " DIKR"  # in ASCII order; a space is the end of a script
D, I, K, R = 1, 2, 3, 4
BITS = 3
BLOCK = 64  # turns whose letters one integer holds
EMPTY, SYSTEM, USER, WHOLE = range(4)  # what the repaired turns so far end with: nothing, system, user or a whole pair
NEXT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): WHOLE, (WHOLE, "u"): USER}
ROLES = {USER: "user", WHOLE: "assistant"}
BAR = 1 << 40  # more than any cost
#: Where a turn of either of the two usable roles leads.
FILLED = [USER, USER, WHOLE, USER]

TEXTS = {"audit", "role", "text", "sha256"}
ORDER = ["turn", "role", "head", "digest"]


def _block_weights(turns: list[tuple[str, int]], after: list[int]) -> list[int]:
    """For each state before ``turns``, the least weight of a script for them, given the costs ``after`` them.

    A turn is its role's initial and its extra cost if it stays, or -1 if it has to go.
    """
    room = BITS * (3 * len(turns) + 3)  # at most two insertions before each turn and at the end
    low = (1 << room) - 1

    def step(weight: int, cost: int, letter: int) -> int:
        """``weight`` with one more edit in front: its letters move on by one position."""
        return (((weight >> room) + cost) << room) + (letter << (room - BITS)) + ((weight & low) >> BITS)

    def inserted(weights: list[int]) -> list[int]:
        once = [min(w, step(weights[FILLED[q]], INSERT, I)) for q, w in enumerate(weights)]
        return [min(w, step(once[FILLED[q]], INSERT, I)) for q, w in enumerate(weights)]

    weights = inserted([cost << room for cost in after])
    for initial, extra in reversed(turns):
        found = []
        for q in range(4):
            best = step(weights[q], DELETE, D)
            if extra >= 0:
                best = min(best, step(weights[FILLED[q]], REROLE + extra, R))
                to = NEXT.get((q, initial))
                if to is not None:
                    best = min(best, step(weights[to], KEEP + extra, K))
            found.append(best)
        weights = inserted(found)
    return weights


def script(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of a conversation.

    Long conversations are worked on in blocks from their end. Edits that leave a state always differ in their letter,
    so letters beyond a block never decide, and each integer only holds those of its own block.
    """
    costs, blocks = [0, BAR, BAR, 0], []
    for start in range((max(len(turns) - 1, 0)) // BLOCK * BLOCK, -1, -BLOCK):
        part = turns[start:start + BLOCK]
        weights = _block_weights(part, costs)
        room = BITS * (3 * len(part) + 3)
        blocks.append((part, [w & ((1 << room) - 1) for w in weights], room))
        costs = [w >> room for w in weights]
    state, letters = EMPTY, []
    for part, words, room in reversed(blocks):
        own, word = [], words[state]
        for shift in range(room - BITS, -1, -BITS):
            letter = (word >> shift) & 7
            if not letter:
                break
            own.append(LETTERS[letter])
        initials = (initial for initial, _ in part)
        for letter in own:
            initial = None if letter == "I" else next(initials)
            if letter != "D":
                state = NEXT[state, initial] if letter == "K" else FILLED[state]
        letters += own
    return costs[EMPTY], "".join(letters)


def _ordered_turns(rows: DataFrame) -> DataFrame:
    """Turns without nulls in role and text, and with the columns that order them."""
    rows = rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                       F.coalesce("text", F.lit(" ")).alias("text"))
    return rows.withColumn("head", F.substring("text", 1, 40)).withColumn("digest", F.unhex(F.md5("text")))


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _batch(rows: list[tuple], names: list[str], like: pa.RecordBatch) -> pa.RecordBatch:
    """Rows of a conversation's id, typed as in ``like``, then whole numbers and, by ``TEXTS``, texts."""
    types = [like.schema.field(0).type, *(pa.string() if name in TEXTS else pa.int64() for name in names[1:])]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, types)], names)


def _lasting(text: Column) -> tuple[Column, Column]:
    """Whether a text is blank, and whether it ends in the middle of a sentence."""
    return ~text.rlike(r"[^\x20\x09-\x0D]"), ~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")


def audits(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``conv_id, turn, role, text``: its faults, and the cheapest repair.

    Columns: ``gaps`` (turn numbers missing between the first and the last), ``blank``, ``duplicate`` (an earlier turn has
    the same role and text) and ``truncated`` turns, each turn counted once in this order, ``illegal`` neighbours, ``cost``
    and ``audit``, the letters of the repair: K keep, R change the role, D delete, I insert. No rows give no rows.
    """
    blank, truncated = _lasting(F.col("text"))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    turns = _ordered_turns(rows).select(
        "conv_id", *ORDER, blank.alias("blank"), truncated.alias("truncated")).repartition("conv_id")
    turns = turns.withColumn("repeated", F.row_number().over(same) > 1).sortWithinPartitions(
        "conv_id", *ORDER, "repeated")
    turns = turns.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "blank", "repeated", "truncated")
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    schema = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, " + ", ".join(
        f"{name} long" for name in names[1:-1]) + ", audit string"

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            found = []
            for conv_id, *turn in _rows(batch):
                if held is None or conv_id != held.conv_id:
                    if held:
                        found.append(held.result())
                    held = _Conversation(conv_id)
                held.add(*turn)
            yield _batch(found, names, batch)
        if held:
            yield _batch([held.result()], names, batch)

    return turns.mapInArrow(judge, schema)


class _Conversation:
    """Counts over a conversation's turns as they come in order."""

    def __init__(self, conv_id: object):
        self.conv_id, self.turns = conv_id, []
        self.blank = self.duplicate = self.truncated = self.illegal = self.numbers = 0
        self.first = self.last = self.initial = None

    def add(self, turn: int | None, initial: str, blank: bool, repeated: bool, truncated: bool) -> None:
        if turn is not None and turn != self.last:
            self.numbers += 1
            self.first, self.last = turn if self.first is None else self.first, turn
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.blank += blank
        self.duplicate += repeated and not blank
        cut = truncated and not (blank or repeated)
        self.truncated += cut
        self.turns.append(TURNS[initial if initial in ("s", "u", "a") else " ", -1 if blank or repeated else CUT_SHORT * cut])

    def result(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *script(self.turns))


TURNS = {(initial, extra): (initial, extra) for initial in " sua" for extra in (-1, 0, CUT_SHORT)}  # shared, to save memory


def repaired(rows: DataFrame, scripts: DataFrame) -> DataFrame:
    """``conv_id, place, role, text`` of all conversations after their repairs, inserted turns with an empty text.

    ``scripts`` holds ``conv_id, audit`` of the same rows. A conversation's turns lie in one partition and in order.
    """
    turns = _ordered_turns(rows).withColumn("audit", F.lit(None).cast("string"))
    both = turns.unionByName(scripts.select("conv_id", "audit"), allowMissingColumns=True)
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
    schema = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, place long, role string, text string"

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, at, place, state = "", 0, 0, EMPTY
        for batch in batches:
            found = []
            for conv_id, audit, role, text in _rows(batch):
                if audit is not None:
                    letters, at, place, state = audit, 0, 0, EMPTY
                else:
                    letter, at = letters[at], at + 1
                    if letter != "D":
                        state = NEXT[state, role[:1]] if letter == "K" else FILLED[state]
                        found.append((conv_id, place, role if letter == "K" else ROLES[state], text))
                        place += 1
                while letters[at:at + 1] == "I":
                    state = FILLED[state]
                    found.append((conv_id, place, ROLES[state], ""))
                    at, place = at + 1, place + 1
            yield _batch(found, ["conv_id", "place", "role", "text"], batch)

    return both.select("conv_id", "audit", "role", "text").mapInArrow(repair, schema)


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of the lines ``role:text`` of conversations as ``repaired`` returns them."""
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string"

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, own = None, None
        for batch in batches:
            found = []
            for conv_id, role, text in _rows(batch):
                if own is None or conv_id != before:
                    if own:
                        found.append((before, own.hexdigest()))
                    before, own = conv_id, hashlib.sha256()
                else:
                    own.update(b"\n")
                own.update(f"{role}:{text}".encode())
            yield _batch(found, ["conv_id", "sha256"], batch)
        if own:
            yield _batch([(before, own.hexdigest())], ["conv_id", "sha256"], batch)

    return turns.select("conv_id", "role", "text").mapInArrow(hashed, schema)


def summary(rows: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``audits`` with ``repaired_sha256``, the digest of each conversation's repaired turns.

    Conversations that only ``ids`` (``conv_id``) names have no turns: zeros, no letters and the digest of no text.
    """
    found = kept(audits(rows))
    counts = [name for name in found.columns if name not in ("conv_id", "audit")]
    parts = [found, digests(repaired(rows, found))] + ([ids.select("conv_id")] if ids is not None else [])
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part, allowMissingColumns=True)
    return both.groupBy("conv_id").agg(
        *(F.coalesce(F.max(name), F.lit(0)).alias(name) for name in counts),
        F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("sha256"), F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
