"""Finds what is wrong with the turns of conversations, and mends it by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Every turn is kept (K), given the role user or
assistant (R), or deleted (D); empty turns can be inserted (I) anywhere. Blank
turns and turns that repeat an earlier one have to go.

The rows of a conversation stream through one task in the order of their
turns. What is carried from one Arrow batch to the next is the cheapest way to
reach each of four states; the way back is four bytes a turn, which go to a
scratch file once a conversation has very many. A second pass over the same
order applies the edits, so no conversation is ever held as a whole.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsframe.llm.tables import stored

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a turn that ends in the middle of a sentence costs unless it is deleted.
TRUNCATED = 5

#: A conversation mended so far is empty, or ends in a system, user or assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that has to follow each of them (a system turn may follow EMPTY as well).
FOLLOWS = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LEGAL_PAIRS = {"su", "ua", "au"}

#: The edits that one turn can bring, least first; their places are what a way back is made of.
STEPS = sorted([DELETE, KEEP, REROLE, INSERT + KEEP, INSERT + REROLE])

#: Bytes of a way back that stay in memory.
IN_MEMORY = 1 << 24

WHITE_SPACE = " \t\n\x0b\x0c\r"

#: For each state the cost above the cheapest one (None: out of reach) and the rank of its edits as text.
Ways = tuple[tuple[int, int] | None, ...]
START: Ways = ((0, 0), None, None, None)


def _after(state: int, step: str, initial: int | None) -> int | None:
    """The state that a step leads to, or None where it breaks the order of roles."""
    if step == DELETE:
        return state
    if step[0] == INSERT:
        state = FOLLOWS[state]
    if step[-1] == REROLE:
        return FOLLOWS[state]
    if initial == SYSTEM:
        return SYSTEM if state == EMPTY else None
    return initial if initial == FOLLOWS[state] else None


@lru_cache(maxsize=1 << 16)
def advance(ways: Ways, initial: int | None, doomed: bool, truncated: bool) -> tuple[int, Ways, bytes]:
    """One turn on: (rise of the least cost, new ways, one byte of the way back for each state).

    Of equally cheap ways the one whose edits read least is taken. Inserted
    turns are counted with the turn behind them, so that the edits so far are
    never a prefix of one another and their ranks decide.
    """
    best: dict[int, tuple[int, int, int, int]] = {}
    for state, way in enumerate(ways):
        for place, step in enumerate(STEPS):
            if way is None or (doomed and step != DELETE):
                continue
            reached = _after(state, step, initial)
            if reached is None:
                continue
            cost = way[0] + sum(COSTS[edit] for edit in step) + (TRUNCATED if truncated and step != DELETE else 0)
            found = (cost, way[1], place, state)
            best[reached] = min(best.get(reached, found), found)
    least = min(cost for cost, *_ in best.values())
    ranks = sorted((rank, place) for _, rank, place, _ in best.values())
    new = tuple((best[s][0] - least, ranks.index(best[s][1:3])) if s in best else None for s in range(4))
    return least, new, bytes(best[s][2] * 4 + best[s][3] if s in best else 0 for s in range(4))


def finish(ways: Ways) -> tuple[int, int, str]:
    """(cost, last state, turns to insert) of the best way to end here."""
    missing = {EMPTY: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}
    ends = [(w[0] + COSTS[INSERT] * len(missing[s]), w[1], s) for s, w in enumerate(ways) if w is not None]
    cost, _, state = min(ends)
    return cost, state, missing[state]


def edits_of(way_back: BinaryIO, state: int, block: int = 1 << 18) -> str:
    """Read a way back from its end, a block at a time."""
    edits, end = [], way_back.seek(0, 2)
    while end:
        start = max(0, end - 4 * block)
        way_back.seek(start)
        held = way_back.read(end - start)
        for at in range(len(held) - 4, -1, -4):
            place, state = divmod(held[at + state], 4)
            edits.append(STEPS[place])
        end = start
    return "".join(reversed(edits))


class _Conversation:
    """What is carried along while the turns of one conversation stream past."""

    def __init__(self) -> None:
        self.ways, self.cost = START, 0
        self.way_back = tempfile.SpooledTemporaryFile(max_size=IN_MEMORY)
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.first = self.last = self.before = None
        self.turns = 0

    def add(self, turn: str | None, initial: str, end: str, repeated: bool) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last = self.first or turn, turn
            self.turns += 1
        blank, cut = not end, end not in (".", "!", "?")
        self.blank += blank
        self.duplicate += repeated and not blank
        truncated = cut and not blank and not repeated
        self.truncated += truncated
        self.illegal += self.before is not None and self.before + initial not in LEGAL_PAIRS
        self.before = initial
        rise, self.ways, back = advance(self.ways, INITIALS.get(initial), blank or repeated, truncated)
        self.cost += rise
        self.way_back.write(back)

    def result(self, conv_id: str | None) -> tuple:
        cost, state, added = finish(self.ways)
        with self.way_back as way_back:
            audit = edits_of(way_back, state) + added
        gaps = int(self.last) - int(self.first) + 1 - self.turns if self.turns else 0
        return conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost + cost, audit


def _rows(batches: Iterator[pd.DataFrame], *columns: str) -> Iterator[tuple]:
    """The rows of all batches, nulls as None."""
    for batch in batches:
        yield from zip(*(batch[c].astype(object).where(batch[c].notna(), None) for c in columns))


def _frames(rows: Iterator[tuple], names: list[str]) -> Iterator[pd.DataFrame]:
    """Rows as frames of at most 10,000 rows or about four million characters."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, str))
        if len(held) == 10_000 or size > 1 << 22:
            yield pd.DataFrame(held, columns=names)
            held, size = [], 0
    yield pd.DataFrame(held, columns=names)


def _decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def plans() -> Iterator[tuple]:
        now, conversation = None, None
        for conv_id, is_turn, *turn in _rows(batches, "conv_id", "is_turn", "turn", "initial", "end", "repeated"):
            if conversation is None or conv_id != now:
                if conversation is not None:
                    yield conversation.result(now)
                now, conversation = conv_id, _Conversation()
            if is_turn:
                conversation.add(*turn)
        if conversation is not None:
            yield conversation.result(now)

    return _frames(plans(), ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def _turns(chats: DataFrame) -> DataFrame:
    """The rows with ids and turns as text (turns also as numbers, to sort by); a null role or text is one space."""
    space = F.lit(" ")
    return chats.select(
        F.col("conv_id").cast("string").alias("conv_id"), F.lit(True).alias("is_turn"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"),
    )


def _in_order() -> list[Column]:
    return [F.col("conv_id"), F.col("is_turn"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def plan_repairs(chats: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest edits of every conversation in ``chats`` (conv_id, turn, role, text, other columns).

    Returns conv_id; ``gaps``, the turn numbers missing between the first and
    the last; how many turns are ``blank``, else a ``duplicate`` of an earlier
    one, else ``truncated`` (the last visible character ends no sentence); how
    many neighbours have roles that may not follow each other (``illegal``);
    the ``cost`` of the cheapest edits and their initials in order (``audit``;
    of equally cheap ones the least as text). Turns with equal numbers go by
    role and text; turns without a number come first and make no gaps. A null
    role or text is one space; rows without a conv_id are one conversation.
    Conversations of ``conversations`` (conv_id) that have no turns are sound.
    """
    turns = _turns(chats)
    if conversations is not None:
        turns = turns.unionByName(
            conversations.select(F.col("conv_id").cast("string").alias("conv_id")).distinct().withColumn("is_turn", F.lit(False)),
            allowMissingColumns=True,
        )
    # The window sorts within the partitions by conversation: no further shuffle.
    same = Window.partitionBy("conv_id", "is_turn", "role", F.md5("text")).orderBy(F.col("turn").asc_nulls_first())
    seen = turns.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1).sortWithinPartitions(*_in_order())
    facts = seen.select(
        "conv_id", "is_turn", F.col("turn").cast("string").alias("turn"), F.left("role", F.lit(1)).alias("initial"),
        F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1)).alias("end"), "repeated",
    )
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    plans = facts.mapInPandas(_decide, f"conv_id string, {counts}, audit string")
    return plans.withColumn("conv_id", F.col("conv_id").cast(chats.schema["conv_id"].dataType))


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def mended() -> Iterator[tuple]:
        conv_id, edits, place, state = None, iter(""), 0, EMPTY
        # A last row without a turn lets the conversation before it end.
        for new_id, is_turn, role, text, audit in chain(_rows(batches, "conv_id", "is_turn", "role", "text", "audit"), [(None, False, None, None, "")]):
            for edit in edits:
                if edit == INSERT or (edit == REROLE and is_turn):
                    state = FOLLOWS[state]
                    yield conv_id, place, ROLES[state], "" if edit == INSERT else text
                    place += 1
                elif edit == KEEP:
                    state = INITIALS[role[0]]
                    yield conv_id, place, role, text
                    place += 1
                if edit != INSERT:
                    break
            if not is_turn:
                conv_id, edits, place, state = new_id, iter(audit), 0, EMPTY

    return _frames(mended(), ["conv_id", "place", "role", "text"])


def repaired_turns(chats: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns (conv_id, place, role, text) that are left when the edits of ``plan_repairs`` are made.

    ``place`` counts from 0. A conversation's rows follow each other in one
    partition. Every conversation of ``chats`` has to have its plan.
    """
    headers = plans.select(F.col("conv_id").cast("string").alias("conv_id"), F.lit(False).alias("is_turn"), "audit")
    rows = _turns(chats).unionByName(headers, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*_in_order())
    turns = rows.select("conv_id", "is_turn", "role", "text", "audit").mapInPandas(_apply, "conv_id string, place long, role string, text string")
    return turns.withColumn("conv_id", F.col("conv_id").cast(chats.schema["conv_id"].dataType))


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def digests() -> Iterator[tuple]:
        for conv_id, turns in groupby(_rows(batches, "conv_id", "place", "role", "text"), key=lambda row: row[0]):
            digest = hashlib.sha256()
            for _, place, role, text in turns:
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    return _frames(digests(), ["conv_id", "repaired_sha256"])


def repair_report(chats: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``plan_repairs`` with the SHA-256 of each mended conversation: ``role:text`` of its turns, one a line."""
    plans = stored(plan_repairs(chats, conversations), "repair-plans")
    turns = repaired_turns(chats, plans).withColumn("conv_id", F.col("conv_id").cast("string"))
    digests = turns.mapInPandas(_digest, "conv_id string, repaired_sha256 string").withColumnRenamed("conv_id", "id")
    nothing = F.lit(hashlib.sha256().hexdigest())
    found = plans.join(digests, F.col("conv_id").cast("string").eqNullSafe(F.col("id")), "left").drop("id")
    return found.withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing))
