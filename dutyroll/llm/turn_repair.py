"""Repair of conversations whose turns are out of order, doubled, blank or cut off.

A training conversation is an optional system turn followed by pairs of a user
and an assistant turn.  Every turn is kept, given another role or deleted, and
turns without text may be inserted; the cheapest set of edits wins, and among
equally cheap ones the first by the letters of its edits:

====== ========== ====
letter edit       cost
====== ========== ====
``K``  keep       0
``R``  new role   1
``D``  delete     2
``I``  insert     5
====== ========== ====

Blank turns and turns that repeat an earlier one have to go.  A turn that stops
before the end of its sentence may stay for 5 more.

The edits are found by depth-first branch and bound.  A conversation of any
length is read as a stream, in blocks: the cheapest edits up to the end of a block
are carried on for each role that may come last, and turns leave as soon as all of
these agree on them.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CUT_OFF_COST = 5
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
#: Turns whose edits are searched at a time.
BLOCK = 64
#: Edits that end with one role can be continued like those that end with another for at most this cost more.
SWITCH_COST = 12
#: First letters of the roles that may follow the role written last ("" at the start).
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
SPACE = r"\x20\x09-\x0D"


class Turn(NamedTuple):
    conv_id: object
    turn: int | None
    role: str
    text: str
    #: "blank", "duplicate", "truncated" or ""
    fault: str


class Edit(NamedTuple):
    letter: str
    #: Role and text after the edit; those of the source for a deleted turn.
    role: str
    text: str
    #: The turn as it was, None for an inserted one.
    source: Turn | None


def _code(turn: Turn) -> str:
    """What the search has to know of a turn: ``-`` if it must go, else its role, in capitals if it is cut off."""
    if turn.fault in ("blank", "duplicate"):
        return "-"
    role = turn.role[:1] if turn.role[:1] in FOLLOWERS else ""
    return (role or "x").upper() if turn.fault else role or "x"


def _moves(code: str, last: str) -> list[tuple[int, str, str]]:
    """Edits of a turn after the role ``last``, as ``(cost, letter, role written last)``."""
    moves = [(COSTS["D"], "D", last)]
    if code != "-":
        extra = CUT_OFF_COST if code.isupper() else 0
        if code.lower() in FOLLOWERS[last]:
            moves.append((extra + COSTS["K"], "K", code.lower()))
        moves.append((extra + COSTS["R"], "R", FOLLOWERS[last][-1]))
    return moves


@lru_cache(1 << 16)
def cheapest_edits(codes: str, start: str) -> dict[str, tuple[int, str]]:
    """Cost and letters of the cheapest edits of a block, for each role that may be written last.

    The search goes on from the cheapest edit of a turn first.  ``best`` holds, for
    every place and role, the best way to get there; a worse one is given up, as is
    one that cannot come near the cheapest complete way even if all that is left costs
    as little as it can.
    """
    least = [0]
    for code in reversed(codes):
        least.append(least[-1] + min(cost for last in FOLLOWERS for cost, _, _ in _moves(code, last)))
    least.reverse()
    best: list[dict[str, tuple[int, str]]] = [{} for _ in range(len(codes) + 1)]
    best[0][start] = (0, "")
    complete = best[-1]
    stack = [(0, start, 0, "")]
    while stack:
        at, last, cost, letters = stack.pop()
        if best[at][last] != (cost, letters):
            continue
        if complete and cost + least[at] > min(complete.values())[0] + SWITCH_COST:
            continue
        moves = [(COSTS["I"], "I", FOLLOWERS[last][-1], at)]
        if at < len(codes):
            moves += [(price, letter, role, at + 1) for price, letter, role in _moves(codes[at], last)]
        for price, letter, role, to in sorted(moves, reverse=True):
            reached = (cost + price, letters + letter)
            if role not in best[to] or reached < best[to][role]:
                best[to][role] = reached
                stack.append((to, role, *reached))
    return complete


def _apply(letters: str, waiting: deque[Turn], last: str) -> Iterator[Edit]:
    for letter in letters:
        source = None if letter == "I" else waiting.popleft()
        role, text = ("", "") if source is None else (source.role, source.text)
        if letter in "IR":
            role = "assistant" if last == "u" else "user"
        if letter != "D":
            last = role[:1]
        yield Edit(letter, role, text, source)


def repair(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The cheapest edits of one conversation, in order.  Only turns whose edit is still open are held."""
    turns, waiting, last = iter(turns), deque(), ""
    ways = {"": (0, "")}
    while block := list(islice(turns, BLOCK)):
        waiting.extend(block)
        codes = "".join(map(_code, block))
        longer: dict[str, tuple[int, str]] = {}
        for role, (cost, letters) in ways.items():
            for end, (more, added) in cheapest_edits(codes, role).items():
                way = (cost + more, letters + added)
                longer[end] = min(way, longer.get(end, way))
        limit = min(longer.values())[0] + SWITCH_COST
        ways = {end: way for end, way in longer.items() if way[0] <= limit}
        agreed = os.path.commonprefix([letters for _, letters in ways.values()])
        for edit in _apply(agreed, waiting, last):
            last = last if edit.letter == "D" else edit.role[:1]
            yield edit
        ways = {end: (cost, letters[len(agreed):]) for end, (cost, letters) in ways.items()}
    _, letters = min(way for end, way in ways.items() if end in ("", "a"))
    yield from _apply(letters, waiting, last)


def _faults() -> Column:
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    return (F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank").when(again > 1, "duplicate")
            .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated").otherwise(""))


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with their faults, every conversation within one partition and in order."""
    plain = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"))
    return (plain.repartition("conv_id").withColumn("fault", _faults())
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text"))


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Turn]]]:
    rows = (Turn(*values) for batch in batches for values in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=lambda turn: turn.conv_id)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*part), schema)],
                                         schema=schema)


def _map_conversations(turns: DataFrame, function, columns: str) -> DataFrame:
    """Apply ``function`` to each conversation; it gives rows of ``columns``, which follow the conversation's id."""
    ordered = _in_order(turns)
    schema = StructType([ordered.schema["conv_id"], *StructType.fromDDL(columns)])
    arrow_schema = to_arrow_schema(schema)

    def work(batches):
        yield from _batches(((conv_id, *row) for conv_id, parts in _conversations(batches) for row in function(parts)),
                            arrow_schema)

    return ordered.mapInArrow(work, schema)


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every turn of ``conv_id, turn, role, text`` with its edit, and the inserted turns.

    ``position`` counts the turns that remain from 0; it is null for deleted ones.  Turns
    with equal numbers follow each other by role and text, turns without a number come
    first, and a null role or text counts as one space.
    """
    def rows(parts: Iterator[Turn]):
        position = 0
        for edit in repair(parts):
            source = edit.source
            yield (None if edit.letter == "D" else position, edit.letter, source and source.turn, source and source.fault,
                   edit.role, edit.text)
            position += edit.letter != "D"

    return _map_conversations(turns, rows, "position long, edit string, turn long, fault string, role string, text string")


def _summary(turns: Iterator[Turn]) -> Iterator[tuple]:
    faults, letters, written = Counter(), [], hashlib.sha256()
    illegal = cost = distinct = 0
    separator, first, previous = "", None, None
    for letter, role, text, source in repair(turns):
        letters.append(letter)
        cost += COSTS[letter]
        if letter != "D":
            cost += CUT_OFF_COST if source and source.fault == "truncated" else 0
            written.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
        if source is None:
            continue
        faults[source.fault] += 1
        if previous is not None:
            illegal += previous.role[:1] + source.role[:1] not in ("su", "ua", "au")
        if source.turn is not None and (previous is None or source.turn != previous.turn):
            first = source.turn if first is None else first
            distinct += 1
        previous = source
    gaps = 0 if first is None else previous.turn - first + 1 - distinct
    yield (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, "".join(letters),
           written.hexdigest())


def summarize_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, and the cost, letters and digest of its repair.

    ``gaps`` counts the numbers missing between the first and the last turn, ``illegal`` the
    neighbours whose roles may not follow each other.  ``repaired_sha256`` is the digest of all
    remaining turns as ``role:text`` lines, taken while they pass by.  Nulls and ties are treated as in
    :func:`repair_turns`.  ``conversations`` may name, by ``conv_id``, others that have no turns left.
    """
    found = _map_conversations(turns, _summary, "gaps long, blank long, duplicate long, truncated long, illegal long, "
                                                "cost long, audit string, repaired_sha256 string")
    if conversations is None:
        return found
    named = conversations.select(F.col("conv_id").alias("named")).distinct()
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in found.columns[1:7]]
    return named.join(found, F.col("named").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("named").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
