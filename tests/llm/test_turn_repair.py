"""Repair of conversations against all possible edits; the turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from itertools import product

import pytest

from dutyroll.llm import turn_repair
from dutyroll.llm.turn_repair import Turn, repair, repair_turns, summarize_repairs

SCHEMA = "conv_id long, turn long, role string, text string, cost int, edit string"


def brute_force(codes: str) -> tuple[int, str]:
    """Cheapest edits by a table over the places, for all roles; no place needs more than three inserted turns."""
    ways = {"": (0, "")}
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}

    def inserted(ways):
        for _ in range(3):
            for last, (cost, letters) in list(ways.items()):
                way = (cost + 5, letters + "I")
                ways[follow[last]] = min(way, ways.get(follow[last], way))
        return ways

    for code in codes:
        after = {}
        for last, (cost, letters) in inserted(ways).items():
            options = [(2, "D", last)]
            if code != "-":
                extra = 5 * code.isupper()
                options.append((extra + 1, "R", follow[last]))
                if code.lower() == follow[last] or (last, code.lower()) == ("", "s"):
                    options.append((extra, "K", code.lower()))
            for more, letter, end in options:
                way = (cost + more, letters + letter)
                after[end] = min(way, after.get(end, way))
        ways = after
    return min(way for last, way in inserted(ways).items() if last in ("", "a"))


def turns_of(codes: str) -> list[Turn]:
    roles = {"s": "system", "u": "user", "a": "assistant", "x": "tool", "-": "user"}
    return [Turn(1, i, roles[c.lower()], f"text {i}", "blank" if c == "-" else "truncated" if c.isupper() else "")
            for i, c in enumerate(codes)]


def check(codes: str) -> None:
    turns, edits = turns_of(codes), list(repair(turns_of(codes)))
    cost = sum(turn_repair.COSTS[e.letter] + 5 * (e.letter != "D" and e.source is not None and e.source.fault == "truncated")
               for e in edits)
    assert (cost, "".join(e.letter for e in edits)) == brute_force(codes), codes
    assert [e.source for e in edits if e.source] == turns
    roles = "".join(e.role[0] for e in edits if e.letter != "D").removeprefix("s")
    assert roles == "ua" * (len(roles) // 2)


def test_short_conversations_get_the_cheapest_edits():
    for length in range(5):
        for codes in product("suaxUA-", repeat=length):
            check("".join(codes))


@pytest.mark.parametrize("block", [1, 3, 64])
def test_blocks_do_not_change_the_edits(monkeypatch, block):
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    choice = random.Random(block)
    for kinds in ("suaxSUAX-", "ua", "u", "aaaU", "s"):
        for length in (7, 40, 150):
            check("".join(choice.choice(kinds) for _ in range(length)))


def test_tables_with_odd_rows(spark):
    long_text = "word " * 50_000
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 4, "user", "Hi."), (2, None, None, None), (2, 3, "user", "a"),
            (2, 3, "user", "a"), (3, 0, "system", "Rules."), (3, 1, "user", long_text + "."), (None, 7, "assistant", "Fine!\n ")]
    turns = spark.createDataFrame([(*row, 9, "x") for row in rows], SCHEMA)
    everyone = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, None)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in summarize_repairs(turns, everyone).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (2, 0, 1, 0, 0, 2, "KKD", digest("user:Hi.", "assistant:Yes.")),
        2: (0, 1, 1, 1, 2, 6, "DDD", digest()),
        3: (0, 0, 0, 0, 0, 2, "RR", digest("user:Rules.", f"assistant:{long_text}.")),
        4: (0, 0, 0, 0, 0, 0, "", digest()),
        None: (0, 0, 0, 0, 0, 2, "D", digest()),
    }
    assert repair_turns(turns).where("conv_id = 1").orderBy("turn").select("position", "edit", "fault", "role").collect() == [
        (0, "K", "", "user"), (1, "K", "", "assistant"), (None, "D", "duplicate", "user")]
    assert summarize_repairs(turns.limit(0)).collect() == []
