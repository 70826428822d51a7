"""Repairs of made-up conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from ticksmith.llm import turn_repair

SEEN = r"[^\x20\x09-\x0D]"


def searched(rows: list[tuple]) -> tuple:
    """Faults, cost, edits and digest of one conversation, by trying edits from the cheapest and least on."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns = [r[0] for r in rows if r[0] is not None]
    faults, before = [], set()
    for _, role, text in rows:
        letters = re.findall(SEEN, text)
        faults.append("blank" if not letters else "duplicate" if (role, text) in before else "" if letters[-1] in ".!?" else "truncated")
        before.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")), illegal)
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, lines = heapq.heappop(heap)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return *counts, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        if (i, roles[-1:]) in done:
            continue
        done.add((i, roles[-1:]))
        ways = [(2, "I", i, role, "") for role in ("user", "assistant")]
        if i < len(rows):
            _, own, text = rows[i]
            cut = faults[i] == "truncated"
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, roles, lines))
            if faults[i] in ("", "truncated"):
                ways += [(cut, "K", i + 1, own, text)] * (own[:1] in ("s", "u", "a")) + [(2 + cut, "R", i + 1, role, text) for role in ("user", "assistant")]
        for more, letter, j, role, text in ways:
            if re.fullmatch("s?(ua)*u?", roles + role[:1]):
                heapq.heappush(heap, (cost + more, audit + letter, j, roles + role[:1], (*lines, f"{role}:{text}")))


@pytest.mark.parametrize("rows_per_part", [3, 100_000])
def test_repairs_are_the_cheapest_and_least(spark, rows_per_part):
    """With three rows to a part, each conversation is solved in many parts, as a very long one would be."""
    pick, rows = random.Random(rows_per_part), []
    # Made up for the test: roles in any order, texts without an end, empty ones and repeats.
    for conv in range(60):
        for turn in range(pick.choice([1, 2, 5, 9, 30])):
            role = pick.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = pick.choice(["Yes.", "No", "", " \n", None, f"Question {turn}?", f"Answer {turn}. ", f"Cut off {turn}", "Ça va!"])
            rows.append((conv if conv else None, pick.choice([turn, turn, turn, turn + 1, None]), role, text))
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, fault string").repartition(4)
    placed = turn_repair.placed_turns(turns, rows_per_part=rows_per_part).persist()
    read = turn_repair.read_through(turn_repair.repaired_turns(placed, turn_repair.cheapest_edits(placed)))
    found = {r.conv_id: tuple(r)[1:] for r in turn_repair.faults_found(placed).collect()}
    got = {r.conv_id: found[r.conv_id] + tuple(r)[1:] for r in read.collect()}
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn, " " if role is None else role, " " if text is None else text))
    assert got == {conv: searched(x) for conv, x in own.items()}


def test_no_turns_give_no_repairs(spark):
    placed = turn_repair.placed_turns(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert turn_repair.repaired_turns(placed, turn_repair.cheapest_edits(placed)).count() == 0
