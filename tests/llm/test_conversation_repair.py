"""Conversation repair against a search by least cost. All conversations are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256
from heapq import heappop, heappush

import pytest

from stationflow.llm.conversation_repair import plan_repairs, repaired_digests, repaired_rows

SCHEMA = "conv_id long, turn long, role string, text string, place long"


def faults_of(rows: list[tuple]) -> list[str]:
    seen, faults = set(), []
    for _, _, role, text in rows:
        bare = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def cheapest(rows: list[tuple]) -> tuple[int, str, list]:
    """Cost, edits and rows of the best repair: states are taken up by cost and then edits."""
    faults, todo, done = faults_of(rows), [(0, "", 0, "", ())], set()
    while todo:
        cost, edits, at, last, made = heappop(todo)
        if at == len(rows) and last in ("", "a"):
            return cost, edits, list(made)
        if (at, last) in done:
            continue
        done.add((at, last))
        role = "assistant" if last == "u" else "user"
        heappush(todo, (cost + 3, edits + "I", at, role[0], (*made, (role, ""))))
        if at < len(rows):
            heappush(todo, (cost + 4, edits + "D", at + 1, last, made))
            if faults[at] in ("", "truncated"):
                stays = cost + 3 * (faults[at] == "truncated")
                heappush(todo, (stays + 3, edits + "R", at + 1, role[0], (*made, (role, rows[at][3]))))
                if rows[at][2][:1] == role[0] or (rows[at][2][:1], last) == ("s", ""):
                    heappush(todo, (stays, edits + "K", at + 1, rows[at][2][:1], (*made, rows[at][2:])))


def conversations(seed: int) -> dict:
    draw = random.Random(seed)
    made = {}
    for conv in range(60):
        texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", f"Tell me {conv}."]
        roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
        rows = [(conv, t, draw.choice(roles), draw.choice(texts) + draw.choice(["", f" {t}."])) for t in range(draw.randint(1, 14))]
        made[conv] = rows
    return made


@pytest.mark.parametrize("stretch", [1, 3, 256])
def test_repairs_equal_a_search_by_cost(spark, stretch):
    made = conversations(stretch)
    table = spark.createDataFrame([(*row, 0) for rows in made.values() for row in rows], SCHEMA).repartition(4)
    plans = plan_repairs(table, stretch=stretch).checkpoint()
    found = {r["conv_id"]: r for r in plans.collect()}
    repaired: dict = {conv: [] for conv in made}
    for r in sorted(repaired_rows(table, plans).collect(), key=lambda r: r["place"]):
        repaired[r["conv_id"]].append((r["role"], r["text"]))
    digests = {r["conv_id"]: r["digest"] for r in repaired_digests(table, plans).collect()}
    for conv, rows in made.items():
        cost, edits, result = cheapest(rows)
        got, faults = found[conv], faults_of(rows)
        assert (got["cost"], got["edits"], repaired[conv]) == (cost, edits, result)
        assert [got[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [a[2][:1] + b[2][:1] for a, b in zip(rows, rows[1:])]
        assert (got["gaps"], got["illegal"]) == (0, sum(pair not in ("su", "ua", "au") for pair in pairs))
        if result:
            assert digests[conv] == sha256("\n".join(f"{role}:{text}" for role, text in result).encode()).hexdigest()


def test_odd_rows(spark):
    rows = [(1, 5, "user", "A?", 0), (1, None, None, None, 0), (1, 9, "assistant", "B.", 0), (1, 9, "assistant", "B.", 0)]
    rows += [(None, None, "user", "C?", 0), (None, None, "assistant", "D.", 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    plans = plan_repairs(table)
    got = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    assert got[1] == (3, 1, 1, 0, 2, 8, "DKKD")
    assert got[None] == (0, 0, 0, 0, 0, 6, "IKKI")  # without turns, the assistant's row comes first
    assert repaired_rows(table, plans).where("conv_id is null").count() == 4
    assert plan_repairs(table.limit(0)).count() == 0
