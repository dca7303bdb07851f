"""Cheapest repair of broken conversations, by depth-first branch and bound.

A sound conversation is ``user``, ``assistant``, ``user``, ... ``assistant``, perhaps after one ``system`` row, or has no
rows at all. Each row is kept, given another role or deleted, and rows without text can be inserted. Of the cheapest
repairs, the one whose edits, written as initials, come first in ASCII order is taken.

A conversation of any length is cut into stretches. Each is searched for every role that may precede and end it, and the
results of neighbouring stretches are joined, so no task holds more than a part of a long conversation. Only applying
the edits takes one task per conversation, which reads it as a stream.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from stationflow.llm.numbering import numbered
from stationflow.session import checkpoint_root

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: What a row without an end mark costs if it stays.
TRUNCATED = 3
#: By the last role's initial, empty at the start: the roles that may follow, and the one that edits can make follow.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
MADE = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: The rows of a stretch, and how many stretches one task joins.
STRETCH, JOINED = 256, 64
SPACE = " \t\n\x0b\f\r"
IMPOSSIBLE = 1 << 60


def row_edits(row: str, last: str) -> Iterator[tuple[str, str, int]]:
    """What can be done with a row after the role ``last``: edit, last role afterwards, cost.

    ``row`` is the initial of its role, in upper case if it is truncated, or ``-`` if it has to go.
    """
    yield DELETE, last, COSTS[DELETE]
    if row != "-":
        stays = TRUNCATED if row.isupper() else 0
        if row.lower() in FOLLOWING[last]:
            yield KEEP, row.lower(), COSTS[KEEP] + stays
        yield REROLE, MADE[last], COSTS[REROLE] + stays


def suffix_bounds(rows: str, end: str) -> list[dict[str, int]]:
    """For each position and last role, the least that the rows from there on cost if the last role is to be ``end``."""
    bounds = [{last: 0 if last == end else IMPOSSIBLE for last in MADE}]
    for row in [None, *reversed(rows)]:
        if row is not None:
            after = bounds[-1]
            bounds.append({last: min(cost + after[to] for _, to, cost in row_edits(row, last)) for last in MADE})
        for last in ("u", "a", "u", "s", ""):  # each after the one that an insertion leads to
            bounds[-1][last] = min(bounds[-1][last], bounds[-1][MADE[last]] + COSTS[INSERT])
    return bounds[::-1]


@lru_cache(1 << 14)
def cheapest_edits(rows: str, start: str, end: str) -> tuple[int, str] | None:
    """Cost and edits of the best way from last role ``start`` to ``end``, or ``None``.

    The stack holds beginnings of repairs; those with the least edits in ASCII order are continued first. A beginning is
    given up if it cannot get below the incumbent, or if another one reached the same row and last role at no higher
    cost: the edits of that one come first.
    """
    bounds = suffix_bounds(rows, end)
    limit = bounds[0][start]
    reached: dict[tuple[int, str], int] = {}
    incumbent = None
    stack = [(0, start, 0, "")] if limit < IMPOSSIBLE else []
    while stack:
        at, last, cost, edits = stack.pop()
        if cost + bounds[at][last] > limit or reached.get((at, last), IMPOSSIBLE) <= cost:
            continue
        reached[at, last] = cost
        if at == len(rows) and last == end and (incumbent is None or (cost, edits) < incumbent):
            incumbent, limit = (cost, edits), cost - 1  # as the first of its cost, it also has the first edits
            continue
        following = [(at, MADE[last], cost + COSTS[INSERT], edits + INSERT)]
        if at < len(rows):
            following += [(at + 1, to, cost + more, edits + edit) for edit, to, more in row_edits(rows[at], last)]
        stack += sorted(following, key=lambda step: step[3], reverse=True)
    return incumbent


def _joined(first: dict, second: dict) -> dict:
    """The best results of two stretches in a row, by the roles before and after them."""
    both: dict = {}
    for (start, middle), (cost, edits) in first.items():
        for (begin, end), (more, further) in second.items():
            if begin == middle:
                found = (cost + more, edits + further)
                both[start, end] = min(found, both.get((start, end), found))
    return both


def _packed(found: dict) -> list[str]:
    return [f"{start},{end},{cost},{edits}" for (start, end), (cost, edits) in found.items()]


def _unpacked(found: list[str]) -> dict:
    parts = (entry.split(",") for entry in found)
    return {(start, end): (int(cost), edits) for start, end, cost, edits in parts}


@F.pandas_udf(ArrayType(StringType()))
def _searched(rows: pd.Series, is_first: pd.Series) -> pd.Series:
    def search(codes: str, first: bool) -> list[str]:
        ways = ((start, end) for start in ([""] if first else MADE) for end in MADE)
        return _packed({way: best for way in ways if (best := cheapest_edits(codes, *way))})

    return pd.Series([search(codes, first) for codes, first in zip(rows, is_first)], dtype="object")


@F.pandas_udf(ArrayType(StringType()))
def _in_a_row(stretches: pd.Series) -> pd.Series:
    def join(found: list) -> list[str]:
        whole, *others = map(_unpacked, found)
        for other in others:
            whole = _joined(whole, other)
        return _packed(whole)

    return pd.Series([join(found) for found in stretches], dtype="object")


def _prepared(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The rows under own names, with what orders them: turn, role, the text's beginning and its hash."""
    return rows.select(
        F.col(conversation).alias("_conversation"),
        F.col(turn).alias("_turn"),
        F.coalesce(role, F.lit("")).alias("_role"),
        F.coalesce(text, F.lit("")).alias("_text"),
    ).withColumns({"_begins": F.substring("_text", 1, 200), "_hash": F.xxhash64("_text")})


ORDER = ["_turn", "_role", "_begins", "_hash"]


def plan_repairs(
    rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    stretch: int = STRETCH,
) -> DataFrame:
    """One row per conversation: its faults and its cheapest repair.

    ``gaps`` are turns missing between the first and the last one. Every row has one fault at most: it is ``blank``,
    ``duplicate`` (an earlier row has the same role and text) or ``truncated`` (it does not end in ``.``, ``!`` or
    ``?``). ``illegal`` counts adjacent roles that may not follow each other. ``cost`` is that of the repair and
    ``edits`` has its initials in order.

    Rows ascend by turn, those without a turn first, and within a turn by role and text. Missing roles and texts are
    empty; rows without a conversation form one together. An empty table gives an empty one.
    """
    checkpoint_root(rows.sparkSession)
    prepared = _prepared(rows, conversation, turn, role, text)
    bare = F.rtrim("_text", F.lit(SPACE))
    initial = F.when(F.substring("_role", 1, 1).isin(*"sua"), F.substring("_role", 1, 1)).otherwise("x")
    mark = F.when(bare == "", "-").when(F.right(bare, F.lit(1)).isin(*".!?"), initial).otherwise(F.upper(initial))
    marked = prepared.select(
        "_conversation", *ORDER, mark.alias("_mark"), initial.alias("_initial"), F.hash("_text").alias("_hash2")
    )
    placed = numbered(marked, "_conversation", ORDER)

    # A "!" before a row's mark says that its role and text are new to the conversation.
    new = placed.groupBy("_conversation", "_role", "_begins", "_hash", "_hash2").agg(F.min("_pos").alias("_pos"))
    new = new.select("_conversation", "_pos", F.lit("!").alias("_mark"), F.lit("").alias("_initial"))
    marks = placed.select("_conversation", "_pos", "_mark", "_initial").union(new)
    ends = placed.where(F.col("_pos") % stretch == stretch - 1)  # a stretch also sees the role before it
    before = ends.select("_conversation", "_pos", F.lit("").alias("_mark"), "_initial")
    number = F.expr(f"_pos div {stretch}")
    marks = marks.withColumn("_stretch", number).union(before.withColumn("_stretch", number + 1))

    def text_of(part: str) -> Column:
        return F.array_join(F.transform(F.array_sort("_rows"), lambda row: row[part]), "")

    found = (
        marks.groupBy("_conversation", "_stretch")
        .agg(F.collect_list(F.struct("_pos", "_mark", "_initial")).alias("_rows"))
        .select("_conversation", "_stretch", text_of("_mark").alias("_marks"), text_of("_initial").alias("_roles"))
    )
    codes = F.translate(F.regexp_replace("_marks", "(?<!!)[a-zA-Z]", "-"), "!", "")
    found = found.where(F.length("_marks") > 0).select(
        "_conversation",
        "_stretch",
        F.regexp_count("_marks", F.lit("-")).alias("blank"),
        F.regexp_count("_marks", F.lit("(?<!!)[a-zA-Z]")).alias("duplicate"),
        F.regexp_count("_marks", F.lit("![A-Z]")).alias("truncated"),
        F.regexp_count("_roles", F.lit("(?=..)(?!su|ua|au)")).alias("illegal"),
        _searched(codes, F.col("_stretch") == 0).alias("_found"),
    )

    counts = ("blank", "duplicate", "truncated", "illegal")
    stretches = (placed.agg(F.max("_pos")).first()[0] or 0) // stretch + 1
    while stretches > 1:
        found = (
            found.groupBy("_conversation", F.expr(f"_stretch div {JOINED}").alias("_stretch"))
            .agg(*(F.sum(c).alias(c) for c in counts), F.collect_list(F.struct("_stretch", "_found")).alias("_row"))
            .withColumn("_found", _in_a_row(F.transform(F.array_sort("_row"), lambda part: part["_found"])))
            .drop("_row")
        )
        stretches = -(-stretches // JOINED)

    # A repair ends without rows or after an assistant.
    complete = F.filter("_found", lambda way: way.rlike("^,a?,"))
    parts = F.transform(complete, lambda way: F.split(way, ","))
    best = F.array_min(F.transform(parts, lambda p: F.struct(p[2].cast("long").alias("cost"), p[3].alias("edits"))))
    turns = placed.groupBy(F.col("_conversation").alias("_of")).agg(
        (F.max("_turn") - F.min("_turn") + 1 - F.count_distinct("_turn")).alias("gaps")
    )
    return found.join(turns, F.col("_conversation").eqNullSafe(F.col("_of"))).select(
        F.col("_conversation").alias(conversation),
        F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
        *(F.col(c).cast("long").alias(c) for c in counts),
        best["cost"].alias("cost"),
        best["edits"].alias("edits"),
    )


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, str, str]]:
    """Conversation, role and text of every row after repair; a conversation's edits come before its rows."""
    edits, at, last, key = "", 0, "", None

    def inserted() -> Iterator[tuple[str, str, str]]:
        nonlocal at, last
        while edits[at : at + 1] == INSERT:
            at, last = at + 1, MADE[last]
            yield key, ROLES[last], ""

    for batch in batches:
        for now, plan, role, text in zip(*(batch[c].tolist() for c in ("_key", "_edits", "_role", "_text"))):
            if plan is not None:
                edits, at, last, key = plan, 0, "", now
            else:
                edit, at = edits[at], at + 1
                if edit == KEEP:
                    last = role[:1]
                elif edit == REROLE:
                    last = MADE[last]
                    role = ROLES[last]
                if edit != DELETE:
                    yield key, role, text
            yield from inserted()


def _rows_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows, size, place, key = [], 0, 0, None
    for now, role, text in _edited(batches):
        place = place + 1 if now == key else 0
        key = now
        rows.append((key, place, role, text))
        size += 100 + len(text)
        if size > 1 << 22:
            yield pd.DataFrame(rows, columns=["_key", "place", "role", "text"])
            rows, size = [], 0
    yield pd.DataFrame(rows, columns=["_key", "place", "role", "text"])


def _digests_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    key, state, done = None, None, []
    for now, role, text in _edited(batches):
        line = f"{role}:{text}".encode()
        if now == key:
            state.update(b"\n" + line)
            continue
        if state:
            done.append((key, state.hexdigest()))
        key, state = now, sha256(line)
        if len(done) >= 1 << 14:
            yield pd.DataFrame(done, columns=["_key", "digest"])
            done = []
    if state:
        done.append((key, state.hexdigest()))
    yield pd.DataFrame(done, columns=["_key", "digest"])


def _applied(
    rows: DataFrame, plans: DataFrame, made: Callable, schema: str,
    conversation: str, turn: str, role: str, text: str,
) -> DataFrame:
    """Runs ``made`` over each conversation's edits and then its rows, in order."""

    def key(column: str) -> Column:
        return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("")).alias("_key")

    prepared = _prepared(rows, conversation, turn, role, text)
    lines = prepared.select(key("_conversation"), F.lit(None).cast("string").alias("_edits"), *ORDER, "_text")
    heads = plans.select(key(conversation), "edits", *(F.lit(None).cast(lines.schema[c].dataType) for c in [*ORDER, "_text"]))
    both = heads.union(lines).toDF(*lines.columns).repartition("_key")
    ordered = both.sortWithinPartitions("_key", F.col("_edits").isNull(), *ORDER)
    return ordered.select("_key", "_edits", "_role", "_text").mapInPandas(made, f"_key string, {schema}")


def repaired_rows(
    rows: DataFrame, plans: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
    text: str = "text",
) -> DataFrame:
    """The sound conversations that ``plans``, from ``plan_repairs`` of the same rows, make of ``rows``.

    Returns the conversation, ``place`` (from 0), ``role`` and ``text``; inserted rows have an empty text.
    """
    made = _applied(rows, plans, _rows_of, "place long, role string, text string", conversation, turn, role, text)
    value = F.when(F.col("_key") != "", F.substr("_key", F.lit(2))).cast(rows.schema[conversation].dataType)
    return made.select(value.alias(conversation), "place", "role", "text")


def repaired_digests(
    rows: DataFrame, plans: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
    text: str = "text",
) -> DataFrame:
    """SHA-256 of each repaired conversation that has rows: ``role:text`` lines, joined by line breaks."""
    made = _applied(rows, plans, _digests_of, "digest string", conversation, turn, role, text)
    value = F.when(F.col("_key") != "", F.substr("_key", F.lit(2))).cast(rows.schema[conversation].dataType)
    return made.select(value.alias(conversation), "digest")
