"""Merkle manifest of a dataset by time-forward processing.

Every row is a leaf; pairs of consecutive nodes are hashed level by level to one root per part of the dataset, and the
parts' roots likewise to the dataset's root. Nodes are numbered so that parents come after their children. A priority
queue ordered by these numbers delivers each node's digest to its parent; a second sweep, from the root downwards,
delivers to every leaf its proof: the siblings to hash it with, up to the root.

The queue is external: a task sweeps one run of up to 4,096 consecutive nodes, and what leaves the run for higher nodes
travels as rows of the next, 4,096 times smaller table. So no task holds more than a run, however large a part
is, and a lost executor costs single runs.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.numbering import numbered
from stationflow.session import checkpoint_root

RUN = 4096


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; a null as ``-``."""

    def part(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def _width(run: pd.DataFrame, longest: int) -> int:
    """Leaves of the full tree over a run: if its level has several runs, all rise equally far."""
    return longest if run["_size"].iloc[0] > longest else 1 << (len(run) - 1).bit_length()


def rise(digests: list[str], width: int) -> dict[int, str]:
    """Digests of all nodes over ``digests``, by number; the last one is the top.

    Leaves are numbered from 0; the parent of node ``i`` is ``width + i // 2``, which is larger.
    """
    sent = [(width + i // 2, i, digest) for i, digest in enumerate(digests)]
    heapify(sent)
    nodes = dict(enumerate(digests))
    while sent[0][0] < 2 * width - 1:  # beyond the top
        node, _, digest = heappop(sent)
        while sent and sent[0][0] == node:
            digest += heappop(sent)[2]
        nodes[node] = sha256(digest.encode()).hexdigest()
        heappush(sent, (width + node // 2, node, nodes[node]))
    return nodes


def sink(nodes: dict[int, str], width: int, proof: str) -> list[str]:
    """The leaves' proofs, given that of the top."""
    sent, leaves = [(-max(nodes), proof)], {}
    while sent:
        node, proof = heappop(sent)
        node = -node
        if node < width:
            leaves[node] = proof
            continue
        left = 2 * (node - width)
        if left + 1 in nodes:
            heappush(sent, (-left, f">{nodes[left + 1]}{proof}"))
            heappush(sent, (-left - 1, f"<{nodes[left]}{proof}"))
        else:
            heappush(sent, (-left, f"={proof}"))
    return [leaves[i] for i in range(len(leaves))]


def _top(run: pd.DataFrame, longest: int) -> pd.DataFrame:
    run = run.sort_values("_pos")
    nodes = rise(run["_digest"].tolist(), _width(run, longest))
    return run.iloc[:1][["_part", "_run", "_size"]].assign(_digest=nodes[max(nodes)], _size=-(-run["_size"] // longest))


def _proofs(run: pd.DataFrame, tops: pd.DataFrame, longest: int) -> pd.DataFrame:
    run = run.sort_values("_pos")
    width = _width(run, longest)
    proofs = sink(rise(run["_digest"].tolist(), width), width, tops["_proof"].iloc[0])
    return run.assign(_proof=proofs, _top=tops["_top"].iloc[0]).drop(columns=["_run", "_size", "_digest"])


def _with_proofs(nodes: DataFrame, run: int, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` (``_part``, ``_pos``, ``_size``, ``_digest`` and others) with ``_proof`` and ``_top``.

    ``above`` gives the same for the one node that is left of every part.
    """
    nodes = nodes.withColumn("_run", F.expr(f"_pos div {run}"))
    tops = nodes.select("_part", "_run", "_pos", "_size", "_digest").groupBy("_part", "_run").applyInPandas(
        lambda rows: _top(rows, run), nodes.select("_part", "_run", "_size", "_digest").schema
    )
    tops = tops.withColumnRenamed("_run", "_pos").checkpoint()
    split = tops.agg(F.max("_size")).first()[0] or 0
    tops = _with_proofs(tops, run, above) if split > 1 else above(tops)
    tops = tops.select("_part", F.col("_pos").alias("_run"), "_proof", "_top")
    kept = nodes.drop("_run", "_size", "_digest")
    schema = kept.withColumns({"_proof": F.lit(""), "_top": F.lit("")}).schema
    both = nodes.groupBy("_part", "_run").cogroup(tops.groupBy("_part", "_run"))
    return both.applyInPandas(lambda rows, tops: _proofs(rows, tops, run), schema)


def with_proofs(leaves: DataFrame, part: str, order: list[str], digest: str = "leaf", run: int = RUN) -> DataFrame:
    """``leaves`` with ``subroot`` (of the row's part), ``root`` and ``proof``.

    Leaves ascend by ``order`` within a part, and parts by their value in UTF-8; nulls come first, and equal rows are
    leaves of their own. While several nodes remain, every two consecutive ones become the SHA-256 of their digests,
    a last one without partner that of its own. A proof lists the way from leaf to root: ``>`` and the sibling to the
    right, ``<`` and the one to the left, or ``=`` where there is none. An empty table gives an empty one.
    ``run``, a power of two, is the number of nodes that one task sweeps at a time.
    """
    checkpoint_root(leaves.sparkSession)
    columns = {name: f"_column{i}" for i, name in enumerate(leaves.columns)}
    rows = numbered(leaves.withColumnsRenamed(columns), columns[part], [columns[c] for c in [*order, digest]])
    rows = rows.withColumns({"_part": F.col(columns[part]), "_digest": F.col(columns[digest])})

    def whole(parts: DataFrame) -> DataFrame:
        one = parts.select(F.lit(0).alias("_all"), F.col("_part").alias("_name"), F.col("_digest").alias("_subroot"))
        one = numbered(one, "_all", ["_name"]).withColumns({"_part": F.lit(""), "_digest": F.col("_subroot")})
        top = _with_proofs(one, run, lambda root: root.withColumns({"_proof": F.lit(""), "_top": F.col("_digest")}))
        ends = F.concat_ws(" ", "_subroot", "_top").alias("_top")
        return top.select(F.col("_name").alias("_part"), F.lit(0).cast("long").alias("_pos"), "_proof", ends)

    found = _with_proofs(rows, run, whole)
    ends = F.split("_top", " ")
    return found.select(
        *(F.col(new).alias(old) for old, new in columns.items()),
        ends[0].alias("subroot"),
        ends[1].alias("root"),
        F.col("_proof").alias("proof"),
    )


def siblings(proof: Column) -> Column:
    """The digests of a proof, joined."""
    return F.translate(proof, "<>=", "")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to over ``proof``: the dataset's root, unless one of them was changed."""
    steps = F.regexp_extract_all(proof, F.lit("([<>][0-9a-f]+|=)"), F.lit(1))

    def up(digest: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith("<"), F.concat(sibling, digest)).otherwise(F.concat(digest, sibling)), 256)

    return F.aggregate(steps, leaf, up)
