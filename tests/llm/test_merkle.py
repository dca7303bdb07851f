"""The Merkle manifest against one that hashes level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from stationflow.llm.merkle import folded, row_digest, siblings, with_proofs


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[str]]:
    """Root and joined siblings of every leaf."""
    proofs, below = [""] * len(leaves), [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [leaves[i : i + 2] for i in range(0, len(leaves), 2)]
        for i, members in enumerate(below):
            for member in members:
                proofs[member] += "".join(runs[i // 2][:i % 2] + runs[i // 2][i % 2 + 1 :])
        below = [sum(below[i : i + 2], []) for i in range(0, len(below), 2)]
        leaves = [digest("".join(run)) for run in runs]
    return leaves[0], proofs


@pytest.mark.parametrize("run", [2, 4, 4096])
def test_proofs_equal_a_plain_tree(spark, run):
    sizes = {None: 1, "": 2, "de": 3, "en": 37, "Zü": 8, "zz": 5}
    rows = [(lang, i, f"text {i % 7}") for lang, size in sizes.items() for i in range(size)]
    table = spark.createDataFrame(rows, "proof string, key long, text string")  # the first name clashes with a result
    leaves = table.withColumn("leaf", row_digest("proof", "key", "text")).repartition(5)
    got = with_proofs(leaves.withColumnRenamed("proof", "lang"), "lang", ["key"], run=run)
    found = {(r["lang"], r["key"]): r for r in got.withColumn("joined", siblings(F.col("proof"))).withColumn("up", folded(F.col("leaf"), F.col("proof"))).collect()}
    assert len(found) == len(rows)

    def field(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    parts = [tree([digest("".join(map(field, row))) for row in rows if row[0] == lang]) for lang in order]
    root, upper = tree([subroot for subroot, _ in parts])
    for lang, (subroot, proofs), rest in zip(order, parts, upper):
        for key, proof in enumerate(proofs):
            row = found[lang, key]
            assert (row["subroot"], row["root"], row["joined"], row["up"]) == (subroot, root, proof + rest, root)


def test_changed_leaf_and_empty_table(spark):
    table = spark.createDataFrame([("a", 1, None), ("a", 1, None), (None, None, "x")], "lang string, key long, text string")
    leaves = table.withColumn("leaf", row_digest("lang", "key", "text"))
    got = with_proofs(leaves, "lang", ["key"])
    changed = got.select((folded(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).alias("same"))
    assert [r["same"] for r in changed.collect()] == [False] * 3
    assert with_proofs(leaves.limit(0), "lang", ["key"]).count() == 0
