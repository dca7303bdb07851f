"""Connected components of an edge table, for graphs of any size and shape.

Alternates two steps until no edge changes: every node links its larger neighbours, then its smaller ones, to the
smallest node it knows. A node with very many neighbours only ever needs their minimum, which is aggregated before
the shuffle; the join that hands the minimum back splits such nodes over tasks. Each step's edges are checkpointed,
so lost executors cost one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.session import checkpoint_root


def _to_minimum(links: DataFrame, strictly_larger: bool) -> DataFrame:
    """Links each node's neighbours (``b`` of ``a``) to the smallest node among them and itself."""
    least = links.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))
    joined = links.join(least, "a")
    if strictly_larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
        least.select("a", F.col("least").alias("b"))
    )


def _state(edges: DataFrame) -> tuple:
    """The number of edges and a sum over their hashes: equal for equal sets of edges."""
    mixed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mixed % 1_000_003), F.sum(F.shiftright(mixed, 24) % 998_244_353)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node of ``edges``.

    ``edges`` has two columns of one orderable type, in any direction, with repeats, loops and nulls allowed;
    a null names no node, and nodes with no link to another node do not appear.
    """
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns
    links = (
        edges.dropna()
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where("a > b")
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outward = _to_minimum(both, strictly_larger=True).where("a > b").distinct().checkpoint()
        links = _to_minimum(outward, strictly_larger=False).where("a > b").distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
