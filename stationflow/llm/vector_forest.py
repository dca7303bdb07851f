"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors of a label again and again, along random directions, until a leaf is small. Vectors close to
a split go to both sides, and splits are laid where few vectors lie, so that similar vectors rarely part; several trees
find almost all the others. Vectors are compared within leaves only, by their exact cosine.

Trees are grown on a bounded sample of each group, and leaves that are still large are split again as groups of their
own, so their number follows the input. A dense group that no split can divide without parting its members stays whole,
however large it is, and is compared block by block in tasks of equal size. Equal vectors are compared once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField, StructType

from stationflow.llm.components import connected_components
from stationflow.session import checkpoint_root

TREES = 3
#: Vectors of a leaf, and of a block of larger leaves.
LEAF = 1024
#: Vectors of a group that its trees are grown on, about.
SAMPLE = 8192
#: The largest share of a group that may lie close to a split.
CLOSE = 0.25
#: Bytes of trees that are sent to all tasks at a time; more of them take several passes.
BROADCAST = 64 << 20
PLACES = ArrayType(StructType([StructField("group", LongType()), StructField("open", BooleanType())]))


def grow(vectors: np.ndarray, size: int, leaf: int, close: float, seed: int) -> dict[str, list]:
    """A tree over unit ``vectors``, a sample of ``size``: ``planes``, ``cuts`` and each split's two ``sides``.

    A side is a split's number or, for leaves, -1 (may still be large) or -2 (can't be divided).
    """
    draw = np.random.default_rng(seed)
    planes, cuts, sides = [], [], []
    open_nodes = [(np.arange(len(vectors)), None)]
    while open_nodes:
        rows, parent = open_nodes.pop()
        node = -1
        if len(rows) * size > leaf * len(vectors) and len(rows) >= 32:
            node, centred = -2, vectors[rows] - vectors[rows].mean(axis=0)
            for _ in range(8):
                plane = draw.standard_normal(len(rows)) @ centred  # favours directions in which the vectors differ
                plane /= max(np.linalg.norm(plane), 1e-300)
                at = vectors[rows] @ plane
                tried = np.quantile(at, np.linspace(0.3, 0.7, 9))
                near = (np.abs(at[:, None] - tried) <= close).mean(axis=0)
                if near.min() <= CLOSE:
                    node, cut = len(cuts), tried[near.argmin()]
                    planes.extend(plane.tolist())
                    cuts.append(float(cut))
                    sides.extend((-1, -1))
                    open_nodes += [(rows[at <= cut + close], 2 * node), (rows[at >= cut - close], 2 * node + 1)]
                    break
        if parent is not None:
            sides[parent] = node
    return {"planes": planes, "cuts": cuts, "sides": sides}


def leaves_of(vectors: np.ndarray, tree: dict, close: float) -> list[tuple[np.ndarray, int, bool]]:
    """The members, number and divisibility of every leaf that ``vectors`` reach."""
    if not tree["cuts"]:
        return [(np.arange(len(vectors)), 0, False)]
    planes = np.reshape(tree["planes"], (len(tree["cuts"]), -1))
    found, open_nodes = [], [(np.arange(len(vectors)), 0)]
    while open_nodes:
        rows, node = open_nodes.pop()
        at = vectors[rows] @ planes[node] - tree["cuts"][node]
        for side, members in ((2 * node, rows[at <= close]), (2 * node + 1, rows[at >= -close])):
            if tree["sides"][side] >= 0:
                open_nodes.append((members, tree["sides"][side]))
            else:
                found.append((members, side, tree["sides"][side] == -1))
    return found


def _units(vectors: pd.Series) -> np.ndarray:
    found = np.stack(vectors.to_list()).astype(np.float64)
    found /= np.abs(found).max(axis=1, keepdims=True)  # keeps squares within range
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def linked_within(block: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links found in one leaf, or between two blocks of it: per vector their number, and one that connects it.

    Two vectors may share several leaves. The pair counts in the first of them only.
    """
    leaf, sides = block["_leaf"].iloc[0], block["_side"].to_numpy()
    units, items, copies = _units(block["_vector"]), block["_item"].to_numpy(), block["_copies"].to_numpy()
    earlier = [[other for other in found if other < leaf] for found in block["_leaves"]]
    number = {other: i for i, other in enumerate(sorted({other for found in earlier for other in found}))}
    shared = np.zeros((len(block), len(number)), np.float32)
    for i, found in enumerate(earlier):
        shared[i, [number[other] for other in found]] = 1
    near = units @ units.T >= least
    np.fill_diagonal(near, False)
    if sides.any():  # pairs within a block are compared elsewhere
        near &= sides[:, None] != sides
    counted = near & (shared @ shared.T == 0)
    group = np.arange(len(block))
    while True:  # every vector takes the least group among those it is linked to
        least_near = np.minimum(group, np.where(near, group, len(block)).min(axis=1))
        least_near = np.minimum(least_near, least_near[least_near])
        if (least_near == group).all():
            break
        group = least_near
    return pd.DataFrame({"_item": items, "_links": (counted @ copies).astype(np.int64), "_to": items[group]})


def _placed(trees: Broadcast, close: Callable) -> Callable:
    """A function that replaces every divided group among a vector's places by the leaves it reaches."""

    @F.pandas_udf(PLACES)
    def place(vectors: pd.Series, places: pd.Series) -> pd.Series:
        found: list[list] = [[] for _ in range(len(vectors))]
        members = defaultdict(list)
        for i, held in enumerate(places):
            for one in held:
                if one["group"] in trees.value:
                    members[one["group"]].append(i)
                else:
                    found[i].append(one)
        for group, rows in members.items():
            units = _units(vectors.iloc[rows])
            for reached, number, divisible in leaves_of(units, trees.value[group], close(units)):
                leaf = {"group": xxhash.xxh64_intdigest(f"{group}/{number}") - (1 << 63), "open": divisible}
                for i in reached:
                    found[rows[i]].append(leaf)
        return pd.Series(found)

    return place


def with_leaves(vectors: DataFrame, least: float, trees: int, leaf: int) -> DataFrame:
    """``vectors`` (``_item``, ``_kind``, ``_vector``) with ``_places``, the leaves each one is in.

    Only vectors of one ``_kind`` can share a leaf.
    """
    spark = vectors.sparkSession

    def close(units: np.ndarray) -> float:  # less than half of what the projections of linked vectors differ by
        return 0.4 * np.sqrt((2 - 2 * least) / units.shape[1])

    def tree(rows: pd.DataFrame) -> pd.DataFrame:
        group, units = int(rows["_group"].iloc[0]), _units(rows.sort_values("_item")["_vector"])
        grown = grow(units, int(rows["_size"].iloc[0]), leaf, close(units), group % (1 << 32))
        return pd.DataFrame({"group": [group], **{name: [values] for name, values in grown.items()}})

    roots = (F.struct(F.xxhash64("_kind", F.lit(t)).alias("group"), F.lit(True).alias("open")) for t in range(trees))
    placed = vectors.withColumn("_places", F.array(*roots))
    while True:
        held = placed.withColumn("_place", F.explode("_places")).where("_place.open").withColumn("_group", F.col("_place.group"))
        sizes = held.groupBy("_group").agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > leaf).checkpoint()
        draw = F.pmod(F.xxhash64("_item", "_group"), F.lit(1 << 20)) / (1 << 20)
        sample = held.join(sizes, "_group").where(draw < SAMPLE / F.col("_size"))
        grown = (
            sample.select("_group", "_size", "_item", "_vector")
            .groupBy("_group")
            .applyInPandas(tree, "group long, planes array<float>, cuts array<double>, sides array<int>")
            .checkpoint()
        )
        size = grown.agg(F.sum(4 * F.size("planes") + 16 * F.size("cuts") + 64)).first()[0]
        if size is None:
            return placed
        passes = size // BROADCAST + 1
        for k in range(passes):
            part = grown.where(F.pmod("group", F.lit(passes)) == k).collect()
            sent = spark.sparkContext.broadcast({row["group"]: row.asDict() for row in part})
            placed = placed.withColumn("_places", _placed(sent, close)("_vector", "_places"))


def linked_vectors(placed: DataFrame, least: float, leaf: int) -> DataFrame:
    """Compares the vectors of each leaf: ``_item``, ``_links`` and ``_to``, an item in the same component."""
    members = placed.select(
        "_item", "_vector", "_copies", F.transform("_places", lambda p: p["group"]).alias("_leaves")
    ).withColumn("_leaf", F.explode("_leaves"))
    sizes = placed.select(F.explode("_places.group").alias("_leaf")).groupBy("_leaf").count()
    large = sizes.where(F.col("count") > 2 * leaf).select("_leaf", F.ceil(F.col("count") / leaf).alias("_blocks")).checkpoint()
    members = members.join(large, "_leaf", "left").fillna(1, "_blocks") if large.count() else members.withColumn("_blocks", F.lit(1))

    # Every block meets every other one, and itself, in one task.
    own = F.pmod(F.xxhash64("_item", F.lit(0)), "_blocks")
    members = members.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    low, high = F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high")
    side = (F.col("_own") > F.col("_other")).cast("int").alias("_side")
    met = members.select("_item", "_vector", "_copies", "_leaves", "_leaf", low, high, side)
    return met.groupBy("_leaf", "_low", "_high").applyInPandas(
        lambda block: linked_within(block, least), "_item long, _links long, _to long"
    )


def near_duplicate_vectors(
    vectors: DataFrame, least: float, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    trees: int = TREES, leaf: int = LEAF,
) -> DataFrame:
    """One row per vector: ``key``, ``n_links`` (others with the same label and a cosine of ``least`` or more),
    ``component_id`` (the smallest key reachable over links, its own included) and ``kept`` (it is its own).

    A vector without a label, of another length, without direction, or with components that are null or not finite
    links with nothing. Repeated rows are vectors of their own and link with each other; a null key never names a
    component, unless no other member has one. An empty table gives an empty one.
    """
    checkpoint_root(vectors.sparkSession)
    values = F.col(vector)
    usable = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    usable = F.coalesce(usable & F.col(label).isNotNull(), F.lit(False))
    rows = vectors.select(
        F.col(key).alias("_key"),
        F.when(usable, F.xxhash64(values, label)).alias("_hash"),
        F.when(usable, F.xxhash64(F.lit(1), label, values)).alias("_hash2"),
        F.xxhash64(F.col(label), F.size(values)).alias("_kind"),
        values.alias("_vector"),
    )
    distinct = (
        rows.where("_hash is not null")
        .groupBy("_hash", "_hash2")
        .agg(
            F.min("_key").alias("_first"),
            F.count(F.lit(1)).alias("_copies"),
            F.first("_kind").alias("_kind"),
            F.first("_vector").alias("_vector"),
        )
        .withColumn("_item", F.monotonically_increasing_id())
        .checkpoint()
    )
    found = linked_vectors(with_leaves(distinct.drop("_first", "_hash", "_hash2"), least, trees, leaf), least, leaf).checkpoint()
    links = found.groupBy("_item").agg(F.sum("_links").alias("_links"))
    groups = connected_components(found.select("_item", "_to")).withColumnRenamed("node", "_item")
    items = (
        distinct.select("_hash", "_hash2", "_item", "_first", "_copies")
        .join(links, "_item", "left")
        .join(groups, "_item", "left")
        .withColumn("component", F.coalesce("component", "_item"))
    )
    names = items.groupBy("component").agg(F.min("_first").alias("_name"))
    items = items.join(names, "component").select(
        F.col("_hash").alias("_h"), F.col("_hash2").alias("_h2"), "_name",
        (F.coalesce("_links", F.lit(0)) + F.col("_copies") - 1).alias("_links"),
    )
    joined = rows.drop("_vector", "_kind").join(items, (F.col("_hash") == F.col("_h")) & (F.col("_hash2") == F.col("_h2")), "left")
    component = F.when(F.col("_h").isNull(), F.col("_key")).otherwise(F.col("_name"))
    return joined.select(
        F.col("_key").alias(key),
        F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("_key") == component, F.lit(False)).alias("kept"),
    )
