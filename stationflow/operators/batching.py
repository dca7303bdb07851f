"""Packing pending queue items into size-limited request batches, and the payload of each batch.

Batches never mix ``timeline_section``, ``agg_period`` or ``v``, so each such group is packed on its own
with ``applyInPandas``. Inside a group items are taken in rank order (largest first) and each goes into the
earliest-opened batch that (a) holds no item with the same folded name and (b) stays within ``max_lines``,
where a batch's size is its envelope of days in seconds times its item count, divided by the smallest
period. Envelopes and name sets only grow, so a batch that cannot take even one more item is closed and
no longer scanned. A group holds at most one item per catalogue station (plus catalogue copies), so its
size is bounded by the station catalogue, not by the observation volume.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.functions.dates import SECONDS_PER_DAY, expected_lines, window_begin_text, window_end_text
from stationflow.functions.text import fold_name
from stationflow.operators.planning import DEFAULT_MAX_LINES
from stationflow.operators.ranking import rank_by

# The packing function travels to the Python workers by value, so executors need no install of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUP_KEYS = ("timeline_section", "agg_period", "v")
BATCH_KEYS = GROUP_KEYS + ("batch_no",)
EPOCH = "1970-01-01"

PACKED = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("v", T.StringType()),
        T.StructField("from", T.DateType()),
        T.StructField("to", T.DateType()),
        T.StructField("count", T.LongType()),
        T.StructField("timeline_section", T.IntegerType()),
        T.StructField("agg_period", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
    ]
)


def first_fit(
    order: list[int],
    folded: list[str],
    day_from: list[int],
    day_to: list[int],
    periods: list[int],
    max_lines: int,
) -> tuple[list[int], list[int]]:
    """First-fit packing of items given in ``order``; returns ``(batch_no, position)`` per item index."""
    batch_of = [0] * len(order)
    position_of = [0] * len(order)
    open_batches: list[list] = []  # [batch_no, lo, hi, n, min_period, names]
    n_batches = 0
    for i in order:
        name, lo_i, hi_i, p_i = folded[i], day_from[i], day_to[i], periods[i]
        placed = None
        for b in open_batches:
            if name in b[5]:
                continue
            lo, hi, p = min(b[1], lo_i), max(b[2], hi_i), min(b[4], p_i)
            if (hi - lo + 1) * SECONDS_PER_DAY * (b[3] + 1) // p <= max_lines:
                placed = b
                break
        if placed is None:
            placed = [n_batches, lo_i, hi_i, 0, p_i, set()]
            n_batches += 1
            open_batches.append(placed)
        else:
            placed[1], placed[2], placed[4] = min(placed[1], lo_i), max(placed[2], hi_i), min(placed[4], p_i)
        batch_of[i], position_of[i] = placed[0], placed[3]
        placed[3] += 1
        placed[5].add(name)
        # A batch that cannot take one more item of its own envelope is full for good.
        if (placed[2] - placed[1] + 1) * SECONDS_PER_DAY * (placed[3] + 1) // placed[4] > max_lines:
            open_batches.remove(placed)
    return batch_of, position_of


def _pack_group(max_lines: int):
    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("rank", kind="stable").reset_index(drop=True)
        batch_no, position = first_fit(
            list(range(len(pdf))),
            pdf["_fold"].tolist(),
            pdf["_day_from"].astype("int64").tolist(),
            pdf["_day_to"].astype("int64").tolist(),
            pdf["agg_period"].astype("int64").tolist(),
            max_lines,
        )
        out = pdf[[f.name for f in PACKED.fields if f.name not in ("batch_no", "position")]].copy()
        out["batch_no"] = pd.Series(batch_no, dtype="int32")
        out["position"] = pd.Series(position, dtype="int32")
        return out

    return pack


def pack_batches(ranked: DataFrame, max_lines: int = DEFAULT_MAX_LINES) -> DataFrame:
    """Ranked, fitting queue items with ``batch_no`` and ``position``, both from 0 in opening and joining
    order. Items with ``count > max_lines`` must be removed beforehand (they fit no batch)."""
    prepared = ranked.select(
        *[F.col(f.name) for f in PACKED.fields if f.name not in ("batch_no", "position")],
        fold_name(F.col("name")).alias("_fold"),
        F.datediff(F.col("from"), F.lit(EPOCH).cast("date")).alias("_day_from"),
        F.datediff(F.col("to"), F.lit(EPOCH).cast("date")).alias("_day_to"),
    )
    return prepared.groupBy(*GROUP_KEYS).applyInPandas(_pack_group(int(max_lines)), PACKED)


def batch_manifest(packed: DataFrame) -> DataFrame:
    """One ready-to-submit payload row per batch, with ``send_rank`` from the rank of its first item."""
    per_batch = packed.groupBy(*BATCH_KEYS).agg(
        F.min("from").alias("_first"),
        F.max("to").alias("_last"),
        F.min("agg_period").alias("_period"),
        F.count(F.lit(1)).cast("int").alias("n_items"),
        F.min("rank").alias("_first_rank"),
        F.array_sort(F.collect_list(F.struct("position", "id"))).alias("_items"),
    )
    manifest = per_batch.select(
        *BATCH_KEYS,
        window_begin_text(F.col("_first")).alias("begin_datetime"),
        window_end_text(F.col("_last")).alias("end_datetime"),
        F.array(F.col("v")).alias("variable"),
        F.transform("_items", lambda s: s["id"]).alias("station"),
        F.lit("csv").alias("fmt"),
        "n_items",
        expected_lines(F.col("_first"), F.col("_last"), F.col("n_items"), F.col("_period")).alias("size"),
        "_first_rank",
    )
    return rank_by(manifest, [F.col("_first_rank").asc()], "send_rank").drop("_first_rank")
