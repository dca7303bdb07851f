"""Positions of rows within their group, for groups of any size.

A sort by ranges spreads a large group over many tasks. Each task numbers its own share; the shares before it are
counted from one small row per group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.session import checkpoint_root


def numbered(rows: DataFrame, group: str, order: list) -> DataFrame:
    """``rows`` with ``_pos``, counted from 0 within ``group`` along ``order``, and ``_size``, the group's rows.

    Rows without a group form one of their own. Rows equal in all of ``order`` take consecutive positions in either
    order. The result is stored once below the checkpoint folder.
    """
    checkpoint_root(rows.sparkSession)
    ordered = (
        rows.orderBy(group, *order)
        .withColumn("_at", F.monotonically_increasing_id())
        .withColumn("_share", F.shiftright("_at", 33))
        .checkpoint()
    )
    shares = ordered.groupBy(F.col(group).alias("_group"), "_share").agg(
        F.min("_at").alias("_start"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy("_group").orderBy("_share")
    shares = shares.select(
        "_group",
        F.col("_share").alias("_of"),
        (F.sum("_rows").over(earlier) - F.col("_rows") - F.col("_start")).alias("_shift"),
        F.sum("_rows").over(Window.partitionBy("_group")).alias("_size"),
    )
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_share") == F.col("_of"))
    return ordered.join(shares, same).withColumn("_pos", F.col("_at") + F.col("_shift")).select(*rows.columns, "_pos", "_size")
