"""Global ranks without a single-partition window.

``rank_by`` follows what ``zipWithIndex`` does for RDDs: sort with a range-partitioned ``orderBy``, count
the rows of each partition, and number each row as the rows of all earlier partitions plus its position in
its own partition. The sorted, numbered frame is checkpointed to the shared checkpoint folder, so counts
and positions come from one materialisation; only one count per partition reaches the driver, and the
resulting offsets return to the executors as a broadcast table of that size.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.session import checkpoint_root


def rank_by(df: DataFrame, order: list, rank_col: str = "rank") -> DataFrame:
    """``df`` with ``rank_col`` (int, from 1) following ``order``; rows equal in all order keys take
    consecutive ranks in either order."""
    spark = df.sparkSession
    checkpoint_root(spark)
    ordered = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint(eager=True)
    )
    counts = sorted((r["_part"], r["_n"]) for r in ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect())
    starts = [0, *accumulate(n for _, n in counts)][:-1]
    offsets = spark.createDataFrame([(p, s) for (p, _), s in zip(counts, starts)], "_part int, _offset long")
    ranked = ordered.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_pos") + 1).cast("int")).drop(
        "_part", "_pos", "_offset"
    )
