"""Global ranks over many partitions equal a single ordered numbering."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from stationflow.operators.ranking import rank_by


def test_rank_matches_row_number(spark):
    df = spark.range(0, 5000, numPartitions=13).select(
        (F.col("id") * 7919 % 1009).alias("k"), (F.col("id") % 17).alias("j"), "id"
    )
    ranked = rank_by(df, [F.col("k").desc(), F.col("j"), F.col("id")])
    expected = df.withColumn("rank", F.row_number().over(Window.orderBy(F.col("k").desc(), "j", "id")).cast("int"))
    assert sorted(map(tuple, ranked.select("id", "rank").collect())) == sorted(
        map(tuple, expected.select("id", "rank").collect())
    )


def test_ties_take_consecutive_ranks(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (1,)], "k int").repartition(3)
    ranks = sorted((r["k"], r["rank"]) for r in rank_by(df, [F.col("k")]).collect())
    assert ranks == [(1, 1), (1, 2), (1, 3), (2, 4)]


def test_empty_input_ranks_to_empty(spark):
    df = spark.createDataFrame([], "k int")
    out = rank_by(df, [F.col("k")])
    assert out.count() == 0 and out.columns == ["k", "rank"]
