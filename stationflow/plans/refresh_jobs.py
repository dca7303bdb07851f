"""Keeping stored daily extremes and their percentiles up to date, from the days that re-ingested tasks touch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators import observations
from stationflow.plans.observation_jobs import MIN_HOURS, STATION_ZONE
from stationflow.sinks.store import read_store

DAILY_SCHEMA = "id string, day date, t_min double, t_max double, min_seconds long, max_seconds long, month date"
COUNTS_SCHEMA = "id string, variable string, value double, n long, month int"
DAILY_COLUMNS = ["id", "day", "t_min", "t_max", "min_seconds", "max_seconds"]


def write_daily(daily: DataFrame, path: str) -> None:
    """Store daily extremes, one partition per month, so that an update rewrites the months it touches."""
    daily.withColumn("month", F.trunc("day", "month")).repartition("month").write.partitionBy("month").parquet(path)


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    """Stored daily extremes; rows without a station only keep a month's partition that has become empty."""
    return spark.read.schema(DAILY_SCHEMA).parquet(path).where("id is not null")


def touched_days(obs: DataFrame, refreshed: DataFrame) -> DataFrame:
    """``id, day`` of the rows that the tasks in ``refreshed`` have in ``obs``."""
    rows = obs.join(refreshed.select("task").distinct(), "task", "left_semi")
    day = observations.day_of(F.unix_micros("start"), F.unix_micros("stop"), STATION_ZONE)
    return rows.select("id", day.alias("day")).distinct()


def daily_changes(spark: SparkSession, touched: DataFrame, store_path: str, daily_path: str) -> DataFrame:
    """How the ``touched`` days of the stored daily extremes differ from those of the store as it is now.

    One row per day that is ``added``, ``removed`` or ``changed``, with the new values and the old temperatures. Only rows of
    touched days are aggregated again.
    """
    start, stop = F.unix_micros("start"), F.unix_micros("stop")
    rows = read_store(spark, store_path).withColumn("day", observations.day_of(start, stop, STATION_ZONE))
    now = observations.daily_extremes(rows.join(touched, ["id", "day"], "left_semi").drop("day"), STATION_ZONE)
    before = read_daily(spark, daily_path).join(touched, ["id", "day"], "left_semi")
    values = DAILY_COLUMNS[2:]
    old = before.select("id", "day", F.struct(*values).alias("_old"))
    both = now.select("id", "day", F.struct(*values).alias("_new")).join(old, ["id", "day"], "full")
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("_new").eqNullSafe(F.col("_old"))).select(
        "id",
        "day",
        change.alias("change"),
        *(F.col("_new")[v].alias(v) for v in values),
        *(F.col("_old")[v].alias(f"old_{v}") for v in values),
    )


def _replace_partitions(rows: DataFrame, partition: str, path: str, staged_path: str) -> None:
    """Write ``rows``, which may come from ``path`` itself, over the partitions that they belong to."""
    rows.write.parquet(staged_path)
    staged = rows.sparkSession.read.schema(rows.schema).parquet(staged_path)
    writer = staged.repartition(partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition).parquet(path)


def apply_changes(spark: SparkSession, changes: DataFrame, daily_path: str, staged_path: str) -> None:
    """Bring the stored daily extremes to the state after ``changes``; months without a change stay as stored."""
    months = changes.select(F.trunc("day", "month").alias("month")).distinct()
    stored = read_daily(spark, daily_path).join(months, "month", "left_semi")
    kept = stored.join(changes.select("id", "day"), ["id", "day"], "left_anti")
    new = changes.where("change != 'removed'").withColumn("month", F.trunc("day", "month"))
    columns = [*DAILY_COLUMNS, "month"]
    empty = months.select(*(F.lit(None).cast(stored.schema[c].dataType).alias(c) for c in DAILY_COLUMNS), "month")
    rows = kept.select(columns).unionByName(new.select(columns)).unionByName(empty)
    _replace_partitions(rows, "month", daily_path, staged_path)


def value_counts(days: DataFrame, sign: int = 1) -> DataFrame:
    """How often each value occurs per station, variable and calendar month, negative for days that are taken away."""
    return days.groupBy("id", "variable", "value", F.month("day").alias("month")).agg((sign * F.count(F.lit(1))).alias("n"))


def write_counts(daily: DataFrame, path: str) -> None:
    """Store the summaries from which percentiles follow: temperatures have one decimal, so they stay small."""
    counts = value_counts(observations.counting_days(daily, MIN_HOURS))
    counts.repartition("month").write.partitionBy("month").parquet(path)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COUNTS_SCHEMA).parquet(path).where("n > 0")


def update_counts(spark: SparkSession, changes: DataFrame, path: str, staged_path: str) -> None:
    """Take the old values of changed days out of the stored summaries and add the new ones."""
    old = changes.select("id", "day", *(F.col(f"old_{v}").alias(v) for v in DAILY_COLUMNS[2:]))
    gone = value_counts(observations.counting_days(old, MIN_HOURS), -1)
    come = value_counts(observations.counting_days(changes, MIN_HOURS))
    moved = gone.unionByName(come)
    stored = read_counts(spark, path).join(moved.select("month").distinct(), "month", "left_semi")
    rows = stored.unionByName(moved).groupBy("id", "variable", "value", "month").agg(F.sum("n").alias("n"))
    _replace_partitions(rows.select("id", "variable", "value", "n", "month"), "month", path, staged_path)


def percentiles(counts: DataFrame, shares: dict[str, float]) -> DataFrame:
    """``id, variable, month, n_days`` and, for each share, the least value that so many of the days do not exceed."""
    held = F.array_sort(F.collect_list(F.struct("value", "n")))
    found = counts.groupBy("id", "variable", "month").agg(F.sum("n").alias("n_days"), held.alias("_held"))

    def at(share: float) -> Column:
        def step(state: Column, one: Column) -> Column:
            seen = state["seen"] + one["n"]
            value = F.when(state["value"].isNull() & (seen >= share * F.col("n_days")), one["value"]).otherwise(state["value"])
            return F.struct(seen.alias("seen"), value.alias("value"))

        start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("double").alias("value"))
        return F.aggregate("_held", start, step, lambda state: state["value"])

    return found.select("id", "variable", "month", "n_days", *(at(share).alias(name) for name, share in shares.items()))
