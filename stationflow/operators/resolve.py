"""Resolving the station names a report lists to catalogue stations.

Per task, a name listed more than once in the report's station table is dropped entirely. A task with a
stored payload resolves to the requested catalogue stations whose ``(network, name)`` the report lists.
A task without one resolves by ``(network, name)`` alone when the catalogue holds that pair once, and
otherwise by position: scaled coordinates and truncated elevation must agree as well. Both branches run
for all tasks in one job and are unioned; every comparison is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.operators.catalog import STATION_COLUMNS

# Report coordinates are degrees; the catalogue holds degrees times this factor as integers.
COORD_SCALE = 1_000_000.0
RESOLVED_COLUMNS = STATION_COLUMNS + ("task",)


def name_repeats(listed: DataFrame) -> DataFrame:
    """``listed`` with ``name_count``: rows of the same task sharing the name (null names count as one)."""
    return listed.withColumn("name_count", F.count(F.lit(1)).over(Window.partitionBy("task", "name")))


def duplicate_name_tasks(listed: DataFrame) -> DataFrame:
    """``(task, name)`` listed more than once in a task's station table, with the number of rows."""
    return listed.groupBy("task", "name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def resolve_stations(listed: DataFrame, stations: DataFrame, payloads: DataFrame, coord_scale: float = COORD_SCALE) -> DataFrame:
    """Catalogue rows tagged with ``task``, one per resolved ``(task, id)``."""
    remaining = name_repeats(listed).where(F.col("name_count") == 1).drop("name_count")
    pairs = remaining.select("task", "network", "name").distinct()
    paid = payloads.select("task").distinct()

    requested = payloads.select("task", F.explode(F.array_distinct("station")).alias("id"))
    by_payload = requested.join(stations, "id", "inner").join(pairs, ["task", "network", "name"], "left_semi")

    unpaid_pairs = pairs.join(paid, "task", "left_anti")
    candidates = stations.join(unpaid_pairs, ["network", "name"], "inner")
    shared = stations.groupBy("network", "name").agg(F.count(F.lit(1)).alias("_holders"))
    candidates = candidates.join(shared, ["network", "name"], "inner")
    unique = candidates.where(F.col("_holders") == 1)

    positions = remaining.join(paid, "task", "left_anti").select(
        "task",
        "network",
        "name",
        F.floor(F.col("lon") * F.lit(coord_scale)).alias("lon"),
        F.floor(F.col("lat") * F.lit(coord_scale)).alias("lat"),
        F.col("elevation").try_cast("long").alias("_int_height"),
    )
    by_position = (
        candidates.where(F.col("_holders") > 1)
        .withColumn("_int_height", F.col("height").try_cast("long"))
        .join(positions, ["task", "network", "name", "lon", "lat", "_int_height"], "left_semi")
    )
    columns = list(RESOLVED_COLUMNS)
    return by_payload.select(*columns).unionByName(unique.select(*columns)).unionByName(by_position.select(*columns))


def unresolved_stations(listed: DataFrame, resolved: DataFrame) -> DataFrame:
    """Listed rows with no resolved station of the same task and ``(network, name)``, with the reason:
    ``repeated_name`` when the name is listed more than once, else ``no_match``."""
    counted = name_repeats(listed)
    hits = resolved.select("task", "network", "name").distinct()
    missing = counted.join(hits, ["task", "network", "name"], "left_anti")
    reason = F.when(F.col("name_count") > 1, F.lit("repeated_name")).otherwise(F.lit("no_match"))
    return missing.select("task", "line", "name", "network", reason.alias("reason"))
