"""The station catalogue's history: what each delivery changed, and what was valid at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.dates import local_clock_instant
from stationflow.operators.catalog import STATION_COLUMNS


def station_versions(deliveries: DataFrame) -> DataFrame:
    """Catalogue deliveries (station columns and ``delivered_at``) as versions: ``valid_from`` and ``valid_to``.

    A version is a station's unchanged row over consecutive deliveries. It ends with the next delivery that changes or
    lacks the station; the current one has no end. A station that comes back starts a new version.
    """
    times = deliveries.select("delivered_at").distinct()
    order = Window.orderBy("delivered_at")  # a row per delivery
    times = times.select("delivered_at", F.lead("delivered_at").over(order).alias("_next"))
    values = F.struct(*STATION_COLUMNS)
    rows = deliveries.distinct().join(F.broadcast(times), "delivered_at").withColumn("_row", values)

    own = Window.partitionBy("id").orderBy("delivered_at")
    goes_on = (F.lag("_next").over(own) == F.col("delivered_at")) & F.lag("_row").over(own).eqNullSafe(F.col("_row"))
    marked = rows.withColumn("_new", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    numbered = marked.withColumn("_version", F.sum("_new").over(own))
    return numbered.groupBy("id", "_version").agg(
        F.first("_row").alias("_row"),
        F.min("delivered_at").alias("valid_from"),
        F.max_by("_next", "delivered_at").alias("valid_to"),
    ).select("_row.*", "valid_from", "valid_to")


def requested_versions(payloads: DataFrame, versions: DataFrame, zone: str) -> DataFrame:
    """Each requested station as the catalogue described it then: ``task, id``, station columns and validity.

    Request times were written from a clock in ``zone``. A station that was not catalogued at the time has nulls.
    """
    asked = payloads.select(
        "task",
        F.explode(F.array_distinct("station")).alias("id"),
        local_clock_instant(F.col("request_time"), zone).alias("_asked"),
    ).where(F.col("id").isNotNull())
    named = versions.withColumnRenamed("id", "_id")
    valid = (F.col("_asked") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("_asked") < F.col("valid_to")))
    found = asked.join(named, (F.col("id") == F.col("_id")) & valid, "left")
    return found.select("task", "id", *STATION_COLUMNS[1:], "valid_from", "valid_to")
