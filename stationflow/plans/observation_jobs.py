"""Jobs that turn the raw observation store into the series that users analyse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators import neighbours, observations
from stationflow.session import checkpoint_root, scratch_path
from stationflow.sources.tables import read_observations, read_station_catalog, read_task_payloads

#: Days are those of the stations' own clock.
STATION_ZONE = "Europe/Rome"
FIRST_YEAR, LAST_YEAR = 1991, 2020
#: A day needs values for so many hours, and a month may lack so many days.
MIN_HOURS, MAX_MISSING = 20, 10
#: How far neighbours are, and by how many degrees a station may differ from them.
NEAR_KM, TOLERANCE = 50.0, 10.0


def consolidate_observations(spark: SparkSession, base: str) -> DataFrame:
    """The store without overlaps between requests, written as a table of its own and read back."""
    path = scratch_path(spark, "consolidated")
    observations.consolidate(read_observations(spark, base), read_task_payloads(spark, base)).write.parquet(path)
    return spark.read.parquet(path)


def daily_temperature_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Each station's lowest and highest temperature of every day, with the time that values cover."""
    return observations.daily_extremes(read_observations(spark, base), STATION_ZONE)


def monthly_temperature_normals(spark: SparkSession, base: str) -> DataFrame:
    """Each station's normal minimum and maximum temperature per calendar month, from 1991 to 2020."""
    # Two days more on either side than the years have, so that the scan can skip the rest.
    near = F.col("start").between(
        F.lit(f"{FIRST_YEAR - 1}-12-30 00:00:00Z").cast("timestamp"), F.lit(f"{LAST_YEAR + 1}-01-02 00:00:00Z").cast("timestamp")
    )
    daily = observations.daily_extremes(read_observations(spark, base).where(near), STATION_ZONE)
    return observations.monthly_normals(daily, FIRST_YEAR, LAST_YEAR, MIN_HOURS, MAX_MISSING)


def _compared_days(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The catalogued stations' counting days, stored once, and what their neighbours let expect."""
    stations = read_station_catalog(spark, base)
    checkpoint_root(spark)
    days = observations.counting_days(daily_temperature_extremes(spark, base), MIN_HOURS)
    days = days.join(stations.select("id"), "id", "left_semi").checkpoint()
    measuring = stations.join(days.select("id").distinct(), "id", "left_semi")
    return days, neighbours.expected_values(days, neighbours.station_pairs(measuring, NEAR_KM))


def neighbour_check(spark: SparkSession, base: str) -> DataFrame:
    """Every station's daily extremes beside those of stations nearby, to find faulty or wrongly resolved stations."""
    return neighbours.neighbour_check(*_compared_days(spark, base), TOLERANCE)


def complete_daily_series(spark: SparkSession, base: str) -> DataFrame:
    """Daily series without holes: missing days are estimated from the neighbours."""
    return neighbours.complete_series(*_compared_days(spark, base))


def series_breaks(spark: SparkSession, base: str) -> DataFrame:
    """Months in which a station's level shifts against its neighbours, as after a move or a new sensor."""
    return neighbours.series_breaks(neighbour_check(spark, base))


def yearly_climate_indices(spark: SparkSession, base: str) -> DataFrame:
    """Frost, ice and summer days and tropical nights per station and year."""
    return observations.yearly_indices(observations.counting_days(daily_temperature_extremes(spark, base), MIN_HOURS))
