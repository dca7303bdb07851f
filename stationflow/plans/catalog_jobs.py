"""Catalogue jobs: decode, join, select and validate the station and series catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.functions.codes import TEMPERATURE
from stationflow.operators import catalog as cat
from stationflow.sources.tables import read_series_catalog, read_station_catalog


def decoded_series(spark: SparkSession, base: str) -> DataFrame:
    return cat.decode_series(read_series_catalog(spark, base))


def joined_catalog(spark: SparkSession, base: str) -> DataFrame:
    return cat.join_catalog(read_station_catalog(spark, base), decoded_series(spark, base))


def decode_series_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Every series row with its code decoded and its availability reduced to dates."""
    return decoded_series(spark, base)


def join_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Station attributes attached to every decoded series of a catalogued station."""
    return joined_catalog(spark, base)


def filter_active_series(spark: SparkSession, base: str, from_date="2000-01-01", to_date="2010-12-31") -> DataFrame:
    """Catalogue series holding data inside ``[from_date, to_date]``."""
    return cat.filter_active(joined_catalog(spark, base), from_date, to_date)


def station_extremes(spark: SparkSession, base: str, variable: str = TEMPERATURE) -> DataFrame:
    """Each station's coarsest maximum and minimum series of ``variable``, with station attributes."""
    return cat.station_extremes(read_station_catalog(spark, base), decoded_series(spark, base), variable)


def ambiguous_station_names(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue ``(network, name)`` pairs that several stations share."""
    return cat.ambiguous_station_names(read_station_catalog(spark, base))


def catalogue_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Series rows that planning drops: undecodable codes and uncatalogued stations."""
    return cat.catalogue_rejects(read_station_catalog(spark, base), read_series_catalog(spark, base))


def station_name_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue names that fold to the same key while spelled differently."""
    return cat.station_name_collisions(read_station_catalog(spark, base))
