"""Readers for the project's Parquet tables, each with its explicit schema.

A table folder holds one ``<table>.parquet`` entry per table (a file or a folder of fragments).
Optional registries (ledger, notes, legacy registry) read as typed empty frames when missing, because a
missing registry means nothing was recorded yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow import schemas
from stationflow.sources.paths import path_exists


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def empty_frame(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, base: str, name: str, optional: bool = False) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its fixed schema (columns bind by name)."""
    schema = schemas.TABLES[name]
    path = table_path(base, name)
    if optional and not path_exists(spark, path):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(path)


def read_station_catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "station_catalog")


def read_series_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The raw series catalogue; its code column is renamed from ``variable`` to ``v``."""
    return read_table(spark, base, "series_catalog").withColumnRenamed("variable", "v")


def read_request_ledger(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "request_ledger", optional=True)


def read_task_payloads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "task_payloads", optional=True)


def read_task_notes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "task_notes", optional=True)


def read_legacy_registry(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "legacy_registry", optional=True)


def read_report_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "report_files")


def read_observations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "obs_archive")
