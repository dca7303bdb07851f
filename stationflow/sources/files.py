"""Readers for the request tool's own files: raw report CSV files and the JSON catalogues.

Raw reports are read whole, one row per file, with the file name from the scan's metadata; the task is
derived from that name as for the report table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.text import decoded_file_name

from stationflow import schemas


def read_report_dir(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Every report file below ``path`` as ``file_name, landed_at, content`` (``landed_at`` is the file's
    modification time)."""
    raw = spark.read.option("pathGlobFilter", glob).text(path, wholetext=True)
    return raw.select(
        decoded_file_name(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("content"),
    )


def read_station_json(spark: SparkSession, path: str) -> DataFrame:
    """The station catalogue as the service lists it: a JSON array of station objects."""
    return spark.read.schema(schemas.STATION_CATALOG).option("multiLine", True).json(path)


def read_series_json(spark: SparkSession, path: str) -> DataFrame:
    """The series catalogue as the service lists it, with its code column renamed to ``v``."""
    return (
        spark.read.schema(schemas.SERIES_CATALOG_RAW).option("multiLine", True).json(path).withColumnRenamed("variable", "v")
    )


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """The sent-request CSV ledger: read as text by header, then typed by column name (the file's column
    order need not match the schema). A missing file reads as an empty ledger."""
    from stationflow.sources.paths import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.REQUEST_LEDGER)
    raw = spark.read.option("header", True).option("escape", '"').csv(path)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.REQUEST_LEDGER.fields])


# A stored payload as the tool writes it: ``variable`` may be one code or a list of codes.
_PAYLOAD_JSON = (
    "map<string, struct<email: string, begin_datetime: string, end_datetime: string, variable: string, "
    "station: array<string>, fmt: string, request_time: string>>"
)


def read_payload_json(spark: SparkSession, path: str) -> DataFrame:
    """The payload registry file ``{task: payload}`` as one row per task, like the payload table.

    ``variable`` is read as text, so a list of codes arrives as its JSON text; ``normalise_payloads``
    turns either form into an array. A missing file is an error: payloads are required to check coverage.
    """
    doc = spark.read.text(path, wholetext=True)
    entries = doc.select(F.explode(F.from_json("value", _PAYLOAD_JSON)).alias("task", "p"))
    return entries.select("task", *[F.col(f"p.{f.name}").alias(f.name) for f in schemas.TASK_PAYLOADS.fields[1:]])


def read_legacy_registry_json(spark: SparkSession, path: str) -> DataFrame:
    """The older nested registry file ``{station: {agg_code: {section: task}}}`` as ``(id, doc)`` rows, the
    legacy table's shape; a missing file reads as an empty registry."""
    from stationflow.sources.paths import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.LEGACY_REGISTRY)
    doc = spark.read.text(path, wholetext=True)
    stations = doc.select(F.explode(F.from_json("value", "map<string, string>")).alias("id", "doc"))
    return stations.select("id", "doc")


def read_notes_dir(spark: SparkSession, path: str) -> DataFrame:
    """The tool's text files below ``path`` (request log, discarded-task notes, ``invalid/*.txt`` lists) as
    ``(file, line_no, text)`` rows, the notes table's shape. ``file`` is relative to ``path``; a missing
    folder reads as no notes."""
    from stationflow.sources.paths import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.TASK_NOTES)
    raw = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.txt").text(path, wholetext=True)
    root = path.rstrip("/") + "/"
    full = decoded_file_name(F.col("_metadata.file_path"))
    relative = F.regexp_replace(full, r"^.*?" + _escape_regex(root.split("://")[-1].lstrip("/")), "")
    lines = raw.select(relative.alias("file"), F.posexplode(F.split(F.col("value"), r"\r\n|\r|\n")).alias("line_no", "text"))
    return lines.select("file", F.col("line_no").cast("long"), "text")


def _escape_regex(text: str) -> str:
    import re

    return re.escape(text)
