"""Explicit schemas of every table the library reads or writes.

Columns keep the names used throughout the project: ``from`` and ``to`` are inclusive request days,
``v`` is a raw series code, ``task``/``task_id`` is the id the service issues for an accepted request.
"""

from pyspark.sql import types as T

STATION_CATALOG = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("network", T.StringType()),
        T.StructField("lon", T.LongType()),
        T.StructField("lat", T.LongType()),
        T.StructField("height", T.DoubleType()),
        T.StructField("ident", T.StringType()),
    ]
)

SERIES_CATALOG_RAW = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("begin", T.StringType()),
        T.StructField("end", T.StringType()),
    ]
)

SERIES_DECODED = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("v", T.StringType()),
        T.StructField("begin", T.DateType()),
        T.StructField("end", T.DateType()),
        T.StructField("agg_code", T.IntegerType()),
        T.StructField("agg_period", T.IntegerType()),
        T.StructField("L1", T.StringType()),
        T.StructField("L2", T.StringType()),
        T.StructField("L3", T.StringType()),
        T.StructField("L4", T.StringType()),
        T.StructField("variable", T.StringType()),
    ]
)

QUEUE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("v", T.StringType()),
        T.StructField("from", T.DateType()),
        T.StructField("to", T.DateType()),
        T.StructField("count", T.LongType()),
        T.StructField("timeline_section", T.IntegerType()),
        T.StructField("agg_period", T.IntegerType()),
    ]
)

REQUEST_LEDGER = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("v", T.StringType()),
        T.StructField("from", T.DateType()),
        T.StructField("to", T.DateType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("timeline_section", T.IntegerType()),
        T.StructField("agg_period", T.IntegerType()),
        T.StructField("task_id", T.StringType()),
    ]
)

TASK_PAYLOADS = T.StructType(
    [
        T.StructField("task", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("begin_datetime", T.StringType()),
        T.StructField("end_datetime", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("station", T.ArrayType(T.StringType())),
        T.StructField("fmt", T.StringType()),
        T.StructField("request_time", T.StringType()),
    ]
)

TASK_NOTES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

LEGACY_REGISTRY = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("doc", T.StringType()),
    ]
)

REPORT_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

OBSERVATIONS = T.StructType(
    [
        T.StructField("start", T.TimestampType()),
        T.StructField("stop", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("variable", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("task", T.StringType()),
    ]
)

INGEST_REJECTS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("block", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)

TABLES = {
    "station_catalog": STATION_CATALOG,
    "series_catalog": SERIES_CATALOG_RAW,
    "request_ledger": REQUEST_LEDGER,
    "task_payloads": TASK_PAYLOADS,
    "task_notes": TASK_NOTES,
    "legacy_registry": LEGACY_REGISTRY,
    "report_files": REPORT_FILES,
    "obs_archive": OBSERVATIONS,
}
