"""An observation store whose readers see one complete state, while its many small files are merged.

A state is a list of Parquet files, itself a small table below ``states``. Writers add files, draft a new list and then
rename it, so readers change from one complete state to the next in one step, and a writer that stops midway changes
nothing. The storage must rename folders in one step, as HDFS and local disks do. Files of earlier states stay, so queries that read them run on.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.sources.paths import finished_numbers, rename_once

#: Bytes of a merged file, about.
TARGET = 128 << 20
COLUMNS = [field.name for field in schemas.OBSERVATIONS.fields]


def current_files(spark: SparkSession, store: str) -> list[str]:
    """The files of the newest complete state."""
    numbers = finished_numbers(spark, f"{store}/states")
    return [row["path"] for row in spark.read.parquet(f"{store}/states/{max(numbers)}").collect()] if numbers else []


def read_files(spark: SparkSession, files: list[str]) -> DataFrame:
    reader = spark.read.schema(schemas.OBSERVATIONS)
    return reader.parquet(*files) if files else spark.createDataFrame([], schemas.OBSERVATIONS)


def read_current(spark: SparkSession, store: str) -> DataFrame:
    """All observations of the newest state; later changes of the store do not affect the returned table."""
    return read_files(spark, current_files(spark, store))


def sizes_of(spark: SparkSession, folders: list[str]) -> dict[str, int]:
    """The bytes of all Parquet files in ``folders``; nothing is read but their listing."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folders)
    return {row["path"]: row["length"] for row in listed.select("path", "length").collect()}


def _publish(spark: SparkSession, store: str, kept: list[str], rows: list[DataFrame]) -> None:
    """Write ``rows`` to new files and publish them with the ``kept`` ones as the next state.

    If another writer publishes first, this fails and changes nothing.
    """
    number = max(finished_numbers(spark, f"{store}/states"), default=0) + 1
    folders = [f"{store}/files/{uuid.uuid4().hex}" for _ in rows]
    for part, folder in zip(rows, folders):
        part.select(COLUMNS).write.parquet(folder)
    files = kept + (list(sizes_of(spark, folders)) if folders else [])
    draft = f"{store}/drafts/{uuid.uuid4().hex}"
    spark.createDataFrame([(f,) for f in files], "path string").coalesce(1).write.parquet(draft)
    rename_once(spark, draft, f"{store}/states/{number}")


def replace_tasks(spark: SparkSession, store: str, obs: DataFrame, refreshed: DataFrame) -> None:
    """Replace the rows of every task in ``refreshed`` by those in ``obs``; only files with such a task are rewritten."""
    files, tasks = current_files(spark, store), refreshed.select("task").distinct()
    held = read_files(spark, files).withColumn("_file", F.col("_metadata.file_path")) if files else None
    touched = [] if held is None else [r[0] for r in held.join(tasks, "task", "left_semi").select("_file").distinct().collect()]
    others = read_files(spark, touched).join(tasks, "task", "left_anti")
    _publish(spark, store, [f for f in files if f not in set(touched)], [others, obs] if touched else [obs])


def compact(spark: SparkSession, store: str, target: int = TARGET) -> None:
    """Merge files below half of ``target`` bytes, whatever their task, into files of about ``target``.

    Merged files hold neighbouring tasks, so that reading one task skips most of them.
    """
    files = current_files(spark, store)
    sizes = sizes_of(spark, sorted({f.rsplit("/", 1)[0] for f in files})) if files else {}
    small = [f for f in files if 2 * sizes[f] < target]
    merged = math.ceil(sum(sizes[f] for f in small) / target)
    if len(small) <= merged:
        return
    rows = read_files(spark, small).repartitionByRange(merged, "task", "id", "start").sortWithinPartitions("task", "id", "start")
    _publish(spark, store, [f for f in files if 2 * sizes[f] >= target], [rows])
