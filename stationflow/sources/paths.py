"""File-system checks through Hadoop, so they work on any storage Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (a file, a folder or a glob) matches anything."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if any(ch in path for ch in "*?[{"):
        found = fs.globStatus(hpath)
        return found is not None and len(found) > 0
    return fs.exists(hpath)


def finished_numbers(spark: SparkSession, path: str) -> list[int]:
    """The numbered folders below ``path`` whose Spark write has finished."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(status.getPath().getParent().getName()) for status in found or [])


def rename_once(spark: SparkSession, source: str, target: str) -> None:
    """Give the folder ``source`` the name ``target``, in one step; fails if that name is taken."""
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    here, there = fs.Path(source), fs.Path(target)
    here.getFileSystem(conf).mkdirs(there.getParent())
    options = spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 0)
    fs.FileContext.getFileContext(here.toUri(), conf).rename(here, there, options)
