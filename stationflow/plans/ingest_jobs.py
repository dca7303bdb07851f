"""Ingest jobs: report files to resolved stations, observations and rejects, plus their audits.

All report files are handled in one job. Parsing is narrow (one file per row); the joins that follow key on
``task``: block coverage against the payload registry, station resolution against the catalogue, and the
final attachment of station ids to the kept blocks, which is the only shuffle of measurement data.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators import audit, reports, resolve
from stationflow.plans.catalog_jobs import decoded_series
from stationflow.session import scratch_path
from stationflow.sinks.store import read_store, write_task_partitions
from stationflow.sources.tables import (
    read_report_files,
    read_request_ledger,
    read_station_catalog,
    read_task_payloads,
)


@dataclass
class ReportTables:
    """Every intermediate of the ingest.

    ``structure`` is the full parse; ``index`` is its small per-file summary, checkpointed once, from
    which blocks, station rows, bounds, coverage, resolution and rejects derive. Only ``observations``
    reads the full parse again. ``few`` says that the tables are those of a few files.
    """

    structure: DataFrame
    index: DataFrame
    blocks: DataFrame
    listed: DataFrame
    bounds: DataFrame
    coverage: DataFrame
    resolved: DataFrame
    rejects: DataFrame
    targets: DataFrame
    observations: DataFrame
    few: bool = False


def build_report_tables(reports_df: DataFrame, stations: DataFrame, payloads: DataFrame, few: bool = False) -> ReportTables:
    """The ingest's tables over ``reports_df`` (``file_name, content``).

    The full parse is never kept: it outgrows memory. Only its small index is; jobs that write observations
    parse the files again. With ``few`` files, only those payloads and stations are looked at that the files name, so
    that a batch's cost does not follow the size of the registries.
    """
    structure = reports.report_structure(reports_df)
    index = reports.file_index(structure).checkpoint(eager=True)
    blocks = reports.report_blocks(index)
    listed = reports.station_rows(blocks)
    if few:
        payloads = payloads.join(F.broadcast(index.select("task").distinct()), "task", "left_semi")
        stations = stations.join(F.broadcast(listed.select("network", "name").distinct()), ["network", "name"], "left_semi")
    bounds = reports.block_bounds(blocks)
    coverage = reports.covered_blocks(bounds, payloads)
    resolved = resolve.resolve_stations(listed, stations, payloads)
    rejects = reports.ingest_rejects(index, blocks, coverage)
    return with_resolution(ReportTables(structure, index, blocks, listed, bounds, coverage, resolved, rejects, None, None, few))


def with_resolution(tables: ReportTables, resolved: DataFrame | None = None) -> ReportTables:
    """``tables`` with ``targets`` (the ``task, block, id`` each kept block is stored under) and
    ``observations`` derived from ``resolved`` (by default the tables' own resolution)."""
    resolved = tables.resolved if resolved is None else resolved
    kept = tables.coverage.where("kept").select("task", "block", "name")
    targets = kept.join(resolved.select("task", "name", "id"), ["task", "name"], "inner").select("task", "block", "id")
    rows = reports.labelled_blocks(reports.report_blocks(tables.structure)).select("task", "block", "variable", "rows")
    # Else Spark may take a few files' measurements for the smaller side and send them through the driver.
    beside = F.broadcast(targets) if tables.few else targets
    observations = (
        rows.join(beside, ["task", "block"], "inner")
        .select("task", "variable", "id", F.explode("rows").alias("r"))
        .select("r.start", "r.stop", "r.value", "variable", "id", "task")
    )
    return replace(tables, resolved=resolved, targets=targets, observations=observations)


def tasks_with_rows(tables: ReportTables) -> DataFrame:
    """Tasks whose kept blocks hold at least one row, from the block index alone."""
    filled = tables.bounds.where(F.col("n_rows") > 0).select("task", "block")
    return tables.targets.join(filled, ["task", "block"]).select("task").distinct()


def report_tables(spark: SparkSession, base: str) -> ReportTables:
    return build_report_tables(
        read_report_files(spark, base), read_station_catalog(spark, base), read_task_payloads(spark, base)
    )


def refreshed_tasks(tables: ReportTables) -> DataFrame:
    """Tasks of report files not rejected whole: their stored rows are replaced."""
    return tables.index.where(F.col("reject_reason").isNull()).select("task").distinct()


@dataclass
class IngestOutput:
    observations: DataFrame
    rejects: DataFrame
    resolved: DataFrame
    repeated_names: DataFrame


def run_ingest(spark: SparkSession, tables: ReportTables, store_path: str, out_path: str) -> IngestOutput:
    """Write the ingest's outputs: observations into the task-partitioned store at ``store_path`` (each
    refreshed task replaced, also when it now has no rows), and rejects, resolved stations and the
    repeated-name warnings below ``out_path``."""
    tables.rejects.write.mode("errorifexists").parquet(f"{out_path}/rejects")
    tables.resolved.write.mode("errorifexists").parquet(f"{out_path}/resolved")
    resolve.duplicate_name_tasks(tables.listed).write.mode("errorifexists").parquet(f"{out_path}/repeated_names")
    tables = with_resolution(tables, spark.read.parquet(f"{out_path}/resolved"))
    write_task_partitions(spark, tables.observations, refreshed_tasks(tables), store_path, tasks_with_rows(tables))
    return IngestOutput(
        observations=read_store(spark, store_path),
        rejects=spark.read.schema(schemas.INGEST_REJECTS).parquet(f"{out_path}/rejects"),
        resolved=spark.read.parquet(f"{out_path}/resolved"),
        repeated_names=spark.read.parquet(f"{out_path}/repeated_names"),
    )


def segment_reports(spark: SparkSession, base: str) -> DataFrame:
    """Every report cut into blocks with their roles."""
    index = reports.file_index(reports.report_structure(read_report_files(spark, base)))
    return reports.segment_reports(reports.report_blocks(index))


def parse_station_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Station tables of the reports as typed rows."""
    return report_tables(spark, base).listed


def parse_measurement_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Measurement tables of the reports as labelled, UTC-timed rows."""
    return reports.measurement_rows(reports.report_blocks(reports.report_structure(read_report_files(spark, base))))


def filter_covered_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Each labelled block's bounds checked against its task's payload window."""
    return report_tables(spark, base).coverage.select(
        "task", "block", "name", "variable", "n_rows", "first_start", "last_stop", "kept"
    )


def duplicate_name_tasks(spark: SparkSession, base: str) -> DataFrame:
    """Reports whose station table lists a name more than once."""
    return resolve.duplicate_name_tasks(report_tables(spark, base).listed)


def resolve_report_stations(spark: SparkSession, base: str) -> DataFrame:
    """Report station names resolved to catalogue stations, written as a table and read back."""
    resolved = report_tables(spark, base).resolved
    path = scratch_path(spark, "resolved")
    resolved.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def unresolved_report_stations(spark: SparkSession, base: str) -> DataFrame:
    """Listed report stations that got no catalogue id, with the reason."""
    tables = report_tables(spark, base)
    return resolve.unresolved_stations(tables.listed, tables.resolved)


def ingest_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Report files and blocks the ingest leaves out, with the reason."""
    return report_tables(spark, base).rejects


def rejected_rows_by_reason(spark: SparkSession, base: str) -> DataFrame:
    """Measurement rows the ingest leaves out, per task, report station name, variable and reason."""
    tables = report_tables(spark, base)
    return reports.lost_rows(tables.index, tables.blocks, tables.coverage, tables.targets)


def ingest_reports(spark: SparkSession, base: str) -> DataFrame:
    """The ingest job: every report into the observation store, with rejects and resolved stations."""
    tables = report_tables(spark, base)
    out = scratch_path(spark, "ingest")
    result = run_ingest(spark, tables, f"{out}/observations", out)
    return result.observations


def refresh_store(spark: SparkSession, tables: ReportTables, store_path: str, out_path: str) -> DataFrame:
    """Merge newly ingested reports into the store at ``store_path``: every refreshed task's partition is
    replaced by its re-ingested rows, other tasks stay untouched. The new rows come from the reports, never
    from the store, so the job does not overwrite what it reads."""
    return run_ingest(spark, tables, store_path, out_path).observations


def report_summary(spark: SparkSession, base: str) -> DataFrame:
    """One line per report file: blocks, station rows, ingested rows and registry status."""
    tables = report_tables(spark, base)
    files = read_report_files(spark, base).select("file_name")
    structure = tables.index.select(
        "file_name",
        "task",
        "reject_reason",
        F.size(F.filter("blocks", lambda b: b["role"] == reports.MEASUREMENT)).cast("int").alias("n_measurement_blocks"),
    )
    stations = tables.listed.groupBy("task").agg(F.count(F.lit(1)).alias("n_station_rows"))
    # Each kept block yields its rows once per station id its name resolves to.
    observed = (
        tables.targets.join(tables.bounds.select("task", "block", "n_rows"), ["task", "block"])
        .groupBy("task")
        .agg(F.sum("n_rows").alias("n_observations"))
    )
    paid = read_task_payloads(spark, base).select("task", F.lit(True).alias("has_payload"))
    ledger = read_request_ledger(spark, base).select(F.col("task_id").alias("task")).distinct().withColumn(
        "in_ledger", F.lit(True)
    )
    joined = (
        files.join(structure, "file_name", "left")
        .join(stations, "task", "left")
        .join(observed, "task", "left")
        .join(paid, "task", "left")
        .join(ledger, "task", "left")
    )
    return joined.select(
        "file_name",
        "task",
        F.coalesce("n_measurement_blocks", F.lit(0)).cast("int").alias("n_measurement_blocks"),
        F.when(F.col("reject_reason").isNull(), F.coalesce("n_station_rows", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_station_rows"),
        F.coalesce("n_observations", F.lit(0)).cast("long").alias("n_observations"),
        F.coalesce("has_payload", F.lit(False)).alias("has_payload"),
        F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"),
        "reject_reason",
    )


def export_distinct_stations(spark: SparkSession, base: str) -> DataFrame:
    """Distinct resolved catalogue stations, also written as one CSV with a header."""
    stations = audit.distinct_stations(report_tables(spark, base).resolved).checkpoint()
    write_station_csv(stations, scratch_path(spark, "stations-csv"))
    return stations


def write_station_csv(stations: DataFrame, path: str) -> None:
    """One CSV file with a header; values are neither trimmed nor backslash-escaped.

    The list holds at most one row per catalogue station. ``repartition(1)`` (not ``coalesce(1)``) keeps
    the aggregation that makes it distinct spread over the cluster; only the finished list meets in the
    single writing task.
    """
    (
        stations.repartition(1)
        .sortWithinPartitions("id")
        .write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_station_csv(spark: SparkSession, path: str) -> DataFrame:
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("network", T.StringType()),
            T.StructField("lon", T.LongType()),
            T.StructField("lat", T.LongType()),
            T.StructField("elevation", T.DoubleType()),
            T.StructField("ident", T.StringType()),
            T.StructField("task", T.StringType()),
        ]
    )
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("nullValue", "\x00")  # only a field without quotes is null; "" is an empty text
        .csv(path)
    )


def orphan_tasks(spark: SparkSession, base: str) -> DataFrame:
    """Ingested tasks with no stored request payload."""
    return audit.orphan_tasks(report_tables(spark, base).resolved, read_task_payloads(spark, base))


def inspect_task_stations(spark: SparkSession, base: str) -> DataFrame:
    """Each task's resolved stations with every catalogue series they offer."""
    return audit.inspect_task_stations(report_tables(spark, base).resolved, decoded_series(spark, base))

