"""Precipitation: its reports into the store, monthly totals, and what became of every requested station.

The headers of precipitation tables name no kind of value, so a table counts as precipitation if its report's request
asked for nothing else. Reports are parsed, checked and resolved as in the temperature ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.codes import MAXIMUM, MINIMUM, PRECIPITATION, decode_code
from stationflow.functions.text import requested_task, task_from_file_name
from stationflow.operators import observations, outcomes, reports, resolve
from stationflow.operators.ledger import payload_codes
from stationflow.plans import ingest_jobs
from stationflow.plans.ingest_jobs import ReportTables, with_resolution
from stationflow.plans.observation_jobs import STATION_ZONE
from stationflow.session import scratch_path
from stationflow.sinks.store import merge_task_variables, read_store
from stationflow.sources.tables import (
    read_report_files,
    read_request_ledger,
    read_station_catalog,
    read_task_payloads,
)


def precipitation_tasks(payloads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Tasks (``task``) whose codes, temperature extremes aside, all ask for precipitation."""
    asked = payloads.select("task", F.explode(payload_codes("variable")).alias("v")).union(ledger.select("task_id", "v"))
    fields = decode_code(F.col("v"))
    codes = asked.select("task", fields["agg_code"].alias("_kind"), fields["variable"].alias("_variable"))
    others = codes.where(~F.coalesce(F.col("_kind").isin(MAXIMUM, MINIMUM), F.lit(False)))
    only = F.min(F.coalesce(F.col("_variable") == PRECIPITATION, F.lit(False)))
    return others.groupBy("task").agg(only.alias("_only")).where("_only").select("task")


def precipitation_tables(files: DataFrame, stations: DataFrame, payloads: DataFrame, ledger: DataFrame) -> ReportTables:
    """The ingest's tables over the precipitation blocks of ``files``."""
    asked = precipitation_tasks(payloads, ledger).withColumnRenamed("task", "_asked")
    answered = files.join(asked, requested_task(task_from_file_name(F.col("file_name"))) == F.col("_asked"), "left_semi")
    structure = reports.report_structure(answered, other=PRECIPITATION)
    index = reports.file_index(structure).checkpoint()
    blocks = reports.report_blocks(index)
    blocks = blocks.where((F.col("role") != reports.MEASUREMENT) | (F.col("variable") == PRECIPITATION))
    listed = reports.station_rows(blocks)
    bounds = reports.block_bounds(blocks)
    coverage = reports.covered_blocks(bounds, payloads)
    resolved = resolve.resolve_stations(listed, stations, payloads)
    rejects = reports.ingest_rejects(index, blocks, coverage)
    return with_resolution(ReportTables(structure, index, blocks, listed, bounds, coverage, resolved, rejects, None, None))


def _tables(spark: SparkSession, base: str) -> ReportTables:
    return precipitation_tables(
        read_report_files(spark, base),
        read_station_catalog(spark, base),
        read_task_payloads(spark, base),
        read_request_ledger(spark, base),
    )


def add_precipitation(spark: SparkSession, tables: ReportTables, store_path: str, out_path: str) -> DataFrame:
    """Merge precipitation into the store at ``store_path``, and write the rejected files and blocks below ``out_path``.

    A task's temperatures stay. The temperature ingest replaces whole tasks, so this job follows it. Returns the store's
    precipitation.
    """
    tables.rejects.write.mode("errorifexists").parquet(f"{out_path}/rejects")
    refreshed = ingest_jobs.refreshed_tasks(tables)
    merge_task_variables(spark, tables.observations, refreshed, [PRECIPITATION], store_path, f"{out_path}/kept")
    return read_store(spark, store_path).where(F.col("variable") == PRECIPITATION)


def ingest_precipitation_reports(spark: SparkSession, base: str) -> DataFrame:
    """Both ingests, one after the other, into one store; returns its precipitation."""
    out = scratch_path(spark, "ingest")
    store = f"{out}/observations"
    ingest_jobs.run_ingest(spark, ingest_jobs.report_tables(spark, base), store, f"{out}/temperature")
    return add_precipitation(spark, _tables(spark, base), store, f"{out}/precipitation")


def monthly_precipitation(spark: SparkSession, base: str) -> DataFrame:
    """Each station's precipitation per month, with its wet days and its wettest day."""
    clean = observations.consolidate(_tables(spark, base).observations, read_task_payloads(spark, base))
    return observations.monthly_totals(clean, STATION_ZONE)


def requested_station_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """For each request with a report, which of its stations came back with values, and why the others did not."""
    payloads, stations = read_task_payloads(spark, base), read_station_catalog(spark, base)
    return outcomes.station_outcomes(payloads, stations, ingest_jobs.report_tables(spark, base), _tables(spark, base))
