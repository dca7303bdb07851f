"""Audits of the observation store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import audit
from stationflow.plans.catalog_jobs import decoded_series
from stationflow.sources.tables import read_observations, read_report_files, read_request_ledger, read_task_payloads

# The requesting tool stamps payloads with its local clock; the service and its users keep Italian time.
REQUEST_CLOCK_ZONE = "Europe/Rome"
# A report landing more than a week after its request counts as late.
LATE_AFTER_HOURS = 7 * 24


def duplicate_observations(spark: SparkSession, base: str) -> DataFrame:
    """Non-null observations whose station, start and variable are stored more than once."""
    return audit.duplicate_observations(read_observations(spark, base))


def stations_with_data(spark: SparkSession, base: str) -> DataFrame:
    """One example non-null observation per station."""
    return audit.stations_with_data(read_observations(spark, base))


def store_coverage(spark: SparkSession, base: str) -> DataFrame:
    """What the store holds per station and variable."""
    return audit.store_coverage(read_observations(spark, base))


def estimate_vs_received(spark: SparkSession, base: str) -> DataFrame:
    """Estimated lines of each request against the observations stored for its task."""
    return audit.estimate_vs_received(read_request_ledger(spark, base), read_observations(spark, base))


def store_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Uncovered time ranges inside each station and variable's stored span."""
    return audit.store_gaps(read_observations(spark, base))


def late_reports(spark: SparkSession, base: str) -> DataFrame:
    """Each report file's delay after its request, flagging files that landed more than a week later, to
    tune when a missing report is requested again."""
    return audit.report_delays(
        read_report_files(spark, base), read_task_payloads(spark, base), REQUEST_CLOCK_ZONE, LATE_AFTER_HOURS
    )


def series_gaps_vs_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """Per station and series code, the catalogue availability that no delivered request covers yet: what
    is left to request."""
    delivered = audit.delivered_windows(read_observations(spark, base), read_task_payloads(spark, base))
    return audit.series_gaps(decoded_series(spark, base), delivered)


def store_variable_codes(spark: SparkSession, base: str) -> DataFrame:
    """The catalogue series codes behind each stored variable label, per task."""
    return audit.store_variable_codes(
        read_observations(spark, base), read_task_payloads(spark, base), read_request_ledger(spark, base)
    )


def request_turnaround_by_size(spark: SparkSession, base: str) -> DataFrame:
    """Each stored request's delay until its first report against its size (stations and estimated
    lines), to choose batch sizes that the service answers quickly."""
    return audit.request_turnaround(
        read_report_files(spark, base),
        read_task_payloads(spark, base),
        read_request_ledger(spark, base),
        REQUEST_CLOCK_ZONE,
    )
