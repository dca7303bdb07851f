"""Readers for the project's tables and for the files of the request tool."""

from stationflow.sources.tables import (
    read_table,
    read_station_catalog,
    read_series_catalog,
    read_request_ledger,
    read_task_payloads,
    read_task_notes,
    read_legacy_registry,
    read_report_files,
    read_observations,
)
