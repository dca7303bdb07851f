"""Registry jobs over the request ledger, the payload registry and the tool's notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import ledger as led
from stationflow.sources.tables import (
    read_legacy_registry,
    read_request_ledger,
    read_task_notes,
    read_task_payloads,
)


def extract_task_ids(spark: SparkSession, base: str) -> DataFrame:
    """Task ids the user marked as invalid in the free-text notes."""
    return led.extract_task_ids(read_task_notes(spark, base))


def invalid_task_registry(spark: SparkSession, base: str) -> DataFrame:
    """Failed tasks from the request log and the hand-kept invalid lists."""
    return led.invalid_task_registry(read_task_notes(spark, base))


def valid_ledger(spark: SparkSession, base: str) -> DataFrame:
    return led.valid_requests(read_request_ledger(spark, base), extract_task_ids(spark, base))


def valid_requests(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows of requests not marked invalid."""
    return valid_ledger(spark, base)


def flatten_legacy_registry(spark: SparkSession, base: str) -> DataFrame:
    """The older nested registry as ``(id, agg_code, part, task)`` rows."""
    return led.flatten_legacy_registry(read_legacy_registry(spark, base))


def normalise_payloads(spark: SparkSession, base: str) -> DataFrame:
    """The payload registry with typed windows and series codes as arrays."""
    return led.normalise_payloads(read_task_payloads(spark, base))


def duplicate_requests(spark: SparkSession, base: str) -> DataFrame:
    """Station sections requested under more than one valid task."""
    return led.duplicate_requests(valid_ledger(spark, base))


def ledger_batch_sizes(spark: SparkSession, base: str, max_lines: int = 18000) -> DataFrame:
    """Each sent request's size recomputed from its ledger items, flagged when over the limit."""
    return led.ledger_batch_sizes(read_request_ledger(spark, base), max_lines)


def payload_ledger_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Tasks on which the ledger and the payload registry disagree."""
    return led.payload_ledger_mismatches(read_request_ledger(spark, base), read_task_payloads(spark, base))
