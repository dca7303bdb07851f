"""What became of every station that a request named."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.text import requested_task

DELIVERED, REJECTED, UNRESOLVED = "delivered", "rejected", "unresolved"
PERIOD_NOT_COVERED, NO_VALUES = "period_not_covered", "no_values"


class Ingest(Protocol):
    """The results of an ingest that tell what it stored and what it left out."""

    index: DataFrame
    blocks: DataFrame
    coverage: DataFrame
    resolved: DataFrame
    targets: DataFrame


def station_outcomes(payloads: DataFrame, stations: DataFrame, temperature: Ingest, precipitation: Ingest) -> DataFrame:
    """One row per answered request and station: ``task, id, n_rows, n_values, outcome``.

    A request's reports are its own and their re-downloads. The outcome is the first that applies: ``delivered`` (there
    is a value), ``rejected`` (every report was rejected whole), ``unresolved`` (no report's station table gave the
    station), ``period_not_covered`` (a table under the station's name misses the requested period), ``no_values``.
    All facts come from the ingests' summaries per file and block; measurement rows are not read again.
    """
    ingests = (temperature, precipitation)

    def all_of(pick) -> DataFrame:
        return pick(ingests[0]).unionByName(pick(ingests[1]))

    # A report answers the request of its own task, and that of its task without the re-download mark.
    files = temperature.index.select("file_name", F.col("task").alias("_report")).join(
        all_of(lambda t: t.index.where(F.col("reject_reason").isNotNull()).select("file_name", F.lit(True).alias("_bad"))).distinct(),
        "file_name",
        "left",
    )
    task = F.explode(F.array_distinct(F.array("_report", requested_task(F.col("_report"))))).alias("task")
    answers = files.select("_report", task, F.coalesce("_bad", F.lit(False)).alias("_bad"))
    answered = answers.groupBy("task").agg(F.min("_bad").alias("_all_bad"))
    links = answers.select("task", "_report").distinct()

    sizes = ("n_rows", "n_values")
    stored = all_of(
        lambda t: t.targets.join(t.blocks.select("task", "block", *sizes), ["task", "block"]).select("task", "id", *sizes)
    )
    stored = stored.withColumnRenamed("task", "_report").join(links, "_report")
    stored = stored.groupBy("task", "id").agg(*(F.sum(n).alias(n) for n in sizes))
    resolved = temperature.resolved.select(F.col("task").alias("_report"), "id").join(links, "_report")
    resolved = resolved.select("task", "id", F.lit(True).alias("_resolved")).distinct()
    missed = all_of(lambda t: t.coverage.where(~F.col("kept")).select(F.col("task").alias("_report"), "name"))
    missed = missed.join(links, "_report").select("task", "name", F.lit(True).alias("_missed")).distinct()

    asked = payloads.select("task", F.explode(F.array_distinct("station")).alias("id")).where(F.col("id").isNotNull())
    found = (
        asked.join(answered, "task")
        .join(stations.select("id", "name"), "id", "left")
        .join(stored, ["task", "id"], "left")
        .join(resolved, ["task", "id"], "left")
        .join(missed, ["task", "name"], "left")
    )
    outcome = (
        F.when(F.col("n_values") > 0, DELIVERED)
        .when(F.col("_all_bad"), REJECTED)
        .when(F.col("_resolved").isNull(), UNRESOLVED)
        .when(F.col("_missed"), PERIOD_NOT_COVERED)
        .otherwise(NO_VALUES)
    )
    return found.select("task", "id", *(F.coalesce(n, F.lit(0)).alias(n) for n in sizes), outcome.alias("outcome"))
