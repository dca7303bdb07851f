"""Alerts for requests that no report answers in time.

Requests and reports are two streams that meet in a state per task. A request waits there until its report arrives or
its time is up; then it is forgotten, so the state holds the open requests of about a week, however long the stream
runs. Time is that of the events: the watermark moves it on, and an alert is raised as soon as it passes the deadline.
Alerts go to a file sink with a checkpoint, so each is written once, also if the query is stopped and started again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stationflow.functions.dates import local_clock_instant
from stationflow.functions.text import requested_task, task_from_file_name

SECOND = 1_000_000
#: Hours until a request without a report is overdue.
PATIENCE = 168
#: Days for which a report is remembered whose request has not been seen.
REMEMBERED = 30
#: How far events may be out of order.
DELAY = 1


def request_events(payloads: DataFrame, zone: str) -> DataFrame:
    """Requests as events; their times were written from a clock in ``zone``."""
    asked = local_clock_instant(F.col("request_time"), zone)
    return payloads.select("task", asked.alias("at"), F.lit(True).alias("asks")).where("at is not null and task is not null")


def answered_tasks(task: F.Column) -> F.Column:
    """The tasks that a report's or stored row's task answers: itself, and itself without a re-download mark."""
    return F.explode(F.array_distinct(F.array(task, requested_task(task)))).alias("task")


def report_events(reports: DataFrame) -> DataFrame:
    """Arrived report files as events; what they contain does not matter."""
    named = reports.select(task_from_file_name(F.col("file_name")).alias("_task"), F.col("landed_at").alias("at"))
    return named.where("at is not null").select(answered_tasks(F.col("_task")), "at", F.lit(False).alias("asks"))


def _watch(patience: int) -> Callable:
    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        asked, landed = state.get if state.exists else (None, None)
        if state.hasTimedOut:
            state.remove()
            if asked is not None:
                yield pd.DataFrame({"task": [key[0]], "asked": [asked]})
            return
        for batch in batches:
            for at, asks in zip(batch["micros"].tolist(), batch["asks"].tolist()):
                if asks:
                    asked = at if asked is None else min(asked, at)
                else:
                    landed = at if landed is None else min(landed, at)
        if asked is not None and landed is not None and landed <= asked + patience:
            if state.exists:
                state.remove()
            return
        state.update((asked, landed))
        until = landed + REMEMBERED * 86_400 * SECOND if asked is None else asked + patience
        # The watermark lags behind the events; a timer fires once it is passed.
        state.setTimeoutTimestamp(max(until // 1000 - 1000 * DELAY - 1, state.getCurrentWatermarkMs() + 1))

    return watch


def overdue_alerts(
    payloads: DataFrame, reports: DataFrame, stored: DataFrame, zone: str, patience_hours: int = PATIENCE
) -> DataFrame:
    """A stream of ``task, requested_at, due_at``: requests of the stream ``payloads`` that no file of the stream
    ``reports`` answered within ``patience_hours``.

    Tasks of the table ``stored`` have delivered before and raise none. A report that arrives too late withdraws none.
    """
    events = request_events(payloads, zone).unionByName(report_events(reports)).withWatermark("at", f"{DELAY} seconds")
    alerts = (
        events.withColumn("micros", F.unix_micros("at"))
        .groupBy("task")
        .applyInPandasWithState(
            _watch(patience_hours * 3600 * SECOND),
            "task string, asked long",
            "asked long, landed long",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    due = F.col("asked") + patience_hours * 3600 * SECOND
    alerts = alerts.select("task", F.timestamp_micros("asked").alias("requested_at"), F.timestamp_micros(due).alias("due_at"))
    known = stored.select("task").distinct().select(answered_tasks(F.col("task"))).distinct()
    return alerts.join(known, "task", "left_anti")


def start_alerts(alerts: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start writing alerts below ``path``; with ``available_now`` the query stops after all present events."""
    writer = alerts.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
