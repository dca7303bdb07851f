"""Alerts for overdue requests, over made-up requests and reports that arrive in two waves."""

from __future__ import annotations

import datetime as dt

from stationflow import schemas
from stationflow.session import scratch_path
from stationflow.streaming.overdue import overdue_alerts, start_alerts


def test_each_alert_is_raised_once_around_a_restart(spark):
    root = scratch_path(spark, "overdue")

    def arrive(requests: dict, reports: dict) -> None:
        rows = [(t, "a@example.invalid", "", "", "v", [], "csv", at) for t, at in requests.items()]
        spark.createDataFrame(rows, schemas.TASK_PAYLOADS).coalesce(1).write.mode("append").parquet(f"{root}/payloads")
        rows = [(f"report-{t}.csv", dt.datetime.fromisoformat(at), "") for t, at in reports.items()]
        spark.createDataFrame(rows, schemas.REPORT_FILES).coalesce(1).write.mode("append").parquet(f"{root}/reports")

    def run() -> list:
        streams = (
            spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/{name}")
            for name, schema in (("payloads", schemas.TASK_PAYLOADS), ("reports", schemas.REPORT_FILES))
        )
        stored = spark.createDataFrame([("stored (2)",), (None,)], "task string")
        start_alerts(overdue_alerts(*streams, stored, "Europe/Rome"), f"{root}/alerts", f"{root}/checkpoint").awaitTermination()
        return sorted((r["task"], str(r["due_at"])) for r in spark.read.parquet(f"{root}/alerts").collect())

    # Requests at noon in Rome are due at 11:00 UTC in winter and 10:00 in summer, seven days later.
    january = {t: "2025-01-01T12:00:00Z" for t in ("silent", "answered", "again", "late", "stored", "just")}
    arrive(january, {"answered": "2025-01-02", "again (1)": "2025-01-03", "just": "2025-01-08T11:00:00", "other": "2025-01-08T12:00:00"})
    first = run()
    assert first == [("late", "2025-01-08 11:00:00"), ("silent", "2025-01-08 11:00:00")]
    arrive({"summer": "2025-07-01T12:00:00Z", "open": "2025-07-08T12:00:01Z"}, {"late": "2025-02-01", "last": "2025-07-08T10:00:00"})
    assert run() == [*first, ("summer", "2025-07-08 10:00:00")]
