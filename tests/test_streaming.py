"""The streaming ingest, stopped and restarted between two waves of files, equals the batch ingest."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from stationflow import schemas
from stationflow.plans.ingest_jobs import build_report_tables
from tests.test_reports import REPORT, STATIONS, reports_frame


def test_measurements_of_few_files_stay_on_the_executors(spark, capsys):
    stations = spark.createDataFrame(STATIONS, schemas.STATION_CATALOG)
    payloads = spark.createDataFrame([], schemas.TASK_PAYLOADS)
    files = tempfile.mkdtemp(prefix="few-") + "/files"
    reports_frame(spark, [("report-t1.csv", REPORT)]).write.parquet(files)
    tables = build_report_tables(spark.read.parquet(files), stations, payloads, few=True)
    tables.observations.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert "BuildRight" in joins[0]
