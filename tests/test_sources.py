"""Round trips through the tool's own file formats: rows written as files read back equal the tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from stationflow import schemas
from stationflow.operators import ledger
from stationflow.sources import files
from stationflow.sources.tables import read_task_payloads


def test_payload_registry_round_trip(spark, data_dir):
    table = read_task_payloads(spark, f"{data_dir}/sf0.01")
    rows = table.collect()
    doc = {}
    for r in rows:
        variable = json.loads(r["variable"]) if r["variable"].startswith("[") else r["variable"]
        doc[r["task"]] = {"email": r["email"], "begin_datetime": r["begin_datetime"], "end_datetime": r["end_datetime"],
                          "variable": variable, "station": r["station"], "fmt": r["fmt"], "request_time": r["request_time"]}
    path = os.path.join(tempfile.mkdtemp(prefix="payloads-"), "payloads.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(doc, fh)
    read = files.read_payload_json(spark, path)
    assert read.columns == table.columns
    got = {r["task"]: r for r in ledger.normalise_payloads(read).collect()}
    want = {r["task"]: r for r in ledger.normalise_payloads(table).collect()}
    assert got == want


def test_legacy_registry_and_notes_files(spark):
    folder = tempfile.mkdtemp(prefix="tool-")
    with open(os.path.join(folder, "requests.json"), "w", encoding="utf-8") as fh:
        json.dump({"S1": {"2": {"0": "t1", "1": None, "2": ""}}, "S2": {"3": {"4": "t2"}}}, fh)
    rows = sorted(tuple(r) for r in ledger.flatten_legacy_registry(
        files.read_legacy_registry_json(spark, os.path.join(folder, "requests.json"))).collect())
    assert rows == [("S1", 2, 0, "t1"), ("S2", 3, 4, "t2")]
    assert files.read_legacy_registry_json(spark, os.path.join(folder, "missing.json")).count() == 0
    os.makedirs(os.path.join(folder, "notes", "invalid"))
    # Made-up log and list lines.
    with open(os.path.join(folder, "notes", "log_richieste.txt"), "w", encoding="utf-8") as fh:
        fh.write("x\r\nErrore nella richiesta #ab-1: no\r\n")
    with open(os.path.join(folder, "notes", "invalid", "manuale.txt"), "w", encoding="utf-8") as fh:
        fh.write("task\n t2 \n")
    notes = files.read_notes_dir(spark, os.path.join(folder, "notes"))
    assert sorted(r["file"] for r in notes.collect())[0] == "invalid/manuale.txt"
    assert sorted(tuple(r) for r in ledger.invalid_task_registry(notes).collect()) == [("ab-1", "log"), ("t2", "list")]


def test_ledger_csv_binds_by_name(spark):
    folder = tempfile.mkdtemp(prefix="ledger-")
    path = os.path.join(folder, "requests.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("name,id,v,from,to,count,timeline_section,agg_period,task_id\n")
        fh.write('"Alfa, Nord",S1,"2,0,86400/103,2000,-,-/B12101",2020-01-01,2020-01-10,10,0,86400,t1\n')
    rows = files.read_ledger_csv(spark, path).collect()
    assert rows[0]["name"] == "Alfa, Nord" and rows[0]["from"] == dt.date(2020, 1, 1) and rows[0]["count"] == 10
    assert files.read_ledger_csv(spark, os.path.join(folder, "none.csv")).schema == schemas.REQUEST_LEDGER


def test_report_dir_reads_whole_files(spark):
    from tests.test_reports import REPORT

    folder = tempfile.mkdtemp(prefix="reports-")
    for name in ("report-t1.csv", "report-t1 (1).csv"):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(REPORT.replace("\n", "\r\n"))
    got = {r["file_name"]: r["content"] for r in files.read_report_dir(spark, folder).collect()}
    assert set(got) == {"report-t1.csv", "report-t1 (1).csv"} and got["report-t1.csv"] == REPORT.replace("\n", "\r\n")


def test_station_csv_round_trip(spark):
    from stationflow.plans.ingest_jobs import read_station_csv, write_station_csv

    rows = [("S1", " Alfa, \"Nord\" ", "n1", 1, 2, 3.5, None, "t1"), ("S2", "", "n2", 3, 4, None, "x", "t2")]
    df = spark.createDataFrame(rows, "id string, name string, network string, lon long, lat long, elevation double, ident string, task string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "stations")
    write_station_csv(df, path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    back = {r["id"]: tuple(r) for r in read_station_csv(spark, path).collect()}
    assert back["S1"] == rows[0]


def test_station_csv_keeps_empty_texts_nulls_and_line_breaks(spark):
    from stationflow.plans.ingest_jobs import read_station_csv, write_station_csv
    from stationflow.session import scratch_path

    rows = [("1", "", "n", 1, 2, 3.5, "a\nb", "t"), ("2", None, 'q"x, y', None, 2, None, "", "t"), ("3", " z ", "n", 1, 2, 0.0, None, "t")]
    schema = "id string, name string, network string, lon long, lat long, elevation double, ident string, task string"
    path = scratch_path(spark, "stations")
    write_station_csv(spark.createDataFrame(rows, schema), path)
    assert sorted(tuple(r) for r in read_station_csv(spark, path).collect()) == rows


def test_json_catalogues_keep_their_texts(spark):
    folder = tempfile.mkdtemp(prefix="catalogues-")
    stations, series = os.path.join(folder, "stations.json"), os.path.join(folder, "series.json")
    with open(stations, "w", encoding="utf-8") as fh:  # made up for the test, in an order and layout of its own
        fh.write('[{"name": "\\tForl\u00ec\u00a0 ", "id": "1", "lat": 44000001, "lon": 12000001, "network": "n", "more": [1]},\n\n{"id": "2", "name": null}]')
    with open(series, "w", encoding="utf-8") as fh:
        fh.write('[{"end": "2020-01-01T00:00:00", "variable": "2,0,900/1,-,-,-/B12101", "station": "1"}]')
    got = sorted(tuple(r) for r in files.read_station_json(spark, stations).collect())
    assert got == [("1", "\tForl\u00ec\u00a0 ", "n", 12000001, 44000001, None, None), ("2", None, None, None, None, None, None)]
    (row,) = files.read_series_json(spark, series).collect()
    assert row.asDict() == {"station": "1", "v": "2,0,900/1,-,-,-/B12101", "begin": None, "end": "2020-01-01T00:00:00"}
