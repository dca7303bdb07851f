"""Catalogue look-ups, audits and the recording of accepted requests, each with hand-worked rows made up here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators import audit, catalog, ledger
from stationflow.plans import ingest_jobs, planning_jobs
from stationflow.session import scratch_path

D = dt.date(2020, 1, 1)
STATION = "id string, name string, network string, lon long, lat long, height double, ident string, task string"


def rows_of(df, *columns) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def decoded(spark, codes):
    rows = [(station, code, "1990-01-01T00:00:00", end) for station, code, end in codes]
    return catalog.decode_series(spark.createDataFrame(rows, "station string, v string, begin string, end string"))


HIGH, LOW, TEMPERATURE = "2,0,{}/103,2000,-,-/B12101", "3,0,{}/103,2000,-,-/B12101", "B12101"


def test_coarsest_extremes_and_their_stations(spark):
    series = decoded(
        spark,
        [
            ("a", HIGH.format(3600), "2020-01-01"),
            ("a", HIGH.format(86400), "2021-01-01"),
            ("a", HIGH.format(86400), "2020-01-01"),  # as coarse: the one that ends first
            ("a", HIGH.format(86400), "2020-01-01"),
            ("a", LOW.format(900), "2020-01-01"),
            ("a", "1,0,86400/1,-,-,-/B13011", "2020-01-01"),  # neither temperature nor an extreme
            ("b", HIGH.format(86400), None),
            ("b", "2,0,86400/1,-,-,-/B13011", "2020-01-01"),
            (None, "broken", "2020-01-01"),
        ],
    )
    assert catalog.filter_extremes(series, TEMPERATURE).count() == 6
    coarse = [("a", 2, 86400, D), ("a", 3, 900, D), ("b", 2, 86400, None)]
    assert rows_of(catalog.coarsest_extremes(series, TEMPERATURE), "station", "agg_code", "agg_period", "end") == coarse
    stations = spark.createDataFrame([("a", None, "n", 1, 2, None, None), ("c", "C", "n", 1, 2, None, None)], schemas.STATION_CATALOG)
    assert rows_of(catalog.station_extremes(stations, series, TEMPERATURE), "id", "name", "agg_code") == [("a", None, 2), ("a", None, 3)]


def test_resolved_stations_in_the_audits(spark):
    resolved = spark.createDataFrame(
        [("a", "A2", "n", 1, 2, 5.5, None, "t2"), ("a", "A1", "n", 1, 2, None, None, "t1"), ("a", "A1", "n", 1, 2, None, None, "t1"), ("b", None, "n", 3, 4, 1.0, "x", "T1")],
        STATION,
    )
    assert rows_of(audit.distinct_stations(resolved), "id", "name", "elevation") == [("a", "A1", None), ("b", None, 1.0)]
    payloads = spark.createDataFrame([("t1",), ("t1",), (None,)], "task string")
    assert rows_of(audit.orphan_tasks(resolved, payloads)) == [("T1",), ("t2",)]
    series = decoded(spark, [("a", HIGH.format(900), None), ("a", HIGH.format(900), None), ("c", LOW.format(900), None)])
    shown = rows_of(audit.inspect_task_stations(resolved.where("task != 't2'"), series), "task", "id", "agg_period", "end")
    assert shown == [("t1", "a", 900, None)] * 4  # two equal rows with two equal series


def test_names_and_codes_of_the_catalogue(spark):
    names = [("1", "A", "n"), ("2", "A", "n"), ("3", "a ", "n"), ("4", "A", "m"), ("5", None, "n"), ("6", None, "n"), ("7", "B", "n"), ("8", "B", "m")]
    stations = spark.createDataFrame([(*row, 1, 2, None, None) for row in names], schemas.STATION_CATALOG)
    assert rows_of(catalog.ambiguous_station_names(stations)) == [("n", "A", 2, ["1", "2"])]
    assert rows_of(catalog.station_name_collisions(stations)) == [("a", 4, 2, ["A", "a "], ["1", "2", "3", "4"])]
    series = [("1", HIGH.format(900)), ("9", HIGH.format(900)), ("1", ""), ("9", "2,0/x"), ("9", "2,0/x")]
    raw = spark.createDataFrame([(*row, "", "") for row in series], "station string, v string, begin string, end string")
    rejects = [("1", "", "bad_code"), *[("9", "2,0/x", reason) for reason in ("bad_code", "bad_code", "unknown_station", "unknown_station")]]
    assert rows_of(catalog.catalogue_rejects(stations, raw), "station", "variable", "reason") == sorted([*rejects, ("9", HIGH.format(900), "unknown_station")], key=str)


def test_progress_and_estimates(spark):
    item = lambda section, count, v="v": ("A", "a", v, D, D, count, section, 900)
    queue = spark.createDataFrame([item(0, 5), item(1, 7), item(1, 7), item(2, 9), item(0, 1, "w")], schemas.QUEUE)
    asked = spark.createDataFrame([(*item(0, 5), "t1"), (*item(0, 5), "t2"), (*item(9, 5), "t1")], schemas.REQUEST_LEDGER)
    assert rows_of(ledger.request_progress(queue, asked)) == [("a", "v", 3, 1, 2, 23), ("a", "w", 1, 0, 1, 1)]
    sent = spark.createDataFrame([(*item(0, 5), "t1"), (*item(0, 5), "t1"), (*item(1, 3), "t1"), (*item(0, 0), "t2"), (*item(0, 5), "t3")], schemas.REQUEST_LEDGER)
    stored = spark.createDataFrame([("t1", None)] * 4 + [("t2", 1.0), ("t4", 1.0)], "task string, value double")
    assert rows_of(audit.estimate_vs_received(sent, stored)) == [("t1", 8, 4, 0.5), ("t2", 0, 1, None)]


def test_accepted_batches_enter_ledger_and_payloads(spark):
    root = scratch_path(spark, "accepted")
    keys = "timeline_section int, agg_period int, v string, batch_no int"
    packed = spark.createDataFrame(
        [("A", "a", "v", D, D, 5, 0, 900, 0), (None, "b", "v", D, D, 6, 0, 900, 0), ("A", "a", "v", D, D, 5, 0, 900, 1)],
        "name string, id string, v string, from date, to date, count long, timeline_section int, agg_period int, batch_no int",
    )
    manifest = spark.createDataFrame(
        [(0, 900, "v", n, "B", "E", codes, ids, "csv") for n, codes, ids in [(0, ["v"], ["a", "b"]), (1, ["v", "w"], ["a"])]],
        f"{keys}, begin_datetime string, end_datetime string, variable array<string>, station array<string>, fmt string",
    )
    none = spark.createDataFrame([("kept", "old@example.invalid", "B", "E", "v", None, "csv", "then")], schemas.TASK_PAYLOADS)

    def register(tasks, payloads, number):
        accepted = spark.createDataFrame([(0, 900, "v", n, task) for n, task in tasks], f"{keys}, task_id string")
        args = (payloads, f"{root}/payloads-{number}", f"{root}/ledger", "me@example.invalid", f"time {number}")
        appended = planning_jobs.register_tasks(spark, packed, manifest, accepted, *args)
        return appended, spark.read.parquet(f"{root}/payloads-{number}")

    appended, first = register([(0, "t1")], none, 1)
    assert rows_of(appended, "task_id", "id", "name") == [("t1", "a", "A"), ("t1", "b", None)]
    assert rows_of(first, "task", "variable", "station", "request_time") == [("kept", "v", None, "then"), ("t1", "v", ["a", "b"], "time 1")]
    appended, second = register([(1, "t1"), (0, "t2")], first, 2)  # t1 is replaced, t2 inserted
    assert appended.groupBy("task_id").count().where("count = if(task_id = 't1', 3, 2)").count() == 2
    assert rows_of(second, "task", "variable", "station", "request_time") == [
        ("kept", "v", None, "then"), ("t1", '["v","w"]', ["a"], "time 2"), ("t2", "v", ["a", "b"], "time 2"),
    ]


def test_report_summary(spark):
    base = scratch_path(spark, "tables")
    table = "N,R,C,P,R,I,A,Lo,La,B\nAlfa,n1,C,P,R,IT,5,11,44,B\nAlfa,n2,C,P,R,IT,5,11,44,B\nBeta,n1,C,P,R,IT,5,11,44,B"
    line = "2020-01-01 00:00:00+01:00,2020-01-02 00:00:00+01:00,"
    text = f"Title\n\nBeta\nx,y,minima\n{line}1\n{line}\n\nAlfa\nx,y,massima\n{line}2\n\nBeta\nx,y,rain\n{line}3\n\n{table}\n\nFooter"
    files = [("report-t1.csv", text), ("report-t2.csv", "Title"), ("report-t3.csv", text.replace(f"{line}2", "soon"))]
    written = {
        "report_files": ([(name, dt.datetime(2025, 1, 1), content) for name, content in files], schemas.REPORT_FILES),
        "station_catalog": ([("b", "Beta", "n1", 1, 2, None, None), ("a", "Alfa", "n1", 1, 2, None, None)], schemas.STATION_CATALOG),
        "task_payloads": ([("t2", "", "", "", "v", [], "csv", "")], schemas.TASK_PAYLOADS),
        "request_ledger": ([("A", "a", "v", D, D, 5, 0, 900, "t1")] * 2, schemas.REQUEST_LEDGER),
    }
    for name, (rows, schema) in written.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
    summary = ingest_jobs.report_summary(spark, base).withColumn("reason", F.col("reject_reason")).drop("reject_reason", "file_name")
    assert rows_of(summary) == [
        ("t1", 3, 3, 2, False, True, None),
        ("t2", 0, 0, 0, True, False, "short_file"),
        ("t3", 3, 0, 0, False, False, "bad_value"),
    ]
