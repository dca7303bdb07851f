"""Report parsing, resolution and ingest on a small made-up report."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators import reports as R
from stationflow.operators import resolve
from stationflow.plans.ingest_jobs import build_report_tables

# Made-up report: invented title, headers, footer and stations; only 'minima'/'massima' matter.
REPORT = """Title line

Alfa
Inizio,Fine,Temperatura minima
2020-01-01 00:00:00+01:00,2020-01-02 00:00:00+01:00,-1.5
2020-01-02 00:00:00+01:00,2020-01-03 00:00:00+01:00,
2020-01-03 00:00:00+01:00,2020-01-04 00:00:00+01:00,0.5,extra

Beta
Inizio,Fine,Temperatura massima
2020-01-01 00:00:00+01:00,2020-01-02 00:00:00+01:00,7.0

Nome della stazione,Rete di misura,Comune,Provincia,Regione,Nazione,Altezza,Longitudine,Latitudine,Bacino
Alfa,n1,C1,P1,R1,IT,54.0,11.25,44.5,"Basin, upper"
Beta,n1,C2,P1,R1,IT,10.0,11.5,44.25,B2
Gamma,n1,C3,P1,R1,IT,5.0,12.0,44.0,B3
Gamma,n2,C4,P1,R1,IT,7.0,12.25,44.0,B3

Footer line
"""

STATIONS = [
    ("S1", "Alfa", "n1", 11250000, 44500000, 54.9, None),
    ("S2", "Beta", "n1", 11500000, 44250000, 10.9, None),
    ("S3", "Beta", "n1", 11750000, 44250000, 300.0, None),
    ("S4", "Gamma", "n1", 12000000, 44000000, 5.0, None),
    ("S5", "Gamma", "n2", 12250000, 44000000, 7.0, None),
]
LANDED = dt.datetime(2025, 1, 1)


def reports_frame(spark, files):
    return spark.createDataFrame([(name, LANDED, text) for name, text in files], schemas.REPORT_FILES)


def payloads_frame(spark, rows):
    return spark.createDataFrame(
        [(task, "user@example.invalid", b, e, "v", ids, "csv", "2025-01-01T00:00:00Z") for task, ids, b, e in rows],
        schemas.TASK_PAYLOADS,
    )


def tables(spark, files, payload_rows=()):
    stations = spark.createDataFrame(STATIONS, schemas.STATION_CATALOG)
    return build_report_tables(reports_frame(spark, files), stations, payloads_frame(spark, payload_rows))


def test_segments_and_roles(spark):
    t = tables(spark, [("report-t1.csv", REPORT)])
    rows = R.segment_reports(t.blocks).orderBy("block").collect()
    assert [(r["task"], r["block"], r["role"], r["n_lines"], r["first_line"]) for r in rows] == [
        ("t1", 0, "measurement", 5, "Alfa"),
        ("t1", 1, "measurement", 3, "Beta"),
        ("t1", 2, "stations", 5, rows[2]["first_line"]),
        ("t1", 3, "footer", 1, "Footer line"),
    ]


def test_station_rows_keep_quoted_commas(spark):
    listed = tables(spark, [("report-t1.csv", REPORT)]).listed.orderBy("line").collect()
    assert [r["line"] for r in listed] == [1, 2, 3, 4]
    assert listed[0]["bacino"] == "Basin, upper" and listed[0]["elevation"] == 54.0 and listed[0]["lon"] == 11.25


def test_repeated_names_are_flagged(spark):
    t = tables(spark, [("report-t1.csv", REPORT)])
    assert [(r["task"], r["name"], r["n"]) for r in resolve.duplicate_name_tasks(t.listed).collect()] == [("t1", "Gamma", 2)]
    unresolved = {(r["line"], r["reason"]) for r in resolve.unresolved_stations(t.listed, t.resolved).collect()}
    assert unresolved == {(3, "repeated_name"), (4, "repeated_name")}


@pytest.mark.parametrize(
    "payload_ids, expected",
    [(None, {"S1", "S2"}), (["S1", "S3", "S4"], {"S1", "S3"}), (["S1", "S2", "S3"], {"S1", "S2", "S3"})],
)
def test_resolution(spark, payload_ids, expected):
    payload = [] if payload_ids is None else [("t1", payload_ids, "2019-12-31T23:00:00Z", "2020-01-03T00:00:00Z")]
    t = tables(spark, [("report-t1.csv", REPORT)], payload)
    assert {r["id"] for r in t.resolved.collect()} == expected
    assert t.resolved.columns == ["id", "name", "network", "lon", "lat", "height", "ident", "task"]


def utc(*args):
    return dt.datetime(*args)


def test_observations_without_payload(spark):
    obs = tables(spark, [("report-t1.csv", REPORT)]).observations.collect()
    assert sorted((r["start"], r["stop"], r["value"], r["variable"], r["id"], r["task"]) for r in obs) == sorted(
        [
            (utc(2019, 12, 31, 23), utc(2020, 1, 1, 23), -1.5, "T_MIN", "S1", "t1"),
            (utc(2020, 1, 1, 23), utc(2020, 1, 2, 23), None, "T_MIN", "S1", "t1"),
            (utc(2020, 1, 2, 23), utc(2020, 1, 3, 23), 0.5, "T_MIN", "S1", "t1"),
            (utc(2019, 12, 31, 23), utc(2020, 1, 1, 23), 7.0, "T_MAX", "S2", "t1"),
        ],
        key=str,
    )


def test_payload_window_drops_uncovered_blocks(spark):
    payload = [("t1", ["S1", "S2"], "2019-12-31T23:00:00Z", "2020-01-03T00:00:00Z")]
    t = tables(spark, [("report-t1.csv", REPORT)], payload)
    assert sorted(r["value"] for r in t.observations.collect() if r["value"] is not None) == [-1.5, 0.5]
    assert {(r["block"], r["kept"]) for r in t.coverage.collect()} == {(0, True), (1, False)}
    rejects = {(r["block"], r["reason"]) for r in t.rejects.collect()}
    assert rejects == {(1, "period_not_covered")}
    # Without Alfa's third row both blocks fail and the result is empty but typed.
    shorter = REPORT.replace("2020-01-03 00:00:00+01:00,2020-01-04 00:00:00+01:00,0.5,extra\n", "")
    t = tables(spark, [("report-t1.csv", shorter)], payload)
    assert t.observations.count() == 0
    assert t.observations.schema.simpleString() == schemas.OBSERVATIONS.simpleString().replace("struct<", "struct<")


def test_line_ends_blank_lines_and_odd_blocks(spark):
    crlf = REPORT.replace("\n", "\r\n") + "\r\n\r\n"
    lone_cr = REPORT.replace("\n", "\r")
    # A header without a keyword, and a labelled block without rows.
    odd = REPORT.replace("Beta\nInizio,Fine,Temperatura massima\n2020-01-01 00:00:00+01:00,2020-01-02 00:00:00+01:00,7.0",
                         "Beta\nInizio,Fine,Precipitazione\n2020-01-01 00:00:00+01:00,2020-01-02 00:00:00+01:00,7.0\n\nAlfa\nInizio,Fine,minima")
    t = tables(spark, [("report-a.csv", crlf), ("report-b.csv", lone_cr), ("report-c.csv", odd)])
    per_file = {r["task"]: r["n_blocks"] for r in t.index.collect()}
    assert per_file == {"a": 4, "b": 4, "c": 5}
    assert t.observations.where(F.col("task") == "a").count() == 4
    assert t.observations.where(F.col("task") == "b").count() == 4
    rejects = {(r["task"], r["block"], r["reason"]) for r in t.rejects.collect()}
    assert rejects == {("c", 1, "unknown_header")}
    empty_block = [r for r in t.coverage.collect() if r["task"] == "c" and r["block"] == 2][0]
    assert empty_block["n_rows"] == 0 and empty_block["first_start"] is None and empty_block["kept"]


def test_file_level_rejects(spark):
    whitespace_separator = REPORT.replace("-1.5\n2020-01-02", "-1.5\n   \n2020-01-02")
    bad_number = REPORT.replace("7.0\n", "n.d.\n")
    bad_station = REPORT.replace("IT,54.0,11.25", "IT,alto,11.25")
    files = [
        ("report-short.csv", "Title\n\nNessun dato\n"),
        ("report-empty.csv", "Title only"),
        ("report-ws.csv", whitespace_separator),
        ("report-num.csv", bad_number),
        ("report-st.csv", bad_station),
        ("report-ok (1).csv", REPORT),
    ]
    t = tables(spark, files)
    reasons = {(r["task"], r["block"], r["reason"]) for r in t.rejects.collect()}
    assert reasons == {
        ("short", None, "short_file"),
        ("empty", None, "short_file"),
        ("ws", None, "bad_value"),
        ("num", None, "bad_value"),
        ("st", None, "bad_station_table"),
    }
    assert {r["task"] for r in t.observations.collect()} == {"ok (1)"}
    assert {r["task"] for r in t.listed.collect()} == {"ok (1)"}


def test_lost_rows_account_for_every_measurement_line(spark):
    # Variants of the made-up report: a malformed value rejects the whole file, a block named after a
    # station the table does not list, an unknown header, and a short file.
    files = [
        ("report-ok.csv", REPORT),
        ("report-bad.csv", REPORT.replace("-1.5", "n.d.")),
        ("report-unres.csv", REPORT.replace("\nBeta\nInizio", "\nDelta\nInizio")),
        ("report-unk.csv", REPORT.replace("Temperatura massima", "Precipitazione")),
        ("report-short.csv", "Title\n\nNessun dato\n"),
    ]
    t = tables(spark, files)
    lost = R.lost_rows(t.index, t.blocks, t.coverage, t.targets)
    got = sorted(map(tuple, lost.collect()), key=str)
    assert got == sorted(
        [
            ("bad", "Alfa", "T_MIN", "bad_value", 1, 3),
            ("bad", "Beta", "T_MAX", "bad_value", 1, 1),
            ("unres", "Delta", "T_MAX", "unresolved_name", 1, 1),
            ("unk", "Beta", None, "unknown_header", 1, 1),
            ("short", None, None, "short_file", 0, 0),
        ],
        key=str,
    )
    # Four measurement files of four rows each: every line is either stored once or counted as lost.
    assert sum(r["n_rows"] for r in lost.collect()) + t.observations.count() == 16


def test_extra_fields_may_hold_any_line_separator(spark):
    from stationflow.operators.reports import ROW_PATTERN

    row = "2020-01-01 00:00:00+01:00,2020-01-02 00:00:00+01:00,1.5"
    texts = [row + ",a\u0085b\u2028c", row, row + "x"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(F.col("t").rlike(ROW_PATTERN)).collect()
    assert [r[0] for r in got] == [True, True, False]
