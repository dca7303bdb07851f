"""Precipitation ingest, its monthly totals and the outcomes of requests, on small made-up reports."""

from __future__ import annotations

import datetime as dt

from stationflow import schemas
from stationflow.operators import observations, outcomes
from stationflow.plans import ingest_jobs, precipitation_jobs

RAIN, LOWEST = "1,0,86400/1,-,-,-/B13011", "3,0,86400/103,2000,-,-/B12101"
STATIONS = [(f"S{i}", name, "n1", 11_000_000, 44_000_000, 5.0, None) for i, name in enumerate(["Alfa", "Beta", "Gamma", "Delta"])]


def block(name: str, header: str, *days: tuple[int, str]) -> str:
    rows = (f"2020-01-{d:02}T,2020-01-{d + 1:02}T,{v}".replace("T", " 00:00:00+01:00") for d, v in days)
    return "\n".join([name, f"Inizio,Fine,{header}", *rows]) + "\n"


def report(*blocks: str, listed: str = "Alfa Beta Gamma Delta") -> str:
    table = "\n".join(["Nome,Rete,Comune,Prov,Reg,Naz,Alt,Lon,Lat,Bacino", *(f"{n},n1,C,P,R,IT,5,11,44,B" for n in listed.split())])
    return "\n".join(["Made-up report", "", *blocks, table, "", "Footer", ""])


def tables(spark, reports: dict, payloads: list, ledger=()):
    """Both ingests' tables; ``payloads`` are task, code, stations and the window's last day."""
    files = spark.createDataFrame([(f"report-{t}.csv", dt.datetime(2025, 1, 1), text) for t, text in reports.items()], schemas.REPORT_FILES)
    rows = [
        (task, "a@example.invalid", "2019-12-31T23:00:00Z", f"2020-01-{last:02}T00:00:00Z", code, ids, "csv", "2025-01-01T00:00:00Z")
        for task, code, ids, last in payloads
    ]
    asked = spark.createDataFrame(rows, schemas.TASK_PAYLOADS)
    requested = spark.createDataFrame(list(ledger), schemas.REQUEST_LEDGER)
    stations = spark.createDataFrame(STATIONS, schemas.STATION_CATALOG)
    own = precipitation_jobs.precipitation_tables(files, stations, asked, requested)
    return asked, stations, ingest_jobs.build_report_tables(files, stations, asked), own


def test_only_tasks_that_asked_for_precipitation_alone(spark):
    rows = [("rain", RAIN), ("both", f'["{RAIN}", "{LOWEST}"]'), ("cold", LOWEST), ("other", f'["{RAIN}", "1,0,900/1,-,-,-/B13003"]'), ("odd", "?")]
    payloads = spark.createDataFrame(rows, "task string, variable string")
    ledger = spark.createDataFrame([("both", None), ("late", RAIN)], "task_id string, v string")
    assert {r["task"] for r in precipitation_jobs.precipitation_tasks(payloads, ledger).collect()} == {"rain", "late"}


def test_each_outcome(spark):
    good = report(
        block("Alfa", "Precipitazione", (1, "2.5")),
        block("Beta", "Precipitazione", (1, "")),
        listed="Alfa Beta Gamma",
    )
    short = report(block("Gamma", "Precipitazione"), block("Delta", "Temperatura massima", (3, "1")))
    asked = [("t1", RAIN, ["S0", "S1", "S2", "S3", "S3", None, "S9"], 1), ("t2", RAIN, ["S0"], 1), ("t3", LOWEST, ["S3"], 1), ("t4", RAIN, ["S0"], 1)]
    payloads, stations, cold, rain = tables(spark, {"t1": good, "t1 (1)": good, "t2": "title only", "t3": short}, asked)
    got = {(r["task"], r["id"]): tuple(r)[2:] for r in outcomes.station_outcomes(payloads, stations, cold, rain).collect()}
    assert got == {
        ("t1", "S0"): (2, 2, "delivered"),
        ("t1", "S1"): (2, 0, "no_values"),
        ("t1", "S2"): (0, 0, "no_values"),
        ("t1", "S3"): (0, 0, "unresolved"),
        ("t1", "S9"): (0, 0, "unresolved"),
        ("t2", "S0"): (0, 0, "rejected"),
        ("t3", "S3"): (0, 0, "period_not_covered"),
    }


def test_monthly_totals_count_each_amount_once(spark):
    start = dt.datetime(2020, 1, 31, 23)  # midnight in Rome
    hour, day = dt.timedelta(hours=1), dt.timedelta(days=1)
    rows = [("a", start, start + day, 5.0), ("a", start + day, start + 2 * day, 0.5)]
    rows += [("a", start + i * hour, start + (i + 1) * hour, 1.0) for i in range(24)]  # the first day again
    rows += [("a", start + 2 * day + i * hour, start + 2 * day + (i + 1) * hour, 0.5) for i in range(20)]
    rows += [("a", start + 3 * day + i * hour, start + 3 * day + (i + 1) * hour, 0.5) for i in range(19)]  # too few
    rows += [("a", start - day, start, 1.0), ("b", start, start + day, None), ("b", start, start, 1.0), ("b", start, start + 2 * day, 1.0)]
    table = spark.createDataFrame(rows, "id string, start timestamp, stop timestamp, value double")
    got = {(r["id"], str(r["month"])): tuple(r)[2:] for r in observations.monthly_totals(table, "Europe/Rome").collect()}
    assert got == {("a", "2020-02-01"): (15.5, 3, 2, 10.0), ("a", "2020-01-01"): (1.0, 1, 1, 1.0)}


def test_ten_tenths_make_a_wet_day(spark):
    start, hour = dt.datetime(2020, 1, 31, 23), dt.timedelta(hours=1)
    rows = [("a", start + i * hour, start + (i + 1) * hour, 0.1 if i < 10 else 0.0) for i in range(20)]
    table = spark.createDataFrame(rows, "id string, start timestamp, stop timestamp, value double")
    (row,) = observations.monthly_totals(table.coalesce(1), "Europe/Rome").collect()
    assert (row["total"], row["wet_days"], row["max_day"]) == (1.0, 1, 1.0)
