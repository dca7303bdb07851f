"""Clean store, daily extremes and monthly normals on small made-up observations."""

from __future__ import annotations

import datetime as dt
from datetime import date

from stationflow import schemas
from stationflow.operators import observations

T = dt.datetime


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.OBSERVATIONS)


def payload(task, asked):
    return (task, "a@b.invalid", "", "", "", [], "csv", asked)


def test_the_newest_request_with_a_value_wins(spark):
    day, hour = (T(2020, 1, 1), T(2020, 1, 2)), (T(2020, 1, 1), T(2020, 1, 1, 1))
    rows = [
        (*day, 1.0, "T_MIN", "S", "old"),
        (*day, 2.0, "T_MIN", "S", "new (1)"),
        (*day, 2.0, "T_MIN", "S", "new (1)"),
        (*day, float("nan"), "T_MIN", "S", "newest"),
        (*day, 9.0, "T_MIN", "S", "unknown"),
        (*hour, None, "T_MIN", "S", "a"),
        (*hour, None, "T_MIN", "S", "b"),
    ]
    asked = [payload("old", "2024-01-01"), payload("new", "2024-01-02"), payload("newest", "2024-01-03")]
    payloads = spark.createDataFrame(asked, schemas.TASK_PAYLOADS)
    clean = observations.consolidate(frame(spark, rows), payloads)
    got = {r["stop"]: (r["value"], r["task"], r["n_distinct"]) for r in clean.collect()}
    assert got == {day[1]: (2.0, "new (1)", 3), hour[1]: (None, "b", 0)}
    again = observations.consolidate(clean.drop("n_distinct"), payloads).drop("n_distinct")
    assert sorted(map(str, again.collect())) == sorted(map(str, clean.drop("n_distinct").collect()))


def test_daily_extremes_cover_overlaps_once(spark):
    rows = [
        (T(2020, 1, 1, 0), T(2020, 1, 1, 2), 5.0, "T_MAX", "S", "a"),
        (T(2020, 1, 1, 1), T(2020, 1, 1, 4), 7.0, "T_MAX", "S", "a"),
        (T(2020, 1, 1, 1), T(2020, 1, 1, 4), 7.0, "T_MAX", "S", "b"),
        (T(2020, 1, 1, 1), T(2020, 1, 1, 2), -3.0, "T_MIN", "S", "a"),
        (T(2020, 1, 1, 22), T(2020, 1, 2, 0), 1.0, "T_MIN", "S", "a"),  # its midpoint is midnight in Rome
        (T(2020, 1, 1, 5), T(2020, 1, 1, 6), None, "T_MAX", "S", "a"),
        (T(2020, 1, 1, 5), T(2020, 1, 1, 5), 50.0, "T_MAX", "S", "a"),
        (T(2020, 1, 1, 0), T(2020, 1, 2, 2), 60.0, "T_MAX", "S", "a"),
    ]
    got = sorted(tuple(r) for r in observations.daily_extremes(frame(spark, rows), "Europe/Rome").collect())
    assert got == [("S", date(2020, 1, 1), -3.0, 7.0, 3600, 4 * 3600), ("S", date(2020, 1, 2), 1.0, None, 7200, 0)]


def test_normals_weigh_years_equally_and_leave_out_thin_months(spark):
    full, thin = 20 * 3600, 20 * 3600 - 1
    rows = [("S", date(1991, 1, d), 0.0, 10.0, full, full) for d in range(1, 32)]
    rows += [("S", date(1992, 1, d), 4.0, 20.0, full if d <= 21 else thin, full if d <= 20 else thin) for d in range(1, 32)]
    rows += [("S", date(2021, 1, d), 99.0, 99.0, full, full) for d in range(1, 32)]
    daily = spark.createDataFrame(rows, "id string, day date, t_min double, t_max double, min_seconds long, max_seconds long")
    got = sorted(tuple(r) for r in observations.monthly_normals(daily, 1991, 2020, 20, 10).collect())
    assert got == [("S", "T_MAX", 1, 10.0, 1), ("S", "T_MIN", 1, 2.0, 2)]


def test_daily_extremes_shuffle_the_store_once(spark, capsys):
    observations.daily_extremes(spark.createDataFrame([], schemas.OBSERVATIONS), "Europe/Rome").explain()
    assert capsys.readouterr().out.count("Exchange") == 1
