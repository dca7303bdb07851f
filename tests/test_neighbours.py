"""Neighbour comparison, complete series, breaks and yearly indices on made-up stations."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from stationflow import schemas
from stationflow.operators import neighbours, observations

DAY = dt.date(2020, 6, 1)


def days(spark, rows):
    return spark.createDataFrame([(i, DAY + dt.timedelta(n), "T_MAX", v) for i, n, v in rows], "id string, day date, variable string, value double")


def test_grid_finds_all_near_pairs(spark):
    draw = random.Random(5)
    places = {f"s{i}": (draw.uniform(-180, 180), draw.choice([draw.uniform(-90, 90), 89.8])) for i in range(150)}
    places |= {f"n{i}": (draw.uniform(10, 12), draw.uniform(44, 45)) for i in range(60)} | {"e": (179.9, 10.0), "w": (-179.9, 10.0)}
    rows = [(i, None, "n", int(lon * 1e6), int(lat * 1e6), 100.0 if i != "e" else None, None) for i, (lon, lat) in places.items()]

    def km(a, b):
        (x, y), (u, v) = (map(math.radians, (r[3] / 1e6, r[4] / 1e6)) for r in (a, b))
        half = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(half))

    got = neighbours.station_pairs(spark.createDataFrame(rows, schemas.STATION_CATALOG), 50.0).collect()
    assert sorted((r["id"], r["near"]) for r in got) == sorted((a[0], b[0]) for a in rows for b in rows if a[0] != b[0] and km(a, b) <= 50)
    assert ("e", "w") in {(r["id"], r["near"]) for r in got} and {r["rise"] for r in got} == {0.0}


def test_expected_values_and_suspects(spark):
    measured = days(spark, [("a", 0, 20.0), ("b", 0, 10.0), ("c", 0, 12.0), ("a", 1, 20.0), ("b", 1, 9.0), ("d", 0, 1.0)])
    pairs = spark.createDataFrame([("a", "b", 100.0), ("a", "c", 0.0), ("b", "a", -100.0), ("c", "a", 0.0)], "id string, near string, rise double")
    expected = neighbours.expected_values(measured, pairs)
    got = {(r["id"], (r["day"] - DAY).days): tuple(r)[3:] for r in neighbours.neighbour_check(measured, expected, 8.0).collect()}
    assert got.pop(("b", 0)) == pytest.approx((10.0, 19.35, 1, False))  # one neighbour does not tell who is wrong
    assert got.pop(("a", 0)) == pytest.approx((20.0, 11.325, 2, True))
    assert got.keys() == {("a", 1), ("b", 1), ("c", 0)}


def test_holes_are_filled_from_neighbours(spark):
    measured = days(spark, [("a", 0, 10.0), ("a", 3, 12.0), ("b", 0, 8.0), ("b", 1, 9.0), ("b", 3, 8.0)])
    expected = neighbours.expected_values(measured, spark.createDataFrame([("a", "b", 0.0)], "id string, near string, rise double"))
    got = {(r["id"], (r["day"] - DAY).days): (r["value"], r["source"]) for r in neighbours.complete_series(measured, expected).collect()}
    assert [got["a", n] for n in range(4)] == [(10.0, "measured"), (12.0, "estimated"), (None, "missing"), (12.0, "measured")]
    assert got["b", 2] == (None, "missing") and len(got) == 8


def test_areas_lose_no_neighbour(spark):
    draw = random.Random(7)
    stations = [(f"s{i}", None, "n", int(draw.uniform(10, 12) * 1e6), int(draw.uniform(44, 45) * 1e6), draw.uniform(0, 900), None) for i in range(30)]
    first = {r[0]: draw.randrange(150, 230) for r in stations}  # around the turn of the year
    measured = days(spark, [(i, n + k, round(draw.uniform(-9, 9), 1)) for i, n in first.items() for k in (0, 1, 3, 6)])
    pairs = neighbours.station_pairs(spark.createDataFrame(stations, schemas.STATION_CATALOG), 50.0)
    value = {(r["id"], r["day"]): r["value"] for r in measured.collect()}
    near = {}
    for r in pairs.collect():
        near.setdefault(r["id"], []).append((r["near"], r["rise"]))
    wanted = {}
    for i in near:
        for n in range(first[i], first[i] + 7):  # no day before or after the station's own series
            day = DAY + dt.timedelta(n)
            if seen := [value[j, day] + 0.0065 * rise for j, rise in near[i] if (j, day) in value]:
                wanted[i, day] = (pytest.approx(float(np.median(seen))), len(seen))
    got = {(r["id"], r["day"]): (r["expected"], r["n_neighbours"]) for r in neighbours.expected_values(measured, pairs).collect()}
    assert got == wanted and len(got) > 30


def test_series_are_compared_once(spark, capsys):
    measured = days(spark, [("a", 0, 10.0), ("b", 0, 8.0)])
    expected = neighbours.expected_values(measured, spark.createDataFrame([("a", "b", 0.0)], "id string, near string, rise double"))
    neighbours.complete_series(measured, expected).explain()
    assert capsys.readouterr().out.count("FlatMapCoGroupsInPandas") == 1


def test_breaks_of_stepped_series():
    x = np.concatenate([np.zeros(30), np.full(20, 2.0), np.full(15, -1.0)]) + np.tile([0.1, -0.1], 33)[:65]
    found, _ = neighbours.shifts(x, 10.0, 12)
    assert [at for at, _, _ in found] == [30, 50] and found[1][2] == pytest.approx(-1.8, abs=0.05)  # against all before it
    assert neighbours.shifts(x[:23], 10.0, 12) == ([], None) and neighbours.shifts(np.ones(60), 10.0, 12) == ([], None)
    assert neighbours.shifts(x[:30], 10.0, 12)[0] == [] and neighbours.shifts(x[:30], 10.0, 12)[1] < 10


def test_break_rows(spark):
    start = dt.date(2000, 1, 1)
    months = [dt.date(2000 + i // 12, i % 12 + 1, 15) for i in range(40)]
    rows = [("a", m, "T_MAX", 3.0 * (i >= 20) + i % 2 / 10, 0.0) for i, m in enumerate(months)]
    rows += [("b", m, "T_MAX", float(i % 2), 0.0) for i, m in enumerate(months)] + [("c", start, "T_MAX", 1.0, 0.0)]
    checked = spark.createDataFrame(rows, "id string, day date, variable string, value double, expected double")
    got = {r["id"]: r for r in neighbours.series_breaks(checked).collect()}
    assert got.keys() == {"a", "b"} and got["a"]["month"] == dt.date(2001, 9, 1) and got["a"]["shift"] == pytest.approx(3.0)
    assert got["b"]["month"] is None and got["b"]["shift"] is None and got["b"]["statistic"] < 10


def test_yearly_indices(spark):
    hot = [("a", n, v) for n, v in enumerate([25.0, 25.1, 30.0, 24.0, 26.0, -1.0])] + [("a", 7, 27.0), ("a", 300, 30.0)]
    cold = days(spark, [("b", 0, -1.0), ("b", 1, 21.0)]).replace("T_MAX", "T_MIN")
    got = {(r["id"], r["year"]): tuple(r)[2:] for r in observations.yearly_indices(days(spark, hot).union(cold)).collect()}
    assert got == {
        ("a", 2020): (7, 0, 4, 1, None, None, 2, None),
        ("a", 2021): (1, 0, 1, 0, None, None, 1, None),
        ("b", 2020): (0, 2, None, None, 1, 1, None, 1),
    }
