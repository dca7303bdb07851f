"""Sections, queue estimates, resume and ordering on small hand-worked inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators import catalog, planning

D = dt.date


def series_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.SERIES_CATALOG_RAW).withColumnRenamed("variable", "v")


def test_decode_codes(spark):
    rows = [
        ("S1", "2,0,86400/103,2000,-,-/B12101", "2020-01-05T00:00:00", "2020-01-15T23:00:00"),
        ("S1", "254,0,0/103,2000,-,-/B12101", "2020-01-05T00:00:00", "2020-01-15T00:00:00"),
        ("S1", "junk", "2020-01-05T00:00:00", "2020-01-15T00:00:00"),
        ("S1", "1,0,86400/1,-,-,-/B13011/extra", "2020-01-05T00:00:00", "2020-01-15T00:00:00"),
    ]
    out = catalog.decode_series(series_frame(spark, rows)).collect()
    assert tuple(out[0])[2:] == (D(2020, 1, 5), D(2020, 1, 15), 2, 86400, "103", "2000", "-", "-", "B12101")
    assert (out[1]["agg_code"], out[1]["agg_period"]) == (4, 0)
    assert all(out[2][c] is None for c in ("agg_code", "agg_period", "L1", "L2", "L3", "L4", "variable"))
    # The fourth level runs to the last '/' that still leaves a variable.
    assert (out[3]["L4"], out[3]["variable"]) == ("-/B13011", "extra")


def test_sections(spark):
    rows = planning.time_sections(spark, "2020-01-01", "2020-01-25", 10).orderBy("timeline_section").collect()
    assert [tuple(r) for r in rows] == [
        (0, D(2020, 1, 1), D(2020, 1, 11)),
        (1, D(2020, 1, 11), D(2020, 1, 21)),
        (2, D(2020, 1, 21), D(2020, 1, 25)),
    ]
    assert planning.time_sections(spark, "2020-01-01", "2020-01-21", 10).count() == 2
    assert planning.time_sections(spark, "2020-01-01", "2020-01-01", 10).count() == 0


def test_example_extract_sections(spark):
    rows = planning.time_sections(spark, "1989-01-01", "2021-01-01", 5475).orderBy("timeline_section").collect()
    assert [(r["from"], r["to"]) for r in rows] == [
        (D(1989, 1, 1), D(2003, 12, 29)),
        (D(2003, 12, 29), D(2018, 12, 25)),
        (D(2018, 12, 25), D(2021, 1, 1)),
    ]


@pytest.mark.parametrize("args", [("2020-01-02", "2020-01-01", 10), ("2020-01-01", "2020-01-25", 0)])
def test_grid_is_validated(spark, args):
    with pytest.raises(ValueError):
        planning.time_sections(spark, *args)


def catalog_frame(spark, rows):
    stations = spark.createDataFrame([("A", "Alfa", "n1", 1, 2, 3.0, None)], schemas.STATION_CATALOG)
    return catalog.join_catalog(stations, catalog.decode_series(series_frame(spark, rows)))


def test_queue_rows(spark):
    rows = [
        ("A", "2,0,86400/103,2000,-,-/B12101", "2020-01-05T00:00:00", "2020-01-15T00:00:00"),
        ("A", "2,0,3600/103,2000,-,-/B12101", "2020-01-11T00:00:00", "2020-01-11T00:00:00"),
        ("A", "3,0,86400/103,2000,-,-/B12101", "2019-01-01T00:00:00", "2019-12-31T00:00:00"),
    ]
    cat = catalog_frame(spark, rows)
    daily = planning.plan_queue(cat, ["B12101"], [2, 3], 86400, "2020-01-01", "2020-01-25", 10)
    got = sorted((r["timeline_section"], r["from"], r["to"], r["count"]) for r in daily.collect())
    assert got == [(0, D(2020, 1, 5), D(2020, 1, 11), 7), (1, D(2020, 1, 11), D(2020, 1, 15), 5)]
    hourly = planning.plan_queue(cat, "B12101", 2, 3600, "2020-01-01", "2020-01-25", 10)
    got = sorted((r["timeline_section"], r["from"], r["to"], r["count"]) for r in hourly.collect())
    assert got == [(0, D(2020, 1, 11), D(2020, 1, 11), 24), (1, D(2020, 1, 11), D(2020, 1, 11), 24)]


def test_sections_per_row_match_a_full_overlap_check(spark):
    """The per-row section generator gives exactly the sections a brute-force overlap check gives."""
    rows = []
    for i, (b, e) in enumerate([("2019-12-31", "2020-01-01"), ("2020-01-11", "2020-01-11"), ("2020-01-10", "2020-01-12"),
                                ("2020-01-21", "2020-03-01"), ("2020-01-25", "2020-01-25"), ("2019-01-01", "2021-01-01")]):
        rows.append(("A", f"2,0,86400/{i},-,-,-/B12101", f"{b}T00:00:00", f"{e}T00:00:00"))
    cat = catalog_frame(spark, rows)
    got = sorted((r["v"], r["timeline_section"]) for r in
                 planning.plan_queue(cat, "B12101", 2, 86400, "2020-01-01", "2020-01-25", 10).collect())
    sections = planning.time_sections(spark, "2020-01-01", "2020-01-25", 10).collect()
    expected = []
    for r in cat.collect():
        if r["end"] < D(2020, 1, 1) or r["begin"] > D(2020, 1, 25):
            continue
        for s in sections:
            if r["begin"] <= s["to"] and r["end"] >= s["from"]:
                expected.append((r["v"], s["timeline_section"]))
    assert got == sorted(expected)


def test_resume_and_order(spark):
    queue = spark.createDataFrame(
        [
            ("Alfa", "S1", "v", D(2020, 1, 5), D(2020, 1, 11), 7, 0, 86400),
            ("Alfa", "S1", "v", D(2020, 1, 11), D(2020, 1, 15), 5, 1, 86400),
        ],
        schemas.QUEUE,
    )

    def ledger(*pairs):
        rows = [("Alfa", "S1", "v", D(2020, 1, 5), D(2020, 1, 11), 7, s, 86400, t) for s, t in pairs]
        return spark.createDataFrame(rows, schemas.REQUEST_LEDGER)

    assert planning.pending(queue, ledger((0, "t1"), (1, "t2"))).count() == 0
    left = planning.pending(queue, ledger((0, "t1")))
    assert [r["timeline_section"] for r in left.collect()] == [1]
    assert planning.pending(queue, ledger((0, "t1")), resume=False).count() == 2
    ranked = planning.order_queue(queue).orderBy("rank").collect()
    assert [(r["rank"], r["count"]) for r in ranked] == [(1, 7), (2, 5)]
    assert planning.oversized(queue, 6).count() == 1 and planning.fitting(queue, 6).count() == 1
    assert queue.where(F.col("count") == 6).count() == 0


def test_selector_table_and_filter_agree(spark):
    rows = [
        ("A", "2,0,86400/103,2000,-,-/B12101", "2020-01-05T00:00:00", "2020-01-15T00:00:00"),
        ("A", "3,0,86400/103,2000,-,-/B12101", "2020-01-05T00:00:00", "2020-01-15T00:00:00"),
        ("A", "1,0,86400/1,-,-,-/B13011", "2020-01-05T00:00:00", "2020-01-15T00:00:00"),
        ("A", "2,0,3600/103,2000,-,-/B12101", "2020-01-05T00:00:00", "2020-01-15T00:00:00"),
    ]
    cat = catalog_frame(spark, rows)
    selector = catalog.series_selector(spark, "B12101", [2, 3], 86400)
    by_join = cat.join(selector, ["variable", "agg_code", "agg_period"], "left_semi")
    by_filter = catalog.select_series(cat, ["B12101"], (2, 3), 86400)
    assert sorted(r["v"] for r in by_join.collect()) == sorted(r["v"] for r in by_filter.collect())
    assert by_filter.count() == 2 and selector.count() == 2


def test_a_queue_needs_a_period():
    with pytest.raises(ValueError, match="agg_period"):
        planning.plan_queue(None, [], [], 0, "2020-01-01", "2020-12-31")
