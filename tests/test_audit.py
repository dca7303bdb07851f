"""Store audits on small made-up observations, including null values and exact repeats."""

from __future__ import annotations

import datetime as dt

from stationflow import schemas
from stationflow.operators import audit

T = dt.datetime


def obs(spark):
    rows = [
        (T(2020, 1, 1), T(2020, 1, 2), 1.0, "T_MIN", "S1", "a"),
        (T(2020, 1, 1), T(2020, 1, 2), None, "T_MIN", "S1", "b"),
        (T(2020, 1, 2), T(2020, 1, 3), 2.0, "T_MIN", "S1", "a"),
        (T(2020, 1, 2), T(2020, 1, 3), 2.0, "T_MIN", "S1", "a"),
        (T(2020, 1, 3), T(2020, 1, 4), None, "T_MAX", "S1", "c"),
        (T(2020, 1, 1), T(2020, 1, 2), None, "T_MAX", "S2", "a"),
    ]
    return spark.createDataFrame(rows, schemas.OBSERVATIONS)


def test_duplicates_count_null_twins(spark):
    dups = sorted((r["start"].day, r["value"], r["task"]) for r in audit.duplicate_observations(obs(spark)).collect())
    assert dups == [(1, 1.0, "a"), (2, 2.0, "a"), (2, 2.0, "a")]


def test_stations_with_data_and_coverage(spark):
    first = {r["id"]: (r["start"].day, r["task"]) for r in audit.stations_with_data(obs(spark)).collect()}
    assert first == {"S1": (1, "a")}
    cov = {(r["id"], r["variable"]): tuple(r)[2:] for r in audit.store_coverage(obs(spark)).collect()}
    assert cov[("S1", "T_MIN")] == (T(2020, 1, 1), T(2020, 1, 3), 4, 3, 2)
    assert cov[("S2", "T_MAX")][2:] == (1, 0, 1)


def brute_force_gaps(rows):
    out = []
    for key in {(r[4], r[3]) for r in rows}:
        spans = sorted((r[0], r[1]) for r in rows if (r[4], r[3]) == key)
        reach = None
        for start, stop in spans:
            if reach is not None and start > reach:
                out.append((key[0], key[1], reach, start))
            reach = stop if reach is None else max(reach, stop)
    return sorted(out)


def test_store_gaps_match_a_global_scan(spark):
    hour = dt.timedelta(hours=1)
    base = T(2020, 1, 1)
    rows = []
    # One long interval crossing several buckets hides the gaps inside it; others leave gaps.
    for s, e in [(0, 2), (3, 4), (1, 30), (31, 32), (32, 33), (40, 41), (40, 45), (50, 51), (50, 51)]:
        rows.append((base + s * hour, base + e * hour, None if s % 2 else 1.0, "T_MIN", "S1", "a"))
    rows.append((base, base + hour, 2.0, "T_MAX", "S1", "a"))
    rows.append((base + 5 * hour, base + 6 * hour, 2.0, "T_MAX", "S1", "b"))
    df = spark.createDataFrame(rows, schemas.OBSERVATIONS)
    for bucket in (3600, 4 * 3600, 30 * 86400):
        got = sorted((r["id"], r["variable"], r["gap_start"], r["gap_end"]) for r in audit.store_gaps(df, bucket).collect())
        assert got == brute_force_gaps(rows)
    assert any(r["gap_seconds"] == 7 * 3600 for r in audit.store_gaps(df, 3600).collect())


def test_report_delays_read_the_request_clock_as_local_time(spark):
    utc = dt.timezone.utc
    # Made-up files and payloads: a winter and a summer request, a re-download, a task without payload,
    # a payload stored twice with different times, and a payload time that is not a time.
    files = spark.createDataFrame(
        [
            ("report-w.csv", T(2025, 1, 10, 12, 0, tzinfo=utc), ""),
            ("report-s.csv", T(2025, 7, 10, 12, 0, tzinfo=utc), ""),
            ("report-s (1).csv", T(2025, 8, 10, 12, 0, tzinfo=utc), ""),
            ("report-none.csv", T(2025, 3, 1, tzinfo=utc), ""),
            ("report-twice.csv", T(2025, 3, 3, 9, 0, tzinfo=utc), ""),
            ("report-bad.csv", T(2025, 3, 3, tzinfo=utc), ""),
        ],
        schemas.REPORT_FILES,
    )

    def payload(task, request_time):
        return (task, "x@example.invalid", None, None, "v", ["1"], "csv", request_time)

    payloads = spark.createDataFrame(
        [
            payload("w", "2025-01-10T12:00:00Z"),
            payload("s", "2025-07-10T12:00:00Z"),
            payload("twice", "2025-03-01T10:00:00Z"),
            payload("twice", "2025-03-03T10:00:00Z"),
            payload("bad", "2025-02-30T10:00:00Z"),
        ],
        schemas.TASK_PAYLOADS,
    )
    got = {r["file_name"]: r for r in audit.report_delays(files, payloads, "Europe/Rome", 7 * 24).collect()}
    assert len(got) == 6
    assert got["report-w.csv"]["delay_hours"] == 1.0
    assert got["report-s.csv"]["delay_hours"] == 2.0
    assert got["report-s (1).csv"]["task"] == "s (1)"
    assert got["report-s (1).csv"]["delay_hours"] == 2.0 + 31 * 24
    assert got["report-s (1).csv"]["late"] is True
    assert got["report-w.csv"]["late"] is False
    assert got["report-twice.csv"]["delay_hours"] == 0.0
    for name in ("report-none.csv", "report-bad.csv"):
        assert got[name]["requested_at"] is None and got[name]["delay_hours"] is None and got[name]["late"] is None


def test_series_gaps_subtract_delivered_windows(spark):
    from pyspark.sql import types as PT

    d = dt.date
    c1, c2 = "2,0,86400/103,2000,-,-/B12101", "3,0,86400/103,2000,-,-/B12101"
    decoded = spark.createDataFrame(
        [
            # Two overlapping rows and an exact repeat form one availability of 1-20 January.
            ("S1", c1, d(2020, 1, 1), d(2020, 1, 10)),
            ("S1", c1, d(2020, 1, 5), d(2020, 1, 20)),
            ("S1", c1, d(2020, 1, 5), d(2020, 1, 20)),
            ("S1", c2, d(2020, 1, 1), d(2020, 1, 3)),
            ("S2", c1, d(2020, 1, 1), d(2020, 1, 2)),
            ("S3", c1, d(2020, 1, 2), d(2020, 1, 1)),
        ],
        "station string, v string, begin date, end date",
    )
    stored = spark.createDataFrame(
        [
            (T(2020, 1, 1), T(2020, 1, 2), 1.0, "T_MAX", "S1", "a"),
            (T(2020, 1, 1), T(2020, 1, 2), None, "T_MAX", "S1", "b (1)"),
            (T(2020, 1, 1), T(2020, 1, 2), 1.0, "T_MAX", "S1", "c"),
            (T(2020, 1, 1), T(2020, 1, 2), 1.0, "T_MIN", "S1", "a"),  # not asked for by the task
            (T(2020, 1, 1), T(2020, 1, 2), 1.0, "T_MAX", None, "d"),
            (T(2020, 1, 1), T(2020, 1, 2), 1.0, "T_MAX", "S2", "e"),
        ],
        schemas.OBSERVATIONS,
    )

    def payload(task, begin, end, variable):
        return (task, None, begin, end, variable, ["S1"], "csv", None)

    payloads = spark.createDataFrame(
        [
            # Days 3-4 and the touching days 5-6, both for c1; task c spans both codes and reaches past the
            # availability; task d's rows have no station; task e's window ends before it starts.
            payload("a", "2020-01-02T23:00:00Z", "2020-01-05T00:00:00Z", c1),
            payload("b", "2020-01-04T23:00:00Z", "2020-01-07T00:00:00Z", c1),
            payload("c", "2020-01-14T23:00:00Z", "2020-01-31T00:00:00Z", f'["{c1}","{c2}"]'),
            payload("d", "2019-12-31T23:00:00Z", "2020-02-01T00:00:00Z", c1),
            payload("e", "2020-01-01T23:00:00Z", "2020-01-01T00:00:00Z", c1),
        ],
        schemas.TASK_PAYLOADS,
    )
    delivered = audit.delivered_windows(stored, payloads)
    got = sorted(tuple(r) for r in audit.series_gaps(decoded, delivered).collect())
    assert got == [
        ("S1", c1, d(2020, 1, 1), d(2020, 1, 2), 2),
        ("S1", c1, d(2020, 1, 7), d(2020, 1, 14), 8),
        ("S1", c2, d(2020, 1, 1), d(2020, 1, 3), 3),
        ("S2", c1, d(2020, 1, 1), d(2020, 1, 2), 2),
    ]
    assert audit.series_gaps(decoded, delivered).schema["n_days"].dataType == PT.LongType()


def test_store_variable_codes_follow_labels_and_re_downloads(spark):
    high, low = "2,0,86400/103,2000,-,-/B12101", "3,0,3600/103,2000,-,-/B12101"
    rows = [(None, None, 1.0, label, "S", task) for label, task in
            [("T_MAX", "a"), ("T_MAX", "a"), ("T_MIN", "a"), ("T_MAX", "b (2)"), ("T_MIN", "b (2)"), ("P", "a"), ("T_MAX", "x")]]
    stored = spark.createDataFrame(rows, "start timestamp, stop timestamp, value double, variable string, id string, task string")
    payloads = spark.createDataFrame([("a", f'["{high}","{low}"]'), ("b", high)], "task string, variable string")
    ledger = spark.createDataFrame([("b", high), ("b", "2,0,900/1,-,-,-/B12101"), ("b", "junk")], "task_id string, v string")
    got = audit.store_variable_codes(stored, payloads, ledger).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [
            ("a", "T_MAX", high),
            ("a", "T_MIN", low),
            ("a", "P", None),
            ("b (2)", "T_MAX", high),
            ("b (2)", "T_MAX", "2,0,900/1,-,-,-/B12101"),
            ("b (2)", "T_MIN", None),
            ("x", "T_MAX", None),
        ],
        key=str,
    )


def test_a_label_that_did_not_arrive_stays_a_gap(spark):
    high, low = "2,0,86400/103,2000,-,-/B12101", "3,0,86400/103,2000,-,-/B12101"
    stored = spark.createDataFrame([(T(2020, 1, 1), T(2020, 1, 2), 1.0, "T_MIN", "S", "a")], schemas.OBSERVATIONS)
    asked = ("a", None, "2019-12-31T23:00:00Z", "2020-01-05T00:00:00Z", f'["{high}","{low}"]', ["S"], "csv", None)
    delivered = audit.delivered_windows(stored, spark.createDataFrame([asked], schemas.TASK_PAYLOADS))
    assert [r["v"] for r in delivered.collect()] == [low]


def test_example_rows_break_ties_of_the_first_start(spark):
    rows = [
        (T(2020, 1, 2), T(2020, 1, 3), 1.0, "A", "S", "a"),
        (T(2020, 1, 1), T(2020, 1, 3), 5.0, "B", "S", "b"),
        (T(2020, 1, 1), T(2020, 1, 3), 4.0, "B", "S", "b"),
        (T(2020, 1, 1), T(2020, 1, 3), None, "A", "S", "a"),
    ]
    (row,) = audit.stations_with_data(spark.createDataFrame(rows, schemas.OBSERVATIONS)).collect()
    assert (row["value"], row["variable"]) == (4.0, "B")


def test_request_turnaround_counts_every_answering_report(spark):
    utc = dt.timezone.utc
    # Made-up requests: "a" names a station twice and a null, is answered twice (once as a re-download) and
    # has one ledger row stored twice; "b" has no ledger rows and no report.
    payloads = spark.createDataFrame(
        [
            ("a", None, None, None, "v", ["S1", "S1", None, "S2"], "csv", "2025-01-10T12:00:00Z"),
            ("b", None, None, None, "v", ["S3"], "csv", "2025-07-10T12:00:00Z"),
        ],
        schemas.TASK_PAYLOADS,
    )
    files = spark.createDataFrame(
        [
            ("report-a (1).csv", T(2025, 1, 12, 11, 0, tzinfo=utc), ""),
            ("report-a.csv", T(2025, 1, 10, 13, 0, tzinfo=utc), ""),
            ("report-z.csv", T(2025, 1, 10, 13, 0, tzinfo=utc), ""),
        ],
        schemas.REPORT_FILES,
    )
    row = ("X", "S1", "v", dt.date(2020, 1, 1), dt.date(2020, 1, 2), 96, 0, 1800, "a")
    ledger = spark.createDataFrame([row, row, row[:5] + (48,) + row[6:]], schemas.REQUEST_LEDGER)
    got = {r["task"]: r for r in audit.request_turnaround(files, payloads, ledger, "Europe/Rome").collect()}
    assert sorted(got) == ["a", "b"]
    a, b = got["a"], got["b"]
    assert (a["n_stations"], a["estimated_lines"], a["n_reports"], a["delay_hours"]) == (2, 144, 2, 2.0)
    assert (b["n_stations"], b["estimated_lines"], b["n_reports"]) == (1, None, 0)
    assert b["first_landed_at"] is None and b["delay_hours"] is None
