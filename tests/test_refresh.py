"""Updates of stored daily extremes and percentiles against full recomputation, on made-up observations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators import observations
from stationflow.plans import refresh_jobs
from stationflow.session import scratch_path


def day(task, number, value, variable="T_MAX", station="a"):
    start = dt.datetime(2020, 1, 31, 23) + dt.timedelta(days=number)  # midnight in Rome
    return (start, start + dt.timedelta(days=1), value, variable, station, task)


def test_changes_lead_from_before_to_after(spark):
    root = scratch_path(spark, "refresh")
    kept = [day("old", 0, 5.0), day("old", 1, 6.0), day("old", 40, 7.0)]
    before = spark.createDataFrame([*kept, day("new", 1, 9.0), day("new", 2, 3.0), day("new", -3, 1.0), day("new", 0, 5.0)], schemas.OBSERVATIONS)
    again = [day("new", 1, 6.5), day("new", 3, 4.0), day("new", 0, 5.0), day("new", 0, 5.0), day("new", 4, None)]
    after = spark.createDataFrame([*kept, *again], schemas.OBSERVATIONS)
    after.write.partitionBy("task").parquet(f"{root}/store")
    refresh_jobs.write_daily(observations.daily_extremes(before, "Europe/Rome"), f"{root}/daily")
    refresh_jobs.write_counts(refresh_jobs.read_daily(spark, f"{root}/daily"), f"{root}/counts")

    tasks = spark.createDataFrame([("new",)], "task string")
    touched = refresh_jobs.touched_days(before, tasks).union(refresh_jobs.touched_days(after, tasks)).distinct()
    changes = refresh_jobs.daily_changes(spark, touched, f"{root}/store", f"{root}/daily").checkpoint()
    got = {(str(r["day"]), r["change"], r["old_t_max"], r["t_max"]) for r in changes.collect()}
    assert got == {
        ("2020-02-02", "changed", 9.0, 6.5),
        ("2020-02-03", "removed", 3.0, None),
        ("2020-02-04", "added", None, 4.0),
        ("2020-01-29", "removed", 1.0, None),
    }
    refresh_jobs.apply_changes(spark, changes, f"{root}/daily", f"{root}/staged")
    refresh_jobs.update_counts(spark, changes, f"{root}/counts", f"{root}/staged_counts")
    whole = observations.daily_extremes(after, "Europe/Rome")
    stored = refresh_jobs.read_daily(spark, f"{root}/daily").drop("month")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, whole.collect()))
    counts = refresh_jobs.read_counts(spark, f"{root}/counts")
    expected = refresh_jobs.value_counts(observations.counting_days(whole, 20)).select(counts.columns)
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, expected.collect()))


def test_percentiles_weigh_values_by_their_days(spark):
    counts = spark.createDataFrame([("a", "T_MAX", float(v), n, 1) for v, n in [(9, 1), (1, 1), (2, 7), (3, 1)]], refresh_jobs.COUNTS_SCHEMA)
    shares = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p91": 0.91}
    assert [tuple(r) for r in refresh_jobs.percentiles(counts, shares).collect()] == [("a", "T_MAX", 1, 10, 1.0, 2.0, 3.0, 9.0)]
    assert refresh_jobs.percentiles(counts.where(F.lit(False)), shares).count() == 0
