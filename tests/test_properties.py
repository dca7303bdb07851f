"""Properties: partition counts do not change results; invalidating a task restores its items; series gaps
equal a day-by-day set difference."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from stationflow.operators import ledger, planning
from stationflow.plans import ingest_jobs, planning_jobs
from stationflow.sources.tables import read_request_ledger, read_task_notes


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "5", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(
                (
                    rows(planning_jobs.resume_pending_queue(spark, base)),
                    rows(planning_jobs.pack_request_batches(spark, base)),
                    rows(ingest_jobs.resolve_report_stations(spark, base)),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1] == results[2]


def test_invalidating_a_task_restores_exactly_its_items(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    queue = planning_jobs.queue_for(spark, base, planning_jobs.DAILY_TEMPERATURE)
    led = read_request_ledger(spark, base)
    invalid = ledger.extract_task_ids(read_task_notes(spark, base))
    before = planning.pending(queue, ledger.valid_requests(led, invalid))
    keys = ["id", "v", "timeline_section"]
    # The task covering the most queue items among the valid ones.
    valid = ledger.valid_requests(led, invalid)
    task = valid.join(queue.select(*keys), keys).groupBy("task_id").count().orderBy(F.desc("count"), "task_id").first()
    assert task is not None
    more_invalid = invalid.unionByName(spark.createDataFrame([(task["task_id"],)], "task_id string"))
    after = planning.pending(queue, ledger.valid_requests(led, more_invalid))
    restored = after.join(before.select(*keys).distinct(), keys, "left_anti")
    still_covered = valid.where(F.col("task_id") != task["task_id"]).select(*keys)
    expected = (
        queue.join(valid.where(F.col("task_id") == task["task_id"]).select(*keys).distinct(), keys, "left_semi")
        .join(still_covered, keys, "left_anti")
    )
    assert rows(restored.select(*sorted(restored.columns))) == rows(expected.select(*sorted(expected.columns)))
    assert restored.count() > 0


def test_series_gaps_equal_a_day_by_day_difference(spark):
    import datetime as dt

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from stationflow.operators import audit

    day0 = dt.date(2020, 1, 1)
    interval = st.tuples(st.integers(0, 40), st.integers(-2, 15))
    case = st.tuples(st.lists(interval, max_size=4), st.lists(interval, max_size=4))

    @settings(max_examples=5, deadline=None)
    @given(st.lists(case, min_size=1, max_size=40))
    def check(cases):
        def rows(kind):
            return [
                (f"S{i}", "c", day0 + dt.timedelta(lo), day0 + dt.timedelta(lo + length))
                for i, c in enumerate(cases)
                for lo, length in c[kind]
            ]

        schema = "station string, v string, begin date, end date"
        decoded = spark.createDataFrame(rows(0), schema)
        delivered = spark.createDataFrame(rows(1), schema).withColumnsRenamed(
            {"station": "id", "begin": "lo", "end": "hi"}
        ).where("lo <= hi")
        got = sorted(tuple(r) for r in audit.series_gaps(decoded, delivered).collect())

        expected = []
        for i, (available, covered) in enumerate(cases):
            days = {lo + k for lo, n in available for k in range(n + 1)}
            days -= {lo + k for lo, n in covered for k in range(n + 1)}
            run = []
            for d in sorted(days) + [None]:
                if run and (d is None or d != run[-1] + 1):
                    first, last = day0 + dt.timedelta(run[0]), day0 + dt.timedelta(run[-1])
                    expected.append((f"S{i}", "c", first, last, len(run)))
                    run = []
                if d is not None:
                    run.append(d)
        assert got == sorted(expected)

    check()
