"""Merging small files while others read, on made-up observations."""

from __future__ import annotations

import datetime as dt

import pytest

from stationflow import schemas
from stationflow.session import scratch_path
from stationflow.sinks import compaction


def rows(task, count, value=1.0):
    start = dt.datetime(2020, 1, 1)
    return [(start, start + dt.timedelta(days=1), value if i else None, "T_MAX", "s", task) for i in range(count)]


def test_readers_see_complete_states(spark):
    store = scratch_path(spark, "store")

    def frame(data):
        return spark.createDataFrame(data, schemas.OBSERVATIONS)

    def held(df):
        return sorted(((r["task"], r["value"]) for r in df.collect()), key=str)

    assert compaction.read_current(spark, store).count() == 0
    data = {task: rows(task, 3) + rows(task, 1, 2.0) for task in ("a b", "c=1", "d", "é")}
    for task, own in data.items():
        compaction.replace_tasks(spark, store, frame(own).repartition(2), frame(own))
    everything = held(frame(sum(data.values(), [])))
    before, files = compaction.read_current(spark, store), compaction.current_files(spark, store)

    compaction.compact(spark, store)
    after = compaction.current_files(spark, store)
    assert len(files) >= 4 and len(after) == 1
    assert held(before) == held(compaction.read_current(spark, store)) == everything
    compaction.compact(spark, store)
    assert compaction.current_files(spark, store) == after

    compaction.replace_tasks(spark, store, frame(rows("d", 2)), spark.createDataFrame([("d",), ("é",)], "task string"))
    expected = held(frame(data["a b"] + data["c=1"] + rows("d", 2)))
    assert held(compaction.read_current(spark, store)) == expected and held(before) == everything


def test_a_stopped_or_overtaken_writer_changes_nothing(spark, monkeypatch):
    store = scratch_path(spark, "store")
    first = spark.createDataFrame(rows("a", 2), schemas.OBSERVATIONS).repartition(2)
    compaction.replace_tasks(spark, store, first, first)
    state = compaction.current_files(spark, store)
    monkeypatch.setattr(compaction, "finished_numbers", lambda *_: [])  # as if read before the other writer was done
    with pytest.raises(Exception, match="(?i)exist"):
        compaction.replace_tasks(spark, store, first, first)
    monkeypatch.undo()
    assert compaction.current_files(spark, store) == state
