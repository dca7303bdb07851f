"""Packing into size-limited batches: a hand-worked case, and properties against a naive first fit."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators import batching, planning

D = dt.date


def queue_rows():
    v = "2,0,86400/103,2000,-,-/B12101"
    return [
        ("Zeta", "S6", v, D(2020, 1, 1), D(2020, 2, 9), 40, 0, 86400),
        ("Alfa", "S1", v, D(2020, 1, 1), D(2020, 1, 10), 10, 0, 86400),
        ("ALFA", "S2", v, D(2020, 1, 1), D(2020, 1, 10), 10, 0, 86400),
        ("Beta", "S3", v, D(2020, 1, 1), D(2020, 1, 9), 9, 0, 86400),
        ("Gamma", "S4", v, D(2020, 1, 21), D(2020, 1, 28), 8, 0, 86400),
        ("Delta", "S5", v, D(2020, 1, 3), D(2020, 1, 7), 5, 0, 86400),
    ]


def test_hand_worked_batches(spark):
    queue = spark.createDataFrame(queue_rows(), schemas.QUEUE)
    ranked = planning.order_queue(queue)
    assert [r["id"] for r in planning.oversized(ranked, 30).collect()] == ["S6"]
    packed = batching.pack_batches(planning.fitting(ranked, 30), 30)
    assert {r["id"]: (r["batch_no"], r["position"]) for r in packed.collect()} == {
        "S1": (0, 0),
        "S2": (1, 0),
        "S3": (0, 1),
        "S4": (2, 0),
        "S5": (0, 2),
    }
    manifest = {r["batch_no"]: r for r in batching.batch_manifest(packed).collect()}
    assert [manifest[b]["size"] for b in (0, 1, 2)] == [30, 10, 8]
    first = manifest[0]
    assert (first["begin_datetime"], first["end_datetime"]) == ("2019-12-31T23:00:00Z", "2020-01-11T00:00:00Z")
    assert first["station"] == ["S1", "S3", "S5"] and first["variable"] == [queue_rows()[0][2]]
    assert [manifest[b]["send_rank"] for b in (0, 1, 2)] == [1, 2, 3]
    assert first["fmt"] == "csv" and first["n_items"] == 3


def naive_first_fit(items, max_lines):
    """Items as (name, day_from, day_to, period) in rank order; batches scanned in opening order."""
    batches = []
    placed = []
    for name, lo, hi, p in items:
        for no, batch in enumerate(batches):
            if any(other[0] == name for other in batch):
                continue
            members = batch + [(name, lo, hi, p)]
            days = max(m[2] for m in members) - min(m[1] for m in members) + 1
            if days * 86400 * len(members) // min(m[3] for m in members) <= max_lines:
                placed.append((no, len(batch)))
                batch.append((name, lo, hi, p))
                break
        else:
            placed.append((len(batches), 0))
            batches.append([(name, lo, hi, p)])
    return placed


item = st.tuples(st.sampled_from(["a", "b", "c", "d", "e"]), st.integers(0, 40), st.integers(0, 40))


@settings(max_examples=300, deadline=None)
@given(st.lists(item, max_size=40), st.sampled_from([86400, 3600]), st.integers(24, 3000))
def test_first_fit_equals_naive(raw, period, max_lines):
    items = []
    for name, a, b in raw:
        lo, hi = min(a, b), max(a, b)
        if (hi - lo + 1) * 86400 // period <= max_lines:
            items.append((name, lo, hi, period))
    batch_no, position = batching.first_fit(
        list(range(len(items))), [i[0] for i in items], [i[1] for i in items], [i[2] for i in items],
        [i[3] for i in items], max_lines,
    )
    assert list(zip(batch_no, position)) == naive_first_fit(items, max_lines)
    # Every batch stays within the limit and holds each folded name once.
    for b in set(batch_no):
        members = [items[i] for i in range(len(items)) if batch_no[i] == b]
        assert len({m[0] for m in members}) == len(members)
        days = max(m[2] for m in members) - min(m[1] for m in members) + 1
        assert days * 86400 * len(members) // period <= max_lines


def test_folded_names_collide(spark):
    v = "1,0,86400/1,-,-,-/B13011"
    # Made-up names: padding, a tab and case differences fold to the same name.
    rows = [
        (" Alfa\t", "S1", v, D(2020, 1, 1), D(2020, 1, 2), 2, 0, 86400),
        ("ALFA ", "S2", v, D(2020, 1, 1), D(2020, 1, 2), 2, 0, 86400),
        (None, "S3", v, D(2020, 1, 1), D(2020, 1, 2), 2, 0, 86400),
        ("", "S4", v, D(2020, 1, 1), D(2020, 1, 2), 2, 0, 86400),
    ]
    queue = spark.createDataFrame(rows, schemas.QUEUE)
    packed = batching.pack_batches(planning.order_queue(queue), 100).collect()
    batches = {r["id"]: r["batch_no"] for r in packed}
    assert batches["S1"] != batches["S2"] and batches["S3"] != batches["S4"]
    assert len(packed) == 4 and packed[0]["position"] >= 0
    assert queue.where(F.col("count") > 100).count() == 0
