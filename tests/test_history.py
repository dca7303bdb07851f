"""Catalogue versions and look-ups as of a request, on made-up deliveries."""

from __future__ import annotations

import datetime as dt

from stationflow import schemas
from stationflow.operators.history import requested_versions, station_versions


def test_versions_and_requests(spark):
    def row(station, name, month):
        return (station, name, "n", 1, 2, None, None, dt.datetime(2025, month, 1))

    rows = [row("same", "S", m) for m in (1, 2, 3)] + [row("named", "A", 1), row("named", "B", 2), row("named", "B", 3)]
    rows += [row("back", None, 1), row("back", None, 3), row("back", None, 3), row("gone", "G", 2)]
    columns = "id string, name string, network string, lon long, lat long, height double, ident string, delivered_at timestamp"
    versions = station_versions(spark.createDataFrame(rows, columns))
    got = {(r["id"], r["name"], r["valid_from"].month, r["valid_to"] and r["valid_to"].month) for r in versions.collect()}
    assert got == {("same", "S", 1, None), ("named", "A", 1, 2), ("named", "B", 2, None), ("back", None, 1, 2), ("back", None, 3, None), ("gone", "G", 2, 3)}

    # Midnight in Rome is 23:00 UTC of the day before.
    asked = {"t1": "2025-02-01T00:30:00Z", "t2": "2025-02-01T01:00:00Z", "t3": "2024-01-01T00:00:00Z"}
    stations = ["named", "named", None, "gone", "never"]
    payloads = spark.createDataFrame([(t, "a@example.invalid", "", "", "v", stations, "csv", at) for t, at in asked.items()], schemas.TASK_PAYLOADS)
    found = {(r["task"], r["id"]): (r["name"], r["valid_from"] and r["valid_from"].month) for r in requested_versions(payloads, versions, "Europe/Rome").collect()}
    nothing = (None, None)
    assert found == {
        ("t1", "named"): ("A", 1), ("t1", "gone"): nothing, ("t1", "never"): nothing,
        ("t2", "named"): ("B", 2), ("t2", "gone"): ("G", 2), ("t2", "never"): nothing,
        ("t3", "named"): nothing, ("t3", "gone"): nothing, ("t3", "never"): nothing,
    }
