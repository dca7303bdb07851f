"""Registries: nested legacy documents, task ids in notes, invalid lists, payloads and reconciliation."""

from __future__ import annotations

import datetime as dt

from stationflow import schemas
from stationflow.operators import ledger

D = dt.date


def notes(spark, rows):
    return spark.createDataFrame([(f, i, t) for i, (f, t) in enumerate(rows)], schemas.TASK_NOTES)


def test_flatten_skips_null_and_empty_tasks(spark):
    reg = spark.createDataFrame([("S1", '{"2": {"0": "t1", "1": null, "2": ""}}')], schemas.LEGACY_REGISTRY)
    assert [tuple(r) for r in ledger.flatten_legacy_registry(reg).collect()] == [("S1", 2, 0, "t1")]


def test_task_ids_in_notes(spark):
    uuid = "aaaaaaaa-aaaa-aaaa-aaaa-aaaaaaaaaaaa"
    # Made-up notes and log lines.
    n = notes(
        spark,
        [
            ("task_scartati.txt", f"ok {uuid} e {uuid}"),
            ("task_scartati.txt", f"ok {uuid.upper()}"),
            ("task_scartati.txt", "Errore nella richiesta #ab-12: timeout"),
            ("log_richieste.txt", "x Errore nella richiesta #ab-12: timeout"),
            ("log_richieste.txt", f"ok {uuid}"),
            ("log_richieste.txt", "Errore nella richiesta #1ABC e Errore nella richiesta #ABC"),
            ("invalid/manuale.txt", "task"),
            ("invalid/manuale.txt", " \t t9  "),
            ("invalid/manuale.txt", "   "),
            ("invalid/old.csv", "t10"),
        ],
    )
    assert [r["task_id"] for r in ledger.extract_task_ids(n).collect()] == [uuid, uuid]
    registry = sorted(tuple(r) for r in ledger.invalid_task_registry(n).collect())
    assert registry == [("1", "log"), ("ab-12", "log"), ("t9", "list")]


def test_valid_requests_and_duplicates(spark):
    rows = [
        ("A", "S1", "v", D(2020, 1, 1), D(2020, 1, 2), 2, 0, 86400, "t1"),
        ("A", "S1", "v", D(2020, 1, 1), D(2020, 1, 2), 2, 0, 86400, "t1"),
        ("A", "S1", "v", D(2020, 1, 1), D(2020, 1, 2), 2, 0, 86400, "t2"),
        ("A", "S1", "v", D(2020, 1, 1), D(2020, 1, 2), 2, 0, 86400, "t3"),
    ]
    led = spark.createDataFrame(rows, schemas.REQUEST_LEDGER)
    invalid = spark.createDataFrame([("t3",)], "task_id string")
    valid = ledger.valid_requests(led, invalid)
    assert valid.count() == 3
    dups = ledger.duplicate_requests(valid).collect()
    assert [(r["n_tasks"], r["task_ids"]) for r in dups] == [(2, ["t1", "t2"])]
    only_repeats = ledger.valid_requests(led, spark.createDataFrame([("t2",), ("t3",)], "task_id string"))
    assert ledger.duplicate_requests(only_repeats).count() == 0


def test_payload_codes_and_mismatches(spark):
    v1, v2 = "2,0,86400/103,2000,-,-/B12101", "3,0,86400/103,2000,-,-/B12101"
    payloads = spark.createDataFrame(
        [
            ("t1", "e", "2019-12-31T23:00:00Z", "2020-01-03T00:00:00Z", v1, ["S1"], "csv", "r"),
            ("t2", "e", "2019-12-31T23:00:00Z", "2020-01-04T00:00:00Z", f'["{v2}", "{v1}"]', ["S1", "S2"], "csv", "r"),
            ("t9", "e", "2019-12-31T23:00:00Z", "2020-01-03T00:00:00Z", v1, ["S1"], "csv", "r"),
        ],
        schemas.TASK_PAYLOADS,
    )
    norm = {r["task"]: r for r in ledger.normalise_payloads(payloads).collect()}
    assert norm["t2"]["variable"] == [v2, v1] and norm["t1"]["variable"] == [v1]
    assert norm["t1"]["begin_datetime"] == dt.datetime(2019, 12, 31, 23)
    led = spark.createDataFrame(
        [
            ("A", "S1", v1, D(2020, 1, 1), D(2020, 1, 2), 2, 0, 86400, "t1"),
            ("A", "S1", v1, D(2020, 1, 1), D(2020, 1, 2), 2, 0, 86400, "t2"),
            ("A", "S3", v1, D(2020, 1, 1), D(2020, 1, 2), 2, 0, 86400, "t5"),
        ],
        schemas.REQUEST_LEDGER,
    )
    issues = sorted(tuple(r) for r in ledger.payload_ledger_mismatches(led, payloads).collect())
    assert issues == [
        ("t2", "stations"),
        ("t2", "variable"),
        ("t2", "window"),
        ("t5", "no_payload"),
        ("t9", "no_ledger"),
    ]


def test_batch_sizes_use_the_envelope(spark):
    rows = [
        ("A", "S1", "v", D(2020, 1, 1), D(2020, 1, 10), 10, 0, 86400, "t1"),
        ("B", "S2", "v", D(2020, 1, 5), D(2020, 1, 20), 16, 0, 86400, "t1"),
        ("B", "S2", "v", D(2020, 1, 5), D(2020, 1, 20), 16, 0, 86400, "t1"),
    ]
    sizes = ledger.ledger_batch_sizes(spark.createDataFrame(rows, schemas.REQUEST_LEDGER), 30).collect()
    assert [(r["n_items"], r["size"], r["over_limit"]) for r in sizes] == [(2, 40, True)]
