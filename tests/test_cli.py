"""The command line runs a job and writes its result."""

from __future__ import annotations

import tempfile

from stationflow import __main__ as cli


def test_query_command_writes_parquet(spark, data_dir):
    out = tempfile.mkdtemp(prefix="cli-") + "/coverage"
    cli.main(["query", "store_coverage", "--tables", f"{data_dir}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_plan_command_writes_manifest(spark, data_dir):
    out = tempfile.mkdtemp(prefix="cli-") + "/plan"
    cli.main(["plan", "--tables", f"{data_dir}/sf0.001", "--out", out, "--extract", "daily-precipitation"])
    assert spark.read.json(f"{out}/manifest").count() > 0
    spark.read.parquet(f"{out}/oversized")
