"""Command line: run a job over a table folder.

    python -m stationflow plan   --tables T --out O [--extract daily-temperature|hourly-temperature|daily-precipitation]
    python -m stationflow ingest --tables T --store S --out O
    python -m stationflow stream --tables T --landing L --store S --out O [--continuous] [--files-per-batch N]
    python -m stationflow query  NAME --tables T --out O

On a cluster, ship the package with ``spark-submit --py-files stationflow.zip stationflow/__main__.py ...``.

``plan`` writes the manifest (JSON lines) and the oversized items; ``ingest`` replaces the ingested tasks
in the store and writes rejects, resolved stations and repeated-name warnings; ``stream`` ingests report
files as they land; ``query`` writes any other job's result as Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from stationflow.plans import audit_jobs, catalog_jobs, ingest_jobs, observation_jobs, planning_jobs, registry_jobs
from stationflow.session import RECOMMENDED_CONF

EXTRACTS = {
    "daily-temperature": planning_jobs.DAILY_TEMPERATURE,
    "hourly-temperature": planning_jobs.HOURLY_TEMPERATURE,
    "daily-precipitation": planning_jobs.DAILY_PRECIPITATION,
}
JOB_MODULES = (catalog_jobs, registry_jobs, planning_jobs, audit_jobs, ingest_jobs, observation_jobs)


def session() -> SparkSession:
    builder = SparkSession.builder.appName("stationflow")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="stationflow")
    sub = parser.add_subparsers(dest="command", required=True)
    plan = sub.add_parser("plan")
    plan.add_argument("--tables", required=True)
    plan.add_argument("--out", required=True)
    plan.add_argument("--extract", choices=sorted(EXTRACTS), default="daily-temperature")
    ingest = sub.add_parser("ingest")
    ingest.add_argument("--tables", required=True)
    ingest.add_argument("--store", required=True)
    ingest.add_argument("--out", required=True)
    stream = sub.add_parser("stream")
    stream.add_argument("--tables", required=True)
    stream.add_argument("--landing", required=True)
    stream.add_argument("--store", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--continuous", action="store_true")
    stream.add_argument("--files-per-batch", type=int, default=32)
    query = sub.add_parser("query")
    query.add_argument("name")
    query.add_argument("--tables", required=True)
    query.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = session()
    if args.command == "plan":
        planning_jobs.run_request_plan(spark, args.tables, EXTRACTS[args.extract], args.out)
    elif args.command == "ingest":
        tables = ingest_jobs.report_tables(spark, args.tables)
        ingest_jobs.run_ingest(spark, tables, args.store, args.out)
    elif args.command == "stream":
        from stationflow.sources.tables import read_station_catalog, read_task_payloads
        from stationflow.streaming.ingest import start_report_ingest

        def lookups(s):
            return read_station_catalog(s, args.tables), read_task_payloads(s, args.tables)

        start_report_ingest(
            spark,
            args.landing,
            lookups,
            args.store,
            f"{args.out}/rejects",
            f"{args.out}/resolved",
            f"{args.out}/checkpoint",
            available_now=not args.continuous,
            files_per_batch=args.files_per_batch,
        ).awaitTermination()
    else:
        find_job(args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
