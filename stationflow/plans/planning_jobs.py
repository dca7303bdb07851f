"""Planning jobs: from the catalogues to ordered pending work and ready-to-submit request batches.

The planning job is one lazy plan: catalogue scan, selection, sections, resume against the ledger,
ordering, packing and the payload aggregate. Its outputs are the manifest (one payload per batch) and the
items too large for any request, which the user can re-plan with shorter sections.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.codes import ACCUMULATION, DAILY, HOURLY, MAXIMUM, MINIMUM, PRECIPITATION, TEMPERATURE
from stationflow.operators import batching, planning
from stationflow.operators import catalog as cat
from stationflow.operators import ledger as led
from stationflow.plans.catalog_jobs import joined_catalog
from stationflow.plans.registry_jobs import extract_task_ids
from stationflow.session import scratch_path
from stationflow.sources.files import read_series_json, read_station_json
from stationflow.sources.tables import read_request_ledger


@dataclass(frozen=True)
class ExtractPlan:
    """Parameters of one bulk extract."""

    variables: tuple = (TEMPERATURE,)
    agg_codes: tuple = (MAXIMUM, MINIMUM)
    agg_period: int = DAILY
    from_date: str = "1990-01-01"
    to_date: str = "2025-01-01"
    max_days: int = planning.DEFAULT_MAX_DAYS
    max_lines: int = planning.DEFAULT_MAX_LINES
    resume: bool = True


DAILY_TEMPERATURE = ExtractPlan()
HOURLY_TEMPERATURE = ExtractPlan(agg_period=HOURLY, max_days=730)
# The project's example extract: daily accumulated precipitation, 1989-01-01 to 2021-01-01.
DAILY_PRECIPITATION = ExtractPlan(
    variables=(PRECIPITATION,), agg_codes=(ACCUMULATION,), from_date="1989-01-01", to_date="2021-01-01"
)


def queue_for(spark: SparkSession, base: str, plan: ExtractPlan, catalog: DataFrame | None = None) -> DataFrame:
    """The request queue of ``plan`` over ``catalog``, by default the joined catalogue tables in ``base``."""
    return planning.plan_queue(
        joined_catalog(spark, base) if catalog is None else catalog,
        plan.variables,
        plan.agg_codes,
        plan.agg_period,
        plan.from_date,
        plan.to_date,
        plan.max_days,
    )


def pending_for(spark: SparkSession, base: str, plan: ExtractPlan, catalog: DataFrame | None = None) -> DataFrame:
    """Queue items of ``plan`` not yet requested under a valid task, unordered."""
    queue = queue_for(spark, base, plan, catalog)
    if not plan.resume:
        return queue
    valid = led.valid_requests(read_request_ledger(spark, base), extract_task_ids(spark, base))
    return planning.pending(queue, valid, True)


def ordered_pending(spark: SparkSession, base: str, plan: ExtractPlan, catalog: DataFrame | None = None) -> DataFrame:
    return planning.order_queue(pending_for(spark, base, plan, catalog))


def packed_for(spark: SparkSession, base: str, plan: ExtractPlan) -> DataFrame:
    ranked = ordered_pending(spark, base, plan)
    return batching.pack_batches(planning.fitting(ranked, plan.max_lines), plan.max_lines)


@dataclass
class RequestPlan:
    """Outputs of the planning job."""

    manifest: DataFrame
    packed: DataFrame
    oversized: DataFrame


def request_plan(spark: SparkSession, base: str, plan: ExtractPlan, catalog: DataFrame | None = None) -> RequestPlan:
    """Manifest, packed items and oversized items of ``plan``; oversized items are an output, not an error."""
    ranked = ordered_pending(spark, base, plan, catalog)
    packed = batching.pack_batches(planning.fitting(ranked, plan.max_lines), plan.max_lines)
    return RequestPlan(
        manifest=batching.batch_manifest(packed),
        packed=packed,
        oversized=planning.oversized(ranked, plan.max_lines),
    )


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Write the manifest as JSON lines, one payload per batch, for submission outside the cluster."""
    manifest.write.mode("errorifexists").json(path)


def run_request_plan(
    spark: SparkSession, base: str, plan: ExtractPlan, out_path: str | None = None, catalog: DataFrame | None = None
) -> DataFrame:
    """The planning job: write the manifest (JSON lines) and the oversized items (Parquet) below
    ``out_path`` (a new folder under the checkpoint root by default) and return the manifest."""
    out = out_path or scratch_path(spark, "request-plan")
    result = request_plan(spark, base, plan, catalog)
    write_manifest(result.manifest, f"{out}/manifest")
    result.oversized.write.mode("errorifexists").parquet(f"{out}/oversized")
    return result.manifest


def plan_from_json(
    spark: SparkSession, base: str, stations: str, series: str, plan: ExtractPlan = ExtractPlan(), out_path: str | None = None
) -> DataFrame:
    """The planning job over the two JSON catalogue files as the service publishes them, at the paths ``stations``
    and ``series``; only the ledger and the notes come from the tables in ``base``."""
    catalog = cat.join_catalog(read_station_json(spark, stations), cat.decode_series(read_series_json(spark, series)))
    return run_request_plan(spark, base, plan, out_path, catalog)


def plan_extract_queue(
    spark: SparkSession,
    base: str,
    variables=DAILY_TEMPERATURE.variables,
    agg_codes=DAILY_TEMPERATURE.agg_codes,
    agg_period: int = DAILY_TEMPERATURE.agg_period,
    from_date=DAILY_TEMPERATURE.from_date,
    to_date=DAILY_TEMPERATURE.to_date,
    max_days: int = DAILY_TEMPERATURE.max_days,
) -> DataFrame:
    """Selected catalogue series cut into time sections, with the lines each item returns."""
    plan = ExtractPlan(tuple(variables), tuple(agg_codes), agg_period, from_date, to_date, max_days)
    return queue_for(spark, base, plan)


def resume_pending_queue(spark: SparkSession, base: str, resume: bool = True) -> DataFrame:
    """Queue items not yet requested under a valid task, largest first, with their ``rank``."""
    plan = ExtractPlan(resume=resume)
    return ordered_pending(spark, base, plan)


def oversized_requests(spark: SparkSession, base: str) -> DataFrame:
    """Hourly queue items too large for one request (no resume)."""
    plan = ExtractPlan(agg_period=HOURLY, resume=False)
    return planning.oversized(queue_for(spark, base, plan), plan.max_lines)


def pack_request_batches(spark: SparkSession, base: str) -> DataFrame:
    """Every pending daily-temperature item that fits, assigned to a batch and a position."""
    return packed_for(spark, base, DAILY_TEMPERATURE).drop("rank")


def build_request_manifest(spark: SparkSession, base: str) -> DataFrame:
    """One ready-to-submit payload row per batch of the daily-temperature extract."""
    return run_request_plan(spark, base, DAILY_TEMPERATURE)


def hourly_request_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Hourly temperature extremes in two-year sections, resumed against the ledger and packed."""
    return run_request_plan(spark, base, HOURLY_TEMPERATURE)


def precipitation_request_manifest(spark: SparkSession, base: str) -> DataFrame:
    """The example extract: daily accumulated precipitation 1989-2021, packed into request batches."""
    return run_request_plan(spark, base, DAILY_PRECIPITATION)


def request_progress(spark: SparkSession, base: str) -> DataFrame:
    """Per station and series: sections planned, requested and pending, with the pending lines."""
    valid = led.valid_requests(read_request_ledger(spark, base), extract_task_ids(spark, base))
    return led.request_progress(queue_for(spark, base, ExtractPlan(resume=False)), valid)


def accepted_ledger_rows(packed: DataFrame, accepted: DataFrame) -> DataFrame:
    """Ledger rows of accepted batches: each packed item tagged with its batch's ``task_id``.

    ``accepted`` maps batch keys (``timeline_section, agg_period, v, batch_no``) to ``task_id``.
    """
    tagged = packed.join(accepted.select(*batching.BATCH_KEYS, "task_id"), list(batching.BATCH_KEYS), "inner")
    return tagged.select(
        "name",
        "id",
        "v",
        "from",
        "to",
        F.col("count").cast("long").alias("count"),
        "timeline_section",
        "agg_period",
        "task_id",
    )


def accepted_payloads(manifest: DataFrame, accepted: DataFrame, email: str, request_time=None) -> DataFrame:
    """Payload registry rows of accepted batches, stamped with ``request_time`` in UTC (now by default).

    ``variable`` is stored as the registry stores it: the code text for one code, a JSON array otherwise.
    """
    from stationflow.functions.dates import utc_text

    stamp = F.lit(request_time) if request_time is not None else utc_text(F.current_timestamp())
    joined = manifest.join(accepted.select(*batching.BATCH_KEYS, "task_id"), list(batching.BATCH_KEYS), "inner")
    return joined.select(
        F.col("task_id").alias("task"),
        F.lit(email).alias("email"),
        "begin_datetime",
        "end_datetime",
        F.when(F.size("variable") == 1, F.col("variable")[0]).otherwise(F.to_json("variable")).alias("variable"),
        "station",
        "fmt",
        stamp.alias("request_time"),
    )


def upsert_payloads(old: DataFrame, new: DataFrame) -> DataFrame:
    """The payload registry with ``new`` payloads inserted or replacing those of the same task."""
    return old.join(new.select("task"), "task", "left_anti").unionByName(new)


def register_tasks(
    spark: SparkSession,
    packed: DataFrame,
    manifest: DataFrame,
    accepted: DataFrame,
    payloads: DataFrame,
    payload_snapshot_path: str,
    ledger_append_path: str,
    email: str,
    request_time=None,
) -> DataFrame:
    """Record accepted batches: write the upserted payload registry as a new snapshot, then append the
    batches' items to the ledger. Payloads go first, so a crash in between leads to a repeated request,
    never to a lost payload. Returns the appended ledger rows as written."""
    new_payloads = accepted_payloads(manifest, accepted, email, request_time)
    upsert_payloads(payloads, new_payloads).write.mode("errorifexists").parquet(payload_snapshot_path)
    accepted_ledger_rows(packed, accepted).write.mode("append").parquet(ledger_append_path)
    return spark.read.parquet(ledger_append_path)
