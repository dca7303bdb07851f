"""Extract planning: time sections, the request queue, resuming against the ledger, ordering.

A queue item is one station, series code and time section, with the days to request and an estimate
of the lines the service returns for them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.dates import expected_lines
from stationflow.operators.catalog import filter_active, select_series
from stationflow.operators.ranking import rank_by

QUEUE_COLUMNS = ("name", "id", "v", "from", "to", "count", "timeline_section", "agg_period")
QUEUE_KEY = ("id", "v", "timeline_section")
DEFAULT_MAX_DAYS = 15 * 365
DEFAULT_MAX_LINES = 18000


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def check_grid(from_date, to_date, max_days: int) -> tuple[dt.date, dt.date, int]:
    """Validate a section grid: ``from_date <= to_date`` and ``max_days >= 1``."""
    start, stop = _as_date(from_date), _as_date(to_date)
    if stop < start:
        raise ValueError(f"reversed date range: {start} > {stop}")
    if int(max_days) < 1:
        raise ValueError(f"max_days must be at least 1, got {max_days}")
    return start, stop, int(max_days)


def section_count(from_date, to_date, max_days: int) -> int:
    """Number of sections: cuts at ``from_date + k * max_days`` and at ``to_date``, empty pairs dropped."""
    start, stop, n = check_grid(from_date, to_date, max_days)
    days = (stop - start).days
    return -(-days // n)


def time_sections(spark: SparkSession, from_date, to_date, max_days: int = DEFAULT_MAX_DAYS) -> DataFrame:
    """Sections ``(timeline_section, from, to)``. Neighbours share their boundary day; ``from == to``
    of the whole range gives no sections."""
    start, stop, n = check_grid(from_date, to_date, max_days)
    k = section_count(start, stop, n)
    one = spark.range(1)
    if k == 0:
        return one.select(
            F.lit(None).cast("int").alias("timeline_section"),
            F.lit(None).cast("date").alias("from"),
            F.lit(None).cast("date").alias("to"),
        ).where(F.lit(False))
    base = F.lit(start).cast("date")
    return (
        one.select(F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("timeline_section"))
        .select(
            "timeline_section",
            F.date_add(base, F.col("timeline_section") * n).alias("from"),
            F.least(F.date_add(base, (F.col("timeline_section") + 1) * n), F.lit(stop).cast("date")).alias("to"),
        )
    )


def cut_into_sections(catalog: DataFrame, from_date, to_date, max_days: int) -> DataFrame:
    """Each catalogue row once per section it overlaps (``begin <= section to and end >= section from``),
    with ``from``/``to`` clipped to the row's availability.

    The overlap is computed per row: the candidate section numbers follow from the row's own dates, are
    generated with ``sequence`` and checked exactly, so there is no join against the section table.
    """
    start, stop, n = check_grid(from_date, to_date, max_days)
    k = section_count(start, stop, n)
    total_days = (stop - start).days
    base = F.lit(start).cast("date")
    d_begin = F.datediff(F.col("begin"), base)
    d_end = F.datediff(F.col("end"), base)
    lo = F.greatest(F.lit(0), F.floor(d_begin / F.lit(n)).cast("int") - 1)
    hi = F.least(F.lit(k - 1), F.floor(d_end / F.lit(n)).cast("int"))
    candidates = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))
    sec_from_days = F.col("timeline_section") * n
    sec_to_days = F.least((F.col("timeline_section") + 1) * n, F.lit(total_days))
    return (
        catalog.withColumn("timeline_section", F.explode(candidates))
        .where((d_begin <= sec_to_days) & (d_end >= sec_from_days))
        .withColumn("_sec_from", F.date_add(base, sec_from_days))
        .withColumn("_sec_to", F.date_add(base, sec_to_days))
    )


def clip_intervals(cut: DataFrame) -> DataFrame:
    """Clip each row's availability to its section: ``from = max(begin, section from)``,
    ``to = min(end, section to)``."""
    return cut.withColumn("from", F.greatest("begin", "_sec_from")).withColumn("to", F.least("end", "_sec_to"))


def estimate_rows(clipped: DataFrame) -> DataFrame:
    """The eight queue columns, with ``count = ((to - from) days + 1) * 86400 // agg_period``."""
    return clipped.select(
        "name",
        "id",
        "v",
        "from",
        "to",
        expected_lines(F.col("from"), F.col("to"), F.lit(1), F.col("agg_period")).alias("count"),
        F.col("timeline_section").cast("int"),
        F.col("agg_period").cast("int"),
    )


def plan_queue(
    catalog: DataFrame,
    variables,
    agg_codes,
    agg_period: int,
    from_date,
    to_date,
    max_days: int = DEFAULT_MAX_DAYS,
) -> DataFrame:
    """The request queue from a joined catalogue: selected, active series cut into sections, with
    ``count = ((to - from) days + 1) * 86400 // agg_period``. Repeated catalogue rows stay repeated."""
    if agg_period < 1:
        raise ValueError("agg_period must be at least one second: lines cannot be estimated without a period")
    start, stop, n = check_grid(from_date, to_date, max_days)
    picked = filter_active(select_series(catalog, variables, agg_codes, agg_period), start, stop)
    return estimate_rows(clip_intervals(cut_into_sections(picked, start, stop, n)))


def pending(queue: DataFrame, valid_ledger: DataFrame, resume: bool = True) -> DataFrame:
    """Queue items not yet requested under a valid task, compared on ``(id, v, timeline_section)`` only.

    Dates are not compared: a ledger belongs to one section grid. With ``resume`` off nothing is removed.
    """
    if not resume:
        return queue
    done = valid_ledger.select(*QUEUE_KEY)
    return queue.join(done, list(QUEUE_KEY), "left_anti").select(*queue.columns)


def order_queue(queue: DataFrame, rank_col: str = "rank") -> DataFrame:
    """Largest first: ``count`` descending, ``timeline_section`` descending, then ``id`` and ``v``;
    ``rank`` numbers the items from 1 in that order."""
    order = [F.col("count").desc(), F.col("timeline_section").desc(), F.col("id").asc(), F.col("v").asc()]
    return rank_by(queue, order, rank_col)


def oversized(queue: DataFrame, max_lines: int = DEFAULT_MAX_LINES) -> DataFrame:
    """Items too large for one request (``count > max_lines``)."""
    return queue.where(F.col("count") > F.lit(int(max_lines)))


def fitting(queue: DataFrame, max_lines: int = DEFAULT_MAX_LINES) -> DataFrame:
    """Items that can enter a batch (``count <= max_lines``)."""
    return queue.where(F.col("count") <= F.lit(int(max_lines)))

