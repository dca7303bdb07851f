"""Audits of the observation store and of what the reports delivered.

Aggregations here run as partial aggregates before their shuffle, so a station holding a large share
of the rows (quarter-hour series asked for repeatedly) does not gather in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.dates import local_clock_instant, parse_payload_time, utc_date
from stationflow.functions.codes import MAXIMUM, MINIMUM, decode_code
from stationflow.functions.text import requested_task, task_from_file_name
from stationflow.operators.ledger import payload_codes

OBSERVATION_COLUMNS = ("start", "stop", "value", "variable", "id", "task")
OBSERVATION_KEY = ("id", "start", "variable")


def duplicate_observations(obs: DataFrame) -> DataFrame:
    """Non-null rows whose ``(id, start, variable)`` occurs more than once in the whole table.

    The count includes null-valued rows and exact repeats, so a non-null row whose only twin is null is
    reported. Keys are counted by a partial aggregate; the rows are then semi-joined to the repeated keys,
    a join that adaptive execution can split when one key is hot.
    """
    repeated = (
        obs.groupBy(*OBSERVATION_KEY).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    )
    return obs.where(F.col("value").isNotNull()).join(repeated, list(OBSERVATION_KEY), "left_semi").select(
        *OBSERVATION_COLUMNS
    )


def stations_with_data(obs: DataFrame) -> DataFrame:
    """One example row per station with a non-null value: the first by start, variable, task, stop, value.

    The first start per station is a plain minimum, which is hashed and not sorted; only the rows at it are
    compared further.
    """
    real = obs.where(F.col("value").isNotNull())
    starts = real.groupBy(F.col("id").alias("_id")).agg(F.min("start").alias("_start"))
    at_start = real.join(starts, F.col("id").eqNullSafe(F.col("_id")) & (F.col("start") == F.col("_start")))
    first = F.min(F.struct("start", "variable", "task", "stop", "value")).alias("_first")
    return (
        at_start.groupBy("id")
        .agg(first)
        .select("_first.start", "_first.stop", "_first.value", "_first.variable", "id", "_first.task")
    )


def store_coverage(obs: DataFrame) -> DataFrame:
    """Per ``(id, variable)``: time span, all rows, non-null values and distinct contributing tasks."""
    return obs.groupBy("id", "variable").agg(
        F.min("start").alias("first_start"),
        F.max("stop").alias("last_stop"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count("value").alias("n_values"),
        F.count_distinct("task").alias("n_tasks"),
    )


def estimate_vs_received(ledger: DataFrame, obs: DataFrame) -> DataFrame:
    """Estimated lines of each request (exact repeated ledger rows counted once) against the rows the
    store holds for its task; only tasks with stored rows."""
    estimated = ledger.distinct().groupBy("task_id").agg(F.sum("count").cast("long").alias("estimated"))
    received = obs.groupBy(F.col("task").alias("task_id")).agg(F.count(F.lit(1)).alias("received"))
    return estimated.join(received, "task_id", "inner").select(
        "task_id",
        "estimated",
        "received",
        F.when(F.col("estimated") != 0, F.col("received").cast("double") / F.col("estimated")).alias("ratio"),
    )


def orphan_tasks(resolved: DataFrame, payloads: DataFrame) -> DataFrame:
    """Tasks with resolved stations but no stored payload (exact comparison)."""
    return resolved.select("task").distinct().join(payloads.select("task"), "task", "left_anti")


def inspect_task_stations(resolved: DataFrame, decoded: DataFrame) -> DataFrame:
    """Each resolved ``(task, id)`` with every catalogue series of that station, for manual checking."""
    joined = resolved.join(decoded, resolved["id"] == decoded["station"], "inner")
    return joined.select(
        resolved["task"],
        resolved["id"],
        resolved["name"],
        resolved["network"],
        decoded["begin"],
        decoded["end"],
        decoded["agg_period"],
        decoded["agg_code"],
        resolved["lon"],
        resolved["lat"],
    )


def distinct_stations(resolved: DataFrame) -> DataFrame:
    """Resolved stations made distinct: one row per station, the one with the smallest task, with the
    catalogue height exposed as ``elevation``."""
    first = F.min(F.struct("task", "name", "network", "lon", "lat", "height", "ident")).alias("_first")
    return resolved.groupBy("id").agg(first).select(
        "id",
        "_first.name",
        "_first.network",
        "_first.lon",
        "_first.lat",
        F.col("_first.height").alias("elevation"),
        "_first.ident",
        "_first.task",
    )


# Bucket length for gap detection: the time axis is cut into buckets so that one busy station's rows
# are ordered in many small window partitions instead of one.
GAP_BUCKET_SECONDS = 30 * 86400


def store_gaps(obs: DataFrame, bucket_seconds: int = GAP_BUCKET_SECONDS) -> DataFrame:
    """Time ranges inside each ``(id, variable)``'s stored span that no stored row covers.

    Rows are taken in ``(start, stop)`` order; a gap runs from the latest ``stop`` seen so far to a row's
    ``start`` when that start is later. Rows with null values count as covered: the service delivered them.
    The running maximum is computed per time bucket and carried in from earlier buckets through a small
    per-bucket summary, which gives exactly the global result without ordering a whole station in one task.
    """
    # Gaps depend only on the distinct intervals; dropping copies first (map-side) keeps repeated rows of
    # one interval from piling into one window partition.
    rows = obs.select("id", "variable", "start", "stop").distinct().withColumn(
        "_bucket", F.floor(F.unix_seconds("start") / F.lit(bucket_seconds))
    )
    per_bucket = rows.groupBy("id", "variable", "_bucket").agg(F.max("stop").alias("_bucket_stop"))
    carry = per_bucket.select(
        "id",
        "variable",
        "_bucket",
        F.max("_bucket_stop")
        .over(Window.partitionBy("id", "variable").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    within = Window.partitionBy("id", "variable", "_bucket").orderBy("start", "stop").rowsBetween(
        Window.unboundedPreceding, -1
    )
    covered = rows.join(carry, ["id", "variable", "_bucket"]).withColumn(
        "_covered_to", F.greatest(F.col("_carry"), F.max("stop").over(within))
    )
    gaps = covered.where(F.col("start") > F.col("_covered_to"))
    return gaps.select(
        "id",
        "variable",
        F.col("_covered_to").alias("gap_start"),
        F.col("start").alias("gap_end"),
        (F.unix_seconds("start") - F.unix_seconds("_covered_to")).alias("gap_seconds"),
    )


def report_delays(files: DataFrame, payloads: DataFrame, clock_zone: str, late_after_hours: float) -> DataFrame:
    """Every report file with the request it answers and how long it took to land.

    ``requested_at`` is the payload's ``request_time`` read as a wall clock in ``clock_zone``; a re-download
    answers the request of its base task. Files whose request has no payload keep null times. A file is
    ``late`` when its delay exceeds ``late_after_hours``. Only ``file_name`` and ``landed_at`` are read from
    the files, and payloads meet the files after a partial aggregate to one row per task.
    """
    requests = payloads.groupBy(F.col("task").alias("_request")).agg(
        F.max(local_clock_instant(F.col("request_time"), clock_zone)).alias("requested_at")
    )
    named = files.select("file_name", task_from_file_name(F.col("file_name")).alias("task"), "landed_at")
    joined = named.withColumn("_request", requested_task(F.col("task"))).join(requests, "_request", "left")
    delay = (F.unix_micros("landed_at") - F.unix_micros("requested_at")) / F.lit(3_600_000_000)
    return joined.select(
        "file_name",
        "task",
        "requested_at",
        "landed_at",
        delay.alias("delay_hours"),
        (delay > F.lit(late_after_hours)).alias("late"),
    )


def delivered_windows(obs: DataFrame, payloads: DataFrame) -> DataFrame:
    """Days each station's series has been delivered for: ``id, v, lo, hi`` (dates, both inclusive).

    A request counts as delivered for a station and code when the store holds any row of that station with
    the code's label under the request's task or a re-download of it; it then covers the request window. The
    window's one-hour lead-in is dropped and its end is exclusive. The store is reduced to distinct tasks,
    stations and labels by a partial aggregate before anything meets the payloads.
    """
    stored = (
        obs.where(F.col("id").isNotNull())
        .select(requested_task(F.col("task")).alias("task"), "id", F.col("variable").alias("_label"))
        .distinct()
    )
    windows = payloads.select(
        "task",
        utc_date(parse_payload_time(F.col("begin_datetime")) + F.expr("INTERVAL 1 HOUR")).alias("lo"),
        utc_date(parse_payload_time(F.col("end_datetime")) - F.expr("INTERVAL 1 MICROSECOND")).alias("hi"),
        F.explode(payload_codes("variable")).alias("v"),
    )
    fitting = stored.join(windows, "task").where(label_of(F.col("v")) == F.col("_label"))
    return fitting.select("id", "v", "lo", "hi").where(F.col("lo") <= F.col("hi"))


def label_of(code: Column) -> Column:
    """The label under which the store keeps a series code's values; null for codes that are no extremes."""
    kind = decode_code(code)["agg_code"]
    return F.when(kind == MAXIMUM, "T_MAX").when(kind == MINIMUM, "T_MIN")


def store_variable_codes(obs: DataFrame, payloads: DataFrame, ledger: DataFrame) -> DataFrame:
    """The series codes that each stored label of a task stands for: ``task, variable, v``.

    Codes come from the task's payload and from its ledger rows; a re-download is looked up under the task it
    repeats. A label without a fitting code gives one row with a null ``v``.
    """
    asked = payloads.select("task", F.explode(payload_codes("variable")).alias("v")).union(
        ledger.select("task_id", "v")
    )
    codes = asked.select(F.col("task").alias("_task"), "v", label_of(F.col("v")).alias("_label")).dropna().distinct()
    stored = obs.select("task", "variable").distinct()
    fits = (requested_task(F.col("task")) == F.col("_task")) & (F.col("variable") == F.col("_label"))
    return stored.join(codes, fits, "left").select("task", "variable", "v")


def series_gaps(decoded: DataFrame, delivered: DataFrame) -> DataFrame:
    """Stretches of each catalogue series' availability that no delivered request covers:
    ``id, v, gap_from, gap_to, n_days`` (dates, both inclusive).

    Availability (``station, v, begin, end`` of ``decoded``, repeated or overlapping rows merged) and
    delivered windows become +1/-1 events on the day they open and the day after they close. Running sums
    over one window partitioned by ``(id, v)`` give the stretches that are available but not delivered,
    and touching stretches are merged within the same partitioning. A series holds one event pair per
    catalogue row and per delivering request, whatever the volume of stored rows.
    """
    available = decoded.select(F.col("station").alias("id"), "v", F.col("begin").alias("lo"), F.col("end").alias("hi"))
    available = available.where(
        F.col("id").isNotNull() & F.col("v").isNotNull() & (F.col("lo") <= F.col("hi"))
    )

    def events(intervals: DataFrame, available_step: int, delivered_step: int) -> DataFrame:
        # Both events of an interval come from one pass over its source.
        pair = F.array(
            F.struct(F.col("lo").alias("day"), F.lit(available_step).alias("_da"), F.lit(delivered_step).alias("_dd")),
            F.struct(
                F.date_add("hi", 1).alias("day"), F.lit(-available_step).alias("_da"), F.lit(-delivered_step).alias("_dd")
            ),
        )
        return intervals.select("id", "v", F.inline(pair))

    steps = (
        events(available, 1, 0)
        .unionByName(events(delivered.select("id", "v", "lo", "hi"), 0, 1))
        .groupBy("id", "v", "day")
        .agg(F.sum("_da").alias("_da"), F.sum("_dd").alias("_dd"))
    )
    by_day = Window.partitionBy("id", "v").orderBy("day")
    running = Window.partitionBy("id", "v").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = steps.select(
        "id",
        "v",
        F.col("day").alias("gap_from"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("gap_to"),
        (F.sum("_da").over(running) > 0).alias("_open"),
        (F.sum("_dd").over(running) > 0).alias("_covered"),
    ).where(F.col("_open") & ~F.col("_covered"))
    # A stretch that starts the day after the previous one ends continues the same gap.
    joined = F.coalesce(F.date_add(F.lag("gap_to").over(by_day.orderBy("gap_from")), 1) == F.col("gap_from"), F.lit(False))
    numbered = stretches.withColumn(
        "_gap", F.sum(F.when(joined, 0).otherwise(1)).over(running.orderBy("gap_from"))
    )
    return (
        numbered.groupBy("id", "v", "_gap")
        .agg(F.min("gap_from").alias("gap_from"), F.max("gap_to").alias("gap_to"))
        .select("id", "v", "gap_from", "gap_to", (F.datediff("gap_to", "gap_from") + 1).cast("long").alias("n_days"))
    )


def request_turnaround(files: DataFrame, payloads: DataFrame, ledger: DataFrame, clock_zone: str) -> DataFrame:
    """One row per stored request: when it was made, how large it was, and when its first report landed.

    ``requested_at`` reads ``request_time`` as a wall clock in ``clock_zone``; ``n_stations`` counts the
    distinct station ids the payload names; both take the largest value over a task's stored payloads.
    ``estimated_lines`` sums the ledger estimates of the task (exact repeated ledger rows once).
    ``n_reports`` and ``first_landed_at`` cover every report answering the request, re-downloads included;
    a request no report answered keeps null times and ``n_reports`` 0. Each side is aggregated to one row
    per task before the joins.
    """
    requests = payloads.groupBy("task").agg(
        F.max(local_clock_instant(F.col("request_time"), clock_zone)).alias("requested_at"),
        F.max(F.size(F.array_distinct(F.filter("station", lambda s: s.isNotNull())))).cast("int").alias("n_stations"),
    )
    landed = (
        files.select(requested_task(task_from_file_name(F.col("file_name"))).alias("task"), "landed_at")
        .groupBy("task")
        .agg(F.min("landed_at").alias("first_landed_at"), F.count(F.lit(1)).alias("n_reports"))
    )
    estimated = (
        ledger.distinct()
        .groupBy(F.col("task_id").alias("task"))
        .agg(F.sum("count").cast("long").alias("estimated_lines"))
    )
    joined = requests.join(estimated, "task", "left").join(landed, "task", "left")
    return joined.select(
        "task",
        "requested_at",
        "n_stations",
        "estimated_lines",
        F.coalesce("n_reports", F.lit(0)).cast("long").alias("n_reports"),
        "first_landed_at",
        ((F.unix_micros("first_landed_at") - F.unix_micros("requested_at")) / F.lit(3_600_000_000)).alias(
            "delay_hours"
        ),
    )
