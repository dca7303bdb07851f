"""What users analyse, derived from the raw store: one value per interval, daily extremes and monthly normals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.dates import utc_date
from stationflow.functions.text import requested_task

MICROS = 1_000_000
#: Longest interval, in hours, that still belongs to one day: a day whose clock is set back.
LONGEST_DAY = 25
#: Each daily column with the seconds that its intervals cover, by stored variable.
DAILY = {"T_MAX": ("t_max", "max_seconds"), "T_MIN": ("t_min", "min_seconds")}


def real_value() -> Column:
    """The value, with NaN as null."""
    return F.when(~F.isnan("value"), F.col("value"))


def consolidate(obs: DataFrame, payloads: DataFrame) -> DataFrame:
    """One row per station, variable and interval: ``start, stop, value, variable, id, task, n_distinct``.

    Value and task come from the row with a value whose request is newest; requests without a payload are oldest,
    and equals are settled by the greater task, then the greater value. ``n_distinct`` counts the different values,
    so more than 1 means that deliveries disagree. Intervals without any value stay, with a null value.
    """
    requests = payloads.groupBy(F.col("task").alias("_request")).agg(F.max("request_time").alias("_asked"))
    dated = obs.withColumns({"_value": real_value(), "_base": requested_task(F.col("task"))}).join(
        requests, F.col("_base") == F.col("_request"), "left"
    )
    newest = F.max(F.struct(F.col("_value").isNotNull(), "_asked", "task", F.col("_value").alias("value")))
    return (
        dated.groupBy("id", "variable", "start", "stop")
        .agg(newest.alias("_newest"), F.size(F.collect_set(F.col("_value") + 0.0)).cast("long").alias("n_distinct"))
        .select("start", "stop", "_newest.value", "variable", "id", "_newest.task", "n_distinct")
    )


def day_of(start: Column, stop: Column, zone: str) -> Column:
    """The calendar day of ``zone`` that holds the middle of an interval, given in microseconds."""
    middle = F.timestamp_micros(start + F.floor((stop - start) / 2))
    return utc_date(F.from_utc_timestamp(middle, zone))


def daily_extremes(obs: DataFrame, zone: str) -> DataFrame:
    """Per station and day of ``zone``: ``id, day, t_min, t_max, min_seconds, max_seconds``.

    An interval belongs to the day that holds its midpoint; intervals without a value, without length or longer than
    a day are left out. The seconds are those that a variable's intervals cover, overlaps counted once. Intervals
    are made distinct before they are put in order, and a day has few, so repeated requests make no large group.
    """
    start, stop = F.unix_micros("start"), F.unix_micros("stop")
    rows = obs.where(F.col("variable").isin(*DAILY) & real_value().isNotNull()).select(
        "id", "variable", "value", start.alias("_from"), stop.alias("_to"),
        day_of(start, stop, zone).alias("day"),
    )
    length = F.col("_to") - F.col("_from")
    intervals = (
        rows.where((length > 0) & (length <= LONGEST_DAY * 3600 * MICROS))
        .repartition("id", "day")  # serves all steps below, so that the store is shuffled once
        .groupBy("id", "day", "variable", "_from", "_to")
        .agg(F.min("value").alias("_least"), F.max("value").alias("_most"))
    )
    earlier = Window.partitionBy("id", "day").orderBy("_from", "_to").rowsBetween(Window.unboundedPreceding, -1)

    def of(variable: str, column: str | Column) -> Column:
        return F.when(F.col("variable") == variable, column)

    def added(variable: str) -> Column:
        """The time that an interval covers beyond the earlier ones of its variable."""
        reached = F.greatest("_from", F.max(of(variable, F.col("_to"))).over(earlier))
        return of(variable, F.greatest(F.col("_to") - reached, F.lit(0)))

    def seconds(name: str) -> Column:
        return F.coalesce(F.floor(F.sum(name) / MICROS), F.lit(0)).cast("long").alias(name)

    return (
        intervals.withColumns({covered: added(variable) for variable, (_, covered) in DAILY.items()})
        .groupBy("id", "day")
        .agg(
            F.min(of("T_MIN", F.col("_least"))).alias("t_min"),
            F.max(of("T_MAX", F.col("_most"))).alias("t_max"),
            seconds("min_seconds"),
            seconds("max_seconds"),
        )
    )


def monthly_totals(obs: DataFrame, zone: str, min_hours: int = 20, wet: float = 1.0) -> DataFrame:
    """Per station and month: ``id, month, total, n_days, wet_days, max_day``; ``obs`` has one row per interval.

    A day's amount is the sum over its longest kind of interval (days before hours, hours before quarters) of which
    ``min_hours`` are there, so amounts delivered at several resolutions count once. Days without one are missing. Sums are rounded, so that ten
    tenths of a millimetre make a wet day in whatever order they are added.
    """
    start, stop = F.unix_micros("start"), F.unix_micros("stop")
    rows = obs.where(real_value().isNotNull()).select(
        "id", "value", (stop - start).alias("_length"), day_of(start, stop, zone).alias("_day")
    )
    amounts = (
        rows.where(F.col("_length").between(1, LONGEST_DAY * 3600 * MICROS))
        .groupBy("id", "_day", "_length")
        .agg(F.round(F.sum("value"), 9).alias("_amount"), F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") * F.col("_length") >= min_hours * 3600 * MICROS)
    )
    days = amounts.groupBy("id", "_day").agg(F.max_by("_amount", "_length").alias("_amount"))
    return days.groupBy("id", F.trunc("_day", "month").alias("month")).agg(
        F.sum("_amount").alias("total"),
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("_amount") >= wet).alias("wet_days"),
        F.max("_amount").alias("max_day"),
    )


def counting_days(daily: DataFrame, min_hours: int) -> DataFrame:
    """Daily extremes as ``id, day, variable, value``: those whose intervals cover ``min_hours``."""
    kinds = F.array(
        *(
            F.struct(F.lit(variable).alias("variable"), F.col(value).alias("value"), F.col(covered).alias("seconds"))
            for variable, (value, covered) in DAILY.items()
        )
    )
    days = daily.select("id", "day", F.inline(kinds))
    return days.where(F.col("value").isNotNull() & (F.col("seconds") >= min_hours * 3600)).drop("seconds")


def yearly_indices(days: DataFrame) -> DataFrame:
    """Per station and year, how many counting days are frosty, icy or hot, and the longest runs of them.

    ``days`` are counting days. Runs end with the year and at days that do not count. Columns are null where no day of
    their variable counts.
    """
    value, highest, lowest = F.col("value"), F.col("variable") == "T_MAX", F.col("variable") == "T_MIN"
    kinds = {
        "summer_days": highest & (value > 25),
        "ice_days": highest & (value < 0),
        "frost_days": lowest & (value < 0),
        "tropical_nights": lowest & (value > 20),
    }
    years = days.select("id", F.year("day").alias("year"), "day", "variable", *(k.alias(n) for n, k in kinds.items()))
    counts = years.groupBy("id", "year").agg(
        F.count_if(highest).alias("max_days"), F.count_if(lowest).alias("min_days"), *(F.count_if(n).alias(n) for n in kinds)
    )
    # Days of a run differ equally from their rank.
    rank = F.row_number().over(Window.partitionBy("id", "year", "variable").orderBy("day"))
    runs = (
        years.where("summer_days or frost_days")
        .withColumn("_run", F.date_sub("day", rank))
        .groupBy("id", "year", "variable", "_run")
        .count()
        .groupBy("id", "year")
        .agg(F.max(F.when(highest, F.col("count"))).alias("_summer"), F.max(F.when(lowest, F.col("count"))).alias("_frost"))
    )

    def known(name: str, count: str | Column, of: str) -> Column:
        return F.when(F.col(of) > 0, F.coalesce(count, F.lit(0))).alias(name)

    return counts.join(runs, ["id", "year"], "left").select(
        "id",
        "year",
        "max_days",
        "min_days",
        known("summer_days", "summer_days", "max_days"),
        known("ice_days", "ice_days", "max_days"),
        known("frost_days", "frost_days", "min_days"),
        known("tropical_nights", "tropical_nights", "min_days"),
        known("longest_summer_run", "_summer", "max_days"),
        known("longest_frost_run", "_frost", "min_days"),
    )


def monthly_normals(daily: DataFrame, first_year: int, last_year: int, min_hours: int, max_missing: int) -> DataFrame:
    """Per station, variable and calendar month: ``id, variable, month, normal, n_years``.

    ``daily`` are daily extremes. A day counts when its intervals cover ``min_hours``, and a year's month when at
    most ``max_missing`` of its days do not count. The normal is the mean of the years' monthly means.
    """
    days = counting_days(daily.where(F.year("day").between(first_year, last_year)), min_hours)
    months = (
        days.groupBy("id", "variable", F.last_day("day").alias("_end"))
        .agg(F.avg("value").alias("_mean"), F.count(F.lit(1)).alias("_days"))
        .where(F.dayofmonth("_end") - F.col("_days") <= max_missing)
    )
    return months.groupBy("id", "variable", F.month("_end").alias("month")).agg(
        F.avg("_mean").alias("normal"), F.count(F.lit(1)).alias("n_years")
    )
