"""Comparing daily temperatures of stations with those of stations nearby."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0
#: Degrees that a metre of height costs.
LAPSE = 0.0065


def station_pairs(stations: DataFrame, within_km: float) -> DataFrame:
    """Ordered pairs of stations at most ``within_km`` apart: ``id, near, rise, area``.

    ``rise`` is the height of ``near`` above ``id`` in metres, 0 if one of them is unknown. Stations ``id`` of one
    ``area``, twice as wide as ``within_km``, share most of their neighbours. Stations are put into the
    cubes of a grid around the earth and meet those of their own and the adjacent cubes only, so the work follows the
    number of pairs; neither poles nor the date line need care.
    """
    lon, lat = F.radians(F.col("lon") / 1e6), F.radians(F.col("lat") / 1e6)
    placed = stations.select("id", "height", lon.alias("lon"), lat.alias("lat"))
    side = within_km / EARTH_KM
    xyz = (F.cos("lat") * F.cos("lon"), F.cos("lat") * F.sin("lon"), F.sin("lat"))
    cell = [F.floor(x / side) for x in xyz]
    around = [F.struct(*((c + s).alias(n) for c, s, n in zip(cell, steps, "xyz"))) for steps in product((-1, 0, 1), repeat=3)]
    here = placed.withColumns(
        {"cell": F.struct(*(c.alias(n) for c, n in zip(cell, "xyz"))), "area": F.xxhash64(*(F.floor(c / 2) for c in cell))}
    )
    there = placed.select(*(F.col(c).alias(f"{c}2") for c in placed.columns), F.explode(F.array(*around)).alias("cell"))

    def square(x: Column) -> Column:
        return x * x

    half = square(F.sin((F.col("lat2") - F.col("lat")) / 2)) + F.cos("lat") * F.cos("lat2") * square(
        F.sin((F.col("lon2") - F.col("lon")) / 2)
    )
    km = 2 * EARTH_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0)))
    pairs = here.join(there, "cell").where((F.col("id") != F.col("id2")) & (km <= within_km))
    rise = F.coalesce(F.col("height2") - F.col("height"), F.lit(0.0))
    return pairs.select("id", F.col("id2").alias("near"), rise.alias("rise"), "area")


def medians(values: pd.DataFrame, stations: pd.DataFrame) -> pd.DataFrame:
    """The median of each station's neighbours for every day and variable that one of them has.

    ``values`` are those of the neighbours (``near, variable, day, value``); ``stations`` have their neighbours in lists
    (``id, first, last, near, rise``), and get days from ``first`` to ``last`` only.
    """
    made = [(np.array([], "object"), np.array([], "int32"), np.array([], "object"), np.array([]), np.array([], "int64"))]
    row, names = pd.factorize(values["near"])
    kind, variables = pd.factorize(values["variable"])
    day, days = pd.factorize(values["day"], sort=True)
    table = np.full((len(variables), len(days), len(names)), np.nan)
    table[kind, day, row] = values["value"]
    names = pd.Index(names)
    for station in stations.itertuples():
        at = names.get_indexer(station.near)
        some = slice(*np.searchsorted(days, [station.first, station.last + 1]))
        seen = np.sort(table[:, some, at[at >= 0]] + LAPSE * station.rise[at >= 0])  # missing values come last
        n = np.count_nonzero(~np.isnan(seen), axis=2)
        v, d = np.nonzero(n)
        n = n[v, d]
        expected = 0.5 * seen[v, d, (n - 1) // 2] + 0.5 * seen[v, d, n // 2]
        made.append((np.full(len(n), station.id, "object"), days[some][d], variables[v], expected, n))
    return pd.DataFrame(dict(zip(("id", "day", "variable", "expected", "n_neighbours"), map(np.concatenate, zip(*made)))))


def expected_values(days: DataFrame, pairs: DataFrame) -> DataFrame:
    """What the neighbours let expect for each station, day and variable: ``id, day, variable, expected, n_neighbours``.

    ``days`` (``id, day, variable, value``) are the measured values, one per station, day and variable; the expected one
    is the median of the neighbours', brought to the station's height. Each station gets the days from its first measured
    one to its last. A task compares the stations of one ``area`` over one year (without areas in ``pairs``, one station),
    so values are copied to the few areas around them and not to every neighbour, of which dense networks have hundreds.
    """
    if "area" not in pairs.columns:
        pairs = pairs.withColumn("area", F.xxhash64("id"))
    spans = days.groupBy("id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    lists = pairs.groupBy("area", "id").agg(F.collect_list(F.struct("near", "rise")).alias("_near"))
    stations = lists.join(spans, "id").select(
        F.col("area").alias("place"),
        F.explode(F.sequence(F.year("first"), F.year("last"))).alias("year"),
        "id",
        F.unix_date("first").alias("first"),
        F.unix_date("last").alias("last"),
        F.col("_near.near").alias("near"),
        F.col("_near.rise").alias("rise"),
    )
    values = (
        days.withColumnRenamed("id", "near")
        .join(pairs.select("near", "area").distinct(), "near")
        .select("area", F.year("day").alias("year"), "near", "variable", F.unix_date("day").alias("day"), "value")
    )
    compared = (
        values.groupBy("area", "year")
        .cogroup(stations.groupBy("place", "year"))
        .applyInPandas(medians, "id string, day int, variable string, expected double, n_neighbours long")
    )
    return compared.withColumn("day", F.date_from_unix_date("day"))


def neighbour_check(days: DataFrame, expected: DataFrame, tolerance: float) -> DataFrame:
    """Measured days beside what is expected; ``suspect`` if two or more neighbours differ by over ``tolerance``."""
    suspect = (F.col("n_neighbours") >= 2) & (F.abs(F.col("value") - F.col("expected")) > tolerance)
    return days.join(expected, ["id", "day", "variable"]).select(
        "id", "day", "variable", "value", "expected", "n_neighbours", suspect.alias("suspect")
    )


def complete_series(days: DataFrame, expected: DataFrame) -> DataFrame:
    """Every day from a series' first to its last: ``id, variable, day, value, source``.

    A missing day is estimated from the neighbours and the station's usual difference from them in that calendar month.
    """
    spans = days.groupBy("id", "variable").agg(F.sequence(F.min("day"), F.max("day")).alias("_days"))
    every = spans.select("id", "variable", F.explode("_days").alias("day"))
    known = every.join(days, ["id", "variable", "day"], "left").join(expected, ["id", "variable", "day"], "left")
    offset = F.avg(F.col("value") - F.col("expected")).over(Window.partitionBy("id", "variable", F.month("day")))
    joined = known.withColumn("_offset", offset)
    estimate = F.col("expected") + F.col("_offset")
    source = F.when(F.col("value").isNotNull(), "measured").when(estimate.isNotNull(), "estimated").otherwise("missing")
    return joined.select("id", "variable", "day", F.coalesce("value", estimate).alias("value"), source.alias("source"))


def shifts(x: np.ndarray, least: float, shortest: int) -> tuple[list[tuple[int, float, float]], float | None]:
    """Where the level of a series changes: position after the change, statistic and shift; and the largest statistic.

    The statistic compares the means before and after each position of the standardised series. Both sides of a change
    are searched again.
    """
    found, largest, parts = [], None, [(0, len(x))]
    while parts:
        first, end = parts.pop()
        part = x[first:end]
        n = len(part)
        if n < 2 * shortest or np.ptp(part) == 0:
            continue
        z = (part - part.mean()) / part.std(ddof=1)
        k = np.arange(shortest, n - shortest + 1)
        before = np.cumsum(z)[k - 1]
        t = before**2 / k + (z.sum() - before) ** 2 / (n - k)
        at = int(t.argmax())
        largest = float(t[at]) if largest is None else largest
        if t[at] > least:
            cut = int(k[at])
            found.append((first + cut, float(t[at]), float(part[cut:].mean() - part[:cut].mean())))
            parts += [(first, first + cut), (first + cut, end)]
    return sorted(found), largest


def series_breaks(checked: DataFrame, least: float = 10.0, shortest: int = 12) -> DataFrame:
    """Months in which a station's level shifts against its neighbours: ``id, variable, month, statistic, shift``.

    ``checked`` is the neighbour check. A searched series without a break gives one row without month and shift. A task
    gets one series of monthly means, which a century of data makes 1,200 rows.
    """
    months = checked.groupBy("id", "variable", F.trunc("day", "month").alias("month")).agg(
        F.avg(F.col("value") - F.col("expected")).alias("x")
    )

    def search(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("month", ignore_index=True)
        found, largest = shifts(series["x"].to_numpy(), least, shortest)
        if not found:
            found = [] if largest is None else [(None, largest, None)]
        rows = [(None if at is None else series["month"][at], t, shift) for at, t, shift in found]
        made = pd.DataFrame(rows, columns=["month", "statistic", "shift"], dtype="object")
        made.insert(0, "id", series["id"][0])
        made.insert(1, "variable", series["variable"][0])
        return made

    return months.groupBy("id", "variable").applyInPandas(search, "id string, variable string, month date, statistic double, shift double")
