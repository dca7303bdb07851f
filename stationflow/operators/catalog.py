"""Station and series catalogues: decoding, joining, selecting and validating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.codes import MAXIMUM, MINIMUM, decode_code
from stationflow.functions.dates import leading_date
from stationflow.functions.text import fold_name

STATION_COLUMNS = ("id", "name", "network", "lon", "lat", "height", "ident")
DECODED_COLUMNS = ("v", "begin", "end", "agg_code", "agg_period", "L1", "L2", "L3", "L4", "variable")


def decode_series(series: DataFrame) -> DataFrame:
    """Raw series rows (``station, v, begin, end``) to decoded rows.

    ``v`` stays the raw code; the seven decoded fields are null when the code does not match.
    ``begin`` and ``end`` become the calendar dates of their first ten characters. Repeated rows stay.
    """
    fields = decode_code(F.col("v"))
    return series.select(
        "station",
        "v",
        leading_date(F.col("begin")).alias("begin"),
        leading_date(F.col("end")).alias("end"),
        *[fields[name].alias(name) for name in ("agg_code", "agg_period", "L1", "L2", "L3", "L4", "variable")],
    )


def join_catalog(stations: DataFrame, decoded: DataFrame) -> DataFrame:
    """Station columns followed by the decoded series columns, for series of catalogued stations.

    An inner equi-join on ``id = station``; the catalogue is small, so adaptive execution broadcasts it
    when its measured size allows and falls back to a shuffle join otherwise.
    """
    joined = stations.join(decoded, stations["id"] == decoded["station"], "inner")
    return joined.select(*[stations[c] for c in STATION_COLUMNS], *[decoded[c] for c in DECODED_COLUMNS])


def filter_active(catalog: DataFrame, from_date, to_date) -> DataFrame:
    """Series holding data inside ``[from_date, to_date]``: ``end >= from_date and begin <= to_date``."""
    return catalog.where(
        (F.col("end") >= F.lit(from_date).cast("date")) & (F.col("begin") <= F.lit(to_date).cast("date"))
    )


def series_selector(spark, variables, agg_codes, agg_period: int) -> DataFrame:
    """The selection as a table: every variable with every code, and one period. Scalars count as
    one-item lists."""
    variables = [variables] if isinstance(variables, str) else list(variables)
    agg_codes = [agg_codes] if isinstance(agg_codes, int) else [int(c) for c in agg_codes]
    rows = [(v, c, int(agg_period)) for v in variables for c in agg_codes]
    return spark.createDataFrame(rows, "variable string, agg_code int, agg_period int")


def select_series(catalog: DataFrame, variables, agg_codes, agg_period: int) -> DataFrame:
    """Series whose variable, aggregation code and period are selected.

    Scalars count as one-item lists. The selection is the cross product of variables and codes with one
    period, expressed as ``isin`` filters so that it is pushed to the scan.
    """
    variables = [variables] if isinstance(variables, str) else list(variables)
    agg_codes = [agg_codes] if isinstance(agg_codes, int) else [int(c) for c in agg_codes]
    return catalog.where(
        F.col("variable").isin(variables)
        & F.col("agg_code").isin(agg_codes)
        & (F.col("agg_period") == F.lit(int(agg_period)))
    )


def filter_extremes(decoded: DataFrame, variable: str) -> DataFrame:
    """Maximum and minimum series (codes 2 and 3) of one variable."""
    return decoded.where((F.col("variable") == variable) & F.col("agg_code").isin(MAXIMUM, MINIMUM))


def coarsest_extremes(decoded: DataFrame, variable: str) -> DataFrame:
    """For each ``(station, agg_code)`` among maxima and minima of ``variable``, the series with the largest
    period; ties go to the smallest ``v``, then ``begin``, then ``end``.

    A grouped ``min`` over a struct whose first field is the negated period, so the choice is made by
    partial aggregation before the shuffle and no station's series are gathered in one task.
    """
    picked = filter_extremes(decoded, variable)
    best = F.min(
        F.struct(
            F.coalesce(-F.col("agg_period").cast("long"), F.lit(1 << 62)).alias("neg_period"),
            "v",
            "begin",
            "end",
            "agg_period",
            "L1",
            "L2",
            "L3",
            "L4",
            "variable",
        )
    ).alias("best")
    return picked.groupBy("station", "agg_code").agg(best).select(
        "station",
        "best.v",
        "best.begin",
        "best.end",
        "agg_code",
        "best.agg_period",
        "best.L1",
        "best.L2",
        "best.L3",
        "best.L4",
        "best.variable",
    )


def station_extremes(stations: DataFrame, decoded: DataFrame, variable: str) -> DataFrame:
    """Stations joined to their coarsest maximum and minimum series of ``variable``."""
    return join_catalog(stations, coarsest_extremes(decoded, variable))


def ambiguous_station_names(stations: DataFrame) -> DataFrame:
    """``(network, name)`` pairs held by more than one station, compared exactly; null names left out.

    ``ids`` lists the stations' ids in ascending order. The list is bounded by the catalogue, not by
    observation volume.
    """
    return (
        stations.where(F.col("name").isNotNull())
        .groupBy("network", "name")
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("n") > 1)
    )


def catalogue_rejects(stations: DataFrame, series: DataFrame) -> DataFrame:
    """Raw series rows that planning drops silently, one row per row and reason.

    ``bad_code``: the code does not decode. ``unknown_station``: no catalogue station has that id.
    Repeated rows stay repeated; a row with both problems gives two rows.
    """
    raw = series.select("station", F.col("v").alias("variable"), "begin", "end")
    bad_code = raw.where(decode_code(F.col("variable"))["agg_code"].isNull()).withColumn(
        "reason", F.lit("bad_code")
    )
    unknown = raw.join(stations.select(F.col("id").alias("station")), "station", "left_anti").withColumn(
        "reason", F.lit("unknown_station")
    )
    return bad_code.unionByName(unknown)


def station_name_collisions(stations: DataFrame) -> DataFrame:
    """Folded names (lower case, Unicode white space stripped) shared by stations whose exact names differ.

    Packing compares folded names, so such stations never share a request, while ingest compares exact
    names. One row per folded name with more than one exact spelling; null names are left out.
    """
    named = stations.where(F.col("name").isNotNull()).withColumn("folded", fold_name(F.col("name")))
    return (
        named.groupBy("folded")
        .agg(
            F.count(F.lit(1)).alias("n_stations"),
            F.count_distinct("name").alias("n_spellings"),
            F.array_sort(F.collect_set("name")).alias("names"),
            F.array_sort(F.collect_list("id")).alias("ids"),
        )
        .where(F.col("n_spellings") > 1)
    )
