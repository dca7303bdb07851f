"""Report files: blocks, station tables, measurement tables, coverage checks and rejects.

A report is one text file. Line 0 is a title; blocks are maximal runs of non-empty lines. The last block
is a footer, the one before it the station table, every earlier one a measurement table: a station-name
line, a header line and rows ``start,stop,value`` with local times and their UTC offset.

Each file is parsed on its own row. Blocks, their parsed rows and the file-level checks are computed with
array expressions on that row, so deciding that a whole file is rejected needs no shuffle; rows are only
exploded afterwards. A report's size is bounded by the service's per-request line limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.dates import REPORT_TIME_PATTERN, parse_payload_time, utc_date
from stationflow.functions.text import normalise_newlines, task_from_file_name

# Header keywords of temperature tables and the variable label each gives.
DEFAULT_LABELS = {"minima": "T_MIN", "massima": "T_MAX"}
# A decimal number as it may appear in a value, elevation or coordinate field.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_TS = REPORT_TIME_PATTERN.strip("^$")
_DEC = DECIMAL_PATTERN.strip("^$")
# A measurement line: start, stop, then an optional value (empty allowed) and any extra fields. They may hold any character, other line separators included.
ROW_PATTERN = rf"(?s)^{_TS},{_TS}(,({_DEC})?(,.*)?)?\z"
STATION_FIELDS = (
    "name",
    "network",
    "comune",
    "provincia",
    "regione",
    "nazione",
    "elevation",
    "lon",
    "lat",
    "bacino",
)
STATION_NUMBER_FIELDS = ("elevation", "lon", "lat")
STATION_CSV_SCHEMA = ", ".join(f"{f} string" for f in STATION_FIELDS)
# Quoted fields may hold commas; a doubled quote stands for one quote; text is kept verbatim.
STATION_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

MEASUREMENT, STATIONS, FOOTER = "measurement", "stations", "footer"
SHORT_FILE, BAD_STATION_TABLE, BAD_VALUE = "short_file", "bad_station_table", "bad_value"
UNKNOWN_HEADER, PERIOD_NOT_COVERED = "unknown_header", "period_not_covered"
UNRESOLVED_NAME = "unresolved_name"


def _label_pattern(labels: dict[str, str]) -> str:
    import re

    return "(" + "|".join(re.escape(k) for k in labels) + ")"


def _label_of(header: Column, labels: dict[str, str], other: str | None) -> Column:
    keyword = F.regexp_extract(F.coalesce(header, F.lit("")), _label_pattern(labels), 1)
    mapping = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    return F.when(keyword != "", mapping[keyword]).otherwise(F.lit(other))


def _parse_row(line: Column) -> Column:
    """One measurement line to ``struct(start, stop, value, well_formed)``; extra fields are ignored and a
    missing or empty value is null.

    ``well_formed`` checks the whole line against the strict row pattern; the timestamps are then read
    with Spark's built-in text-to-timestamp cast, which keeps the written offset, and a date that does not
    exist reads as null. A row is valid when it is well formed and both instants are not null.
    """
    fields = F.split(line, ",", 4)
    value_txt = F.try_element_at(fields, F.lit(3))
    return F.struct(
        F.try_element_at(fields, F.lit(1)).try_cast("timestamp").alias("start"),
        F.try_element_at(fields, F.lit(2)).try_cast("timestamp").alias("stop"),
        F.when(value_txt != "", value_txt.try_cast("double")).alias("value"),
        line.rlike(ROW_PATTERN).alias("well_formed"),
    )


def _row_ok(row: Column) -> Column:
    return row["well_formed"] & row["start"].isNotNull() & row["stop"].isNotNull()


def _parse_station_line(line: Column) -> Column:
    """One station-table line to its ten text fields plus ``ok`` (numbers where numbers are due)."""
    rec = F.from_csv(line, STATION_CSV_SCHEMA, STATION_CSV_OPTIONS)
    ok = F.lit(True)
    for f in STATION_NUMBER_FIELDS:
        ok = ok & (rec[f].isNull() | F.coalesce(rec[f].rlike(DECIMAL_PATTERN), F.lit(False)))
    return F.struct(*[rec[f].alias(f) for f in STATION_FIELDS], ok.alias("ok"))


def _tail(lines: Column, skip: int) -> Column:
    """``lines`` without its first ``skip`` elements."""
    return F.slice(lines, skip + 1, F.greatest(F.size(lines) - skip, F.lit(0)))


def spread_files(reports: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread report files over at least ``min_partitions`` tasks (default: the cluster's parallelism).

    Parsing costs far more than reading, and a small table of large files may scan as a single
    partition. Only then are the files hash-partitioned by name; a large scan keeps its own splits and
    no shuffle is added.
    """
    spark = reports.sparkSession
    wanted = min_partitions or spark.sparkContext.defaultParallelism
    if reports.rdd.getNumPartitions() >= wanted:
        return reports
    return reports.repartition(wanted, "file_name")


def report_structure(
    reports: DataFrame, labels: dict[str, str] | None = None, prefix_len: int = 7, other: str | None = None
) -> DataFrame:
    """One row per report file: ``file_name, task, n_blocks, reject_reason, blocks``.

    ``blocks`` is an array of structs, one per block in file order, carrying its number, role, line count,
    first line and, for measurement and station tables, the parsed rows. ``reject_reason`` is the first
    file-level reason that applies: ``short_file`` (fewer than two blocks), ``bad_station_table`` (a
    non-number where a number is due), ``bad_value`` (a malformed timestamp or number in a labelled
    measurement table). ``other`` labels tables whose header has none of the keywords.

    Roles depend on the distance from the end of the file, so blocks are numbered on the reversed array;
    every lambda reads only its own arguments, and each block is split into lines once.
    """
    labels = labels or DEFAULT_LABELS
    text = normalise_newlines(F.col("content"))
    body = F.regexp_replace(text, r"^[^\n]*\n?", "")
    trimmed = F.regexp_replace(body, r"^\n+|\n+$", "")
    texts = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\n{2,}"))

    def block(lines: Column, from_end: Column) -> Column:
        role = F.when(from_end == 0, F.lit(FOOTER)).when(from_end == 1, F.lit(STATIONS)).otherwise(F.lit(MEASUREMENT))
        variable = F.when(from_end >= 2, _label_of(F.try_element_at(lines, F.lit(2)), labels, other))
        rows = F.when(
            variable.isNotNull(),
            F.transform(_tail(lines, 2), _parse_row),
        )
        stations = F.when(from_end == 1, F.transform(_tail(lines, 1), _parse_station_line))
        return F.struct(
            from_end.alias("from_end"),
            role.alias("role"),
            F.size(lines).cast("int").alias("n_lines"),
            F.element_at(lines, 1).alias("first_line"),
            variable.alias("variable"),
            rows.alias("rows"),
            stations.alias("stations"),
        )

    split_files = spread_files(reports.select("file_name", "content")).select(
        "file_name",
        task_from_file_name(F.col("file_name"), prefix_len).alias("task"),
        F.transform(F.reverse(texts), lambda b: F.split(b, "\n")).alias("_lines_from_end"),
    )
    # The parse sits inside a generator: filters on its output (such as the reject reason) cannot be
    # pushed below a generator, so the optimizer never copies the parse into a filter condition.
    parsed = split_files.select(
        "file_name",
        "task",
        F.inline(
            F.array(
                F.struct(
                    F.size("_lines_from_end").alias("n_blocks"),
                    F.reverse(F.transform("_lines_from_end", block)).alias("blocks"),
                )
            )
        ),
    )
    bad_station = F.exists(
        "blocks", lambda b: F.coalesce(F.exists(b["stations"], lambda s: ~s["ok"]), F.lit(False))
    )
    bad_value = F.exists("blocks", lambda b: F.coalesce(F.exists(b["rows"], lambda r: ~_row_ok(r)), F.lit(False)))
    reason = (
        F.when(F.col("n_blocks") < 2, F.lit(SHORT_FILE))
        .when(bad_station, F.lit(BAD_STATION_TABLE))
        .when(bad_value, F.lit(BAD_VALUE))
    )
    return parsed.withColumn("reject_reason", reason)


def file_index(structure: DataFrame) -> DataFrame:
    """The parse without its measurement rows: per file, each block's role, line count, first line,
    label, row count, number of values, first start, last stop and station rows. Small enough to checkpoint and reuse."""

    def summary(b: Column) -> Column:
        return F.struct(
            b["from_end"].alias("from_end"),
            b["role"].alias("role"),
            b["n_lines"].alias("n_lines"),
            b["first_line"].alias("first_line"),
            b["variable"].alias("variable"),
            F.when(b["rows"].isNotNull(), F.size(b["rows"])).cast("long").alias("n_rows"),
            F.when(b["rows"].isNotNull(), F.size(F.array_compact(b["rows"]["value"]))).cast("long").alias("n_values"),
            F.array_min(b["rows"]["start"]).alias("first_start"),
            F.array_max(b["rows"]["stop"]).alias("last_stop"),
            b["stations"].alias("stations"),
        )

    return structure.select(
        "file_name", "task", "n_blocks", "reject_reason", F.transform("blocks", summary).alias("blocks")
    )


def report_blocks(index: DataFrame) -> DataFrame:
    """One row per block of files with at least two blocks, with the file's ``reject_reason``. Works on
    the parse (``report_structure``) and on its index (``file_index``); block fields pass through."""
    exploded = index.where(F.col("n_blocks") >= 2).select(
        "file_name", "task", "n_blocks", "reject_reason", F.explode("blocks").alias("b")
    )
    return exploded.select(
        "file_name",
        "task",
        (F.col("n_blocks") - 1 - F.col("b.from_end")).cast("int").alias("block"),
        "reject_reason",
        "b.*",
    ).drop("from_end")


def segment_reports(blocks: DataFrame) -> DataFrame:
    """Blocks with their role, line count and first line."""
    return blocks.select("file_name", "task", "block", "role", "n_lines", "first_line")


def station_rows(blocks: DataFrame) -> DataFrame:
    """Station tables of files not rejected, one typed row per line after the header (``line`` from 1)."""
    tables = blocks.where((F.col("role") == STATIONS) & F.col("reject_reason").isNull())
    rows = tables.select("task", F.posexplode("stations").alias("pos", "s"))
    return rows.select(
        "task",
        (F.col("pos") + 1).cast("int").alias("line"),
        *[
            (F.col(f"s.{f}").try_cast("double") if f in STATION_NUMBER_FIELDS else F.col(f"s.{f}")).alias(f)
            for f in STATION_FIELDS
        ],
    )


def labelled_blocks(blocks: DataFrame) -> DataFrame:
    """Measurement tables with a known header in files not rejected."""
    return blocks.where(
        (F.col("role") == MEASUREMENT) & F.col("variable").isNotNull() & F.col("reject_reason").isNull()
    ).withColumn("name", F.col("first_line"))


def measurement_rows(parsed_blocks: DataFrame) -> DataFrame:
    """Rows of labelled measurement tables: ``task, block, name, variable, start, stop, value`` (UTC).
    ``parsed_blocks`` are the blocks of the parse itself, which carry the rows."""
    rows = labelled_blocks(parsed_blocks).select("task", "block", "name", "variable", F.explode("rows").alias("r"))
    return rows.select("task", "block", "name", "variable", "r.start", "r.stop", "r.value")


def block_bounds(blocks: DataFrame) -> DataFrame:
    """Per labelled block: row count, first start and last stop (null-valued rows included)."""
    return labelled_blocks(blocks).select(
        "file_name", "task", "block", "name", "variable", "n_rows", "first_start", "last_stop"
    )


def covered_blocks(bounds: DataFrame, payloads: DataFrame) -> DataFrame:
    """Block bounds checked against the task's payload window, compared as UTC dates.

    ``kept`` is false only when a payload exists, the block has rows, and its first start falls after the
    window's begin date or its last stop before the end date. The same window applies to every block of a
    task.
    """
    windows = payloads.select(
        "task",
        F.lit(True).alias("_has_payload"),
        utc_date(parse_payload_time(F.col("begin_datetime"))).alias("_begin"),
        utc_date(parse_payload_time(F.col("end_datetime"))).alias("_end"),
    )
    joined = bounds.join(windows, "task", "left")
    fails = (
        F.coalesce(F.col("_has_payload"), F.lit(False))
        & (F.col("n_rows") > 0)
        & ((utc_date(F.col("first_start")) > F.col("_begin")) | (utc_date(F.col("last_stop")) < F.col("_end")))
    )
    return joined.withColumn("kept", ~F.coalesce(fails, F.lit(False))).drop("_has_payload", "_begin", "_end")


def ingest_rejects(index: DataFrame, blocks: DataFrame, coverage: DataFrame) -> DataFrame:
    """File-level rejects (``block`` null) and, for other files, rejected measurement blocks."""
    files = index.where(F.col("reject_reason").isNotNull()).select(
        "file_name", "task", F.lit(None).cast("int").alias("block"), F.col("reject_reason").alias("reason")
    )
    unknown = blocks.where(
        (F.col("role") == MEASUREMENT) & F.col("variable").isNull() & F.col("reject_reason").isNull()
    ).select("file_name", "task", "block", F.lit(UNKNOWN_HEADER).alias("reason"))
    uncovered = coverage.where(~F.col("kept")).select(
        "file_name", "task", "block", F.lit(PERIOD_NOT_COVERED).alias("reason")
    )
    return files.unionByName(unknown).unionByName(uncovered)



def lost_rows(index: DataFrame, blocks: DataFrame, coverage: DataFrame, targets: DataFrame) -> DataFrame:
    """Measurement rows the ingest leaves out, per ``task, name, variable, reason``: ``n_blocks, n_rows``.

    A block's rows are its lines after the station name and the header. Reasons: the file's own reject
    reason (every measurement block of the file; a rejected file without any counts once with no blocks),
    ``unknown_header``, ``period_not_covered``, and ``unresolved_name`` for kept blocks whose name resolved
    to no catalogue station. Every measurement block of every file lands in exactly one of these or is
    stored, so the counts tell what a re-request could recover. All inputs are per-block summaries.
    """
    measurement = blocks.where(F.col("role") == MEASUREMENT).select(
        "task",
        "block",
        "reject_reason",
        F.col("first_line").alias("name"),
        "variable",
        F.greatest(F.col("n_lines") - 2, F.lit(0)).cast("long").alias("n_rows"),
    )

    def lost(frame: DataFrame, reason: Column) -> DataFrame:
        return frame.select("task", "name", "variable", reason.alias("reason"), F.lit(1).alias("_blocks"), "n_rows")

    whole_files = lost(measurement.where(F.col("reject_reason").isNotNull()), F.col("reject_reason"))
    empty_files = index.where(
        F.col("reject_reason").isNotNull() & ~F.exists("blocks", lambda b: b["role"] == MEASUREMENT)
    ).select(
        "task",
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("variable"),
        F.col("reject_reason").alias("reason"),
        F.lit(0).alias("_blocks"),
        F.lit(0).cast("long").alias("n_rows"),
    )
    unknown = lost(
        measurement.where(F.col("reject_reason").isNull() & F.col("variable").isNull()), F.lit(UNKNOWN_HEADER)
    )
    uncovered = lost(coverage.where(~F.col("kept")), F.lit(PERIOD_NOT_COVERED))
    stored = targets.select("task", "block").distinct()
    unresolved = lost(
        coverage.where(F.col("kept")).join(stored, ["task", "block"], "left_anti"), F.lit(UNRESOLVED_NAME)
    )
    return (
        whole_files.unionByName(empty_files)
        .unionByName(unknown)
        .unionByName(uncovered)
        .unionByName(unresolved)
        .groupBy("task", "name", "variable", "reason")
        .agg(F.sum("_blocks").cast("long").alias("n_blocks"), F.sum("n_rows").cast("long").alias("n_rows"))
    )
