"""Request registries: invalid tasks, valid requests, the legacy registry, payloads and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.dates import expected_lines, parse_payload_time, window_begin_text, window_end_text
from stationflow.functions.text import FAILED_REQUEST_PATTERN, TASK_UUID_PATTERN, strip_whitespace

# File names of the request tool's text files, as they appear in the notes table.
REQUEST_LOG = "log_richieste.txt"
DISCARDED_NOTES = "task_scartati.txt"
INVALID_LISTS_PREFIX = "invalid/"


def extract_task_ids(notes: DataFrame, file: str = DISCARDED_NOTES) -> DataFrame:
    """Every lower-case UUID in the lines of ``file``, left to right, repeats kept (``task_id``)."""
    lines = notes.where(F.col("file") == file)
    return lines.select(F.explode(F.regexp_extract_all("text", F.lit(TASK_UUID_PATTERN), 0)).alias("task_id"))


def failed_log_tasks(notes: DataFrame, file: str = REQUEST_LOG) -> DataFrame:
    """Task ids of the failure lines of the request log (``task``), repeats kept."""
    lines = notes.where(F.col("file") == file)
    return lines.select(F.explode(F.regexp_extract_all("text", F.lit(FAILED_REQUEST_PATTERN), 1)).alias("task"))


def listed_invalid_tasks(notes: DataFrame) -> DataFrame:
    """Ids of the hand-kept one-id-per-line lists ``invalid/*.txt``: stripped lines, skipping blank lines
    and a literal ``task`` header line."""
    lines = notes.where(F.col("file").startswith(INVALID_LISTS_PREFIX) & F.col("file").endswith(".txt"))
    ids = lines.select(strip_whitespace(F.col("text")).alias("task"))
    return ids.where((F.col("task") != "") & (F.col("task") != "task"))


def invalid_task_registry(notes: DataFrame) -> DataFrame:
    """Failed tasks from the request log (``source = 'log'``) and the lists (``'list'``), repeats kept."""
    log = failed_log_tasks(notes).withColumn("source", F.lit("log"))
    lists = listed_invalid_tasks(notes).withColumn("source", F.lit("list"))
    return log.unionByName(lists)


def valid_requests(ledger: DataFrame, invalid_ids: DataFrame) -> DataFrame:
    """Ledger rows whose ``task_id`` is not invalid; repeated rows stay repeated."""
    invalid = invalid_ids.select(F.col(invalid_ids.columns[0]).alias("task_id"))
    return ledger.join(invalid, "task_id", "left_anti").select(*ledger.columns)


def flatten_legacy_registry(registry: DataFrame) -> DataFrame:
    """``{agg_code: {section: task}}`` documents to ``(id, agg_code, part, task)`` rows, skipping null and
    empty tasks."""
    doc = F.from_json("doc", "map<string, map<string, string>>")
    codes = registry.select("id", F.explode(doc).alias("code_key", "parts"))
    parts = codes.select("id", "code_key", F.explode("parts").alias("part_key", "task"))
    return parts.where(F.col("task").isNotNull() & (F.col("task") != "")).select(
        "id",
        F.col("code_key").try_cast("int").alias("agg_code"),
        F.col("part_key").try_cast("int").alias("part"),
        "task",
    )


def payload_codes(variable) -> F.Column:
    """Payload series codes as an array: JSON array text is parsed in order, any other text is one code."""
    variable = F.col(variable) if isinstance(variable, str) else variable
    return F.when(variable.startswith("["), F.from_json(variable, "array<string>")).otherwise(F.array(variable))


def normalise_payloads(payloads: DataFrame) -> DataFrame:
    """Payload registry with UTC request windows and ``variable`` always an array. ``request_time``
    stays text, since its clock is local despite the 'Z'."""
    return payloads.select(
        "task",
        "email",
        parse_payload_time(F.col("begin_datetime")).alias("begin_datetime"),
        parse_payload_time(F.col("end_datetime")).alias("end_datetime"),
        payload_codes("variable").alias("variable"),
        "station",
        "fmt",
        "request_time",
    )


def duplicate_requests(valid: DataFrame) -> DataFrame:
    """Station sections ``(id, v, timeline_section)`` requested under more than one distinct valid task."""
    per_key = valid.select("id", "v", "timeline_section", "task_id").distinct()
    return (
        per_key.groupBy("id", "v", "timeline_section")
        .agg(F.count(F.lit(1)).alias("n_tasks"), F.array_sort(F.collect_list("task_id")).alias("task_ids"))
        .where(F.col("n_tasks") > 1)
    )


def ledger_batch_sizes(ledger: DataFrame, max_lines: int = 18000) -> DataFrame:
    """Per sent request: distinct items, request envelope and its size, as packing computes it."""
    items = ledger.distinct()
    sizes = items.groupBy("task_id").agg(
        F.count_distinct("id").alias("n_items"),
        F.min("from").alias("first_from"),
        F.max("to").alias("last_to"),
        F.min("agg_period").alias("_period"),
    )
    return sizes.select(
        "task_id",
        "n_items",
        "first_from",
        "last_to",
        expected_lines(F.col("first_from"), F.col("last_to"), F.col("n_items"), F.col("_period")).alias("size"),
    ).withColumn("over_limit", F.col("size") > F.lit(int(max_lines)))


def payload_ledger_mismatches(ledger: DataFrame, payloads: DataFrame) -> DataFrame:
    """Disagreements between the ledger and the payload registry, one row per ``(task, issue)``.

    ``no_payload`` and ``no_ledger`` for tasks known to one side only; for tasks on both sides
    ``stations``, ``variable`` and ``window`` when the payload's station set, code set or window differs
    from what the ledger items imply.
    """
    items = ledger.groupBy(F.col("task_id").alias("task")).agg(
        F.lit(True).alias("_in_ledger"),
        F.array_sort(F.collect_set("id")).alias("l_ids"),
        F.array_sort(F.collect_set("v")).alias("l_codes"),
        window_begin_text(F.min("from")).alias("l_begin"),
        window_end_text(F.max("to")).alias("l_end"),
    )
    stored = payloads.select(
        "task",
        F.lit(True).alias("_in_payloads"),
        F.array_sort(F.array_distinct("station")).alias("p_ids"),
        F.array_sort(F.array_distinct(payload_codes("variable"))).alias("p_codes"),
        F.col("begin_datetime").alias("p_begin"),
        F.col("end_datetime").alias("p_end"),
    )
    both = items.join(stored, "task", "full_outer")
    in_ledger = F.coalesce(F.col("_in_ledger"), F.lit(False))
    in_payloads = F.coalesce(F.col("_in_payloads"), F.lit(False))
    on_both = in_ledger & in_payloads

    def differs(a: str, b: str) -> F.Column:
        return ~F.col(a).eqNullSafe(F.col(b))

    issues = F.array_compact(
        F.array(
            F.when(in_ledger & ~in_payloads, F.lit("no_payload")),
            F.when(in_payloads & ~in_ledger, F.lit("no_ledger")),
            F.when(on_both & differs("l_ids", "p_ids"), F.lit("stations")),
            F.when(on_both & differs("l_codes", "p_codes"), F.lit("variable")),
            F.when(on_both & (differs("l_begin", "p_begin") | differs("l_end", "p_end")), F.lit("window")),
        )
    )
    return both.select("task", F.explode(issues).alias("issue"))


def request_progress(queue: DataFrame, valid: DataFrame) -> DataFrame:
    """Per ``(id, v)`` of the queue: sections planned, requested under a valid task, pending, and the
    lines still pending (repeated queue rows counted each time)."""
    done = valid.select("id", "v", "timeline_section").distinct().withColumn("_done", F.lit(True))
    marked = queue.join(done, ["id", "v", "timeline_section"], "left")
    is_done = F.coalesce(F.col("_done"), F.lit(False))
    return (
        marked.groupBy("id", "v")
        .agg(
            F.count_distinct("timeline_section").alias("n_sections"),
            F.count_distinct(F.when(is_done, F.col("timeline_section"))).alias("n_requested"),
            F.coalesce(F.sum(F.when(~is_done, F.col("count"))), F.lit(0)).cast("long").alias("pending_lines"),
        )
        .select(
            "id",
            "v",
            "n_sections",
            "n_requested",
            (F.col("n_sections") - F.col("n_requested")).alias("n_pending"),
            "pending_lines",
        )
    )
