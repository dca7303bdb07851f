"""Text rules: name folding for batch collisions, task ids in free text, report line handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A task id as the service issues it: lower-case hexadecimal UUID.
TASK_UUID_PATTERN = r"[a-f0-9]{8}-[a-f0-9]{4}-[a-f0-9]{4}-[a-f0-9]{4}-[a-f0-9]{12}"
# A failure line of the request log; group 1 is the task id as far as it runs on 0-9, '-' and a-z.
FAILED_REQUEST_PATTERN = r"Errore nella richiesta #([0-9\-a-z]+)"


def fold_name(name: Column) -> Column:
    """Station name as compared when packing: lower case, Unicode white space stripped at both ends,
    null counting as the empty name."""
    return strip_whitespace(F.lower(F.coalesce(name, F.lit(""))))


def strip_whitespace(text: Column) -> Column:
    """Text with Unicode white space removed at both ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def normalise_newlines(text: Column) -> Column:
    """CRLF and lone CR become LF."""
    return F.regexp_replace(text, r"\r\n?", "\n")


def task_from_file_name(file_name: Column, prefix_len: int = 7) -> Column:
    """Task of a report file: the name without its final '.csv', then without its first ``prefix_len``
    characters ('report-abc.csv' gives 'abc', 'report-abc (1).csv' gives 'abc (1)')."""
    stem = F.regexp_replace(file_name, r"\.csv$", "")
    return F.substring(stem, prefix_len + 1, 1 << 30)


def decoded_file_name(uri_name: Column) -> Column:
    """A file name as Spark's scan metadata gives it (percent-encoded) back as written on disk; a literal
    '+' stays a '+'."""
    return F.url_decode(F.replace(uri_name, F.lit("+"), F.lit("%2B")))


def requested_task(task: Column) -> Column:
    """The task a report answers: a re-download's task ('abc (1)') without its ' (n)' suffix."""
    return F.regexp_replace(task, r" \(\d+\)$", "")
