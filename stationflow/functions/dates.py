"""Date and time expressions. None depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Request windows and payload times are written as UTC text with a literal Z.
PAYLOAD_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
# Report rows carry local times with their offset, e.g. 2020-01-01 00:00:00+01:00.
REPORT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"
REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"
# Payload text as 'YYYY-MM-DDTHH:MM:SSZ', capturing year, month, day, hour, minute and second.
PAYLOAD_TIME_PARTS = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z$"


def leading_date(text: Column) -> Column:
    """The calendar date written in the first ten characters (YYYY-MM-DD); null when it is not a date."""
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def expected_lines(first: Column, last: Column, n_items: Column, period: Column) -> Column:
    """Lines a request returns: whole days from ``first`` to ``last`` (both inclusive), in seconds,
    times the number of items, divided by the period and rounded down. Null for a zero period."""
    seconds = (F.datediff(last, first).cast("long") + F.lit(1)) * F.lit(SECONDS_PER_DAY) * n_items.cast("long")
    return F.when(period > 0, F.floor(seconds / period.cast("long"))).cast("long")


def window_begin_text(first_day: Column) -> Column:
    """Request window start: 00:00 of ``first_day`` minus one hour, as payload text."""
    return F.concat(F.date_format(F.date_sub(first_day, 1), "yyyy-MM-dd"), F.lit("T23:00:00Z"))


def window_end_text(last_day: Column) -> Column:
    """Request window end: 00:00 of the day after ``last_day``, as payload text."""
    return F.concat(F.date_format(F.date_add(last_day, 1), "yyyy-MM-dd"), F.lit("T00:00:00Z"))


def parse_payload_time(text: Column) -> Column:
    """Payload text 'YYYY-MM-DDTHH:MM:SSZ' as a UTC instant."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_text(ts: Column) -> Column:
    """An instant as 'YYYY-MM-DDTHH:MM:SSZ' in UTC."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), PAYLOAD_TIME_FORMAT)


def local_clock_instant(text: Column, zone: str) -> Column:
    """Payload-style text 'YYYY-MM-DDTHH:MM:SSZ' written from a wall clock in ``zone`` despite its 'Z',
    as the instant it names. Null for text of another shape or an impossible date."""
    parts = [F.regexp_extract(text, PAYLOAD_TIME_PARTS, i).try_cast("int") for i in range(1, 7)]
    return F.try_make_timestamp(*parts, timezone=F.lit(zone))
