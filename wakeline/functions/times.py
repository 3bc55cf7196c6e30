"""Timestamp parsing and date arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    length,
    lit,
    timestamp_add,
    timestamp_seconds,
    try_to_timestamp,
    unix_date,
    unix_seconds,
    when,
)

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

# Source feed formats for the report timestamp and the estimated time of arrival.
REPORT_TIME_PATTERN = "dd/MM/yyyy HH:mm:ss"
ETA_PATTERN = "dd/MM/yyyy HH:mm"


def parse_utc(text: Column | str, pattern: str) -> Column:
    """Parse `text` as a UTC timestamp using a strict fixed-width pattern, which may end in an `[optional]` section.

    Returns null for non-matching input. The length check rejects signed and five-digit years, which the
    pattern alone would accept.
    """
    required, _, optional = pattern.removesuffix("]").partition("[")
    has_valid_length = length(text).isin(len(required), len(required + optional))
    return when(
        has_valid_length, try_to_timestamp(concat(text, lit("Z")), lit(pattern + "X"))
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return unix_seconds(end) - unix_seconds(start)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add `seconds` to `timestamp`."""
    return timestamp_seconds(unix_seconds(timestamp) + seconds)


def time_slot(timestamp: Column | str, slot_seconds: int) -> Column:
    """Return the index of the fixed-length time bucket containing `timestamp`, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / slot_seconds)


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of UTC days since the Unix epoch."""
    return time_slot(timestamp, DAY_SECONDS)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(epoch_day(timestamp))


def utc_clock(timestamp: Column | str) -> Column:
    """Convert `timestamp` to UTC wall-clock time as a `TIMESTAMP_NTZ`."""
    return timestamp_add(
        "SECOND", unix_seconds(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def hour_start(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the start of its UTC hour."""
    return timestamp_seconds(time_slot(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def day_start(date: Column | str) -> Column:
    """Return midnight UTC at the start of `date`."""
    return timestamp_seconds(unix_date(date).cast("long") * DAY_SECONDS)
