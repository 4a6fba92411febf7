"""Arithmetic on wall-clock timestamps (`timestamp_ntz`), independent of the session time zone.

Spark's `timestampdiff`, `date_trunc` and `unix_timestamp` first interpret these values in the session
time zone, which shifts them around DST transitions: 02:50 to 03:10 can evaluate to -40 minutes.
Direct subtraction skips that conversion, so the helpers in this module are built on it.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareflow.functions import as_column

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def elapsed_minutes(start: str, end: str) -> Column:
    """Return the whole minutes between two timestamp columns, truncated toward zero."""
    return F.expr(f"({end} - {start}) DIV INTERVAL 1 MINUTE")


def elapsed_micros(start: str, end: str) -> Column:
    return F.expr(f"({end} - {start}) DIV {_MICROSECOND}")


def to_micros(timestamp_col: str) -> Column:
    """Convert a timestamp column to microseconds since 1970-01-01 in wall-clock time."""
    return elapsed_micros(_EPOCH, timestamp_col)


def from_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a wall-clock timestamp. Inverse of `to_micros`."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * as_column(micros)


def floor_micros(micros: Column | str, bucket_micros: int) -> Column:
    """Round epoch microseconds down to a multiple of `bucket_micros`."""
    micros_col = as_column(micros)
    return micros_col - F.pmod(micros_col, F.lit(bucket_micros))


def to_event_time(timestamp_col: str) -> Column:
    """Interpret a wall-clock timestamp as UTC so that event-time windows align with wall-clock time."""
    return F.timestamp_micros(to_micros(timestamp_col))


def from_event_time(event_time: Column | str) -> Column:
    """Convert an event time to a wall-clock timestamp. Inverse of `to_event_time`."""
    return from_micros(F.unix_micros(event_time))


def date_literal(day: date) -> Column:
    """Build a date literal. Unlike `lit`, this supports years before 1000, as used by open-ended date ranges."""
    return F.expr(f"DATE '{day}'")


def month_start(month: Column | str) -> Column:
    """Return the first day of a YYYY-MM month, or null if it cannot be parsed."""
    return as_column(month).try_cast("date")


def month_label(day: Column | str) -> Column:
    """Format a date as YYYY-MM."""
    return F.date_format(day, "yyyy-MM")


def explode_date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Generate one row per date in the inclusive range, or no rows if `start_date` is after `end_date`."""
    start = as_column(start_date)
    end = as_column(end_date)
    return F.explode(F.when(start <= end, F.sequence(start, end)))
