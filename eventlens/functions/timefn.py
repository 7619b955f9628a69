"""Time column expressions: durations, aligned windows and instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def duration_ms(start, end) -> Column:
    """Signed milliseconds from start to end."""
    return F.unix_millis(_c(end)) - F.unix_millis(_c(start))


def duration_minutes(start, end) -> Column:
    """Fractional minutes from start to end, as a double."""
    return duration_ms(start, end).cast("double") / F.lit(60000.0)


def floor_to(ts, seconds: int) -> Column:
    """Start of the aligned window of `seconds` holding ts (windows aligned to the epoch)."""
    micros = F.unix_micros(_c(ts))
    size = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, size))


def hour_start(ts) -> Column:
    return floor_to(ts, 3600)


def utc_day(ts) -> Column:
    """UTC calendar day of an instant (the session time zone is UTC)."""
    return F.to_date(_c(ts))
