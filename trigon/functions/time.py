"""Time expressions that do not depend on the session time zone.

Timestamps are instants; calendar days and hours here are always UTC, computed
from microseconds since the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp; null stays null."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """The start of the UTC hour holding a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in whole seconds, rounded down."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.floor((F.unix_micros(e) - F.unix_micros(s)) / MICROS_PER_SECOND).cast("bigint")
