"""Wall-clock times: zone-free parsing and calendar buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _digits(ts, length: int) -> Column:
    """Digits of the first characters of a time as written, so no zone conversion takes part."""
    text = (F.col(ts) if isinstance(ts, str) else ts).cast("string")
    return F.translate(F.substring(text, 1, length), "- ", "")


def hour_bucket(ts) -> Column:
    """``yyyyMMddHH`` of a timestamp, e.g. ``2026040615``."""
    return _digits(ts, 13)


def day_bucket(ts) -> Column:
    """``yyyyMMdd`` of a timestamp."""
    return _digits(ts, 10)


def parse_wall_clock(text, fmt: str) -> Column:
    """Parse a wall-clock time to ``timestamp_ntz``; NULL unless it is a real time.

    The result carries no zone, so buckets and comparisons do not depend on
    the session time zone.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))


def hour_index(hour) -> Column:
    """Whole hours since 1970-01-01 of a ``yyyyMMddHH`` bucket (zone-free)."""
    h = F.col(hour) if isinstance(hour, str) else hour
    day = F.unix_date(F.to_date(F.substring(h, 1, 8), "yyyyMMdd"))
    return day.cast("long") * 24 + F.substring(h, 9, 2).cast("int")


def wall_seconds(ts) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a wall-clock time, whatever the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_date(c.cast("date")).cast("long") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
