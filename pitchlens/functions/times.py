"""Timestamp parsing, formatting and windows as Spark column expressions.

All functions assume the session time zone is UTC (see ``pitchlens.session``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 3339 date-time: date, 'T', time, optional dot fraction, 'Z' or +-hh:mm.
RFC3339_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})\z"


def parse_rfc3339(col: Column) -> Column:
    """Instant of an RFC 3339 text, or null when the text is not a real RFC 3339 time.

    The shape is checked first (one anchored match) because a plain cast also
    accepts forms such as ``2024-06-15`` or a space instead of ``T``. The
    local date-time is cast as UTC, which rejects impossible dates and times,
    and a numeric offset (the last six characters, hours 00-23, minutes
    00-59) is then subtracted arithmetically, since Spark's own zone offsets
    stop at 18 hours.
    """
    zulu = col.endswith("Z")
    n = F.length(col)
    local = F.when(zulu, col).otherwise(F.concat(col.substr(F.lit(1), n - 6), F.lit("Z"))).try_cast("timestamp")
    offset = col.substr(n - 5, F.lit(6))
    hours = offset.substr(2, 2).try_cast("int")
    minutes = offset.substr(5, 2).try_cast("int")
    sign = F.when(offset.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    shifted = local - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), sign * (hours * 3600 + minutes * 60))
    parsed = F.when(zulu, local).when((hours <= 23) & (minutes <= 59), shifted)
    return F.when(col.rlike(RFC3339_PATTERN), parsed)


def truncate_ms(col: Column) -> Column:
    """Truncate a timestamp to whole milliseconds (storage precision)."""
    return F.date_trunc("millisecond", col)


def format_rfc3339(col: Column) -> Column:
    """RFC 3339 text of a timestamp in UTC with 'Z', trailing fractional zeros cut."""
    fraction = F.regexp_replace(F.concat(F.lit("."), F.date_format(col, "SSSSSS")), r"\.?0+\z", "")
    return F.when(col.isNotNull(), F.concat(F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("Z")))


def ts_literal(value: str | dt.datetime) -> Column:
    """A timestamp literal from ISO text such as ``2026-03-14 21:30:00`` (UTC)."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp")


def trailing_window(ts: Column, as_of: str, seconds: int) -> Column:
    """Predicate ``as_of - seconds < ts <= as_of`` (history replays; no future rows)."""
    end = ts_literal(as_of)
    return (ts > end - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))) & (ts <= end)


def minus_seconds(ts: Column, seconds: int) -> Column:
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def plus_seconds(ts: Column, seconds: int) -> Column:
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def ceil_minute(ts: Column) -> Column:
    """Smallest whole minute at or after ``ts``."""
    floor = F.date_trunc("minute", ts)
    return F.when(floor == ts, floor).otherwise(plus_seconds(floor, 60))
