"""Time-to-live for the raw tables; rollups are kept whatever the age of their rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitchlens.functions.times import ts_literal

# Table -> (time column, days to keep, how its partitions are named after that time).
TTL = {
    "match_events": ("timestamp", 90, "yyyy-MM-dd"),
    "engagement_events": ("timestamp", 30, "yyyy-MM-dd"),
    "api_events": ("timestamp", 90, "yyyy-MM"),
    "active_sessions": ("joined_at", 7, "yyyy-MM-dd"),
}


def is_expired(ts: str, days: int, as_of: str):
    """A row expires once it is ``days`` old at ``as_of``. The bare column lets the scan skip row groups."""
    return F.col(ts) <= ts_literal(as_of) - F.make_dt_interval(F.lit(days))


APPLY_RETENTION_SQL = """
SELECT 'match_events' AS table_name,
       count_if(timestamp + INTERVAL 90 DAY > TIMESTAMPTZ '2026-04-05 00:00:00+00')::BIGINT AS kept,
       count_if(timestamp + INTERVAL 90 DAY <= TIMESTAMPTZ '2026-04-05 00:00:00+00')::BIGINT AS dropped FROM match_events
UNION ALL
SELECT 'engagement_events', count_if(timestamp + INTERVAL 30 DAY > TIMESTAMPTZ '2026-04-05 00:00:00+00')::BIGINT,
       count_if(timestamp + INTERVAL 30 DAY <= TIMESTAMPTZ '2026-04-05 00:00:00+00')::BIGINT FROM engagement_events
UNION ALL
SELECT 'api_events', count_if(timestamp + INTERVAL 90 DAY > TIMESTAMPTZ '2026-04-05 00:00:00+00')::BIGINT,
       count_if(timestamp + INTERVAL 90 DAY <= TIMESTAMPTZ '2026-04-05 00:00:00+00')::BIGINT FROM api_events
UNION ALL
SELECT 'active_sessions', count_if(joined_at + INTERVAL 7 DAY > TIMESTAMPTZ '2026-04-05 00:00:00+00')::BIGINT,
       count_if(joined_at + INTERVAL 7 DAY <= TIMESTAMPTZ '2026-04-05 00:00:00+00')::BIGINT FROM active_sessions
"""
