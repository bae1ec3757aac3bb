"""Register the reporting views as session temp views, for SQL users.

Each view is the operator's DataFrame over the stored tables; windows that
trail a reference time use ``as_of`` so a past evening can be replayed.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from pitchlens.operators import engagement as e
from pitchlens.operators import match as m
from pitchlens.operators import sessions as s
from pitchlens.operators import traffic as t
from pitchlens.session import ensure_utc
from pitchlens.sources.tables import read_table

VIEW_NAMES = (
    "api_request_rate", "api_error_rate", "api_response_times", "api_health", "api_slow_endpoints",
    "concurrent_viewers", "engagement_rate", "peak_engagement", "engagement_distribution",
    "reaction_breakdown", "game_event_impact", "viewer_retention",
)


def register_views(spark: SparkSession, tables_dir: str, as_of: str) -> list[str]:
    """Create or replace the reporting temp views; returns their names."""
    ensure_utc(spark)
    me = read_table(spark, tables_dir, "match_events")
    ee = read_table(spark, tables_dir, "engagement_events")
    api = read_table(spark, tables_dir, "api_events")
    sessions = read_table(spark, tables_dir, "active_sessions")
    views = {
        "api_request_rate": t.request_rate(api, as_of),
        "api_error_rate": t.error_rate(api, as_of),
        "api_response_times": t.response_times(api, as_of),
        "api_health": t.api_health(api, as_of),
        "api_slow_endpoints": t.slow_endpoints(api, as_of),
        "concurrent_viewers": s.concurrent_viewers(sessions, as_of),
        "engagement_rate": e.engagement_rate(ee, as_of),
        "peak_engagement": e.peak_engagement(ee),
        "engagement_distribution": e.engagement_distribution(ee),
        "reaction_breakdown": e.reaction_breakdown(ee),
        "game_event_impact": m.game_event_impact(me, ee),
        "viewer_retention": e.viewer_retention(ee),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
