"""Viewer sessions: versioned snapshots, concurrency and summaries.

``active_sessions`` is an append log of snapshots; the current version of a
session is chosen on read. Choosing it is an aggregate (``min_by`` over an
ordering struct), which combines map-side, rather than a sort of every
session's versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.functions.stats import ratio
from pitchlens.functions.times import ceil_minute, plus_seconds, trailing_window, ts_literal
from pitchlens.sources.tables import SESSION_COLUMNS

SESSION_KEY = ["match_id", "user_id", "session_id"]
LIVE_SECONDS = 300


def version_order() -> Column:
    """Ordering struct whose least value is the winning version of a session.

    Greatest heartbeat first; on equal heartbeats a version that has left
    wins, then the later leave, the larger engagement count and watch time,
    then the least device, platform, country and join time.
    """
    return F.struct(
        (-F.unix_micros("last_heartbeat")).alias("hb"),
        F.col("left_at").isNull().alias("open"),
        (-F.unix_micros("left_at")).alias("left"),
        (-F.col("engagement_count")).alias("ec"),
        (-F.col("total_watch_time_seconds")).alias("wt"),
        "device_type", "platform", "country_code", "joined_at",
    )


def latest_sessions(sessions: DataFrame) -> DataFrame:
    """The current version of each (match, user, session)."""
    rest = [c for c in SESSION_COLUMNS if c not in SESSION_KEY]
    return (sessions.groupBy(*SESSION_KEY)
            .agg(F.min_by(F.struct(*rest), version_order()).alias("_v"))
            .select(*SESSION_KEY, "_v.*"))


LATEST_SESSIONS_SQL = """
SELECT DISTINCT ON (match_id, user_id, session_id) match_id, user_id, session_id, device_type, platform, country_code,
       joined_at, last_heartbeat, left_at, total_watch_time_seconds, engagement_count
FROM active_sessions
ORDER BY match_id, user_id, session_id, last_heartbeat DESC, (left_at IS NULL), left_at DESC NULLS LAST,
         engagement_count DESC, total_watch_time_seconds DESC, device_type, platform, country_code, joined_at
"""


def session_duration_distribution(sessions: DataFrame, bin_minutes: int = 5) -> DataFrame:
    """Per match, how many sessions watched for how long, in bins of ``bin_minutes``, and their share of the match.

    Each session counts once, with the watch time of its current version.
    """
    from_minute = (F.floor(F.col("total_watch_time_seconds") / (60 * bin_minutes)) * bin_minutes).cast("bigint")
    bins = (latest_sessions(sessions).groupBy("match_id", from_minute.alias("from_minute"))
            .agg(F.count(F.lit(1)).alias("sessions")))
    share = F.col("sessions") * 100.0 / F.sum("sessions").over(Window.partitionBy("match_id"))
    return bins.withColumn("percentage", share.cast("double"))


SESSION_DURATION_DISTRIBUTION_SQL = f"""
WITH s AS ({LATEST_SESSIONS_SQL}),
b AS (SELECT match_id, (5 * floor(total_watch_time_seconds / 300))::BIGINT AS from_minute, count(*)::BIGINT AS sessions
      FROM s GROUP BY 1, 2)
SELECT match_id, from_minute, sessions, 100.0::DOUBLE * sessions / sum(sessions) OVER (PARTITION BY match_id) AS percentage
FROM b
"""


def _device_counts(live: DataFrame) -> list[Column]:
    return [F.count_if(F.col("device_type") == d).alias(f"{d}_viewers") for d in ("mobile", "desktop", "tablet", "tv")]


def concurrent_viewers(sessions: DataFrame, as_of: str) -> DataFrame:
    """Per match, viewers watching at ``as_of``: current versions with a heartbeat in
    the last five minutes and no leave.

    ``concurrent_viewers`` counts distinct users; the device columns count
    sessions, so they need not add up to it.
    """
    cur = latest_sessions(sessions)
    live = cur.where(trailing_window(F.col("last_heartbeat"), as_of, LIVE_SECONDS) & F.col("left_at").isNull())
    return live.groupBy("match_id").agg(F.count_distinct("user_id").alias("concurrent_viewers"), *_device_counts(live))


CONCURRENT_VIEWERS_SQL = f"""
WITH cur AS ({LATEST_SESSIONS_SQL})
SELECT match_id, count(DISTINCT user_id)::BIGINT AS concurrent_viewers,
       count_if(device_type = 'mobile')::BIGINT AS mobile_viewers, count_if(device_type = 'desktop')::BIGINT AS desktop_viewers,
       count_if(device_type = 'tablet')::BIGINT AS tablet_viewers, count_if(device_type = 'tv')::BIGINT AS tv_viewers
FROM cur
WHERE last_heartbeat > TIMESTAMPTZ '2026-03-14 21:30:00+00' - INTERVAL 5 MINUTE
  AND last_heartbeat <= TIMESTAMPTZ '2026-03-14 21:30:00+00' AND left_at IS NULL
GROUP BY match_id
"""


def concurrent_viewers_timeline(sessions: DataFrame, start: str, end: str) -> DataFrame:
    """Per whole UTC minute ``t`` in [start, end] and match, viewers watching at ``t``.

    At ``t`` a session is in its latest version with ``last_heartbeat <= t``;
    it is live while ``t < last_heartbeat + 5 min`` and it has not left.
    So each version is the session's state from its heartbeat until the next
    version's heartbeat, and is live for at most five of those minutes: each
    version expands to at most five grid minutes, never to the whole grid.
    """
    rest = [c for c in SESSION_COLUMNS if c not in SESSION_KEY + ["last_heartbeat"]]
    # One winning version per session and heartbeat (ties resolved as on read).
    per_hb = (sessions.groupBy(*SESSION_KEY, "last_heartbeat")
              .agg(F.min_by(F.struct(*rest), version_order()).alias("_v"))
              .select(*SESSION_KEY, "last_heartbeat", "_v.*"))
    nxt = F.lead("last_heartbeat").over(Window.partitionBy(*SESSION_KEY).orderBy("last_heartbeat"))
    hb = F.col("last_heartbeat")
    until = F.least(plus_seconds(hb, LIVE_SECONDS), F.coalesce(F.col("_next"), plus_seconds(hb, LIVE_SECONDS)))
    first_t = F.greatest(ceil_minute(hb), ts_literal(start))
    # Last whole minute strictly before the end of the live span.
    last_t = F.least(F.date_trunc("minute", F.col("_until") - F.expr("INTERVAL 1 MICROSECOND")), ts_literal(end))
    minutes = F.when(F.col("_first") <= F.col("_last"),
                     F.sequence(F.col("_first"), F.col("_last"), F.expr("INTERVAL 1 MINUTE")))
    live = (per_hb.withColumn("_next", nxt)
            .where(F.col("left_at").isNull())
            .withColumn("_until", until)
            .withColumn("_first", first_t)
            .withColumn("_last", last_t)
            .select("match_id", "user_id", "device_type", F.explode(minutes).alias("t")))
    return live.groupBy("t", "match_id").agg(F.count_distinct("user_id").alias("concurrent_viewers"),
                                             *_device_counts(live))


def session_summary(sessions: DataFrame) -> DataFrame:
    """Per match, from current versions: sessions, viewers, ended sessions and watch time."""
    cur = latest_sessions(sessions)
    agg = cur.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("viewers"),
        F.count_if(F.col("left_at").isNotNull()).alias("ended_sessions"),
        F.sum("total_watch_time_seconds").cast("bigint").alias("total_watch_seconds"))
    return agg.withColumn("avg_watch_seconds", ratio(F.col("total_watch_seconds"), F.col("sessions")))


SESSION_SUMMARY_SQL = f"""
WITH cur AS ({LATEST_SESSIONS_SQL})
SELECT match_id, count(*)::BIGINT AS sessions, count(DISTINCT user_id)::BIGINT AS viewers,
       count_if(left_at IS NOT NULL)::BIGINT AS ended_sessions, sum(total_watch_time_seconds)::BIGINT AS total_watch_seconds,
       sum(total_watch_time_seconds)::DOUBLE / count(*) AS avg_watch_seconds
FROM cur GROUP BY match_id
"""


def session_partials(ee: DataFrame) -> DataFrame:
    """Mergeable per-session state of a set of engagement rows.

    ``joined_at`` (earliest time), ``last`` (the greatest row under the
    order time, event id, then the other columns) and ``engagement_count``
    (rows that are not session actions). Partials of disjoint row sets merge
    with min, max and sum, which is what a streaming run relies on.
    """
    last = F.struct("timestamp", "event_id", "match_id", "user_id", "session_id", "engagement_type",
                    "engagement_subtype", "related_game_event_id", "game_minute", "device_type", "platform",
                    "country_code", "content", "metadata")
    return ee.groupBy(*SESSION_KEY).agg(
        F.min("timestamp").alias("joined_at"), F.max(last).alias("last"),
        F.count_if(F.col("engagement_type") != "session").alias("engagement_count"))


def sessions_from_partials(partials: DataFrame) -> DataFrame:
    """Merge session partials into session versions in the ``active_sessions`` shape."""
    agg = partials.groupBy(*SESSION_KEY).agg(
        F.min("joined_at").alias("joined_at"), F.max("last").alias("_last"),
        F.sum("engagement_count").alias("engagement_count"))
    left = (F.col("_last.engagement_type") == "session") & (F.col("_last.engagement_subtype") == "leave")
    return agg.select(
        *SESSION_KEY, F.col("_last.device_type").alias("device_type"), F.col("_last.platform").alias("platform"),
        F.col("_last.country_code").alias("country_code"), "joined_at",
        F.col("_last.timestamp").alias("last_heartbeat"),
        F.when(left, F.col("_last.timestamp")).alias("left_at"),
        F.floor((F.unix_micros("_last.timestamp") - F.unix_micros("joined_at")) / 1_000_000).cast("bigint")
        .alias("total_watch_time_seconds"),
        F.col("engagement_count").cast("bigint").alias("engagement_count"))


def track_sessions(ee: DataFrame) -> DataFrame:
    """Derive session versions from engagements, one per (match, user, session).

    Rows are ordered by time, then event id, then the other columns; the
    first row gives ``joined_at``, the last gives ``last_heartbeat``, the
    device fields and, when it is a ``session``/``leave`` action, ``left_at``.
    Every piece is an aggregate that combines map-side, so one very active
    session costs no more than its rows.
    """
    return sessions_from_partials(session_partials(ee))


TRACK_SESSIONS_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY match_id, user_id, session_id
            ORDER BY timestamp DESC, event_id DESC, match_id DESC, user_id DESC, session_id DESC, engagement_type DESC,
                     engagement_subtype DESC, related_game_event_id DESC NULLS LAST, game_minute DESC, device_type DESC,
                     platform DESC, country_code DESC, content DESC, metadata DESC) AS rn,
         min(timestamp) OVER (PARTITION BY match_id, user_id, session_id) AS joined_at,
         count_if(engagement_type <> 'session') OVER (PARTITION BY match_id, user_id, session_id) AS ec
  FROM engagement_events)
SELECT match_id, user_id, session_id, device_type, platform, country_code, joined_at, timestamp AS last_heartbeat,
       CASE WHEN engagement_type = 'session' AND engagement_subtype = 'leave' THEN timestamp END AS left_at,
       floor((epoch_us(timestamp) - epoch_us(joined_at)) / 1000000)::BIGINT AS total_watch_time_seconds,
       ec::BIGINT AS engagement_count
FROM o WHERE rn = 1
"""
