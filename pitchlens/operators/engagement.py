"""Viewer-engagement rollups and views.

Exact distinct-user counts use ``count_distinct``: Spark plans it as two
aggregations, the first keyed by (group, user), so a hot match spreads over
its users instead of landing on one task. The ``*_approx`` operators keep
fixed-size HLL sketches (lgConfigK=16) that merge across batches and
partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.functions.stats import ratio
from pitchlens.functions.times import trailing_window
from pitchlens.functions.vocab import ENGAGEMENT_SUBTYPES

HLL_LG_K = 16
# Nominal match length used by the engagement-rate view.
MATCH_MINUTES = 90


def _n() -> Column:
    return F.count(F.lit(1))


def engagement_per_minute(ee: DataFrame) -> DataFrame:
    """Per match, match minute, type and UTC wall-clock minute: count and distinct users."""
    return (ee.groupBy("match_id", "game_minute", "engagement_type",
                       F.date_trunc("minute", "timestamp").alias("window_start"))
            .agg(_n().alias("engagement_count"), F.count_distinct("user_id").alias("unique_users")))


ENGAGEMENT_PER_MINUTE_SQL = """
SELECT match_id, game_minute, engagement_type, date_trunc('minute', timestamp) AS window_start,
       count(*)::BIGINT AS engagement_count, count(DISTINCT user_id)::BIGINT AS unique_users
FROM engagement_events GROUP BY 1, 2, 3, 4
"""


def engagement_by_type(ee: DataFrame) -> DataFrame:
    """Per match, type, subtype and UTC hour: count and distinct users."""
    return (ee.groupBy("match_id", "engagement_type", "engagement_subtype",
                       F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(_n().alias("total_count"), F.count_distinct("user_id").alias("unique_users")))


ENGAGEMENT_BY_TYPE_SQL = """
SELECT match_id, engagement_type, engagement_subtype, date_trunc('hour', timestamp) AS hour,
       count(*)::BIGINT AS total_count, count(DISTINCT user_id)::BIGINT AS unique_users
FROM engagement_events GROUP BY 1, 2, 3, 4
"""


def engagement_by_device(ee: DataFrame) -> DataFrame:
    """Per match, device, platform and UTC hour: count and distinct users."""
    return (ee.groupBy("match_id", "device_type", "platform", F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(_n().alias("engagement_count"), F.count_distinct("user_id").alias("unique_users")))


ENGAGEMENT_BY_DEVICE_SQL = """
SELECT match_id, device_type, platform, date_trunc('hour', timestamp) AS hour,
       count(*)::BIGINT AS engagement_count, count(DISTINCT user_id)::BIGINT AS unique_users
FROM engagement_events GROUP BY 1, 2, 3, 4
"""


def peak_engagement(ee: DataFrame) -> DataFrame:
    """Every match minute with data: total engagements and distinct users over the minute."""
    return (ee.groupBy("match_id", "game_minute")
            .agg(_n().alias("total_engagements"), F.count_distinct("user_id").alias("unique_users")))


PEAK_ENGAGEMENT_SQL = """
SELECT match_id, game_minute, count(*)::BIGINT AS total_engagements, count(DISTINCT user_id)::BIGINT AS unique_users
FROM engagement_events GROUP BY 1, 2
"""


def reaction_breakdown(ee: DataFrame) -> DataFrame:
    """Per match, the number of reactions of each reaction subtype."""
    return (ee.where(F.col("engagement_type") == "reaction")
            .groupBy("match_id", F.col("engagement_subtype").alias("reaction_type"))
            .agg(_n().alias("count")))


REACTION_BREAKDOWN_SQL = """
SELECT match_id, engagement_subtype AS reaction_type, count(*)::BIGINT AS count
FROM engagement_events WHERE engagement_type = 'reaction' GROUP BY 1, 2
"""


def engagement_distribution(ee: DataFrame) -> DataFrame:
    """Per match and type: count and its percentage of the match's engagements.

    The window runs after the aggregation, over a few rows per match.
    """
    per_type = ee.groupBy("match_id", "engagement_type").agg(_n().alias("count"))
    total = F.sum("count").over(Window.partitionBy("match_id"))
    return per_type.select("match_id", "engagement_type", "count",
                           (F.col("count") * 100.0 / total).alias("percentage"))


ENGAGEMENT_DISTRIBUTION_SQL = """
SELECT match_id, engagement_type, count(*)::BIGINT AS count,
       count(*) * 100.0::DOUBLE / sum(count(*)) OVER (PARTITION BY match_id) AS percentage
FROM engagement_events GROUP BY 1, 2
"""


def viewer_retention(ee: DataFrame) -> DataFrame:
    """Active users per match minute relative to the match's first minute with data.

    Not a cohort: later minutes may hold users never seen before, so the
    percentage can exceed 100.
    """
    per_minute = ee.groupBy("match_id", "game_minute").agg(F.count_distinct("user_id").alias("active_users"))
    w = Window.partitionBy("match_id").orderBy("game_minute")
    initial = F.first("active_users").over(w)
    return per_minute.select("match_id", "game_minute", "active_users", initial.alias("initial_users"),
                             (F.col("active_users") * 100.0 / initial).alias("retention_pct"))


VIEWER_RETENTION_SQL = """
WITH p AS (SELECT match_id, game_minute, count(DISTINCT user_id) AS active_users FROM engagement_events GROUP BY 1, 2)
SELECT match_id, game_minute, active_users::BIGINT AS active_users,
       first_value(active_users) OVER w::BIGINT AS initial_users,
       active_users * 100.0::DOUBLE / first_value(active_users) OVER w AS retention_pct
FROM p WINDOW w AS (PARTITION BY match_id ORDER BY game_minute)
"""


def engagement_rate(ee: DataFrame, as_of: str, hours: int = 2) -> DataFrame:
    """Per match, engagements in ``(as_of - hours, as_of]``: total, distinct users, per user and per nominal minute."""
    recent = ee.where(trailing_window(F.col("timestamp"), as_of, hours * 3600))
    agg = recent.groupBy("match_id").agg(_n().alias("total_engagements"),
                                         F.count_distinct("user_id").alias("unique_engaged_users"))
    return agg.select("match_id", "total_engagements", "unique_engaged_users",
                      ratio(F.col("total_engagements"), F.col("unique_engaged_users")).alias("engagements_per_user"),
                      (F.col("total_engagements") / float(MATCH_MINUTES)).alias("engagements_per_minute"))


ENGAGEMENT_RATE_SQL = """
SELECT match_id, count(*)::BIGINT AS total_engagements, count(DISTINCT user_id)::BIGINT AS unique_engaged_users,
       count(*)::DOUBLE / count(DISTINCT user_id) AS engagements_per_user, count(*)::DOUBLE / 90 AS engagements_per_minute
FROM engagement_events
WHERE timestamp > TIMESTAMPTZ '2026-03-14 21:30:00+00' - INTERVAL 2 HOUR AND timestamp <= TIMESTAMPTZ '2026-03-14 21:30:00+00'
GROUP BY 1
"""


def engagement_timeline(ee: DataFrame) -> DataFrame:
    """Per match minute: engagements and distinct users, with exactly one peak minute flagged.

    The peak is the busiest minute, the earliest on ties.
    """
    per_minute = (ee.groupBy("match_id", "game_minute")
                  .agg(_n().alias("engagements"), F.count_distinct("user_id").alias("unique_users")))
    w = Window.partitionBy("match_id").orderBy(F.desc("engagements"), F.asc("game_minute"))
    return per_minute.select("match_id", "game_minute", "engagements", "unique_users",
                             (F.row_number().over(w) == 1).alias("is_peak"))


ENGAGEMENT_TIMELINE_SQL = """
WITH p AS (SELECT match_id, game_minute, count(*) AS engagements, count(DISTINCT user_id) AS unique_users
           FROM engagement_events GROUP BY 1, 2)
SELECT match_id, game_minute, engagements::BIGINT AS engagements, unique_users::BIGINT AS unique_users,
       row_number() OVER (PARTITION BY match_id ORDER BY engagements DESC, game_minute) = 1 AS is_peak
FROM p
"""


def engagement_volume_by_minute(ee: DataFrame) -> DataFrame:
    """Raw engagement counts per match and UTC wall-clock minute."""
    return (ee.groupBy("match_id", F.date_trunc("minute", "timestamp").alias("minute"))
            .agg(_n().alias("engagement_count")))


ENGAGEMENT_VOLUME_BY_MINUTE_SQL = """
SELECT match_id, date_trunc('minute', timestamp) AS minute, count(*)::BIGINT AS engagement_count
FROM engagement_events GROUP BY 1, 2
"""


def engagement_volume_by_type(ee: DataFrame) -> DataFrame:
    """Raw engagement counts per match and engagement type."""
    return ee.groupBy("match_id", "engagement_type").agg(_n().alias("engagement_count"))


ENGAGEMENT_VOLUME_BY_TYPE_SQL = """
SELECT match_id, engagement_type, count(*)::BIGINT AS engagement_count FROM engagement_events GROUP BY 1, 2
"""


def audience_by_country(ee: DataFrame) -> DataFrame:
    """Per match and country code: engagements, distinct users and the share of the match's engagements.

    Country codes are kept as sent ('' when absent, lower-case variants as
    their own groups); the share is computed after aggregation, over a few
    rows per match.
    """
    per_country = ee.groupBy("match_id", "country_code").agg(
        _n().alias("engagements"), F.count_distinct("user_id").alias("unique_users"))
    total = F.sum("engagements").over(Window.partitionBy("match_id"))
    return per_country.select("match_id", "country_code", "engagements", "unique_users",
                              (F.col("engagements") * 100.0 / total).alias("share_pct"))


AUDIENCE_BY_COUNTRY_SQL = """
SELECT match_id, country_code, count(*)::BIGINT AS engagements, count(DISTINCT user_id)::BIGINT AS unique_users,
       count(*) * 100.0::DOUBLE / sum(count(*)) OVER (PARTITION BY match_id) AS share_pct
FROM engagement_events GROUP BY 1, 2
"""


# --- approximate, mergeable distinct users ------------------------------------

def _user_key(col: str = "user_id") -> Column:
    """Sketch input for a user id. The prefix keeps '' countable (sketches skip
    empty strings) and is injective, so distinctness is unchanged."""
    return F.concat(F.lit("u:"), F.col(col))


def user_sketch(col: str = "user_id") -> Column:
    return F.hll_sketch_agg(_user_key(col), HLL_LG_K)


def engagement_sketches(ee: DataFrame, bucket: list[str | Column]) -> DataFrame:
    """Per bucket, the number of engagements and a mergeable HLL sketch of their users."""
    return ee.groupBy(*bucket).agg(_n().alias("engagement_count"), user_sketch().alias("users_sketch"))


def engagement_per_minute_sketches(ee: DataFrame) -> DataFrame:
    """The per-minute rollup with a mergeable HLL sketch of users per bucket."""
    return engagement_sketches(ee, ["match_id", "game_minute", "engagement_type",
                                    F.date_trunc("minute", "timestamp").alias("window_start")])


def peak_engagement_from_sketches(rollup: DataFrame) -> DataFrame:
    """Merge the per-minute rollup to match minutes: counts add, sketches union."""
    return (rollup.groupBy("match_id", "game_minute")
            .agg(F.sum("engagement_count").cast("bigint").alias("total_engagements"),
                 F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).cast("double").alias("unique_users_estimate")))


def engagement_mix_from_sketches(rollup: DataFrame) -> DataFrame:
    """Per match, type and subtype: engagements, their percentage of the match's, and an estimate of distinct users.

    Reads a rollup of ``engagement_sketches``, so the work grows with its buckets and not with the engagements.
    """
    per_subtype = rollup.groupBy("match_id", "engagement_type", "engagement_subtype").agg(
        F.sum("engagement_count").alias("engagements"),
        F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).cast("double").alias("unique_users_estimate"))
    total = F.sum("engagements").over(Window.partitionBy("match_id"))
    return per_subtype.withColumn("percentage", F.col("engagements") * 100.0 / total)


def peak_engagement_approx(ee: DataFrame) -> DataFrame:
    """Per match minute: exact engagement count and a sketch estimate of distinct users."""
    return peak_engagement_from_sketches(engagement_per_minute_sketches(ee))


def engagement_rate_approx(ee: DataFrame, as_of: str, hours: int = 2) -> DataFrame:
    """As ``engagement_rate`` with a sketch estimate of distinct users."""
    recent = ee.where(trailing_window(F.col("timestamp"), as_of, hours * 3600))
    agg = recent.groupBy("match_id").agg(
        _n().alias("total_engagements"),
        F.hll_sketch_estimate(user_sketch()).cast("double").alias("unique_users_estimate"))
    return agg.select("match_id", "total_engagements", "unique_users_estimate",
                      ratio(F.col("total_engagements"), F.col("unique_users_estimate")).alias("engagements_per_user"),
                      (F.col("total_engagements") / float(MATCH_MINUTES)).alias("engagements_per_minute"))


def unique_viewers_approx(ee: DataFrame) -> DataFrame:
    """Per match: exact engagement count and a sketch estimate of distinct engaged users."""
    return ee.groupBy("match_id").agg(
        _n().alias("engagements"),
        F.hll_sketch_estimate(user_sketch()).cast("double").alias("viewers_estimate"))


# --- row-level operators ------------------------------------------------------

def dedupe_engagements(ee: DataFrame) -> DataFrame:
    """One row per event id: the earliest, then the least by identifying text.

    An aggregate (``min_by`` over a struct) rather than a window: it combines
    map-side, so a reused id never needs its rows sorted in one place.
    """
    cols = ["event_id", "match_id", "user_id", "session_id", "engagement_type", "engagement_subtype",
            "related_game_event_id", "game_minute", "device_type", "platform", "country_code", "content",
            "metadata", "timestamp"]
    order = F.struct("timestamp", "match_id", "user_id", "session_id", "engagement_type", "engagement_subtype",
                     "content", "related_game_event_id", "game_minute", "device_type", "platform",
                     "country_code", "metadata")
    row = F.struct(*[c for c in cols if c != "event_id"])
    return ee.groupBy("event_id").agg(F.min_by(row, order).alias("_r")).select("event_id", "_r.*")


DEDUPE_ENGAGEMENTS_SQL = """
SELECT DISTINCT ON (event_id) event_id, match_id, user_id, session_id, engagement_type, engagement_subtype,
       related_game_event_id, game_minute, device_type, platform, country_code, content, metadata, timestamp
FROM engagement_events
ORDER BY event_id, timestamp, match_id, user_id, session_id, engagement_type, engagement_subtype, content,
         related_game_event_id NULLS FIRST, game_minute, device_type, platform, country_code, metadata
"""


def engagement_heatmap_by_country(ee: DataFrame) -> DataFrame:
    """Per match, country and match minute: engagements, distinct users, and each country's peak minute flagged.

    The peak is the country's busiest minute of the match, the earliest on ties.
    """
    per_minute = (ee.groupBy("match_id", "country_code", "game_minute")
                  .agg(_n().alias("engagements"), F.count_distinct("user_id").alias("unique_users")))
    w = Window.partitionBy("match_id", "country_code").orderBy(F.desc("engagements"), F.asc("game_minute"))
    return per_minute.withColumn("is_peak", F.row_number().over(w) == 1)


ENGAGEMENT_HEATMAP_BY_COUNTRY_SQL = """
WITH p AS (SELECT match_id, country_code, game_minute, count(*) AS engagements, count(DISTINCT user_id) AS unique_users
           FROM engagement_events GROUP BY 1, 2, 3)
SELECT match_id, country_code, game_minute, engagements::BIGINT AS engagements, unique_users::BIGINT AS unique_users,
       row_number() OVER (PARTITION BY match_id, country_code ORDER BY engagements DESC, game_minute NULLS FIRST) = 1 AS is_peak
FROM p
"""


def match_slice(ee: DataFrame, match_id: str, first_minute: int, last_minute: int) -> DataFrame:
    """Every engagement of one match within a range of match minutes (filters reach the scan)."""
    return ee.where((F.col("match_id") == match_id)
                    & (F.col("game_minute") >= first_minute) & (F.col("game_minute") <= last_minute))


MATCH_SLICE_SQL = """
SELECT * FROM engagement_events WHERE match_id = 'match-100000' AND game_minute BETWEEN 44 AND 46
"""


def subtype_catalogue() -> Column:
    """Literal map of engagement type -> its known subtypes."""
    entries = []
    for etype, subtypes in ENGAGEMENT_SUBTYPES.items():
        entries += [F.lit(etype), F.array(*[F.lit(s) for s in subtypes])]
    return F.create_map(*entries)


def flag_unknown_subtypes(ee: DataFrame) -> DataFrame:
    """Mark each engagement whose subtype is outside its type's catalogue; rejects nothing."""
    known = F.coalesce(F.array_contains(F.element_at(subtype_catalogue(), F.col("engagement_type")),
                                        F.col("engagement_subtype")), F.lit(False))
    return ee.select("event_id", "match_id", "engagement_type", "engagement_subtype", known.alias("known_subtype"))


def _flag_sql() -> str:
    pairs = ", ".join(f"('{t}', '{s}')" for t, subs in ENGAGEMENT_SUBTYPES.items() for s in subs)
    return f"""
WITH cat(t, s) AS (VALUES {pairs})
SELECT e.event_id, e.match_id, e.engagement_type, e.engagement_subtype,
       EXISTS (SELECT 1 FROM cat WHERE cat.t = e.engagement_type AND cat.s = e.engagement_subtype) AS known_subtype
FROM engagement_events e
"""


FLAG_UNKNOWN_SUBTYPES_SQL = _flag_sql()
