"""Nested per-match reports assembled from the operators.

Each report is one lazy plan: the per-match pieces are aggregated separately
(all keyed by ``match_id``, a few rows per match) and joined at the end, so
nothing is collected to the driver and no match is handled on its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.functions.stats import ratio
from pitchlens.operators import match as mt


def _grouping_id(columns: list[str], kept: list[str]) -> int:
    """The ``grouping_id`` Spark assigns to a grouping set: one bit per column left out, first column highest."""
    return sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in kept)


def _count_once(ee: DataFrame, sets: list[list[str]], columns: list[str]) -> DataFrame:
    """Counts ``n`` and distinct ``users`` of each grouping set (``gid``), from one scan.

    Rows are first counted per user where a set names the user, so a hot match
    spreads over its users; the second aggregate then counts the users.
    """
    grouped = ee.groupingSets(sets, *columns).agg(F.count(F.lit(1)).alias("c"), F.grouping_id().alias("gid"))
    kept = [c for c in columns if c != "user_id"]
    return grouped.groupBy("gid", *kept).agg(F.sum("c").cast("bigint").alias("n"), F.count("user_id").alias("users"))


def _only(gid: int, value: Column) -> Column:
    return F.when(F.col("gid") == gid, value)


def _entries(gid: int, key: str) -> Column:
    return F.map_from_entries(F.collect_list(_only(gid, F.struct(key, "n"))))


def _peak(gid: int) -> Column:
    """The busiest minute with its count, the earliest on ties."""
    return F.min_by(F.struct("game_minute", "n"), _only(gid, F.struct(-F.col("n"), F.col("game_minute"))))


def engagement_metrics(ee: DataFrame) -> DataFrame:
    """Per match: totals, count maps by type, type/subtype, device, platform and
    country, the peak minute and the minute-by-minute timeline.

    All pieces come from one scan. The map entries per match are bounded by the
    vocabularies (types, subtypes, devices, platforms, countries) and the
    timeline by the 0-255 match minutes, so the per-match collections stay
    small however large a match is.
    """
    cols = ["match_id", "engagement_type", "engagement_subtype", "device_type", "platform", "country_code",
            "game_minute", "user_id"]
    sets = [["match_id", "engagement_type", "engagement_subtype"], ["match_id", "device_type"],
            ["match_id", "platform"], ["match_id", "country_code"], ["match_id", "game_minute", "user_id"],
            ["match_id", "user_id"]]
    of_subtype, of_device, of_platform, of_country, of_minute, of_match = (_grouping_id(cols, kept) for kept in sets)
    per_match = _count_once(ee, sets, cols).groupBy("match_id").agg(
        F.max(_only(of_match, F.col("n"))).alias("total_engagements"),
        F.max(_only(of_match, F.col("users"))).alias("unique_users"),
        F.collect_list(_only(of_subtype, F.struct("engagement_type", "engagement_subtype", "n"))).alias("_subtypes"),
        _entries(of_device, "device_type").alias("by_device"), _entries(of_platform, "platform").alias("by_platform"),
        _entries(of_country, "country_code").alias("by_country"), _peak(of_minute).alias("_peak"),
        F.sort_array(F.collect_list(_only(of_minute, F.struct(
            "game_minute", F.col("n").alias("engagements"), F.col("users").alias("unique_users"))))).alias("timeline"))

    def of_type(kind: Column) -> Column:
        return F.filter("_subtypes", lambda s: s["engagement_type"].eqNullSafe(kind))

    def by_type(value: Callable[[Column], Column]) -> Column:
        types = F.array_distinct(F.col("_subtypes.engagement_type"))
        return F.map_from_entries(F.transform(types, lambda kind: F.struct(kind, value(of_type(kind)))))

    return per_match.select(
        "match_id", "total_engagements", "unique_users",
        by_type(lambda rows: F.aggregate(rows, F.lit(0).cast("bigint"), lambda total, s: total + s["n"])).alias("by_type"),
        by_type(lambda rows: F.map_from_entries(F.transform(rows, lambda s: F.struct(s["engagement_subtype"], s["n"]))))
        .alias("by_subtype"),
        "by_device", "by_platform", "by_country", F.col("_peak.game_minute").alias("peak_minute"),
        F.col("_peak.n").alias("peak_engagements"), "timeline")


def _count_maps_sql(column: str) -> str:
    return f"""SELECT match_id, map_from_entries(list((k, n))) AS m
      FROM (SELECT match_id, {column} AS k, count(*)::BIGINT AS n FROM engagement_events GROUP BY 1, 2) GROUP BY 1"""


ENGAGEMENT_METRICS_SQL = f"""
WITH a AS (SELECT match_id, count(*)::BIGINT AS n, count(DISTINCT user_id)::BIGINT AS users FROM engagement_events GROUP BY 1),
t AS ({_count_maps_sql("engagement_type")}), d AS ({_count_maps_sql("device_type")}),
p AS ({_count_maps_sql("platform")}), c AS ({_count_maps_sql("country_code")}),
s AS (SELECT match_id, map_from_entries(list((k, m))) AS m
      FROM (SELECT match_id, k, map_from_entries(list((sub, n))) AS m
            FROM (SELECT match_id, engagement_type AS k, engagement_subtype AS sub, count(*)::BIGINT AS n
                  FROM engagement_events GROUP BY 1, 2, 3) GROUP BY 1, 2) GROUP BY 1),
m AS (SELECT match_id, game_minute, count(*)::BIGINT AS n, count(DISTINCT user_id)::BIGINT AS users
      FROM engagement_events GROUP BY 1, 2),
l AS (SELECT match_id, first(game_minute ORDER BY n DESC, game_minute) AS peak_minute, max(n) AS peak_engagements,
             list((game_minute, n, users) ORDER BY game_minute) AS timeline FROM m GROUP BY 1)
SELECT match_id, a.n AS total_engagements, a.users AS unique_users, t.m AS by_type, s.m AS by_subtype, d.m AS by_device,
       p.m AS by_platform, c.m AS by_country, peak_minute, peak_engagements, timeline
FROM a JOIN t USING (match_id) JOIN s USING (match_id) JOIN d USING (match_id) JOIN p USING (match_id)
  JOIN c USING (match_id) JOIN l USING (match_id)
"""


def match_report(me: DataFrame, ee: DataFrame, top: int = 10) -> DataFrame:
    """Post-match summary per match of ``match_events``.

    Final score (goals of team 1 and 2; own goals never count), event total,
    the ``top`` event types, engagement total, distinct engaged viewers,
    engagements per viewer, each engagement type's share and the peak match
    minute of engagement. Match events are counted once per (match, type,
    team) and everything else derives from those counts; engagements are
    counted per (match, type), (match, minute) and (match, user) as grouping
    sets, each combined map-side before its shuffle.
    """
    per_type_team = me.groupBy("match_id", "event_type", "team_id").agg(F.count(F.lit(1)).alias("n"))
    goal = F.col("event_type") == "goal"
    by_type = per_type_team.groupBy("match_id", "event_type").agg(F.sum("n").alias("event_count"))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("event_count")).alias("k"), "event_type", "event_count")))
    top_types = (by_type.groupBy("match_id").agg(ranked.alias("_r"), F.sum("event_count").alias("total_events"))
                 .select("match_id", "total_events",
                         F.transform(F.slice("_r", 1, top),
                                     lambda x: F.struct(x["event_type"].alias("event_type"),
                                                        x["event_count"].alias("event_count")))
                         .alias("top_event_types")))
    score = per_type_team.groupBy("match_id").agg(
        F.sum(F.when(goal & (F.col("team_id") == 1), F.col("n")).otherwise(0)).cast("bigint").alias("score_home"),
        F.sum(F.when(goal & (F.col("team_id") == 2), F.col("n")).otherwise(0)).cast("bigint").alias("score_away"))

    cols = ["match_id", "engagement_type", "game_minute", "user_id"]
    sets = [["match_id", "engagement_type"], ["match_id", "game_minute"], ["match_id", "user_id"]]
    gid_type, gid_minute, gid_user = (_grouping_id(cols, kept) for kept in sets)
    audience = _count_once(ee, sets, cols).groupBy("match_id").agg(
        F.max(_only(gid_user, F.col("n"))).alias("total_engagements"),
        F.max(_only(gid_user, F.col("users"))).alias("viewers"),
        _entries(gid_type, "engagement_type").alias("_types"), _peak(gid_minute).alias("_peak"))
    share = F.transform_values("_types", lambda _, n: n * 100.0 / F.col("total_engagements"))
    return (score.join(top_types, "match_id").join(audience, "match_id", "left")
            .select("match_id", "score_home", "score_away", F.col("total_events").cast("bigint").alias("total_events"),
                    "top_event_types", F.coalesce("total_engagements", F.lit(0).cast("bigint")).alias("total_engagements"),
                    F.coalesce("viewers", F.lit(0).cast("bigint")).alias("viewers"),
                    ratio(F.col("total_engagements"), F.col("viewers")).alias("engagements_per_viewer"),
                    share.cast("map<string,double>").alias("share_by_type"),
                    F.col("_peak.game_minute").alias("peak_minute"), F.col("_peak.n").alias("peak_engagements")))


MATCH_REPORT_SQL = """
WITH t AS (SELECT match_id, event_type, count(*)::BIGINT AS n FROM match_events GROUP BY 1, 2),
e AS (SELECT match_id, sum(n)::BIGINT AS total_events, list((event_type, n) ORDER BY n DESC, event_type)[1:10] AS top_event_types
      FROM t GROUP BY 1),
s AS (SELECT match_id, count_if(event_type = 'goal' AND team_id = 1)::BIGINT AS score_home,
             count_if(event_type = 'goal' AND team_id = 2)::BIGINT AS score_away FROM match_events GROUP BY 1),
a AS (SELECT match_id, count(*)::BIGINT AS n, count(DISTINCT user_id)::BIGINT AS viewers FROM engagement_events GROUP BY 1),
k AS (SELECT match_id, map_from_entries(list((engagement_type, 100.0::DOUBLE * c / n))) AS share_by_type
      FROM (SELECT match_id, engagement_type, count(*) AS c FROM engagement_events GROUP BY 1, 2) JOIN a USING (match_id)
      GROUP BY 1),
p AS (SELECT match_id, first(game_minute ORDER BY n DESC, game_minute) AS peak_minute, max(n)::BIGINT AS peak_engagements
      FROM (SELECT match_id, game_minute, count(*) AS n FROM engagement_events GROUP BY 1, 2) GROUP BY 1)
SELECT e.match_id, score_home, score_away, total_events, top_event_types, coalesce(a.n, 0) AS total_engagements,
       coalesce(viewers, 0) AS viewers, n::DOUBLE / nullif(viewers, 0) AS engagements_per_viewer, share_by_type,
       peak_minute, peak_engagements
FROM e JOIN s USING (match_id) LEFT JOIN a USING (match_id) LEFT JOIN k USING (match_id) LEFT JOIN p USING (match_id)
"""


def key_moment_response(me: DataFrame, ee: DataFrame, roster: DataFrame, window_seconds: int = 120) -> DataFrame:
    """Audience response to each notable event: engagements, distinct users and
    reactions in the two minutes after it (same match, same or next match minute).

    Unlike the per-type impact view, each event is its own row.
    """
    feed = mt.key_event_feed(me, roster)
    first = F.min_by(F.struct("match_id", "event_type", "game_minute", "timestamp", "player_name"),
                     F.struct("timestamp", "match_id", "event_type", "game_minute", "player_name"))
    events = feed.groupBy("event_id").agg(first.alias("_e")).select("event_id", "_e.*")
    pairs = mt.reaction_pairs(events.select("event_id", "match_id", "game_minute", "timestamp"), ee, window_seconds)
    per_user = pairs.groupBy("event_id", "_user").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_etype") == "reaction").alias("_r"))
    per_event = per_user.groupBy("event_id").agg(
        F.sum("_n").alias("engagements"), F.count(F.lit(1)).alias("users"), F.sum("_r").alias("reactions"))
    return (events.join(per_event, "event_id", "left")
            .select("event_id", "match_id", "event_type", "game_minute", "timestamp", "player_name",
                    F.coalesce("engagements", F.lit(0)).cast("bigint").alias("engagements"),
                    F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
                    F.coalesce("reactions", F.lit(0)).cast("bigint").alias("reactions")))


KEY_MOMENT_RESPONSE_SQL = """
WITH r AS (SELECT 'player_' || team_id::VARCHAR || '_' || number::VARCHAR AS player_id, min(name) AS player_name
           FROM roster GROUP BY team_id, number),
f AS (SELECT e.event_id, e.match_id, e.event_type, e.game_minute, e.timestamp,
             coalesce(r.player_name, 'Unknown') AS player_name
      FROM match_events e LEFT JOIN r ON e.player_id = r.player_id
      WHERE e.event_type IN ('goal', 'own_goal', 'yellow_card', 'red_card', 'substitution', 'penalty',
        'penalty_saved', 'injury', 'var_review', 'kickoff', 'half_time', 'second_half', 'full_time', 'shot_on_target')),
k AS (SELECT DISTINCT ON (event_id) * FROM f ORDER BY event_id, timestamp, match_id, event_type, game_minute, player_name)
SELECT k.event_id, k.match_id, k.event_type, k.game_minute, k.timestamp, k.player_name,
       count(e.user_id)::BIGINT AS engagements, count(DISTINCT e.user_id)::BIGINT AS users,
       coalesce(count_if(e.engagement_type = 'reaction'), 0)::BIGINT AS reactions
FROM k LEFT JOIN engagement_events e
  ON e.match_id = k.match_id AND e.game_minute IN (k.game_minute, k.game_minute + 1)
 AND e.timestamp > k.timestamp AND e.timestamp < k.timestamp + INTERVAL 2 MINUTE
GROUP BY 1, 2, 3, 4, 5, 6
"""


def goal_reaction_lag(me: DataFrame, ee: DataFrame, window_seconds: int = 120) -> DataFrame:
    """Per goal: how fast the audience reacted.

    Reactions (engagement type ``reaction``) in the same match, in the goal's
    match minute or the next, strictly within two minutes after it. Reports
    their number and the lag in seconds of the first, the median and the
    95th-percentile reaction (exact percentiles, linear interpolation);
    goals without reactions report 0 and nulls.
    """
    goals = (me.where(F.col("event_type") == "goal")
             .groupBy("event_id").agg(F.min_by(F.struct("match_id", "game_minute", "timestamp"),
                                               F.struct("timestamp", "match_id", "game_minute")).alias("_g"))
             .select("event_id", "_g.*"))
    reactions = ee.where(F.col("engagement_type") == "reaction")
    pairs = mt.reaction_pairs(goals, reactions, window_seconds)
    lag = (F.unix_micros("_ets") - F.unix_micros("timestamp")) / 1_000_000
    per_goal = pairs.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("reactions"), F.min(lag).alias("first_reaction_s"),
        F.percentile(lag, F.array(F.lit(0.5), F.lit(0.95))).alias("_p"))
    return (goals.join(per_goal, "event_id", "left")
            .select("event_id", "match_id", "game_minute", "timestamp",
                    F.coalesce("reactions", F.lit(0)).cast("bigint").alias("reactions"),
                    "first_reaction_s", F.col("_p")[0].alias("median_lag_s"), F.col("_p")[1].alias("p95_lag_s")))


GOAL_REACTION_LAG_SQL = """
WITH g AS (SELECT DISTINCT ON (event_id) event_id, match_id, game_minute, timestamp FROM match_events
           WHERE event_type = 'goal' ORDER BY event_id, timestamp, match_id, game_minute),
p AS (SELECT g.event_id, (epoch_us(e.timestamp) - epoch_us(g.timestamp)) / 1000000.0 AS lag
      FROM g JOIN engagement_events e
        ON e.match_id = g.match_id AND e.game_minute IN (g.game_minute, g.game_minute + 1)
       AND e.timestamp > g.timestamp AND e.timestamp < g.timestamp + INTERVAL 2 MINUTE
     WHERE e.engagement_type = 'reaction')
SELECT g.event_id, g.match_id, g.game_minute, g.timestamp, count(p.lag)::BIGINT AS reactions,
       min(p.lag)::DOUBLE AS first_reaction_s, quantile_cont(p.lag, 0.5)::DOUBLE AS median_lag_s,
       quantile_cont(p.lag, 0.95)::DOUBLE AS p95_lag_s
FROM g LEFT JOIN p ON g.event_id = p.event_id GROUP BY 1, 2, 3, 4
"""
