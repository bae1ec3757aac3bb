"""Match-event statistics: totals, per-type and per-minute counts, peaks,
running score, key-event feed and the audience reaction to game events.

Every operator answers for all matches at once; a single match is a filter
that Spark pushes into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.functions.jsontext import as_string, field, json_type, parse_object
from pitchlens.functions.stats import percentiles, round2
from pitchlens.functions.times import plus_seconds
from pitchlens.functions.vocab import KEY_EVENT_TYPES


def match_totals(me: DataFrame) -> DataFrame:
    """Per match: event total, goals, yellow and red cards, first and last event time."""
    return me.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("event_type") == "goal").alias("goals"),
        F.count_if(F.col("event_type") == "yellow_card").alias("yellow_cards"),
        F.count_if(F.col("event_type") == "red_card").alias("red_cards"),
        F.min("timestamp").alias("first_event_at"),
        F.max("timestamp").alias("last_event_at"),
    )


MATCH_TOTALS_SQL = """
SELECT match_id, count(*)::BIGINT AS total_events,
       count_if(event_type = 'goal')::BIGINT AS goals,
       count_if(event_type = 'yellow_card')::BIGINT AS yellow_cards,
       count_if(event_type = 'red_card')::BIGINT AS red_cards,
       min(timestamp) AS first_event_at, max(timestamp) AS last_event_at
FROM match_events GROUP BY match_id
"""


def events_by_type(me: DataFrame) -> DataFrame:
    """Per match and exact event type, the number of events."""
    return me.groupBy("match_id", "event_type").agg(F.count(F.lit(1)).alias("event_count"))


EVENTS_BY_TYPE_SQL = """
SELECT match_id, event_type, count(*)::BIGINT AS event_count FROM match_events GROUP BY 1, 2
"""


def events_per_minute(me: DataFrame) -> DataFrame:
    """Per match, UTC wall-clock minute and event type, the number of events (no gap filling)."""
    return (me.groupBy("match_id", F.date_trunc("minute", "timestamp").alias("minute"), "event_type")
            .agg(F.count(F.lit(1)).alias("event_count")))


EVENTS_PER_MINUTE_SQL = """
SELECT match_id, date_trunc('minute', timestamp) AS minute, event_type, count(*)::BIGINT AS event_count
FROM match_events GROUP BY 1, 2, 3
"""


def _busiest(per_minute: DataFrame, key: str, minute: str, count: str) -> DataFrame:
    """Per ``key``, the ``minute`` with the greatest ``count``; the earliest on ties."""
    best = F.min_by(F.struct(F.col(minute), F.col(count)), F.struct(-F.col(count), F.col(minute)))
    return per_minute.groupBy(key).agg(best.alias("_best")).select(key, "_best.*")


def peak_minute(me: DataFrame) -> DataFrame:
    """Per match, the busiest UTC minute over all event types and its count."""
    per_minute = (me.groupBy("match_id", F.date_trunc("minute", "timestamp").alias("minute"))
                  .agg(F.count(F.lit(1)).alias("event_count")))
    return _busiest(per_minute, "match_id", "minute", "event_count")


PEAK_MINUTE_SQL = """
SELECT match_id, arg_min(minute, (-event_count, minute)) AS minute, max(event_count)::BIGINT AS event_count
FROM (SELECT match_id, date_trunc('minute', timestamp) AS minute, count(*) AS event_count
      FROM match_events GROUP BY 1, 2) GROUP BY match_id
"""


def response_time_percentiles(api: DataFrame, last_n: int = 10000) -> DataFrame:
    """p50, p95 and p99 latency of the latest ``last_n`` successful match-event ingests.

    Only the top ``last_n`` rows by time travel to the final task: each
    partition keeps its own top rows first (a bounded top-k, not a sort).
    """
    ok = api.where((F.col("endpoint") == "/api/events") & (F.col("method") == "POST")
                   & (F.col("status_code") == 202))
    latest = ok.orderBy(F.desc("timestamp"), F.desc("event_id")).limit(last_n).select("response_time_ms")
    p = percentiles(F.col("response_time_ms"), (0.5, 0.95, 0.99))
    return (latest.agg(F.count(F.lit(1)).alias("sample_count"), p.alias("_p"))
            .select("sample_count",
                    round2(F.col("_p")[0]).alias("p50"),
                    round2(F.col("_p")[1]).alias("p95"),
                    round2(F.col("_p")[2]).alias("p99")))


RESPONSE_TIME_PERCENTILES_SQL = """
WITH s AS (SELECT response_time_ms AS v FROM api_events
           WHERE endpoint = '/api/events' AND method = 'POST' AND status_code = 202
           ORDER BY timestamp DESC, event_id DESC LIMIT 10000)
SELECT count(*)::BIGINT AS sample_count,
       round(quantile_cont(v, 0.5) * 100) / 100 AS p50,
       round(quantile_cont(v, 0.95) * 100) / 100 AS p95,
       round(quantile_cont(v, 0.99) * 100) / 100 AS p99
FROM s
"""


def match_metrics(me: DataFrame, api: DataFrame | None = None, last_n: int = 10000) -> DataFrame:
    """The match report: totals, events by type as a map, the peak minute and ingest latency.

    Events are counted per (match, minute, type); totals, the type map and the
    peak all derive from these few counts, whose shuffle they share. The latency
    struct is global (the same in every row) and enters as a scalar subquery.
    """
    pre = (me.groupBy("match_id", F.date_trunc("minute", "timestamp").alias("minute"), "event_type")
           .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1")))
    totals = pre.groupBy("match_id").agg(
        F.sum("n").alias("total_events"),
        F.sum(F.when(F.col("event_type") == "goal", F.col("n")).otherwise(0)).alias("goals"),
        F.sum(F.when(F.col("event_type") == "yellow_card", F.col("n")).otherwise(0)).alias("yellow_cards"),
        F.sum(F.when(F.col("event_type") == "red_card", F.col("n")).otherwise(0)).alias("red_cards"),
        F.min("t0").alias("first_event_at"),
        F.max("t1").alias("last_event_at"),
    )
    by_type = (pre.groupBy("match_id", "event_type").agg(F.sum("n").alias("c"))
               .groupBy("match_id")
               .agg(F.map_from_entries(F.collect_list(F.struct("event_type", "c"))).alias("events_by_type")))
    per_minute = pre.groupBy("match_id", "minute").agg(F.sum("n").alias("event_count"))
    peak = (_busiest(per_minute, "match_id", "minute", "event_count")
            .select("match_id", F.struct("minute", "event_count").alias("peak")))
    out = totals.join(by_type, "match_id").join(peak, "match_id")
    if api is None:
        latency = F.lit(None).cast("struct<p50:double,p95:double,p99:double>")
    else:
        lat = response_time_percentiles(api, last_n)
        latency = lat.select(F.struct("p50", "p95", "p99")).scalar()
    return out.select(
        "match_id", "total_events", "goals", "yellow_cards", "red_cards", "first_event_at",
        "last_event_at", "events_by_type", "peak", latency.alias("latency"),
    )


def running_score(me: DataFrame) -> DataFrame:
    """Home (team 1) and away (team 2) score after each goal, in time order per match.

    Only ``goal`` rows count; ``own_goal`` never does. The window runs over
    the goals alone, a handful per match, never over the whole match.
    """
    goals = me.where(F.col("event_type") == "goal").select("match_id", "event_id", "timestamp", "team_id")
    w = (Window.partitionBy("match_id").orderBy("timestamp", "event_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return goals.select(
        "match_id", "event_id", "timestamp", "team_id",
        F.sum((F.col("team_id") == 1).cast("bigint")).over(w).alias("score_home"),
        F.sum((F.col("team_id") == 2).cast("bigint")).over(w).alias("score_away"),
    )


RUNNING_SCORE_SQL = """
SELECT match_id, event_id, timestamp, team_id,
       sum((team_id = 1)::BIGINT) OVER w::BIGINT AS score_home,
       sum((team_id = 2)::BIGINT) OVER w::BIGINT AS score_away
FROM match_events WHERE event_type = 'goal'
WINDOW w AS (PARTITION BY match_id ORDER BY timestamp, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def roster_names(roster: DataFrame) -> DataFrame:
    """``player_{team}_{number}`` -> name; the least name when a shirt is listed twice."""
    return (roster.groupBy("team_id", "number").agg(F.min("name").alias("player_name"))
            .select(F.concat(F.lit("player_"), F.col("team_id").cast("string"), F.lit("_"),
                             F.col("number").cast("string")).alias("player_id"), "player_name"))


def key_event_feed(me: DataFrame, roster: DataFrame) -> DataFrame:
    """Notable events with the player's name from the squad list, else ``Unknown``."""
    key = me.where(F.col("event_type").isin(*KEY_EVENT_TYPES))
    return (key.join(roster_names(roster), "player_id", "left")
            .select("event_id", "match_id", "timestamp", "game_minute", "event_type", "team_id",
                    "player_id", F.coalesce("player_name", F.lit("Unknown")).alias("player_name")))


KEY_EVENT_FEED_SQL = """
WITH r AS (SELECT 'player_' || team_id::VARCHAR || '_' || number::VARCHAR AS player_id, min(name) AS player_name
           FROM roster GROUP BY team_id, number)
SELECT e.event_id, e.match_id, e.timestamp, e.game_minute, e.event_type, e.team_id, e.player_id,
       coalesce(r.player_name, 'Unknown') AS player_name
FROM match_events e LEFT JOIN r ON e.player_id = r.player_id
WHERE e.event_type IN ('goal', 'own_goal', 'yellow_card', 'red_card', 'substitution', 'penalty',
  'penalty_saved', 'injury', 'var_review', 'kickoff', 'half_time', 'second_half', 'full_time', 'shot_on_target')
"""


def reaction_pairs(events: DataFrame, ee: DataFrame, window_seconds: int = 120) -> DataFrame:
    """Interval join of game events to the engagements that follow them.

    An engagement follows an event when the match is the same, its match
    minute is the event's or the next, and ``t < e.timestamp < t + window``.
    ``events`` carries ``match_id, game_minute, timestamp`` plus any payload.

    An event that stands for several may carry the end of its time as ``until``.

    Written as an equi-join on the match and a wall-clock slot as long as the
    window: an event is looked for in its own slot and those up to its end. A hot
    match thus spreads over its slots, also when clients send no match minute and
    all rows carry minute 0. Minutes and exact times are checked within a slot.
    """
    until = F.col("until") if "until" in events.columns else plus_seconds(F.col("timestamp"), window_seconds)
    evx = events.withColumn("_until", until)
    evx = evx.withColumn("_slot", F.explode(F.sequence(_slot("timestamp", window_seconds), _slot("_until", window_seconds))))
    eng = ee.select(F.col("match_id").alias("_em"), _slot("timestamp", window_seconds).alias("_eslot"), F.col("game_minute").alias("_eminute"),
                    F.col("timestamp").alias("_ets"), F.col("user_id").alias("_user"),
                    F.col("engagement_type").alias("_etype"))
    cond = ((evx["match_id"] == eng["_em"]) & (evx["_slot"] == eng["_eslot"])
            & (eng["_eminute"] - evx["game_minute"]).isin(0, 1)
            & (eng["_ets"] > evx["timestamp"]) & (eng["_ets"] < evx["_until"]))
    return evx.join(eng, cond, "inner").drop("_slot", "_until", "_em", "_eslot", "_eminute")


def _slot(time: str, seconds: int) -> Column:
    return F.floor(F.unix_seconds(time) / seconds)


def _reaction_counts(events: DataFrame, ee: DataFrame, window_seconds: int) -> DataFrame:
    """``engagement_triggered`` per kind of event: pairs are counted from running totals, not listed.

    The engagements after an event are those later in its own slot and those
    in the next slot before the window ends.
    """
    at, slot = F.unix_micros("timestamp"), _slot("timestamp", window_seconds)
    ends = F.array(F.struct(slot.alias("_slot"), at.alias("_at"), F.lit(True).alias("_later")),
                   F.struct((slot + 1).alias("_slot"), (at + window_seconds * 1_000_000).alias("_at"), F.lit(False).alias("_later")))
    asked = (events.withColumn("_minute", F.explode(F.array(F.col("game_minute"), F.col("game_minute") + 1)))
             .select("match_id", F.struct("event_type", "game_minute", "_mult").alias("_event"), "_minute", F.inline(ends)))
    seen = (ee.dropna(subset=["match_id", "game_minute", "timestamp"])
            .select("match_id", F.col("game_minute").alias("_minute"), slot.alias("_slot"), at.alias("_at")))
    within = Window.partitionBy("match_id", "_minute", "_slot")
    engagements, first = F.count_if(F.col("_event").isNull()), Window.unboundedPreceding
    up_to = engagements.over(within.orderBy("_at").rangeBetween(first, Window.currentRow))
    before = engagements.over(within.orderBy("_at").rangeBetween(first, -1))
    return (asked.unionByName(seen, allowMissingColumns=True)
            .withColumn("_n", F.when(F.col("_later"), engagements.over(within) - up_to).otherwise(before))
            .where(F.col("_event").isNotNull()).select("match_id", "_event.*", "_n")
            .groupBy("match_id", "event_type", "game_minute").agg(F.sum(F.col("_mult") * F.col("_n")).alias("engagement_triggered")))


def _reacting_users(events: DataFrame, ee: DataFrame, window_seconds: int) -> DataFrame:
    """``users_engaged`` per kind of event.

    Events of a kind whose windows overlap become one, and the types of a match
    minute are numbered: what a user reacted to in a minute is one set of bits.
    """
    minute, kind = ["match_id", "game_minute"], ["match_id", "event_type", "game_minute"]
    in_order = Window.partitionBy(*kind).orderBy("timestamp")
    apart = F.col("timestamp") >= plus_seconds(F.lag("timestamp").over(in_order), window_seconds)
    spans = (events.withColumn("_apart", apart).withColumn("_span", F.count_if("_apart").over(in_order))
             .groupBy(*kind, "_span").agg(F.min("timestamp").alias("timestamp"), plus_seconds(F.max("timestamp"), window_seconds).alias("until"))
             .withColumn("_no", F.dense_rank().over(Window.partitionBy(*minute).orderBy("event_type")) - 1))
    sets = (reaction_pairs(spans, ee, window_seconds)
            .groupBy(*minute, "_user", F.expr("_no div 63").alias("_part")).agg(F.expr("bit_or(shiftleft(1L, _no % 63))").alias("_set"))
            .groupBy(*minute, "_part", "_set").agg(F.count(F.lit(1)).alias("_users")))
    users = (sets.withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(62)))).where(F.getbit("_set", F.col("_bit")) == 1)
             .groupBy(*minute, (F.col("_part") * 63 + F.col("_bit")).alias("_no")).agg(F.sum("_users").alias("users_engaged")))
    return spans.select(*kind, "_no").distinct().join(users, [*minute, "_no"], "left").drop("_no")


def game_event_impact(me: DataFrame, ee: DataFrame, window_seconds: int = 120) -> DataFrame:
    """Engagements and distinct users within two minutes after each kind of game event.

    Grouped per (match, event type, match minute); pairs are counted, so one
    engagement after two same-minute events counts twice. Groups with no
    reaction report 0 and 0.

    The pairs of a match multiply with its events and its engagements, so none
    is listed; the work grows with the two tables.
    """
    kind = ["match_id", "event_type", "game_minute"]
    events = me.groupBy(*kind, "timestamp").agg(F.count(F.lit(1)).alias("_mult"))
    return (events.select(*kind).distinct()
            .join(_reaction_counts(events, ee, window_seconds), kind, "left")
            .join(_reacting_users(events, ee, window_seconds), kind, "left")
            .select("match_id", F.col("event_type").alias("game_event_type"), "game_minute",
                    F.coalesce("engagement_triggered", F.lit(0)).cast("bigint").alias("engagement_triggered"),
                    F.coalesce("users_engaged", F.lit(0)).cast("bigint").alias("users_engaged")))


GAME_EVENT_IMPACT_SQL = """
WITH g AS (SELECT DISTINCT match_id, event_type, game_minute FROM match_events),
p AS (SELECT m.match_id, m.event_type, m.game_minute, e.user_id
      FROM match_events m JOIN engagement_events e
        ON m.match_id = e.match_id AND e.game_minute IN (m.game_minute, m.game_minute + 1)
       AND e.timestamp > m.timestamp AND e.timestamp < m.timestamp + INTERVAL 2 MINUTE)
SELECT g.match_id, g.event_type AS game_event_type, g.game_minute,
       count(p.user_id)::BIGINT AS engagement_triggered, count(DISTINCT p.user_id)::BIGINT AS users_engaged
FROM g LEFT JOIN p ON g.match_id = p.match_id AND g.event_type = p.event_type AND g.game_minute = p.game_minute
GROUP BY 1, 2, 3
"""


def related_event_engagements(me: DataFrame, ee: DataFrame) -> DataFrame:
    """Per stored game event, the engagements naming it as their related event."""
    events = me.groupBy("event_id").agg(F.min("event_type").alias("event_type"))
    named = (ee.where(F.col("related_game_event_id").isNotNull())
             .groupBy(F.col("related_game_event_id").alias("event_id"))
             .agg(F.count(F.lit(1)).alias("engagement_count"), F.count_distinct("user_id").alias("unique_users")))
    return (events.join(named, "event_id", "left")
            .select("event_id", "event_type",
                    F.coalesce("engagement_count", F.lit(0)).cast("bigint").alias("engagement_count"),
                    F.coalesce("unique_users", F.lit(0)).cast("bigint").alias("unique_users")))


RELATED_EVENT_ENGAGEMENTS_SQL = """
WITH ev AS (SELECT event_id, min(event_type) AS event_type FROM match_events GROUP BY 1),
n AS (SELECT related_game_event_id AS event_id, count(*) AS c, count(DISTINCT user_id) AS u
      FROM engagement_events WHERE related_game_event_id IS NOT NULL GROUP BY 1)
SELECT ev.event_id, ev.event_type, coalesce(n.c, 0)::BIGINT AS engagement_count,
       coalesce(n.u, 0)::BIGINT AS unique_users
FROM ev LEFT JOIN n ON ev.event_id = n.event_id
"""


def player_statistics(me: DataFrame, roster: DataFrame) -> DataFrame:
    """Per player with events: matches, goals, assists, shots and cards over all matches.

    Repeated rows count once. A goal names its assistant, so goals are summed per
    team, name and scorer before names are matched to players; scorers never
    assist themselves. Players missing from the squad list are ``Unknown`` and
    have no assists.
    """
    events = me.where("player_id != ''").distinct()

    def of(*types: str) -> Column:
        return F.count_if(F.col("event_type").isin(*types))

    def team(player: str) -> Column:
        return F.split_part(F.col(player), F.lit("_"), F.lit(2))

    players = (events.groupBy("player_id")
               .agg(F.count_distinct("match_id").alias("matches"), of("goal").alias("goals"), of("shot", "shot_on_target").alias("shots"),
                    of("yellow_card").alias("yellow_cards"), of("red_card").alias("red_cards"))
               .join(roster_names(roster), "player_id", "left").fillna("Unknown", ["player_name"]))
    named = field(parse_object(F.col("metadata")), "assist")
    goals = (events.where("event_type = 'goal'").withColumn("assistant", F.when(json_type(named) == "STRING", as_string(named)))
             .where("assistant != 'Unknown'").groupBy(team("player_id").alias("team"), "assistant", F.col("player_id").alias("scorer"))
             .agg(F.count("*").alias("assisted")))
    helped = (team("player_id") == F.col("team")) & (F.col("player_name") == F.col("assistant")) & (F.col("player_id") != F.col("scorer"))
    assists = players.select("player_id", "player_name").join(goals, helped).groupBy("player_id").agg(F.sum("assisted").alias("assists"))
    return (players.join(assists, "player_id", "left").fillna(0, ["assists"])
            .select("player_id", "player_name", "matches", "goals", "assists", "shots", "yellow_cards", "red_cards"))


PLAYER_STATISTICS_SQL = """
WITH r AS (SELECT 'player_' || team_id::VARCHAR || '_' || number::VARCHAR AS player_id, min(name) AS player_name
           FROM roster GROUP BY team_id, number),
e AS (SELECT DISTINCT * FROM match_events WHERE player_id <> ''),
p AS (SELECT e.player_id, coalesce(any_value(player_name), 'Unknown') AS player_name, count(DISTINCT match_id) AS matches,
             count_if(event_type = 'goal') AS goals, count_if(event_type IN ('shot', 'shot_on_target')) AS shots,
             count_if(event_type = 'yellow_card') AS yellow_cards, count_if(event_type = 'red_card') AS red_cards
      FROM e LEFT JOIN r ON e.player_id = r.player_id GROUP BY 1),
g AS (SELECT player_id, CASE WHEN json_valid(metadata) AND json_type(metadata, '$.assist') = 'VARCHAR'
                             THEN metadata ->> '$.assist' END AS assistant FROM e WHERE event_type = 'goal')
SELECT player_id, player_name, matches, goals,
       (SELECT count(*) FROM g WHERE g.assistant = p.player_name AND p.player_name <> 'Unknown' AND g.player_id <> p.player_id
          AND split_part(g.player_id, '_', 2) = split_part(p.player_id, '_', 2)) AS assists, shots, yellow_cards, red_cards
FROM p
"""
