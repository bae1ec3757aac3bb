"""Match-event operators against DuckDB reference queries and worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchlens import jobs
from pitchlens.operators import match as m
from tests.compare import assert_same, duck

CASES = [
    (jobs.match_totals, m.MATCH_TOTALS_SQL),
    (jobs.events_by_type, m.EVENTS_BY_TYPE_SQL),
    (jobs.events_per_minute, m.EVENTS_PER_MINUTE_SQL),
    (jobs.peak_minute, m.PEAK_MINUTE_SQL),
    (jobs.response_time_percentiles, m.RESPONSE_TIME_PERCENTILES_SQL),
    (jobs.running_score, m.RUNNING_SCORE_SQL),
    (jobs.key_event_feed, m.KEY_EVENT_FEED_SQL),
    (jobs.game_event_impact, m.GAME_EVENT_IMPACT_SQL),
    (jobs.related_event_engagements, m.RELATED_EVENT_ENGAGEMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql(spark, data_dir, folder, job, sql):
    tables = f"{data_dir}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)


def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_interval_join_worked_case(spark):
    # A made-up match: two goals and a foul, five engagements around them.
    me = spark.createDataFrame(
        [("e1", "m1", "goal", 1, "", 10, "{}", _ts("2026-03-14 20:00:00")),
         ("e2", "m1", "goal", 1, "", 10, "{}", _ts("2026-03-14 20:00:30")),
         ("e3", "m1", "foul", 2, "", 50, "{}", _ts("2026-03-14 20:40:00"))],
        "event_id string, match_id string, event_type string, team_id int, player_id string, "
        "game_minute int, metadata string, timestamp timestamp")
    rows = [("a", 10, "2026-03-14 20:00:00"), ("a", 10, "2026-03-14 20:00:10"),
            ("b", 11, "2026-03-14 20:01:10"), ("c", 11, "2026-03-14 20:02:00"),
            ("d", 12, "2026-03-14 20:01:40")]
    ee = spark.createDataFrame(
        [(f"x{i}", "m1", u, "s", "reaction", "cheer", None, gm, "tv", "", "", "", "{}", _ts(t))
         for i, (u, gm, t) in enumerate(rows)],
        "event_id string, match_id string, user_id string, session_id string, engagement_type string, "
        "engagement_subtype string, related_game_event_id string, game_minute int, device_type string, "
        "platform string, country_code string, content string, metadata string, timestamp timestamp")
    got = {(r.game_event_type, r.game_minute): (r.engagement_triggered, r.users_engaged)
           for r in m.game_event_impact(me, ee).collect()}
    assert got == {("goal", 10): (4, 3), ("foul", 50): (0, 0)}


def _most_rows(df) -> int:
    """Most rows that any step of the finished plan put out."""
    def walk(node):
        rows = node.metrics().get("numOutputRows")
        yield rows.get().value() if rows.isDefined() else 0
        children = node.children()
        for n in range(children.size()):
            yield from walk(children.apply(n))

    return max(walk(df._jdf.queryExecution().executedPlan()))


def test_reactions_are_counted_without_listing_pairs(spark):
    # A made-up minute: 70 kinds of events, one of them 400 times, and 3,000 engagements of 1,000 users.
    start = F.unix_micros(F.lit("2026-03-14 20:00:00").cast("timestamp"))
    me = spark.range(469).select(
        F.lit("m1").alias("match_id"), F.format_string("kind%02d", F.greatest(F.col("id") - 399, F.lit(0))).alias("event_type"),
        F.lit(10).alias("game_minute"), F.timestamp_micros(start + F.least("id", F.lit(400)) * 100_000).alias("timestamp"))
    ee = spark.range(3000).select(
        F.lit("m1").alias("match_id"), F.concat(F.lit("u"), F.col("id") % 1000).alias("user_id"), F.lit("reaction").alias("engagement_type"),
        F.lit(11).alias("game_minute"), F.timestamp_micros(start + 60_000_000 + F.col("id") * 30_000).alias("timestamp"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        impact = m.game_event_impact(me, ee)
        got = {r.game_event_type: (r.engagement_triggered, r.users_engaged) for r in impact.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    event_at = [(f"kind{max(i - 399, 0):02d}", min(i, 400) * 100_000) for i in range(469)]
    seen = [(i % 1000, 60_000_000 + i * 30_000) for i in range(3000)]
    want = {}
    for kind, at in event_at:
        pairs, users = want.setdefault(kind, [0, set()])
        hit = [user for user, t in seen if at < t < at + 120_000_000]
        want[kind] = [pairs + len(hit), users | set(hit)]
    assert got == {kind: (pairs, len(users)) for kind, (pairs, users) in want.items()}
    assert _most_rows(impact) <= 70 * 3000 < sum(pairs for pairs, _ in want.values())


MATCH_METRICS = """
SELECT match_id, count(*), count_if(event_type = 'goal'), count_if(event_type = 'yellow_card'), count_if(event_type = 'red_card'),
       min(timestamp), max(timestamp), histogram(event_type),
       (SELECT row(minute, n) FROM (SELECT date_trunc('minute', timestamp) AS minute, count(*) AS n FROM match_events i
                                    WHERE i.match_id = o.match_id GROUP BY 1) ORDER BY n DESC, minute LIMIT 1),
       (SELECT row(round(quantile_cont(ms, 0.5), 2), round(quantile_cont(ms, 0.95), 2), round(quantile_cont(ms, 0.99), 2))
        FROM (SELECT response_time_ms::DOUBLE AS ms FROM api_events
              WHERE endpoint = '/api/events' AND method = 'POST' AND status_code = 202
              ORDER BY timestamp DESC, event_id DESC LIMIT 10000))
FROM match_events o GROUP BY match_id"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_column_of_match_metrics(spark, data_dir, folder):
    assert_same(jobs.match_metrics(spark, f"{data_dir}/{folder}"), duck(f"{data_dir}/{folder}"), MATCH_METRICS)


def test_percentile_vectors(spark):
    def run(values, last_n=10000):
        api = spark.createDataFrame(
            [(f"id{i:04d}", dt.datetime(2026, 3, 14, 20, 0, i % 60, i), "/api/events", "POST", 202, v)
             for i, v in enumerate(values)],
            "event_id string, timestamp timestamp, endpoint string, method string, status_code int, "
            "response_time_ms bigint")
        return m.response_time_percentiles(api, last_n).collect()[0]
    r = run(list(range(1, 101)))
    assert (r.p50, r.p95, r.p99) == (50.5, 95.05, 99.01)
    assert run([10, 20]).p50 == 15.0
    assert run([50]).p99 == 50.0
    assert run([10, 20, 30, 40, 50], last_n=3).p50 == 40.0
    empty = spark.createDataFrame([], "event_id string, timestamp timestamp, endpoint string, method string, "
                                      "status_code int, response_time_ms bigint")
    e = m.response_time_percentiles(empty).collect()[0]
    assert (e.sample_count, e.p50, e.p95, e.p99) == (0, None, None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_player_statistics(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    assert_same(jobs.player_statistics(spark, tables), duck(tables), m.PLAYER_STATISTICS_SQL)


def test_assists_need_a_teammate_with_that_name(spark):
    """Names and goals made up for the test."""
    squad = spark.createDataFrame([(1, 7, "Ana"), (1, 8, "Bo"), (1, 9, "Bo"), (2, 8, "Bo")], "team_id int, number int, name string")
    goals = [("player_1_7", '{"assist": "Bo"}'), ("player_1_7", '{"assist": "Bo"}'), ("player_1_8", '{"assist": "Bo"}'),
             ("player_2_8", '{"assist": "Ana"}'), ("player_1_9", '{"assist": 9}'), ("player_1_99", "[]"), ("player_1_7", '{"assist": "Unknown"}')]
    events = spark.createDataFrame([("m", "goal", *g) for g in goals], "match_id string, event_type string, player_id string, metadata string")
    got = {r.player_id: (r.player_name, r.goals, r.assists) for r in m.player_statistics(events, squad).collect()}
    assert got == {"player_1_7": ("Ana", 2, 0), "player_1_8": ("Bo", 1, 1), "player_1_9": ("Bo", 1, 2),
                   "player_2_8": ("Bo", 1, 0), "player_1_99": ("Unknown", 1, 0)}
