"""Runnable jobs: each takes a session and the folder holding the stored
tables, reads what it needs and returns the result as a DataFrame.

Parameters fixed here (reference times, window lengths, limits) are the
defaults of the reporting jobs; the operators underneath take them as
arguments.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.operators import audience as au
from pitchlens.operators import conform as cf
from pitchlens.operators import engagement as e
from pitchlens.operators import match as m
from pitchlens.operators import metrics as mx
from pitchlens.operators import sessions as s
from pitchlens.operators import retention as ret
from pitchlens.operators import routing as rt
from pitchlens.operators import traffic as t
from pitchlens.operators import upkeep as up
from pitchlens.operators import validate as v
from pitchlens.plans import ingest as ing
from pitchlens.plans import reports
from pitchlens.session import ensure_utc, run_dir
from pitchlens.sources import records as rec
from pitchlens.sources import requests as rq
from pitchlens.sources import topics
from pitchlens.sources.sinks import append_new_rows, read_if_exists
from pitchlens.sources.tables import ACTIVE_SESSIONS, SCHEMAS, read_table, stream_table
from pitchlens.sources.versioned import VersionedTable
from pitchlens.streaming import board
from pitchlens.streaming import loaders as ld
from pitchlens.streaming import reporting
from pitchlens.streaming import rollups as ru
from pitchlens.streaming import state as st

# Reference time of the evening reports (the hot match's second half).
EVENING_AS_OF = "2026-03-14 21:30:00"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, name)


# --- match events -----------------------------------------------------------

def match_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.match_totals(_read(spark, tables_dir, "match_events"))


def events_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.events_by_type(_read(spark, tables_dir, "match_events"))


def events_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.events_per_minute(_read(spark, tables_dir, "match_events"))


def peak_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.peak_minute(_read(spark, tables_dir, "match_events"))


def response_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.response_time_percentiles(_read(spark, tables_dir, "api_events"), last_n=10000)


def match_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.match_metrics(_read(spark, tables_dir, "match_events"), _read(spark, tables_dir, "api_events"))


def running_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.running_score(_read(spark, tables_dir, "match_events"))


def player_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.player_statistics(_read(spark, tables_dir, "match_events"), _read(spark, tables_dir, "roster"))


def key_event_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.key_event_feed(_read(spark, tables_dir, "match_events"), _read(spark, tables_dir, "roster"))


def game_event_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.game_event_impact(_read(spark, tables_dir, "match_events"), _read(spark, tables_dir, "engagement_events"))


def related_event_engagements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.related_event_engagements(_read(spark, tables_dir, "match_events"),
                                       _read(spark, tables_dir, "engagement_events"))


# --- engagement -------------------------------------------------------------

def engagement_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return e.engagement_per_minute(_read(spark, tables_dir, "engagement_events"))


def engagement_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return e.engagement_by_type(_read(spark, tables_dir, "engagement_events"))


def engagement_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return e.engagement_by_device(_read(spark, tables_dir, "engagement_events"))


def peak_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return e.peak_engagement(_read(spark, tables_dir, "engagement_events"))


def reaction_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return e.reaction_breakdown(_read(spark, tables_dir, "engagement_events"))


def engagement_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return e.engagement_distribution(_read(spark, tables_dir, "engagement_events"))


def viewer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return e.viewer_retention(_read(spark, tables_dir, "engagement_events"))


def engagement_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return e.engagement_rate(_read(spark, tables_dir, "engagement_events"), EVENING_AS_OF)


def engagement_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return e.engagement_timeline(_read(spark, tables_dir, "engagement_events"))


def engagement_volume_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return e.engagement_volume_by_minute(_read(spark, tables_dir, "engagement_events"))


def engagement_volume_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return e.engagement_volume_by_type(_read(spark, tables_dir, "engagement_events"))


def peak_engagement_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return e.peak_engagement_approx(_read(spark, tables_dir, "engagement_events"))


def engagement_rate_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return e.engagement_rate_approx(_read(spark, tables_dir, "engagement_events"), EVENING_AS_OF)


def unique_viewers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return e.unique_viewers_approx(_read(spark, tables_dir, "engagement_events"))


def dedupe_engagements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return e.dedupe_engagements(_read(spark, tables_dir, "engagement_events"))


def match_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return e.match_slice(_read(spark, tables_dir, "engagement_events"), "match-100000", 44, 46)


def flag_unknown_subtypes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return e.flag_unknown_subtypes(_read(spark, tables_dir, "engagement_events"))


def engagement_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.engagement_metrics(_read(spark, tables_dir, "engagement_events"))


def match_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.match_report(_read(spark, tables_dir, "match_events"), _read(spark, tables_dir, "engagement_events"))


def key_moment_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.key_moment_response(_read(spark, tables_dir, "match_events"),
                                       _read(spark, tables_dir, "engagement_events"),
                                       _read(spark, tables_dir, "roster"))


# --- sessions ---------------------------------------------------------------

# The hot evening's minute grid for the concurrency timeline.
EVENING_START = "2026-03-14 19:30:00"


def latest_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return s.latest_sessions(_read(spark, tables_dir, "active_sessions"))


def concurrent_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return s.concurrent_viewers(_read(spark, tables_dir, "active_sessions"), EVENING_AS_OF)


def concurrent_viewers_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return s.concurrent_viewers_timeline(_read(spark, tables_dir, "active_sessions"), EVENING_START, EVENING_AS_OF)


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return s.session_summary(_read(spark, tables_dir, "active_sessions"))


# --- API traffic ------------------------------------------------------------

def api_events_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.api_events_hourly(_read(spark, tables_dir, "api_events"))


def api_events_hourly_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.api_events_hourly_approx(_read(spark, tables_dir, "api_events"))


def request_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.request_rate(_read(spark, tables_dir, "api_events"), EVENING_AS_OF)


def error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.error_rate(_read(spark, tables_dir, "api_events"), EVENING_AS_OF)


def response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.response_times(_read(spark, tables_dir, "api_events"), EVENING_AS_OF)


def api_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.api_health(_read(spark, tables_dir, "api_events"), EVENING_AS_OF)


def slow_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.slow_endpoints(_read(spark, tables_dir, "api_events"), EVENING_AS_OF, k=10)


def histogram_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.histogram_buckets(_read(spark, tables_dir, "api_events"))


# --- monitoring samples -----------------------------------------------------

GAUGES = ["up", "consumer_lag", "tls_cert_not_after"]


def counter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.counter_totals(_read(spark, tables_dir, "metric_samples"), "http_requests_total",
                             ["path", "status"], EVENING_AS_OF)


def counter_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.counter_rate(_read(spark, tables_dir, "metric_samples"), "http_requests_total", ["status"], 300)


def histogram_quantile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.histogram_quantile(_read(spark, tables_dir, "metric_samples"), "http_request_duration_seconds_bucket",
                                 0.95, ["path"], 300)


def histogram_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.histogram_mean(_read(spark, tables_dir, "metric_samples"), "http_request_duration_seconds_sum",
                             "http_request_duration_seconds_count", ["path"], 300)


def error_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.error_ratio(_read(spark, tables_dir, "metric_samples"), "http_requests_total", 300)


def latest_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.latest_gauges(_read(spark, tables_dir, "metric_samples"), GAUGES, EVENING_AS_OF)


def consumer_lag_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.consumer_lag_by_topic(_read(spark, tables_dir, "metric_samples"), EVENING_AS_OF)


def sustained_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.sustained_alerts(_read(spark, tables_dir, "metric_samples"))


# --- request ingest ---------------------------------------------------------

def parse_match_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.parse_match_requests(_read(spark, tables_dir, "request_bodies"))


def explode_engagement_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.explode_engagement_batches(_read(spark, tables_dir, "request_bodies"))


def validate_match_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.validate_match_events(rq.parse_match_requests(_read(spark, tables_dir, "request_bodies")))


def validate_engagements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.validate_engagements(rq.explode_batches_with_time(_read(spark, tables_dir, "request_bodies")))


def ingest_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.ingest_receipts(rq.explode_batches_with_time(_read(spark, tables_dir, "request_bodies")))


# --- bus records ------------------------------------------------------------

def decode_match_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.decode_match_records(_read(spark, tables_dir, "topic_records"))


def decode_engagement_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.decode_engagement_records(_read(spark, tables_dir, "topic_records"))


def conform_match_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cf.conform_match_events(rec.decode_match_records(_read(spark, tables_dir, "topic_records")))


def conform_engagements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cf.conform_engagements(rec.decode_engagement_records(_read(spark, tables_dir, "topic_records")))


def publish_match_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.publish_match_events(_read(spark, tables_dir, "match_events"))


def publish_engagements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.publish_engagements(_read(spark, tables_dir, "engagement_events"))


def route_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the retry records and dead letters of failed records; returns where each record went."""
    out = run_dir(spark, "route_failures")
    return ld.store_failures(_read(spark, tables_dir, "topic_records"), out).select(*rt.ROUTE_COLUMNS)


def dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dead-letter table that the failed records leave."""
    out = run_dir(spark, "dead_letters")
    ld.store_failures(_read(spark, tables_dir, "topic_records"), out)
    return spark.read.parquet(f"{out}/dead").drop("failed_topic")


def ingest_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.ingest_progress(_read(spark, tables_dir, "topic_records"), _read(spark, tables_dir, "consumer_commits"))


# --- end-to-end ingest and loads (write to a fresh folder under the shared folder) ---

def ingest_match_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "ingest_match_requests")
    return ing.ingest_match_requests(_read(spark, tables_dir, "request_bodies"), out)


def ingest_engagement_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "ingest_engagement_requests")
    return ing.ingest_engagement_requests(_read(spark, tables_dir, "request_bodies"), out)


def direct_load_match_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "direct_load_match_requests")
    return ing.direct_load_match_requests(_read(spark, tables_dir, "request_bodies"), f"{out}/match_events")


def direct_load_engagements(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "direct_load_engagements")
    return ing.direct_load_engagements(_read(spark, tables_dir, "request_bodies"), f"{out}/engagement_events")


def load_api_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "load_api_events")
    return ing.load_api_events(_read(spark, tables_dir, "request_log"), out)


def ingest_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.ingest_quality_report(_read(spark, tables_dir, "request_bodies"), _read(spark, tables_dir, "topic_records"))


# --- retention and sessions derived from engagements ------------------------

RETENTION_AS_OF = "2026-04-05 00:00:00"


# Loads write at most about so many rows into a file.
LOAD_ROWS = 500_000


def _stored_by_day(spark: SparkSession, tables_dir: str, out: str, name: str, files: int = 8, load_rows: int = LOAD_ROWS) -> VersionedTable:
    """Store a table by day (API events by month), each partition in several small files, as loads leave it.

    A larger table comes in more loads, not in larger ones.
    """
    time, _, pattern = ret.TTL[name]
    table = VersionedTable(spark, f"{out}/{name}", SCHEMAS[name], "part")
    rows = _read(spark, tables_dir, name)
    loads = max(files, math.ceil(rows.count() / load_rows))
    table.append(rows.withColumn("part", F.date_format(time, pattern)).repartition(loads))
    return table


def apply_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove expired rows from every stored table; rows kept and dropped."""
    out = run_dir(spark, "apply_retention")
    return reduce(DataFrame.unionByName, [
        up.expire_rows(_stored_by_day(spark, tables_dir, out, name), name, time, days, RETENTION_AS_OF)
        for name, (time, days, _) in ret.TTL.items()])


SORTED_BY = {"match_events": ["match_id", "timestamp"], "engagement_events": ["match_id", "engagement_type", "timestamp"],
             "api_events": ["endpoint", "timestamp"]}


def compact_event_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the small files of the event tables and drop partitions that have wholly expired."""
    out = run_dir(spark, "compact_event_tables")
    return reduce(DataFrame.unionByName, [
        up.compact_table(_stored_by_day(spark, tables_dir, out, name), name, *ret.TTL[name][:2], RETENTION_AS_OF, sort_by)
        for name, sort_by in SORTED_BY.items()])


def erase_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase three viewers from every table that names them, and certify it."""
    out = run_dir(spark, "erase_viewers")
    tables = {name: _stored_by_day(spark, tables_dir, out, name) for name in ("engagement_events", "active_sessions", "api_events")}
    return up.erase_users(tables, ["user-12", "user-24", "user-179"])


def track_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "track_sessions")
    versions = s.track_sessions(_read(spark, tables_dir, "engagement_events"))
    append_new_rows(versions, f"{out}/active_sessions", s.SESSION_KEY + ["last_heartbeat", "engagement_count"])
    return spark.read.schema(ACTIVE_SESSIONS).parquet(f"{out}/active_sessions")


# --- streaming jobs (run to the end of the input with an available-now trigger) ---

def _stored(spark: SparkSession, path: str, columns: list[str], schema: str) -> DataFrame:
    found = read_if_exists(spark, path)
    if found is None:
        return spark.createDataFrame([], schema).select(*columns)
    return found.select(*columns)


STREAM_MATCH_COLUMNS = ["partition", "offset", "event_id", "match_id", "event_type", "team_id", "player_id",
                        "game_minute", "metadata", "timestamp", "ts_imputed", "event_date"]
STREAM_MATCH_SCHEMA = ("partition int, offset bigint, event_id string, match_id string, event_type string, "
                       "team_id int, player_id string, game_minute int, metadata string, timestamp timestamp, "
                       "ts_imputed boolean, event_date date")
STREAM_ENGAGEMENT_COLUMNS = ["partition", "offset", "event_id", "match_id", "user_id", "session_id",
                             "engagement_type", "engagement_subtype", "related_game_event_id", "game_minute",
                             "device_type", "platform", "country_code", "content", "metadata", "timestamp",
                             "ts_imputed", "event_date"]
STREAM_ENGAGEMENT_SCHEMA = (
    "partition int, offset bigint, event_id string, match_id string, user_id string, session_id string, "
    "engagement_type string, engagement_subtype string, related_game_event_id string, game_minute int, "
    "device_type string, platform string, country_code string, content string, metadata string, "
    "timestamp timestamp, ts_imputed boolean, event_date date")


def stream_match_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    out = run_dir(spark, "stream_match_events")
    q = ld.stream_match_events(stream_table(spark, tables_dir, "topic_records"), f"{out}/match_events",
                               f"{out}/rejects", f"{out}/_checkpoints/match_events", failures_path=f"{out}/failures")
    q.awaitTermination()
    return _stored(spark, f"{out}/match_events", STREAM_MATCH_COLUMNS, STREAM_MATCH_SCHEMA)


def stream_engagements(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    out = run_dir(spark, "stream_engagements")
    q = ld.stream_engagements(stream_table(spark, tables_dir, "topic_records"), f"{out}/engagement_events",
                              f"{out}/rejects", f"{out}/_checkpoints/engagement_events")
    q.awaitTermination()
    return _stored(spark, f"{out}/engagement_events", STREAM_ENGAGEMENT_COLUMNS, STREAM_ENGAGEMENT_SCHEMA)


def replay_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    out = run_dir(spark, "replay_retries")
    q = ld.stream_match_events(stream_table(spark, tables_dir, "topic_records"), f"{out}/match_events",
                               f"{out}/rejects", f"{out}/_checkpoints/retry", topic=rec.RETRY_TOPIC)
    q.awaitTermination()
    return _stored(spark, f"{out}/match_events", STREAM_MATCH_COLUMNS, STREAM_MATCH_SCHEMA)


PER_MINUTE_SCHEMA = ("match_id string, game_minute int, engagement_type string, window_start timestamp, "
                     "engagement_count bigint, unique_users bigint")
PER_MINUTE_COLUMNS = ["match_id", "game_minute", "engagement_type", "window_start", "engagement_count", "unique_users"]


def maintain_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    out = run_dir(spark, "maintain_rollups")
    q1 = ru.maintain_engagement_rollups(stream_table(spark, tables_dir, "engagement_events"), out,
                                        f"{out}/_checkpoints/engagements")
    q2 = ru.maintain_api_rollup(stream_table(spark, tables_dir, "api_events"), out, f"{out}/_checkpoints/api")
    q1.awaitTermination()
    q2.awaitTermination()
    merged = ru.read_rollup(spark, out, ru.PER_MINUTE)
    return merged.select(*PER_MINUTE_COLUMNS) if merged is not None else spark.createDataFrame([], PER_MINUTE_SCHEMA)


def compact_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    out = run_dir(spark, "compact_rollups")
    q = ru.maintain_engagement_rollups(stream_table(spark, tables_dir, "engagement_events"), out,
                                       f"{out}/_checkpoints/engagements")
    q.awaitTermination()
    ru.compact(spark, out, ru.PER_MINUTE)
    merged = ru.read_rollup(spark, out, ru.PER_MINUTE)
    return merged.select(*PER_MINUTE_COLUMNS) if merged is not None else spark.createDataFrame([], PER_MINUTE_SCHEMA)


def engagement_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of engagement types and subtypes per match, read from a compacted sketch rollup that a stream maintains."""
    ensure_utc(spark)
    out = run_dir(spark, "engagement_mix")
    ru.maintain_sketch_rollup(stream_table(spark, tables_dir, "engagement_events"), out,
                              f"{out}/_checkpoints/sketches").awaitTermination()
    ru.compact(spark, out, ru.SKETCHES)
    rollup = ru.read_rollup(spark, out, ru.SKETCHES)
    if rollup is None:
        rollup = e.engagement_sketches(_read(spark, tables_dir, "engagement_events").limit(0), ru.KEYS[ru.SKETCHES])
    return e.engagement_mix_from_sketches(rollup)


def merge_session_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    out = run_dir(spark, "merge_session_versions")
    q = st.merge_session_versions(stream_table(spark, tables_dir, "active_sessions"), f"{out}/current",
                                  f"{out}/_checkpoints/sessions")
    q.awaitTermination()
    cur = st.read_current_sessions(spark, f"{out}/current")
    return cur if cur is not None else spark.createDataFrame([], ACTIVE_SESSIONS)


def stream_sustained_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    out = run_dir(spark, "stream_sustained_alerts")
    q = st.stream_sustained_alerts(stream_table(spark, tables_dir, "metric_samples"), out, f"{out}/_checkpoints/alerts")
    q.awaitTermination()
    alerts = st.read_alerts(spark, out)
    schema = "alert string, started_at timestamp, fired_at timestamp, ended_at timestamp"
    return alerts if alerts is not None else spark.createDataFrame([], schema)


# --- further audience reports -------------------------------------------------

def engagement_heatmap_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return e.engagement_heatmap_by_country(_read(spark, tables_dir, "engagement_events"))


def session_duration_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return s.session_duration_distribution(_read(spark, tables_dir, "active_sessions"))


def api_error_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.api_error_budget(_read(spark, tables_dir, "api_events"))


def audience_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return e.audience_by_country(_read(spark, tables_dir, "engagement_events"))


def goal_reaction_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.goal_reaction_lag(_read(spark, tables_dir, "match_events"),
                                     _read(spark, tables_dir, "engagement_events"))


def concurrent_viewers_timeline_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    out = run_dir(spark, "concurrent_viewers_timeline_stream")
    q = st.stream_concurrency_timeline(stream_table(spark, tables_dir, "active_sessions"), out,
                                       f"{out}/_checkpoints/timeline", EVENING_START, EVENING_AS_OF)
    q.awaitTermination()
    found = st.read_timeline(spark, out)
    schema = ("t timestamp, match_id string, concurrent_viewers bigint, mobile_viewers bigint, "
              "desktop_viewers bigint, tablet_viewers bigint, tv_viewers bigint")
    return found if found is not None else spark.createDataFrame([], schema)


def live_match_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score, latest event and audience per match, from a stream of each topic."""
    ensure_utc(spark)
    out = run_dir(spark, "live_match_board")
    streams = [stream_table(spark, tables_dir, "topic_records") for _ in range(2)]
    board.stream_match_board(*streams, out, f"{out}/_checkpoints/board").awaitTermination()
    return board.read_match_board(spark, out)


def loader_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes and message sizes that the two loaders and the retry routing report while they read the topics."""
    ensure_utc(spark)
    out = run_dir(spark, "loader_metrics")

    def records() -> DataFrame:
        return stream_table(spark, tables_dir, "topic_records")

    metrics = f"{out}/metrics"
    running = [ld.stream_match_events(records(), f"{out}/match_events", f"{out}/match_rejects", f"{out}/_checkpoints/matches",
                                      metrics_path=metrics),
               ld.stream_engagements(records(), f"{out}/engagement_events", f"{out}/engagement_rejects",
                                     f"{out}/_checkpoints/engagements", metrics_path=metrics),
               ld.stream_failures(records(), f"{out}/failures", f"{out}/_checkpoints/failures", metrics_path=metrics)]
    for query in running:
        query.awaitTermination()
    return reporting.loader_metrics(spark, metrics).where(~F.col("metric").startswith("insert_"))


def replay_tables_to_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored event and engagement as a record of its topic, as read back from there."""
    out = run_dir(spark, "replay_tables_to_topics")
    for topic, records in ((rec.MATCH_TOPIC, rec.publish_match_events(_read(spark, tables_dir, "match_events"))),
                           (rec.ENGAGEMENT_TOPIC, rec.publish_engagements(_read(spark, tables_dir, "engagement_events")))):
        topics.write_to_topic(records, out, topic)
    return topics.read_topics(spark, out)


# --- viewers across matches ---------------------------------------------------

def fan_return_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.fan_return_cohorts(_read(spark, tables_dir, "engagement_events"))


def match_highlights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.match_highlights(*(_read(spark, tables_dir, name) for name in ("match_events", "engagement_events", "roster")))


def prediction_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.prediction_leaderboard(_read(spark, tables_dir, "match_events"), _read(spark, tables_dir, "engagement_events"))


def viewer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.viewer_segments(_read(spark, tables_dir, "engagement_events"))


def commercial_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.commercial_funnel(_read(spark, tables_dir, "engagement_events"))
