"""Session and API-traffic operators against DuckDB reference queries and brute force."""

from __future__ import annotations

import datetime as dt

import pytest

from pitchlens import jobs
from pitchlens.operators import sessions as s
from pitchlens.operators import traffic as t
from pitchlens.sources.tables import read_table
from tests.compare import assert_same, duck

CASES = [
    (jobs.latest_sessions, s.LATEST_SESSIONS_SQL),
    (jobs.session_duration_distribution, s.SESSION_DURATION_DISTRIBUTION_SQL),
    (jobs.api_error_budget, t.API_ERROR_BUDGET_SQL),
    (jobs.concurrent_viewers, s.CONCURRENT_VIEWERS_SQL),
    (jobs.session_summary, s.SESSION_SUMMARY_SQL),
    (jobs.api_events_hourly, t.API_EVENTS_HOURLY_SQL),
    (jobs.request_rate, t.REQUEST_RATE_SQL),
    (jobs.error_rate, t.ERROR_RATE_SQL),
    (jobs.response_times, t.RESPONSE_TIMES_SQL),
    (jobs.api_health, t.API_HEALTH_SQL),
    (jobs.slow_endpoints, t.SLOW_ENDPOINTS_SQL),
    (jobs.histogram_buckets, t.HISTOGRAM_BUCKETS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql(spark, data_dir, folder, job, sql):
    tables = f"{data_dir}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)


def test_track_sessions_against_sql(spark, data_dir):
    from pitchlens.operators import sessions
    for folder in ("sf0.01", "odd"):
        tables = f"{data_dir}/{folder}"
        out = sessions.track_sessions(read_table(spark, tables, "engagement_events"))
        assert_same(out, duck(tables), sessions.TRACK_SESSIONS_SQL)


def _brute_timeline(rows, start, end):
    """State of every session at every minute by direct replay of its versions."""
    out = {}
    t = start
    while t <= end:
        state = {}
        for r in rows:
            if r["last_heartbeat"] <= t:
                key = (r["match_id"], r["user_id"], r["session_id"])
                rank = (-r["last_heartbeat"].timestamp(), r["left_at"] is None,
                        -(r["left_at"].timestamp() if r["left_at"] else 0), -r["engagement_count"],
                        -r["total_watch_time_seconds"], r["device_type"], r["platform"], r["country_code"],
                        r["joined_at"])
                if key not in state or rank < state[key][0]:
                    state[key] = (rank, r)
        for (mid, uid, _), (_, r) in state.items():
            if r["left_at"] is None and r["last_heartbeat"] > t - dt.timedelta(minutes=5):
                agg = out.setdefault((t, mid), [set(), 0, 0, 0, 0])
                agg[0].add(uid)
                for i, d in enumerate(("mobile", "desktop", "tablet", "tv")):
                    agg[1 + i] += r["device_type"] == d
        t += dt.timedelta(minutes=1)
    return {k: (len(v[0]), *v[1:]) for k, v in out.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_concurrent_timeline_brute_force(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    rows = [r.asDict() for r in read_table(spark, tables, "active_sessions").collect()]
    want = _brute_timeline(rows, dt.datetime(2026, 3, 14, 19, 30), dt.datetime(2026, 3, 14, 21, 30))
    got = {(r.t, r.match_id): (r.concurrent_viewers, r.mobile_viewers, r.desktop_viewers, r.tablet_viewers,
                               r.tv_viewers) for r in jobs.concurrent_viewers_timeline(spark, tables).collect()}
    assert got == want


def test_hourly_partials_merge_to_rollup(spark, sf_dir):
    api = read_table(spark, sf_dir, "api_events")
    a = api.where("status_code < 300")
    b = api.where("status_code >= 300")
    merged = t.merge_api_hourly(t.api_hourly_partials(a).union(t.api_hourly_partials(b)))
    from tests.compare import rows_of_spark
    assert rows_of_spark(merged) == rows_of_spark(t.api_events_hourly(api))


def test_approx_percentiles_rank_bound(spark, sf_dir):
    api = read_table(spark, sf_dir, "api_events")
    from pyspark.sql import functions as F
    values = {}
    for r in api.select(F.date_trunc("hour", "timestamp").alias("h"), "endpoint", "method", "response_time_ms").collect():
        values.setdefault((r.h, r.endpoint, r.method), []).append(r.response_time_ms)
    for r in t.api_events_hourly_approx(api).collect():
        vs = values[(r.hour, r.endpoint, r.method)]
        n = len(vs)
        for p, v in ((0.5, r.p50_response_time), (0.95, r.p95_response_time), (0.99, r.p99_response_time)):
            assert v in vs
            assert sum(x < v for x in vs) / n <= p + 0.01
            assert sum(x <= v for x in vs) / n >= p - 0.01


def test_api_health_empty_window(spark):
    empty = spark.createDataFrame([], "event_id string, timestamp timestamp, endpoint string, method string, "
                                      "status_code int, response_time_ms bigint")
    r = t.api_health(empty, "2026-03-14 21:30:00").collect()
    assert len(r) == 1
    assert (r[0].total_requests, r[0].server_error_5xx, r[0].error_rate_percent, r[0].p95_response_ms) == (0, 0, None, None)


def test_views_register_and_answer_sql(spark, sf_dir):
    from pitchlens.plans.views import VIEW_NAMES, register_views
    names = register_views(spark, sf_dir, "2026-03-14 21:30:00")
    assert tuple(names) == VIEW_NAMES
    n = spark.sql("SELECT count(*) AS n FROM api_health").collect()[0].n
    assert n == 1
    top = spark.sql("SELECT * FROM api_slow_endpoints ORDER BY rank").collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))


def test_scan_events_prunes_and_filters(spark, sf_dir):
    from pitchlens.sources.tables import scan_events
    path = f"{sf_dir}/engagement_events.parquet"
    df = scan_events(spark, path, match_id="match-100000", minutes=(44, 46))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(match_id,match-100000)" in plan
    assert df.count() == read_table(spark, sf_dir, "engagement_events").where(
        "match_id = 'match-100000' AND game_minute BETWEEN 44 AND 46").count()
