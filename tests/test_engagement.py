"""Engagement operators against DuckDB reference queries, sketch tolerances and report consistency."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitchlens import jobs
from pitchlens.operators import engagement as e
from pitchlens.plans import reports
from pitchlens.sources.tables import read_table
from tests.compare import assert_same, duck

CASES = [
    (jobs.engagement_per_minute, e.ENGAGEMENT_PER_MINUTE_SQL),
    (jobs.engagement_by_type, e.ENGAGEMENT_BY_TYPE_SQL),
    (jobs.engagement_by_device, e.ENGAGEMENT_BY_DEVICE_SQL),
    (jobs.peak_engagement, e.PEAK_ENGAGEMENT_SQL),
    (jobs.reaction_breakdown, e.REACTION_BREAKDOWN_SQL),
    (jobs.engagement_distribution, e.ENGAGEMENT_DISTRIBUTION_SQL),
    (jobs.viewer_retention, e.VIEWER_RETENTION_SQL),
    (jobs.engagement_rate, e.ENGAGEMENT_RATE_SQL),
    (jobs.engagement_timeline, e.ENGAGEMENT_TIMELINE_SQL),
    (jobs.engagement_volume_by_minute, e.ENGAGEMENT_VOLUME_BY_MINUTE_SQL),
    (jobs.engagement_volume_by_type, e.ENGAGEMENT_VOLUME_BY_TYPE_SQL),
    (jobs.dedupe_engagements, e.DEDUPE_ENGAGEMENTS_SQL),
    (jobs.match_slice, e.MATCH_SLICE_SQL),
    (jobs.flag_unknown_subtypes, e.FLAG_UNKNOWN_SUBTYPES_SQL),
    (jobs.key_moment_response, reports.KEY_MOMENT_RESPONSE_SQL),
    (jobs.audience_by_country, e.AUDIENCE_BY_COUNTRY_SQL),
    (jobs.goal_reaction_lag, reports.GOAL_REACTION_LAG_SQL),
    (jobs.engagement_heatmap_by_country, e.ENGAGEMENT_HEATMAP_BY_COUNTRY_SQL),
    (jobs.engagement_metrics, reports.ENGAGEMENT_METRICS_SQL),
    (jobs.match_report, reports.MATCH_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql(spark, data_dir, folder, job, sql):
    tables = f"{data_dir}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)


def _within(est, exact):
    if exact < 100:
        return est == exact
    return abs(est - exact) <= 0.02 * exact


def test_sketch_estimates_within_tolerance(spark, sf_dir):
    exact = {(r.match_id, r.game_minute): r.unique_users for r in jobs.peak_engagement(spark, sf_dir).collect()}
    for r in jobs.peak_engagement_approx(spark, sf_dir).collect():
        assert _within(r.unique_users_estimate, exact[(r.match_id, r.game_minute)])
    viewers = {r.match_id: r.viewers for r in jobs.match_report(spark, sf_dir).collect()}
    for r in jobs.unique_viewers_approx(spark, sf_dir).collect():
        if r.match_id in viewers:
            assert _within(r.viewers_estimate, viewers[r.match_id])
    rate = {r.match_id: r.unique_engaged_users for r in jobs.engagement_rate(spark, sf_dir).collect()}
    for r in jobs.engagement_rate_approx(spark, sf_dir).collect():
        assert _within(r.unique_users_estimate, rate[r.match_id])


def test_sketches_merge_to_union_not_sum(spark):
    users = [(f"m", f"user-{i}") for i in range(3000)]
    df = spark.createDataFrame(users, "match_id string, user_id string")
    half_a = df.where(F.expr("cast(substring(user_id, 6) as int) < 2000"))
    half_b = df.where(F.expr("cast(substring(user_id, 6) as int) >= 1000"))  # overlaps half_a
    sk = half_a.groupBy("match_id").agg(e.user_sketch().alias("s")).union(
        half_b.groupBy("match_id").agg(e.user_sketch().alias("s")))
    est = sk.groupBy("match_id").agg(F.hll_sketch_estimate(F.hll_union_agg("s")).alias("n")).collect()[0].n
    assert abs(est - 3000) <= 60


def test_empty_user_id_is_counted(spark):
    df = spark.createDataFrame([("m", 1, ""), ("m", 1, "a")], "match_id string, game_minute int, user_id string")
    df = df.withColumn("engagement_type", F.lit("reaction")).withColumn("timestamp", F.current_timestamp())
    assert e.peak_engagement_approx(df).collect()[0].unique_users_estimate == 2.0


def test_engagement_metrics_consistent(spark, sf_dir):
    ee = read_table(spark, sf_dir, "engagement_events")
    rows = reports.engagement_metrics(ee).collect()
    timeline = {(r.match_id, r.game_minute): r for r in e.engagement_timeline(ee).collect()}
    by_type = {(r.match_id, r.engagement_type): r.engagement_count for r in e.engagement_volume_by_type(ee).collect()}
    assert len(rows) == len({m for m, _ in by_type})
    for r in rows:
        assert sum(r.by_type.values()) == r.total_engagements
        assert sum(r.by_device.values()) == r.total_engagements
        assert sum(r.by_platform.values()) == r.total_engagements
        assert sum(r.by_country.values()) == r.total_engagements
        for t, n in r.by_type.items():
            assert by_type[(r.match_id, t)] == n
            assert sum(r.by_subtype[t].values()) == n
        minutes = [p.game_minute for p in r.timeline]
        assert minutes == sorted(minutes)
        peak = timeline[(r.match_id, r.peak_minute)]
        assert peak.is_peak and peak.engagements == r.peak_engagements


def test_match_report_consistent(spark, sf_dir):
    rep = {r.match_id: r for r in jobs.match_report(spark, sf_dir).collect()}
    totals = {r.match_id: r for r in jobs.match_totals(spark, sf_dir).collect()}
    assert set(rep) == set(totals)
    scores = {}
    for r in jobs.running_score(spark, sf_dir).orderBy("timestamp", "event_id").collect():
        scores[r.match_id] = (r.score_home, r.score_away)
    for mid, r in rep.items():
        assert r.total_events == totals[mid].total_events
        assert (r.score_home, r.score_away) == scores.get(mid, (0, 0))
        counts = [t.event_count for t in r.top_event_types]
        assert counts == sorted(counts, reverse=True) and len(counts) <= 10
        if r.share_by_type:
            assert abs(sum(r.share_by_type.values()) - 100.0) < 1e-6
