"""Reports on viewers across matches, against reference SQL and the laws that segments must keep."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from pitchlens import jobs
from pitchlens.operators import audience as au
from tests.compare import assert_same, duck

CASES = [(jobs.fan_return_cohorts, au.FAN_RETURN_COHORTS_SQL), (jobs.match_highlights, au.MATCH_HIGHLIGHTS_SQL),
         (jobs.prediction_leaderboard, au.PREDICTION_LEADERBOARD_SQL), (jobs.commercial_funnel, au.COMMERCIAL_FUNNEL_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql(spark, data_dir, folder, job, sql):
    tables = f"{data_dir}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)


def test_ranks_sort_no_viewers(spark, sf_dir):
    plan = jobs.prediction_leaderboard(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_segments_are_tight_and_nearest(spark, data_dir, folder):
    rows = [(r.segment, [n / sum(r[1:7]) for n in r[1:7]]) for r in jobs.viewer_segments(spark, f"{data_dir}/{folder}").collect()]
    groups = defaultdict(list)
    for segment, profile in rows:
        groups[segment].append(profile)
    assert sorted(groups) == [0, 1, 2, 3, 4]

    def mean(profiles):
        return [sum(column) / len(profiles) for column in zip(*profiles)]

    centres = {segment: mean(profiles) for segment, profiles in groups.items()}
    near = sum(math.dist(p, centres[s]) <= min(math.dist(p, c) for c in centres.values()) + 0.001 for s, p in rows)
    assert near >= 0.99 * len(rows)
    middle = mean([p for _, p in rows])
    assert sum(math.dist(p, centres[s]) ** 2 for s, p in rows) <= 0.75 * sum(math.dist(p, middle) ** 2 for _, p in rows)
    assert len({(s, tuple(p)) for s, p in rows}) == len({tuple(p) for _, p in rows})


def test_few_profiles_are_their_own_segments(spark):
    rows = [("a", "share"), ("a", "share"), ("b", "share"), ("c", "click"), ("d", "click"), ("d", "share"), ("e", "sleep")]
    table = spark.createDataFrame(rows, "user_id string, engagement_type string")
    got = {r.user_id: r.segment for r in au.viewer_segments(table).collect()}
    assert sorted(got) == ["a", "b", "c", "d"] and got["a"] == got["b"] and len(set(got.values())) == 3


def test_only_the_first_prediction_in_time_counts(spark):
    at = [dt.datetime(2026, 3, 1, 20, minute) for minute in range(6)]
    events = spark.createDataFrame([("m", "goal", 1, at[1]), ("m", "full_time", 0, at[4])],
                                   "match_id string, event_type string, team_id int, timestamp timestamp")
    said = [("a", "0-0", 0), ("a", "1-0", 1), ("b", "3-1", 2), ("c", "1-0", 3), ("d", "1-0", 4), ("e", "1-0 ", 0), ("f", "01-0", 0)]
    predictions = spark.createDataFrame(
        [(user, "m", "prediction", "score_prediction", text, f"id-{user}", at[minute]) for user, text, minute in said],
        "user_id string, match_id string, engagement_type string, engagement_subtype string, content string, event_id string, timestamp timestamp")
    got = sorted(tuple(r) for r in au.prediction_leaderboard(events, predictions).collect())
    assert got == [("a", 1, 0, 0, 4), ("b", 1, 0, 1, 3), ("c", 1, 1, 1, 1), ("f", 1, 1, 1, 1)]


def test_funnel_steps_must_follow_each_other(spark):
    rows = [("a", "session", "join", 1), ("a", "comment", "text", 2), ("a", "click", "ticket", 3), ("a", "click", "ticket", 3),
            ("b", "comment", "text", 1), ("b", "session", "join", 1), ("b", "click", "ticket", 3),        # took part too early
            ("c", "session", "join", 1), ("c", "click", "ad_click", 2), ("c", "share", "link", 2),          # clicked too early
            ("d", "comment", "text", 2), ("d", "click", "ticket", 3), ("e", "session", "leave", 1)]         # never joined
    table = spark.createDataFrame([("m", user, kind, sub, dt.datetime(2026, 3, 1, 20, minute)) for user, kind, sub, minute in rows],
                                  "match_id string, user_id string, engagement_type string, engagement_subtype string, timestamp timestamp")
    assert [tuple(r) for r in au.commercial_funnel(table).collect()] == [("m", 3, 2, 1, 200 / 3, 100 / 3)]
    plan = au.commercial_funnel(table)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
