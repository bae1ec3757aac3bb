"""Monitoring queries against their row-by-row definitions."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from pitchlens import jobs
from pitchlens.sources.tables import read_table
from tests import brute_metrics as bm

AS_OF = dt.datetime(2026, 3, 14, 21, 30)
W5 = dt.timedelta(minutes=5)
FOLDERS = ["sf0.001", "odd"]


def _rows(spark, tables):
    return [r.asDict() for r in read_table(spark, tables, "metric_samples").collect()]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_counter_rate(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    want = bm.counter_rate(_rows(spark, tables), "http_requests_total", ["status"], W5)
    got = {(r.t, r.status): (r.increase, r.rate) for r in jobs.counter_rate(spark, tables).collect()}
    assert set(got) == set(want)
    for k in want:
        assert _close(got[k][0], want[k][0]) and _close(got[k][1], want[k][1])


@pytest.mark.parametrize("folder", FOLDERS)
def test_histogram_quantile(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    want = bm.histogram_quantile(_rows(spark, tables), "http_request_duration_seconds_bucket", 0.95, ["path"], W5)
    got = {(r.t, r.path): r.value for r in jobs.histogram_quantile(spark, tables).collect()}
    assert set(got) == set(want)
    for k in want:
        assert _close(got[k], want[k]), k


@pytest.mark.parametrize("folder", FOLDERS)
def test_histogram_mean_and_error_ratio(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    rows = _rows(spark, tables)
    acc = defaultdict(lambda: [None, None])
    for t, metric, labels, inc in bm.increases(rows, ["http_request_duration_seconds_sum",
                                                      "http_request_duration_seconds_count"], W5):
        i = 0 if metric.endswith("_sum") else 1
        slot = acc[(t, labels.get("path", ""))]
        slot[i] = (slot[i] or 0.0) + inc
    want = {k: (s / c if c else None) for k, (s, c) in acc.items()}
    got = {(r.t, r.path): r.mean_seconds for r in jobs.histogram_mean(spark, tables).collect()}
    assert set(got) == set(want)
    assert all(_close(got[k], want[k]) for k in want)

    err = defaultdict(lambda: [0.0, 0.0])
    for t, _, labels, inc in bm.increases(rows, ["http_requests_total"], W5):
        err[t][1] += inc
        if labels.get("status", "").startswith("5"):
            err[t][0] += inc
    got = {r.t: (r.errors, r.total, r.error_pct) for r in jobs.error_ratio(spark, tables).collect()}
    assert set(got) == set(err)
    for t, (e, n) in err.items():
        assert _close(got[t][0], e) and _close(got[t][1], n)
        assert _close(got[t][2], 100 * e / n if n else None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_instant_queries(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    rows = _rows(spark, tables)
    latest = bm.latest_at(rows, ["http_requests_total"], AS_OF, W5)
    want = defaultdict(float)
    for (_, labels), (_, v) in latest.items():
        d = dict(labels)
        want[(d.get("path", ""), d.get("status", ""))] += v
    got = {(r.path, r.status): r.total for r in jobs.counter_totals(spark, tables).collect()}
    assert got == (dict(want) if want else {(None, None): 0.0})

    gauges = bm.latest_at(rows, jobs.GAUGES, AS_OF, W5)
    got = {(r.metric, tuple(sorted(r.labels.items()))): (r.ts, r.value, r.days_left)
           for r in jobs.latest_gauges(spark, tables).collect()}
    assert set(got) == set(gauges)
    for (metric, labels), (ts, v) in gauges.items():
        days = (v - AS_OF.replace(tzinfo=dt.timezone.utc).timestamp()) / 86400 if metric == "tls_cert_not_after" else None
        assert got[(metric, labels)][:2] == (ts, v) and _close(got[(metric, labels)][2], days)

    lag = defaultdict(lambda: [0.0, set()])
    for (_, labels), (_, v) in bm.latest_at(rows, ["consumer_lag"], AS_OF, W5).items():
        d = dict(labels)
        lag[d.get("topic", "")][0] += v
        lag[d.get("topic", "")][1].add(d.get("partition", ""))
    got = {r.topic: (r.lag, r.partitions) for r in jobs.consumer_lag_by_topic(spark, tables).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in lag.items()}


def _made_up_samples():
    """Scrapes every 15 s whose errors, latency and producer errors rise and fall, with a pause of 27 minutes."""
    start, rows = dt.datetime(2026, 3, 14, 20, 0), []
    values: dict = defaultdict(float)
    for scrape in range(4 * 90):
        minute = scrape / 4
        values["http_requests_total", ("status", "200")] += 99
        values["http_requests_total", ("status", "500")] += 0.9 if minute < 8 else 1.1 if minute < 25 else 0
        slow = 6 if 10 < minute < 20 else 4
        values["http_request_duration_seconds_bucket", ("le", "0.5")] += 100 - slow
        values["http_request_duration_seconds_bucket", ("le", "1")] += 100
        values["http_request_duration_seconds_bucket", ("le", "+Inf")] += 100
        values["producer_errors_total", ("topic", "t")] += 50 < minute < 51 or 60 < minute < 64
        if not 23 < minute < 50:
            at = start + dt.timedelta(seconds=15 * scrape)
            rows += [(metric, dict([label]), at, value) for (metric, label), value in values.items()]
    return rows


def _episodes(rows):
    """Alert episodes from the thresholds, minute by minute."""
    samples = [dict(zip(("metric", "labels", "ts", "value"), r)) for r in rows]
    errors: dict = defaultdict(lambda: [0.0, 0.0])
    for t, _, labels, increase in bm.increases(samples, ["http_requests_total"], W5):
        errors[t][0] += increase if labels["status"][0] == "5" else 0
        errors[t][1] += increase
    produced = defaultdict(float)
    for t, *_, increase in bm.increases(samples, ["producer_errors_total"], bm.MIN):
        produced[t] += increase
    slow = bm.histogram_quantile(samples, "http_request_duration_seconds_bucket", 0.95, [], W5)
    held = {"high_error_rate": (5, {t for t, (bad, every) in errors.items() if every and 100 * bad / every > 1}),
            "high_latency": (5, {t for (t,), value in slow.items() if value is not None and value > 0.5}),
            "produce_errors": (1, {t for t, increase in produced.items() if increase > 0})}
    found = []
    for alert, (hold, minutes) in held.items():
        for t in sorted(minutes):
            if t - bm.MIN not in minutes:
                end = t
                while end + bm.MIN in minutes:
                    end += bm.MIN
                if end - t >= hold * bm.MIN:
                    found.append((alert, t, t + hold * bm.MIN, end))
    return sorted(found)
