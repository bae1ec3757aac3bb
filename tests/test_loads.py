"""End-to-end ingest and load jobs: laws, idempotent re-runs and the request-log parser."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from pitchlens import jobs
from pitchlens.plans import ingest as ing
from pitchlens.sources.sinks import append_new_rows
from pitchlens.sources.tables import read_table
from tests import brute_ingest as bi

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_match_ingest_laws_and_rerun(spark, data_dir, folder, scratch_dir):
    bodies = read_table(spark, f"{data_dir}/{folder}", "request_bodies")
    first = sorted(tuple(r) for r in ing.ingest_match_requests(bodies, scratch_dir).collect())
    again = sorted(tuple(r) for r in ing.ingest_match_requests(bodies, scratch_dir).collect())
    assert first == again
    records = spark.read.parquet(f"{scratch_dir}/records").collect()
    accepted = {r[0] for r in first if r[1] == "accepted"}
    assert {r.request_id for r in records} == accepted and len(records) == len(accepted)
    n = bodies.where("route = '/api/events'").count()
    assert len(first) == n
    for r in records:
        doc = json.loads(bytes(r.value))
        assert bytes(r.key).decode() == doc["matchId"]
        assert [h.key for h in r.headers] == ["event_type", "event_id"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_engagement_ingest_laws_and_rerun(spark, data_dir, folder, scratch_dir):
    bodies = read_table(spark, f"{data_dir}/{folder}", "request_bodies")
    first = {r.request_id: r for r in ing.ingest_engagement_requests(bodies, scratch_dir).collect()}
    again = {r.request_id: r for r in ing.ingest_engagement_requests(bodies, scratch_dir).collect()}
    assert first == again
    published = {}
    for r in spark.read.parquet(f"{scratch_dir}/records").collect():
        published[r.request_id] = published.get(r.request_id, 0) + 1
    rejected = {}
    for r in spark.read.parquet(f"{scratch_dir}/rejected_items").collect():
        rejected[r.request_id] = rejected.get(r.request_id, 0) + 1
    for rid, r in first.items():
        assert published.get(rid, 0) == r.accepted
        assert rejected.get(rid, 0) == r.rejected
        if r.status != "accepted":
            assert published.get(rid, 0) == 0
    items = {}
    for b in bodies.where("route = '/api/engagements'").collect():
        out = bi.explode(b.body)
        items[b.request_id] = 0 if out[0][0] else len(out)
    assert {rid: r.accepted + r.rejected for rid, r in first.items()} == items


@pytest.mark.parametrize("folder", FOLDERS)
def test_direct_loads_rerun_once(spark, data_dir, folder, scratch_dir):
    bodies = read_table(spark, f"{data_dir}/{folder}", "request_bodies")
    a = ing.direct_load_match_requests(bodies, f"{scratch_dir}/me").count()
    b = ing.direct_load_match_requests(bodies, f"{scratch_dir}/me").count()
    accepted = jobs.validate_match_events(spark, f"{data_dir}/{folder}").where("error_field IS NULL").count()
    assert a == b == accepted
    a = ing.direct_load_engagements(bodies, f"{scratch_dir}/ee").count()
    b = ing.direct_load_engagements(bodies, f"{scratch_dir}/ee").count()
    accepted = jobs.validate_engagements(spark, f"{data_dir}/{folder}").where("error_field IS NULL").count()
    assert a == b == accepted
    parts = {p.name for p in __import__("pathlib").Path(f"{scratch_dir}/ee").iterdir() if p.name.startswith("event_date=")}
    assert parts


def _python_log_row(log_id, line):
    obj = bi.load_object(line)
    if obj is None or obj.get("msg") != "request completed":
        return None
    t = obj.get("time")
    m = re.match(r"\A(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})\Z", t or "")
    ts = None
    if m:
        base = dt.datetime.fromisoformat(m.group(1))
        if m.group(3) != "Z":
            sign = 1 if m.group(3)[0] == "+" else -1
            base -= sign * dt.timedelta(hours=int(m.group(3)[1:3]), minutes=int(m.group(3)[4:6]))
        ts = base
    addr = obj.get("remote_addr") or ""
    if addr.startswith("["):
        ip = addr[1:addr.index("]")]
    elif addr.count(":") == 1:
        ip = addr.split(":")[0]
    else:
        ip = addr
    dur = obj.get("duration")
    return (ts, obj.get("path"), obj.get("method"), obj.get("status"),
            None if dur is None else dur // 1_000_000, obj.get("user_agent") or "", ip)


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_api_events_matches_python(spark, data_dir, folder, scratch_dir):
    log = read_table(spark, f"{data_dir}/{folder}", "request_log")
    want = {}
    for r in log.collect():
        row = _python_log_row(r.log_id, r.line)
        if row is not None:
            want[r.log_id] = row
    out = ing.load_api_events(log, scratch_dir)
    got = {r.log_id: (r.timestamp, r.endpoint, r.method, r.status_code, r.response_time_ms, r.user_agent, r.ip_address)
           for r in out.collect()}
    assert got == want
    ids = {r.log_id: r.event_id for r in out.collect()}
    again = {r.log_id: r.event_id for r in ing.load_api_events(log, scratch_dir).collect()}
    assert ids == again and len(set(ids.values())) == len(ids)
    rejected = spark.read.parquet(f"{scratch_dir}/rejected_lines").count()
    assert rejected + len(want) == log.count()


def test_quality_report_totals(spark, sf_dir):
    rows = {(r.source, r.outcome): r["count"] for r in jobs.ingest_quality_report(spark, sf_dir).collect()}
    bodies = read_table(spark, sf_dir, "request_bodies")
    assert sum(c for (s, _), c in rows.items() if s == "match_request") == bodies.where("route = '/api/events'").count()
    assert sum(c for (s, _), c in rows.items() if s == "engagement_batch") == \
        bodies.where("route = '/api/engagements'").count()
    recs = read_table(spark, sf_dir, "topic_records")
    n = recs.where("topic = 'live.match-events'").select("partition", "offset").distinct().count()
    assert sum(c for (s, _), c in rows.items() if s == "match_record") == n


def test_rows_without_key_or_day_are_appended_once(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "2026-03-14"), (2, None), (None, None)], "id int, day string")
    for _ in range(2):
        append_new_rows(rows, f"{scratch_dir}/t", ["id"], partition_by=["day"])
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 3


def test_loads_without_accepted_input_return_no_rows(spark, sf_dir, scratch_dir):
    bodies = read_table(spark, sf_dir, "request_bodies").limit(0)
    log = read_table(spark, sf_dir, "request_log").limit(0)
    for _ in range(2):
        assert ing.direct_load_match_requests(bodies, f"{scratch_dir}/match_events").count() == 0
        assert ing.direct_load_engagements(bodies, f"{scratch_dir}/engagement_events").count() == 0
        assert ing.load_api_events(log, scratch_dir).count() == 0
