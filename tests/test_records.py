"""Bus-record decoding, publishing round trips, failure routing and consumer progress."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pitchlens import jobs
from pitchlens.operators import conform as cf
from pitchlens.operators import routing as rt
from pitchlens.sources import records as rec
from pitchlens.sources.tables import TOPIC_RECORDS, read_table
from tests import brute_ingest as bi
from tests.compare import assert_same, duck

FOLDERS = ["sf0.01", "odd"]
RECORD_FIELDS = {"eventId": str, "matchId": str, "userId": str, "sessionId": str, "engagementType": str,
                 "engagementSubtype": str, "relatedGameEventId": str, "gameMinute": int, "deviceType": str,
                 "platform": str, "countryCode": str, "content": str, "metadata": dict, "timestamp": str}


def _doc(value):
    text = None if value is None else bytes(value).decode("utf-8", errors="replace")
    if text is not None and text.strip() == "null":
        text = "{}"
    return bi.load_object(text)


def _ts(raw, now):
    return bi.parse_rfc3339(raw) or now.replace(microsecond=now.microsecond // 1000 * 1000)


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_match_records_matches_python(spark, data_dir, folder):
    recs = read_table(spark, f"{data_dir}/{folder}", "topic_records")
    want = {}
    for r in recs.where("topic = 'live.match-events'").collect():
        obj = _doc(r.value)
        if obj is None or not bi.typed_ok(obj, bi.MATCH_FIELDS):
            want[(r.partition, r.offset)] = ("invalid JSON", None)
            continue
        eid, mid = obj.get("eventId") or "", obj.get("matchId") or ""
        if not bi.is_uuid(eid):
            want[(r.partition, r.offset)] = ("invalid UUID", None)
        elif mid == "":
            want[(r.partition, r.offset)] = ("matchId is required", None)
        else:
            want[(r.partition, r.offset)] = (None, (bi.canon_uuid(eid), mid, obj.get("eventType") or "",
                                                    obj.get("teamId") or 0, _ts(obj.get("timestamp"), r.timestamp),
                                                    obj.get("metadata")))
    got = {}
    for r in rec.decode_match_records(recs).collect():
        got[(r.partition, r.offset)] = (r.reject_reason, None if r.reject_reason else
                                        (r.event_id, r.match_id, r.event_type, r.team_id, r.timestamp,
                                         bi.canon_json(r.metadata)))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_engagement_records_matches_python(spark, data_dir, folder):
    recs = read_table(spark, f"{data_dir}/{folder}", "topic_records")
    want = {}
    for r in recs.where("topic = 'live.engagements'").collect():
        obj = _doc(r.value)
        key = (r.partition, r.offset)
        if obj is None or not bi.typed_ok(obj, RECORD_FIELDS):
            want[key] = "invalid JSON"
        elif not bi.is_uuid(obj.get("eventId") or ""):
            want[key] = "invalid UUID"
        elif (obj.get("matchId") or "") == "":
            want[key] = "matchId is required"
        elif (obj.get("userId") or "") == "":
            want[key] = "userId is required"
        else:
            rel = obj.get("relatedGameEventId")
            want[key] = (bi.canon_uuid(obj["eventId"]), bi.canon_uuid(rel) if bi.is_uuid(rel) else None,
                         obj.get("gameMinute") or 0, obj.get("deviceType") or "", _ts(obj.get("timestamp"), r.timestamp))
    got = {}
    for r in rec.decode_engagement_records(recs).collect():
        got[(r.partition, r.offset)] = r.reject_reason or (r.event_id, r.related_game_event_id, r.game_minute,
                                                           r.device_type, r.timestamp)
    assert got == want


def _as_records(published, topic):
    return published.select(F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
                            F.monotonically_increasing_id().alias("offset"), "key", "value", "headers",
                            F.col("record_time").alias("timestamp"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_publish_then_decode_round_trip_match_events(spark, data_dir, folder):
    me = read_table(spark, f"{data_dir}/{folder}", "match_events")
    recs = _as_records(rec.publish_match_events(me), rec.MATCH_TOPIC).cache()
    decoded = rec.decode_match_records(recs)
    valid = me.where(F.col("event_id").rlike(r"\A[0-9a-f-]{36}\z") & (F.col("match_id") != ""))
    want = sorted((r.event_id, r.match_id, r.event_type, r.team_id, r.player_id, r.timestamp,
                   json.dumps(json.loads(r.metadata), sort_keys=True)) for r in valid.collect())
    got = sorted((r.event_id, r.match_id, r.event_type, r.team_id, r.player_id, r.timestamp,
                  json.dumps(json.loads(r.metadata or "{}"), sort_keys=True))
                 for r in decoded.where("reject_reason IS NULL").collect())
    assert got == want
    keys = {bytes(r.key).decode() for r in recs.collect()}
    assert keys == {r.match_id for r in me.collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_publish_then_decode_round_trip_engagements(spark, data_dir, folder):
    ee = read_table(spark, f"{data_dir}/{folder}", "engagement_events")
    pub = rec.publish_engagements(ee)
    sample = pub.limit(5).collect()
    for r in sample:
        assert [h.key for h in r.headers] == ["engagement_type", "event_id", "user_id"]
    decoded = rec.decode_engagement_records(_as_records(pub, rec.ENGAGEMENT_TOPIC))
    cols = ["event_id", "match_id", "user_id", "session_id", "engagement_type", "engagement_subtype",
            "related_game_event_id", "game_minute", "device_type", "platform", "country_code", "content", "timestamp"]
    valid = ee.where(F.col("event_id").rlike(r"\A[0-9a-f-]{36}\z") & (F.col("match_id") != "") & (F.col("user_id") != ""))
    want = sorted((tuple(r[c] for c in cols) for r in valid.collect()), key=repr)
    got = sorted((tuple(r[c] for c in cols) for r in decoded.where("reject_reason IS NULL").collect()), key=repr)
    assert got == want


# Bus records made up for the tests.
def _retry_record(offset, headers, value=None):
    value = value or json.dumps({"eventId": "7c1f6a52-90be-4d3a-8e47-1b2d5f0c9a36", "matchId": "match-1",
                                 "eventType": "goal", "timestamp": "2026-03-14T20:00:00.120Z", "teamId": 1,
                                 "playerId": "player_1_9"})
    return ("live.retry", 0, offset, b"match-1", value.encode(), headers, dt.datetime(2026, 3, 14, 20, 5))


def test_retry_header_vectors(spark):
    rows = [_retry_record(0, []), _retry_record(1, [("retry_count", b"")]), _retry_record(2, [("retry_count", b"\x02")]),
            _retry_record(3, [("retry_count", b"\x03")]), _retry_record(4, [("retry_count", b"\x01\x05")]),
            _retry_record(5, [("retry_count", b""), ("retry_count", b"\x01")])]
    recs = spark.createDataFrame(rows, TOPIC_RECORDS)
    routed = rt.route_failures(recs, max_retries=3)
    got = {r.offset: (r.retry_count, r.outcome) for r in routed.collect()}
    assert got == {0: (1, "retry"), 1: (1, "retry"), 2: (3, "retry"), 3: (4, "dead"), 4: (2, "retry"), 5: (2, "retry")}
    r2 = [r for r in routed.collect() if r.offset == 2][0]
    heads = {h.key: bytes(h.value) for h in r2.out_headers}
    assert [h.key for h in r2.out_headers] == ["event_type", "event_id", "retry_count", "original_timestamp"]
    assert heads["retry_count"] == b"\x03" and heads["original_timestamp"] == b"2026-03-14T20:00:00.12Z"
    assert json.loads(bytes(r2.out_value)) == {"eventId": "7c1f6a52-90be-4d3a-8e47-1b2d5f0c9a36", "matchId": "match-1",
                                               "eventType": "goal", "timestamp": "2026-03-14T20:00:00.12Z",
                                               "teamId": 1, "playerId": "player_1_9"}
    dead = rt.dead_letters(routed).collect()
    assert len(dead) == 1
    doc = json.loads(dead[0].value)
    assert doc["reason"] == "max_retries_exceeded_or_permanent_failure"
    assert doc["failed_at"] == "2026-03-14T20:05:00Z" and doc["event"]["eventType"] == "goal"
    assert [h.key for h in dead[0].headers] == ["event_type", "event_id", "failed_at"]


def test_conform_quarantines_out_of_range(spark):
    base = {"eventId": "7c1f6a52-90be-4d3a-8e47-1b2d5f0c9a36", "matchId": "m", "eventType": "goal",
            "timestamp": "2026-03-14T20:00:00Z"}
    docs = [dict(base, teamId=1, metadata={"minute": 45}), dict(base, teamId=300), dict(base, teamId=1, metadata={"minute": 256}),
            dict(base, teamId=1, metadata={"minute": "45"}), dict(base, teamId=0, metadata={}),
            *(dict(base, teamId=1, metadata={"minute": int("5" * digits)}) for digits in (12, 25, 45))]
    rows = [("live.match-events", 0, i, b"m", json.dumps(d).encode(), [], dt.datetime(2026, 3, 14, 20, 1))
            for i, d in enumerate(docs)]
    out = {r.offset: (r.team_id, r.game_minute, r.metadata, r.quarantined)
           for r in cf.conform_match_events(rec.decode_match_records(spark.createDataFrame(rows, TOPIC_RECORDS))).collect()}
    assert out[0] == (1, 45, '{"minute":45}', False)
    assert out[1][3] is True and out[1][0] == 300
    assert out[2][3] is True
    assert out[3] == (1, 0, '{"minute":"45"}', False)
    assert out[4] == (0, 0, "{}", False)
    assert all(out[n][3] is True for n in (5, 6, 7))


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_progress_against_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    assert_same(jobs.ingest_progress(spark, tables), duck(tables), rt.INGEST_PROGRESS_SQL)
