"""Request decoding and validation against the plain-Python definitions and the rule vectors."""

from __future__ import annotations

import datetime as dt
import json
import random
import uuid

import pytest
from pitchlens.operators import validate as v
from pitchlens.sources import requests as rq
from pitchlens.sources.tables import read_table
from tests import brute_ingest as bi

FOLDERS = ["sf0.01", "odd"]


def _bodies(spark, tables):
    return read_table(spark, tables, "request_bodies")


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_match_requests_matches_python(spark, data_dir, folder):
    bodies = _bodies(spark, f"{data_dir}/{folder}")
    want = {r.request_id: bi.parse_match(r.body) for r in bodies.where("route = '/api/events'").collect()}
    got = {}
    for r in rq.parse_match_requests(bodies).collect():
        got[r.request_id] = (r.parse_error, r.event_id, r.match_id, r.event_type, r.timestamp, r.team_id,
                             r.player_id, bi.canon_json(r.metadata))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_explode_batches_matches_python(spark, data_dir, folder):
    bodies = _bodies(spark, f"{data_dir}/{folder}")
    want = {}
    for r in bodies.where("route = '/api/engagements'").collect():
        for err, pos, item in bi.explode(r.body):
            want[(r.request_id, pos)] = (err, item)
    got = {}
    for r in rq.explode_engagement_batches(bodies).collect():
        d = r.asDict()
        item = None
        if d["batch_error"] is None:
            item = {k: d[k] for k in bi.ITEM_FIELDS}
            item["metadata"] = bi.canon_json(item["metadata"])
        got[(d["request_id"], d["position"])] = (d["batch_error"], item)
    assert got == want


def broken_values(sound: dict) -> dict[str, list]:
    """Per field, in the order of the rules, values that its rule refuses."""
    plain = bi.canon_uuid(sound["eventId"])
    first_cut = plain.index("-")
    time = sound["timestamp"]
    out_of_range = [("year", time[5:]), ("month", time[:5] + "13" + time[7:]), ("day", time[:8] + "32" + time[10:]),
                    ("hour", time[:11] + "24" + time[13:]), ("minute", time[:14] + "60" + time[16:]), ("second", time[:17] + "61" + time[19:])]
    return {"eventId": ["", plain[:-1], plain + "0", "g" + plain[1:], plain.replace("-", "", 1), f"({plain})",
                        plain[:first_cut - 1] + "-" + plain[first_cut - 1] + plain[first_cut + 1:]],
            "matchId": ["", None],
            "eventType": ["", sound["eventType"].upper(), sound["eventType"] + " ", "unheard_of"],
            "timestamp": ["", time[:10], time[:19], time.replace("T", " "), *(value for _, value in out_of_range)],
            "teamId": [0, 3, -1, 2**40, None]}


# Deliberately malformed bodies, made up for the test.
BAD_BODIES = ['{"eventId":"x"}], [{"b":2}', '{"eventId":"x"}] junk }', "", "null", "[]", "{}x", '{"eventId": 5}', '{"teamId": "1"}', '{"teamId": 1.0}',
              '{"metadata": "x"}', '{"a": 1, "a": 2}', '{"eventId": "x"} {"b": 2}', '{"eventId": "x"',
              '{"teamId": 99999999999999999999}']


def test_bad_match_bodies_are_invalid_json(spark):
    rows = [(i, dt.datetime(2026, 3, 14, 20, 0), "/api/events", b) for i, b in enumerate(BAD_BODIES)]
    rows.append((99, dt.datetime(2026, 3, 14, 20, 0), "/api/events", '{"eventId": "x", "unknown": [1, 2]}'))
    bodies = spark.createDataFrame(rows, "request_id bigint, received_at timestamp, route string, body string")
    got = {r.request_id: r.parse_error for r in rq.parse_match_requests(bodies).collect()}
    assert got == {**{i: "invalid JSON body" for i in range(len(BAD_BODIES))}, 99: None}


def _batch(items):
    return json.dumps({"events": items})


def _item(**over):
    doc = {"event_id": "7c1f6a52-90be-4d3a-8e47-1b2d5f0c9a36", "match_id": "match-000431", "user_id": "user-88",
           "session_id": "sess-00ab12cd34ef5678", "engagement_type": "reaction", "engagement_subtype": "cheer",
           "game_minute": 45, "device_type": "mobile", "platform": "ios", "country_code": "US",
           "timestamp": "2026-03-07T22:45:40Z"}
    doc.update(over)
    return {k: x for k, x in doc.items() if x is not ...}


def test_engagement_batches_and_receipts(spark):
    received = dt.datetime(2026, 3, 14, 20, 0, 0, 123456)
    bodies_list = [
        _batch([_item(), _item(user_id="")]),                        # 1 accepted, 1 rejected
        _batch([_item(event_id="bad"), _item(match_id="")]),          # all rejected, still accepted
        _batch([]), json.dumps({"events": None}), json.dumps({}),     # no events provided
        json.dumps({"events": "x"}), "[]", "not json",                # invalid JSON body
        _batch([_item(game_minute="45")]),                            # wrongly typed item field
        _batch([_item(device_type="MOBILE", related_game_event_id="", timestamp="yesterday"),
                _item(related_game_event_id="not-a-uuid"), _item(game_minute=121), _item(game_minute=-1),
                _item(engagement_type="REACTION"), _item(session_id=""), _item(game_minute=120)]),
        " null\n",                                                    # no events provided
    ]
    rows = [(i, received, "/api/engagements", b) for i, b in enumerate(bodies_list)]
    bodies = spark.createDataFrame(rows, "request_id bigint, received_at timestamp, route string, body string")
    exploded = rq.explode_batches_with_time(bodies)
    validated = v.validate_engagements(exploded)
    receipts = {r.request_id: (r.status, r.accepted, r.rejected) for r in v.ingest_receipts(exploded).collect()}
    assert receipts == {0: ("accepted", 1, 1), 1: ("accepted", 0, 2), 2: ("no events provided", 0, 0),
                        3: ("no events provided", 0, 0), 4: ("no events provided", 0, 0),
                        5: ("invalid JSON body", 0, 0), 6: ("invalid JSON body", 0, 0),
                        7: ("invalid JSON body", 0, 0), 8: ("invalid JSON body", 0, 0),
                        9: ("accepted", 2, 5), 10: ("no events provided", 0, 0)}
    items = {r.position: r for r in validated.where("request_id = 9").collect()}
    assert [items[i].error_field for i in range(7)] == [None, "related_game_event_id", "game_minute", "game_minute",
                                                       "engagement_type", "session_id", None]
    first = items[0]
    assert (first.device_type, first.related_game_event_id, first.ts_imputed) == ("unknown", None, True)
    assert first.event_time == dt.datetime(2026, 3, 14, 20, 0, 0, 123000)
    assert items[6].event_time == dt.datetime(2026, 3, 7, 22, 45, 40)
