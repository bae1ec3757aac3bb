"""Plain-Python definitions of the request decoders and validators, for checking the Spark plans."""

from __future__ import annotations

import datetime as dt
import json
import re

MATCH_FIELDS = {"eventId": str, "matchId": str, "eventType": str, "timestamp": str, "teamId": int,
                "playerId": str, "metadata": dict}
ITEM_FIELDS = {"event_id": str, "match_id": str, "user_id": str, "session_id": str, "engagement_type": str,
               "engagement_subtype": str, "related_game_event_id": str, "game_minute": int, "device_type": str,
               "platform": str, "country_code": str, "content": str, "metadata": dict, "timestamp": str}


class _Dup(ValueError):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def _reject_constant(_):
    raise ValueError("not JSON")


def load_object(text):
    if text is None:
        return None
    try:
        v = json.loads(text, object_pairs_hook=_no_dups, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return v if isinstance(v, dict) else None


def _typed(value, kind):
    if value is None:
        return True
    if kind is int:
        return isinstance(value, int) and not isinstance(value, bool) and -2**63 <= value < 2**63
    return isinstance(value, kind)


def typed_ok(obj, spec):
    return all(_typed(obj.get(k), kind) for k, kind in spec.items())


def canon_json(text):
    return None if text is None else json.loads(text)


def parse_match(body):
    obj = load_object(body)
    if obj is None or not typed_ok(obj, MATCH_FIELDS):
        return ("invalid JSON body", None, None, None, None, None, None, None)
    g = lambda k: obj.get(k) if obj.get(k) is not None else ""
    meta = obj.get("metadata")
    return (None, g("eventId"), g("matchId"), g("eventType"), g("timestamp"),
            obj.get("teamId") if obj.get("teamId") is not None else 0, g("playerId"),
            meta if meta is not None else None)


def explode(body):
    obj = {} if body.strip(" \t\r\n") == "null" else load_object(body)
    if obj is None:
        return [("invalid JSON body", None, None)]
    events = obj.get("events")
    if events is not None and not isinstance(events, list):
        return [("invalid JSON body", None, None)]
    if events is not None and any(not isinstance(x, dict) or not typed_ok(x, ITEM_FIELDS) for x in events):
        return [("invalid JSON body", None, None)]
    if not events:
        return [("no events provided", None, None)]
    out = []
    for i, x in enumerate(events):
        item = {}
        for k, kind in ITEM_FIELDS.items():
            v = x.get(k)
            if k in ("related_game_event_id", "metadata"):
                item[k] = v
            elif v is None:
                item[k] = 0 if kind is int else ""
            else:
                item[k] = v
        out.append((None, i, item))
    return out


UUID_RE = re.compile(r"\A(?:[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
                     r"|\{[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\}"
                     r"|(?i:urn:uuid:)[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
                     r"|[0-9a-fA-F]{32})\Z")
RFC_RE = re.compile(r"\A(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})\Z")


def is_uuid(s):
    return isinstance(s, str) and UUID_RE.match(s) is not None


def canon_uuid(s):
    h = re.sub(r"(?i)\Aurn:uuid:", "", s)
    h = re.sub(r"[^0-9a-fA-F]", "", h).lower()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def parse_rfc3339(s):
    m = RFC_RE.match(s or "")
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, off = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(hh), int(mi), int(ss))
    except ValueError:
        return None
    us = int((frac or ".0")[1:7].ljust(6, "0"))
    if off != "Z":
        sign = 1 if off[0] == "+" else -1
        oh, om = int(off[1:3]), int(off[4:6])
        if oh > 23 or om > 59:
            return None
        base -= sign * dt.timedelta(hours=oh, minutes=om)
    ms = us // 1000 * 1000
    return base.replace(microsecond=ms)
