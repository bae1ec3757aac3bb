"""Keyed bus records: decoding them into events and publishing events as records.

Records have the message-bus shape ``topic, partition, offset, key, value,
headers, timestamp``; ``(topic, partition, offset)`` names one record and a
record read twice is identical, so decoders keep one row per name.

Decoding on the loader side is lenient: only undecodable documents, bad
event ids and empty match (or user) ids are rejected; the event type, team,
session, device and minute are not checked again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.functions import jsontext as J
from pitchlens.functions.ids import canonical_uuid, is_uuid
from pitchlens.functions.parallel import spread_by_key
from pitchlens.functions.times import format_rfc3339, parse_rfc3339, truncate_ms
from pitchlens.operators.validate import first_failure
from pitchlens.sources.requests import MATCH_FIELDS, match_document_columns

MATCH_TOPIC = "live.match-events"
ENGAGEMENT_TOPIC = "live.engagements"
RETRY_TOPIC = "live.retry"
RECORD_KEY = ["topic", "partition", "offset"]

# camelCase fields of an engagement record and their JSON types.
ENGAGEMENT_RECORD_FIELDS = {
    "eventId": "string", "matchId": "string", "userId": "string", "sessionId": "string",
    "engagementType": "string", "engagementSubtype": "string", "relatedGameEventId": "string",
    "gameMinute": "integer", "deviceType": "string", "platform": "string", "countryCode": "string",
    "content": "string", "metadata": "object", "timestamp": "string",
}


def distinct_records(records: DataFrame, topic: str) -> DataFrame:
    """The records of one topic, one row per (topic, partition, offset).

    The de-duplication shuffle is hash-partitioned on the record name into
    enough partitions for every core, so the JSON decoding that follows
    runs in parallel even when a batch is small.
    """
    return spread_by_key(records.where(F.col("topic") == topic), RECORD_KEY).dropDuplicates(RECORD_KEY)


def _document(value: Column) -> Column:
    """The record value as one JSON object; the text ``null`` counts as ``{}``, invalid UTF-8 as no text."""
    text = F.try_validate_utf8(value.cast("string"))
    return J.parse_object(J.null_as_empty(text))


def _reason(rules: list[tuple[Column, str]]) -> Column:
    return first_failure([(cond, "reason", msg) for cond, msg in rules])["message"]


def decode_match_records(records: DataFrame, topic: str = MATCH_TOPIC, carry: tuple[str, ...] = ()) -> DataFrame:
    """Decode match-event records; ``now`` for a bad timestamp is the record time.

    ``carry`` names record columns (as ``record_<name>``) to pass through, such
    as the headers a retry router needs.
    """
    carried = [F.col(c).alias(f"record_{c}") for c in carry]
    recs = distinct_records(records, topic).select(*RECORD_KEY, "timestamp", *carried,
                                                   _document(F.col("value")).alias("_o"))
    kept = [f"record_{c}" for c in carry]
    typed = F.col("_o").isNotNull() & J.typed_fields_ok(F.col("_o"), MATCH_FIELDS)
    docs = J.settle(recs.select(*RECORD_KEY, *kept, F.col("timestamp").alias("_now"), typed.alias("_ok"), "_o"))
    docs = docs.select(*RECORD_KEY, *kept, "_now", "_ok", *match_document_columns(F.col("_o"), F.col("_ok")))
    reason = _reason([(~F.col("_ok"), "invalid JSON"), (~is_uuid(F.col("event_id")), "invalid UUID"),
                      (F.col("match_id") == "", "matchId is required")])
    docs = J.settle(docs.withColumn("reject_reason", reason))
    ok = F.col("reject_reason").isNull()
    ts = truncate_ms(parse_rfc3339(F.col("timestamp")))
    return docs.select(
        *RECORD_KEY, "reject_reason",
        F.when(ok, canonical_uuid(F.col("event_id"))).alias("event_id"),
        *[F.when(ok, F.col(c)).alias(c) for c in ("match_id", "event_type", "team_id", "player_id", "metadata")],
        F.when(ok, F.coalesce(ts, truncate_ms(F.col("_now")))).alias("timestamp"),
        F.when(ok, ts.isNull()).alias("ts_imputed"), *kept)


def decode_engagement_records(records: DataFrame, topic: str = ENGAGEMENT_TOPIC) -> DataFrame:
    """Decode engagement records; a related id that is not a UUID becomes null."""
    recs = distinct_records(records, topic).select(*RECORD_KEY, "timestamp", _document(F.col("value")).alias("_o"))
    typed = F.col("_o").isNotNull() & J.typed_fields_ok(F.col("_o"), ENGAGEMENT_RECORD_FIELDS)
    docs = J.settle(recs.select(*RECORD_KEY, F.col("timestamp").alias("_now"), typed.alias("_ok"), "_o"))
    o = F.col("_o")

    def s(name: str) -> Column:
        return F.when(F.col("_ok"), J.as_string(J.field(o, name)))

    docs = docs.select(
        *RECORD_KEY, "_now", "_ok",
        s("eventId").alias("event_id"), s("matchId").alias("match_id"), s("userId").alias("user_id"),
        s("sessionId").alias("session_id"), s("engagementType").alias("engagement_type"),
        s("engagementSubtype").alias("engagement_subtype"),
        F.when(F.col("_ok"), J.as_string(J.field(o, "relatedGameEventId"), default=None)).alias("_related"),
        F.when(F.col("_ok"), J.as_long(J.field(o, "gameMinute"))).alias("game_minute"),
        s("deviceType").alias("device_type"), s("platform").alias("platform"),
        s("countryCode").alias("country_code"), s("content").alias("content"),
        F.when(F.col("_ok"), J.as_object_text(J.field(o, "metadata"))).alias("metadata"),
        s("timestamp").alias("_ts"))
    reason = _reason([(~F.col("_ok"), "invalid JSON"), (~is_uuid(F.col("event_id")), "invalid UUID"),
                      (F.col("match_id") == "", "matchId is required"),
                      (F.col("user_id") == "", "userId is required")])
    docs = J.settle(docs.withColumn("reject_reason", reason))
    ok = F.col("reject_reason").isNull()
    ts = truncate_ms(parse_rfc3339(F.col("_ts")))
    keep = ["match_id", "user_id", "session_id", "engagement_type", "engagement_subtype"]
    after = ["game_minute", "device_type", "platform", "country_code", "content", "metadata"]
    return docs.select(
        *RECORD_KEY, "reject_reason",
        F.when(ok, canonical_uuid(F.col("event_id"))).alias("event_id"),
        *[F.when(ok, F.col(c)).alias(c) for c in keep],
        F.when(ok, canonical_uuid(F.col("_related"))).alias("related_game_event_id"),
        *[F.when(ok, F.col(c)).alias(c) for c in after],
        F.when(ok, F.coalesce(ts, truncate_ms(F.col("_now")))).alias("timestamp"),
        F.when(ok, ts.isNull()).alias("ts_imputed"))


# --- publishing -------------------------------------------------------------

def utf8(col: Column) -> Column:
    return F.encode(col, "UTF-8")


def header(name: str, value: Column) -> Column:
    return F.struct(F.lit(name).alias("key"), value.alias("value"))


def metadata_object(metadata: Column) -> Column:
    """Metadata text as a JSON value for embedding; null (so omitted) when empty or not an object."""
    v = F.try_parse_json(metadata)
    return F.when(J.json_type(v).startswith("OBJECT") & (J.json_type(v) != "OBJECT<>"), v)


def match_event_json(event_id: Column, match_id: Column, event_type: Column, ts: Column, team_id: Column,
                     player_id: Column, metadata: Column) -> Column:
    """The camelCase JSON text of a match event, as the loader decodes it."""
    return F.to_json(F.struct(
        event_id.alias("eventId"), match_id.alias("matchId"), event_type.alias("eventType"),
        format_rfc3339(ts).alias("timestamp"), team_id.cast("bigint").alias("teamId"),
        player_id.alias("playerId"), metadata_object(metadata).alias("metadata")))


def publish_match_events(me: DataFrame) -> DataFrame:
    """One keyed record per stored match event: key = match id, JSON value, type and id headers."""
    value = match_event_json(F.col("event_id"), F.col("match_id"), F.col("event_type"), F.col("timestamp"),
                             F.col("team_id"), F.col("player_id"), F.col("metadata"))
    return me.select(
        "event_id", utf8(F.col("match_id")).alias("key"), utf8(value).alias("value"),
        F.array(header("event_type", utf8(F.col("event_type"))), header("event_id", utf8(F.col("event_id"))))
        .alias("headers"),
        F.col("timestamp").alias("record_time"))


def engagement_json(df_cols: dict[str, Column] | None = None) -> Column:
    """The camelCase JSON text of an engagement row (columns by their stored names)."""
    c = df_cols or {}

    def col(name: str) -> Column:
        return c.get(name, F.col(name))

    return F.to_json(F.struct(
        col("event_id").alias("eventId"), col("match_id").alias("matchId"), col("user_id").alias("userId"),
        col("session_id").alias("sessionId"), col("engagement_type").alias("engagementType"),
        col("engagement_subtype").alias("engagementSubtype"),
        col("related_game_event_id").alias("relatedGameEventId"),
        col("game_minute").cast("bigint").alias("gameMinute"), col("device_type").alias("deviceType"),
        col("platform").alias("platform"), col("country_code").alias("countryCode"),
        col("content").alias("content"), metadata_object(col("metadata")).alias("metadata"),
        format_rfc3339(col("timestamp")).alias("timestamp")))


def publish_engagements(ee: DataFrame) -> DataFrame:
    """One keyed record per stored engagement: key = ``match:user``, camelCase JSON value."""
    return ee.select(
        "event_id", utf8(F.concat_ws(":", "match_id", "user_id")).alias("key"), utf8(engagement_json()).alias("value"),
        F.array(header("engagement_type", utf8(F.col("engagement_type"))), header("event_id", utf8(F.col("event_id"))),
                header("user_id", utf8(F.col("user_id")))).alias("headers"),
        F.col("timestamp").alias("record_time"))
