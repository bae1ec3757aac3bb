"""Captured API request bodies: one match event per body, or a batch of engagements.

Both decoders keep every request: a body that is not a well-typed JSON
document becomes a row with an error instead of being dropped, so accepted
plus rejected always equals what arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.functions import jsontext as J
from pitchlens.functions.parallel import spread

MATCH_ROUTE = "/api/events"
ENGAGEMENT_ROUTE = "/api/engagements"
INVALID_BODY = "invalid JSON body"
NO_EVENTS = "no events provided"

# camelCase fields of a match-event document and their JSON types.
MATCH_FIELDS = {
    "eventId": "string", "matchId": "string", "eventType": "string", "timestamp": "string",
    "teamId": "integer", "playerId": "string", "metadata": "object",
}

# snake_case fields of an engagement item and their JSON types.
ENGAGEMENT_ITEM_FIELDS = {
    "event_id": "string", "match_id": "string", "user_id": "string", "session_id": "string",
    "engagement_type": "string", "engagement_subtype": "string", "related_game_event_id": "string",
    "game_minute": "integer", "device_type": "string", "platform": "string", "country_code": "string",
    "content": "string", "metadata": "object", "timestamp": "string",
}


def match_document_columns(obj: Column, ok: Column) -> list[Column]:
    """Typed columns of a parsed match-event document (null unless ``ok``)."""
    def s(name: str) -> Column:
        return F.when(ok, J.as_string(J.field(obj, name)))
    return [
        s("eventId").alias("event_id"), s("matchId").alias("match_id"), s("eventType").alias("event_type"),
        s("timestamp").alias("timestamp"),
        F.when(ok, J.as_long(J.field(obj, "teamId"))).alias("team_id"),
        s("playerId").alias("player_id"),
        F.when(ok, J.as_object_text(J.field(obj, "metadata"))).alias("metadata"),
    ]


def parse_match_requests(bodies: DataFrame) -> DataFrame:
    """One typed row per ``/api/events`` request, or ``parse_error`` for a bad body.

    Absent or null fields become '' (strings) or 0 (team); metadata stays
    null. Unknown fields are ignored; strings are kept as sent.
    """
    req = spread(bodies.where(F.col("route") == MATCH_ROUTE)).select(
        "request_id", J.parse_object(F.col("body")).alias("_o"))
    ok = F.col("_o").isNotNull() & J.typed_fields_ok(F.col("_o"), MATCH_FIELDS)
    return (J.settle(req.select("request_id", ok.alias("_ok"), "_o"))
            .select("request_id", F.when(~F.col("_ok"), F.lit(INVALID_BODY)).alias("parse_error"),
                    *match_document_columns(F.col("_o"), F.col("_ok"))))


def _item_ok(x: Column) -> Column:
    return J.json_type(x).startswith("OBJECT") & J.typed_fields_ok(x, ENGAGEMENT_ITEM_FIELDS)


def engagement_item_columns(item: Column) -> list[Column]:
    """Typed columns of one engagement item (snake_case names)."""
    cols = []
    for name, kind in ENGAGEMENT_ITEM_FIELDS.items():
        v = J.field(item, name)
        if name == "related_game_event_id":
            cols.append(J.as_string(v, default=None).alias(name))
        elif kind == "integer":
            cols.append(J.as_long(v).alias(name))
        elif kind == "object":
            cols.append(J.as_object_text(v).alias(name))
        else:
            cols.append(J.as_string(v).alias(name))
    return cols


def explode_batches_with_time(bodies: DataFrame) -> DataFrame:
    """As ``explode_engagement_batches``, keeping each request's ``received_at``."""
    req = spread(bodies.where(F.col("route") == ENGAGEMENT_ROUTE)).select(
        "request_id", "received_at", J.parse_object(J.null_as_empty(F.col("body"))).alias("_o"))
    events = J.field(F.col("_o"), "events")
    etype = J.json_type(events)
    items = F.try_variant_get(F.col("_o"), "$.events", "array<variant>")
    batch_error = (
        F.when(F.col("_o").isNull(), F.lit(INVALID_BODY))
        .when(events.isNotNull() & (etype != "VOID") & ~etype.startswith("ARRAY"), F.lit(INVALID_BODY))
        .when(F.coalesce(F.exists(items, lambda x: ~_item_ok(x)), F.lit(False)), F.lit(INVALID_BODY))
        .when(events.isNull() | (etype == "VOID") | (F.size(items) == 0), F.lit(NO_EVENTS))
    )
    checked = J.settle(req.select("request_id", "received_at", batch_error.alias("batch_error"), items.alias("_items")))
    exploded = checked.select(
        "request_id", "received_at", "batch_error",
        F.posexplode_outer(F.when(F.col("batch_error").isNull(), F.col("_items"))).alias("position", "_item"))
    return exploded.select("request_id", "received_at", F.col("position").cast("int").alias("position"),
                           "batch_error", *engagement_item_columns(F.col("_item")))


def explode_engagement_batches(bodies: DataFrame) -> DataFrame:
    """One row per item of each ``/api/engagements`` batch; one error row per bad batch.

    A bad body, a non-array ``events`` or any wrongly typed item field
    rejects the whole batch; a missing, null or empty list is ``no events
    provided``, and so is a body that is just ``null``. Items get 0-based positions.
    """
    return explode_batches_with_time(bodies).drop("received_at")
