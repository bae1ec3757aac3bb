"""Ordered validation rules for ingested events, and the per-request receipts.

Validators keep every row and add ``error_field`` and ``error_message``
(null when valid). The first failing rule wins, so a row with several bad
fields names the first one in rule order. Nothing is trimmed: a match id of
spaces is valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.functions.ids import canonical_uuid, is_uuid
from pitchlens.functions.jsontext import settle
from pitchlens.functions.times import parse_rfc3339, truncate_ms
from pitchlens.functions.vocab import DEVICE_TYPES, ENGAGEMENT_TYPES, MATCH_EVENT_TYPES

ERROR = "struct<field:string,message:string>"


def first_failure(rules: list[tuple[Column, str, str]]) -> Column:
    """``struct(field, message)`` of the first rule whose failure condition holds, else null."""
    out = None
    for failed, field, message in rules:
        err = F.struct(F.lit(field).alias("field"), F.lit(message).alias("message"))
        out = F.when(failed, err) if out is None else out.when(failed, err)
    return out.otherwise(F.lit(None).cast(ERROR))


def match_event_rules() -> list[tuple[Column, str, str]]:
    """The match-event rules in order (event id, match id, type, timestamp, team)."""
    return [
        (~is_uuid(F.col("event_id")), "eventId", "must be a valid UUID"),
        (F.col("match_id") == "", "matchId", "is required"),
        (~F.col("event_type").isin(*MATCH_EVENT_TYPES), "eventType", "must be a valid event type"),
        (parse_rfc3339(F.col("timestamp")).isNull(), "timestamp", "must be a valid RFC3339 timestamp"),
        (~F.col("team_id").isin(1, 2), "teamId", "must be 1 or 2"),
    ]


def validate_match_events(parsed: DataFrame) -> DataFrame:
    """Apply the match-event rules to parsed requests (rows without ``parse_error``).

    Valid rows get ``event_uuid`` (lower-case, hyphenated) and ``event_time``
    (truncated to milliseconds); both are null otherwise.
    """
    rows = parsed.where(F.col("parse_error").isNull())
    checked = settle(rows.withColumn("_err", first_failure(match_event_rules())))
    valid = F.col("_err").isNull()
    return checked.select(
        "request_id", "event_id", "match_id", "event_type", "team_id", "player_id", "metadata",
        F.col("_err.field").alias("error_field"), F.col("_err.message").alias("error_message"),
        F.when(valid, canonical_uuid(F.col("event_id"))).alias("event_uuid"),
        F.when(valid, truncate_ms(parse_rfc3339(F.col("timestamp")))).alias("event_time"))


def engagement_rules() -> list[tuple[Column, str, str]]:
    """The engagement rules in order; subtypes and devices are not checked."""
    related = F.col("related_game_event_id")
    return [
        (~is_uuid(F.col("event_id")), "event_id", "must be a valid UUID"),
        (F.col("match_id") == "", "match_id", "is required"),
        (F.col("user_id") == "", "user_id", "is required"),
        (F.col("session_id") == "", "session_id", "is required"),
        (~F.col("engagement_type").isin(*ENGAGEMENT_TYPES), "engagement_type", "must be a valid engagement type"),
        (related.isNotNull() & (related != "") & ~is_uuid(related), "related_game_event_id", "must be a valid UUID"),
        (~F.col("game_minute").between(0, 120), "game_minute", "must be between 0 and 120"),
    ]


def validate_engagements(items: DataFrame, now: Column | None = None) -> DataFrame:
    """Apply the engagement rules and repairs to exploded batch items.

    ``now`` (default: the request's ``received_at``) replaces a timestamp
    that is not RFC 3339, with ``ts_imputed`` set. Valid rows are repaired:
    unknown devices become ``unknown``, an empty related id becomes null and
    ids take their canonical form. Invalid rows keep the values as sent.
    """
    now = F.col("received_at") if now is None else now
    rows = items.where(F.col("batch_error").isNull())
    checked = settle(rows.withColumn("_err", first_failure(engagement_rules())))
    valid = F.col("_err").isNull()
    parsed_ts = truncate_ms(parse_rfc3339(F.col("timestamp")))
    related = F.col("related_game_event_id")

    def repaired(fixed: Column, raw: str) -> Column:
        return F.when(valid, fixed).otherwise(F.col(raw))

    return checked.select(
        "request_id", "position",
        repaired(canonical_uuid(F.col("event_id")), "event_id").alias("event_id"),
        "match_id", "user_id", "session_id", "engagement_type", "engagement_subtype",
        repaired(F.when((related.isNotNull()) & (related != ""), canonical_uuid(related)),
                 "related_game_event_id").alias("related_game_event_id"),
        "game_minute",
        repaired(F.when(F.col("device_type").isin(*DEVICE_TYPES), F.col("device_type")).otherwise(F.lit("unknown")),
                 "device_type").alias("device_type"),
        "platform", "country_code", "content", "metadata",
        F.col("_err.field").alias("error_field"), F.col("_err.message").alias("error_message"),
        F.when(valid, F.coalesce(parsed_ts, truncate_ms(now))).alias("event_time"),
        F.when(valid, parsed_ts.isNull()).alias("ts_imputed"))


def ingest_receipts(items: DataFrame) -> DataFrame:
    """Per engagement request: status and accepted/rejected item counts.

    ``items`` are the exploded batches, which are decoded and checked in one
    pass. A batch-level error gives that error with 0 and 0. Otherwise the status
    is ``accepted`` even when every item failed.
    """
    sent = F.col("batch_error").isNull()
    judged = settle(items.withColumn("_failed", first_failure(engagement_rules()).isNotNull())
                    .select("request_id", "batch_error", "_failed"))
    return judged.groupBy("request_id").agg(
        F.coalesce(F.max("batch_error"), F.lit("accepted")).alias("status"),
        F.count_if(sent & ~F.col("_failed")).alias("accepted"), F.count_if(sent & F.col("_failed")).alias("rejected"))
