"""End-to-end ingest jobs: from captured requests and log lines to bus records and stored tables.

Every job writes with ``append_new_rows`` keyed by the input's own id
(request id, item position, log id), so re-running a job on the same input
stores each row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.operators import validate as v
from pitchlens.operators.conform import conform_engagements, conform_match_events, metadata_minute
from pitchlens.sources import records as rec
from pitchlens.sources import requests as rq
from pitchlens.sources.request_log import request_log_to_api_events
from pitchlens.sources.sinks import append_new_rows, write_engagements, write_match_events


def match_request_outcomes(bodies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per ``/api/events`` request: (outcome rows, validated rows)."""
    parsed = rq.parse_match_requests(bodies)
    validated = v.validate_match_events(parsed)
    outcome = (parsed.select("request_id", "parse_error")
               .join(validated.select("request_id", "error_field", "error_message", "event_uuid"), "request_id", "left"))
    status = (F.when(F.col("parse_error").isNotNull(), F.col("parse_error"))
              .when(F.col("error_field").isNotNull(), F.lit("rejected"))
              .otherwise(F.lit("accepted")))
    return (outcome.select("request_id", status.alias("status"), "error_field", "error_message",
                           F.col("event_uuid").alias("event_id")), validated)


def accepted_match_records(validated: DataFrame) -> DataFrame:
    """One bus record per accepted match-event request, from the validated values."""
    ok = validated.where(F.col("error_field").isNull())
    value = rec.match_event_json(F.col("event_uuid"), F.col("match_id"), F.col("event_type"), F.col("event_time"),
                                 F.col("team_id"), F.col("player_id"), F.col("metadata"))
    return ok.select(
        "request_id", rec.utf8(F.col("match_id")).alias("key"), rec.utf8(value).alias("value"),
        F.array(rec.header("event_type", rec.utf8(F.col("event_type"))),
                rec.header("event_id", rec.utf8(F.col("event_uuid")))).alias("headers"),
        F.col("event_time").alias("record_time"))


def ingest_match_requests(bodies: DataFrame, out_dir: str) -> DataFrame:
    """Parse, validate and publish match-event requests; write records and outcomes.

    Returns the per-request outcome table as stored.
    """
    outcomes, validated = match_request_outcomes(bodies)
    append_new_rows(accepted_match_records(validated), f"{out_dir}/records", ["request_id"])
    append_new_rows(outcomes, f"{out_dir}/outcomes", ["request_id"])
    return bodies.sparkSession.read.parquet(f"{out_dir}/outcomes")


def accepted_engagement_records(validated: DataFrame) -> DataFrame:
    """One bus record per accepted engagement item, from the repaired values."""
    ok = validated.where(F.col("error_field").isNull())
    value = rec.engagement_json({"timestamp": F.col("event_time")})
    return ok.select(
        "request_id", "position",
        rec.utf8(F.concat_ws(":", "match_id", "user_id")).alias("key"), rec.utf8(value).alias("value"),
        F.array(rec.header("engagement_type", rec.utf8(F.col("engagement_type"))),
                rec.header("event_id", rec.utf8(F.col("event_id"))),
                rec.header("user_id", rec.utf8(F.col("user_id")))).alias("headers"),
        F.col("event_time").alias("record_time"))


def ingest_engagement_requests(bodies: DataFrame, out_dir: str) -> DataFrame:
    """Explode, validate and repair engagement batches; publish accepted items,
    quarantine failing ones and write per-request receipts (returned as stored)."""
    exploded = rq.explode_batches_with_time(bodies)
    validated = v.validate_engagements(exploded)
    receipts = v.ingest_receipts(exploded)
    append_new_rows(accepted_engagement_records(validated), f"{out_dir}/records", ["request_id", "position"])
    rejects = validated.where(F.col("error_field").isNotNull()).select(
        "request_id", "position", "error_field", "error_message")
    append_new_rows(rejects, f"{out_dir}/rejected_items", ["request_id", "position"])
    append_new_rows(receipts, f"{out_dir}/receipts", ["request_id"])
    return bodies.sparkSession.read.parquet(f"{out_dir}/receipts")


def stored_match_requests(bodies: DataFrame) -> DataFrame:
    """Accepted match-event requests in stored form (no bus in between)."""
    _, validated = match_request_outcomes(bodies)
    ok = validated.where(F.col("error_field").isNull())
    minute = metadata_minute(F.col("metadata"))
    return ok.select(
        "request_id", F.col("event_uuid").alias("event_id"), "match_id", "event_type",
        F.col("team_id").cast("int").alias("team_id"), "player_id",
        F.when(minute.between(0, 255), minute).otherwise(F.lit(0)).cast("int").alias("game_minute"),
        F.coalesce("metadata", F.lit("{}")).alias("metadata"),
        F.col("event_time").alias("timestamp"), F.to_date("event_time").alias("event_date"))


def direct_load_match_requests(bodies: DataFrame, table_path: str) -> DataFrame:
    """Load accepted match-event requests straight into the stored table (idempotent)."""
    rows = stored_match_requests(bodies)
    write_match_events(rows, table_path, ["request_id"])
    return _read_stored(rows, table_path)


def stored_engagement_items(bodies: DataFrame) -> DataFrame:
    """Accepted, repaired engagement items in stored form."""
    validated = v.validate_engagements(rq.explode_batches_with_time(bodies))
    ok = validated.where(F.col("error_field").isNull())
    return ok.select(
        "request_id", "position", "event_id", "match_id", "user_id", "session_id", "engagement_type",
        "engagement_subtype", "related_game_event_id", F.col("game_minute").cast("int").alias("game_minute"),
        "device_type", "platform", "country_code", "content", F.coalesce("metadata", F.lit("{}")).alias("metadata"),
        F.col("event_time").alias("timestamp"), F.to_date("event_time").alias("event_date"))


def direct_load_engagements(bodies: DataFrame, table_path: str) -> DataFrame:
    """Load accepted engagement items straight into the stored table (idempotent)."""
    rows = stored_engagement_items(bodies)
    write_engagements(rows, table_path, ["request_id", "position"])
    return _read_stored(rows, table_path)


def load_api_events(log: DataFrame, out_dir: str) -> DataFrame:
    """Write request-log records into ``api_events`` (monthly partitions) and keep rejected lines."""
    rows, rejects = request_log_to_api_events(log)
    rows = rows.withColumn("month", F.date_format("timestamp", "yyyy-MM"))
    append_new_rows(rows, f"{out_dir}/api_events", ["log_id"], partition_by=["month"], sort_by=["timestamp"])
    append_new_rows(rejects, f"{out_dir}/rejected_lines", ["log_id"])
    return _read_stored(rows, f"{out_dir}/api_events").drop("month")


def _read_stored(rows: DataFrame, path: str) -> DataFrame:
    """The table that ``rows`` were appended to; without rows when none was ever accepted."""
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ingest_quality_report(bodies: DataFrame, records: DataFrame) -> DataFrame:
    """Counts of inputs per ingest source and outcome (accepted, the rejection reason, or quarantined)."""
    parsed = rq.parse_match_requests(bodies)
    validated = v.validate_match_events(parsed)
    match_req = (parsed.select("request_id", "parse_error")
                 .join(validated.select("request_id", "error_message"), "request_id", "left")
                 .select(F.lit("match_request").alias("source"),
                         F.coalesce("parse_error", "error_message", F.lit("accepted")).alias("outcome")))
    exploded = rq.explode_batches_with_time(bodies)
    batches = (exploded.groupBy("request_id").agg(F.max("batch_error").alias("e"))
               .select(F.lit("engagement_batch").alias("source"), F.coalesce("e", F.lit("ok")).alias("outcome")))
    items = (v.validate_engagements(exploded)
             .select(F.lit("engagement_item").alias("source"),
                     F.coalesce(F.concat("error_field", F.lit(": "), "error_message"), F.lit("accepted")).alias("outcome")))

    def record_outcomes(source: str, decoded: DataFrame, conformed: DataFrame) -> DataFrame:
        q = conformed.select("partition", "offset", "quarantined")
        return (decoded.select("partition", "offset", "reject_reason").join(q, ["partition", "offset"], "left")
                .select(F.lit(source).alias("source"),
                        F.coalesce("reject_reason", F.when(F.col("quarantined"), F.lit("quarantined")),
                                   F.lit("accepted")).alias("outcome")))

    dm = rec.decode_match_records(records)
    de = rec.decode_engagement_records(records)
    all_outcomes = (match_req.unionByName(batches).unionByName(items)
                    .unionByName(record_outcomes("match_record", dm, conform_match_events(dm)))
                    .unionByName(record_outcomes("engagement_record", de, conform_engagements(de))))
    return all_outcomes.groupBy("source", "outcome").agg(F.count(F.lit(1)).alias("count"))
