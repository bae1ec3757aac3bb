"""Failure routing (retry or dead letter) and consumer progress.

A record whose load failed is retried with a ``retry_count`` header one
higher than before; past the limit it becomes a dead letter. Retry records
carry the loader's input form, so feeding them back through the loader
stores the event once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.functions.times import format_rfc3339
from pitchlens.sources.records import RETRY_TOPIC, decode_match_records, header, match_event_json, utf8

DEAD_REASON = "max_retries_exceeded_or_permanent_failure"


def previous_attempts(headers: Column) -> Column:
    """First byte (0-255) of the first non-empty ``retry_count`` header, else 0."""
    found = F.filter(headers, lambda h: (h["key"] == "retry_count") & (F.length(h["value"]) > 0))
    first_byte = F.substring(F.try_element_at(found, F.lit(1))["value"], 1, 1)
    return F.coalesce(F.conv(F.hex(first_byte), 16, 10).cast("int"), F.lit(0))


def _event_json() -> Column:
    return match_event_json(F.col("event_id"), F.col("match_id"), F.col("event_type"), F.col("timestamp"),
                            F.col("team_id"), F.col("player_id"), F.col("metadata"))


def route_failures(records: DataFrame, max_retries: int = 3, topic: str = RETRY_TOPIC) -> DataFrame:
    """Count the attempt of each failed record and route it to retry or dead.

    Retries get the event in publish form, key = match id, and headers
    ``event_type, event_id, retry_count`` (one byte) and
    ``original_timestamp``; dead rows have null outputs.
    """
    decoded = (decode_match_records(records, topic, carry=("headers", "timestamp"))
               .where(F.col("reject_reason").isNull())
               .withColumnRenamed("record_timestamp", "record_time"))
    count = (previous_attempts(F.col("record_headers")) + 1).alias("retry_count")
    routed = decoded.select("*", count).withColumn(
        "outcome", F.when(F.col("retry_count") > max_retries, F.lit("dead")).otherwise(F.lit("retry")))
    retry = F.col("outcome") == "retry"
    count_byte = F.unhex(F.lpad(F.hex(F.col("retry_count") % 256), 2, "0"))
    out_headers = F.array(header("event_type", utf8(F.col("event_type"))), header("event_id", utf8(F.col("event_id"))),
                          header("retry_count", count_byte),
                          header("original_timestamp", utf8(format_rfc3339(F.col("timestamp")))))
    return routed.select(
        "partition", "offset", "retry_count", "outcome",
        F.when(retry, utf8(F.col("match_id"))).alias("out_key"),
        F.when(retry, utf8(_event_json())).alias("out_value"),
        F.when(retry, out_headers).alias("out_headers"),
        # carried for the dead-letter step
        "event_id", "match_id", "event_type", "team_id", "player_id", "metadata", "timestamp", "record_time")


ROUTE_COLUMNS = ["partition", "offset", "retry_count", "outcome", "out_key", "out_value", "out_headers"]


def dead_letters(routed: DataFrame) -> DataFrame:
    """Dead-letter documents for routed rows whose outcome is ``dead``.

    ``now`` is the failed record's own time, so replaying the routing gives
    the same documents.
    """
    dead = routed.where(F.col("outcome") == "dead")
    failed_at = format_rfc3339(F.col("record_time"))
    doc = F.to_json(F.struct(
        F.parse_json(_event_json()).alias("event"), failed_at.alias("failed_at"), F.lit(DEAD_REASON).alias("reason"),
        F.col("event_id").alias("event_id"), F.col("match_id").alias("match_id"),
        F.col("event_type").alias("event_type")))
    return dead.select(
        "partition", "offset", utf8(F.col("match_id")).alias("key"), doc.alias("value"),
        F.array(header("event_type", utf8(F.col("event_type"))), header("event_id", utf8(F.col("event_id"))),
                header("failed_at", utf8(failed_at))).alias("headers"))


def ingest_progress(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per consumer group, topic and partition: end offset, last commit, lag and re-read records."""
    per_offset = records.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_n"))
    ends = per_offset.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"), F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_n") > 1).alias("read_twice"))
    last = commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("committed_offset"))
    out = last.join(ends, ["topic", "partition"], "left")
    end = F.coalesce("end_offset", F.lit(0)).cast("bigint")
    return out.select(
        "group_id", "topic", "partition", end.alias("end_offset"), "committed_offset",
        F.greatest(end - F.col("committed_offset"), F.lit(0)).cast("bigint").alias("lag"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("read_twice", F.lit(0)).cast("bigint").alias("read_twice"))


INGEST_PROGRESS_SQL = """
WITH o AS (SELECT topic, "partition", "offset", count(*) AS n FROM topic_records GROUP BY 1, 2, 3),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset, count(*) AS records, count_if(n > 1) AS read_twice
      FROM o GROUP BY 1, 2),
c AS (SELECT group_id, topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset
      FROM consumer_commits GROUP BY 1, 2, 3)
SELECT c.group_id, c.topic, c."partition", coalesce(e.end_offset, 0)::BIGINT AS end_offset, c.committed_offset,
       greatest(coalesce(e.end_offset, 0) - c.committed_offset, 0)::BIGINT AS lag,
       coalesce(e.records, 0)::BIGINT AS records, coalesce(e.read_twice, 0)::BIGINT AS read_twice
FROM c LEFT JOIN e ON c.topic = e.topic AND c."partition" = e."partition"
"""
