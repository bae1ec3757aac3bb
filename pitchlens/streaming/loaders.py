"""Streaming loaders: bus records -> decoded, conformed rows in the day-partitioned tables.

Each micro-batch is decoded and conformed, then appended with
``append_new_rows`` keyed by ``(topic, partition, offset)``: a record read
twice, a replayed batch or a restart after a crash never stores a row twice,
while two offsets with equal content are both kept. Spark records the
batch's offsets in the checkpoint only after ``foreachBatch`` returns, so
progress is committed after the write.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchlens.operators import conform as cf
from pitchlens.operators import routing as rt
from pitchlens.sources import records as rec
from pitchlens.sources.sinks import append_new_rows, write_engagements, write_match_events
from pitchlens.streaming.reporting import report_batch

RECORD_ID = ["topic", "partition", "offset"]

MATCH_STORED = ["topic", "partition", "offset", "event_id", "match_id", "event_type", "team_id", "player_id",
                "game_minute", "metadata", "timestamp", "ts_imputed", "event_date"]
ENGAGEMENT_STORED = ["topic", "partition", "offset", "event_id", "match_id", "user_id", "session_id",
                     "engagement_type", "engagement_subtype", "related_game_event_id", "game_minute", "device_type",
                     "platform", "country_code", "content", "metadata", "timestamp", "ts_imputed", "event_date"]


def _rejects(decoded: DataFrame, conformed: DataFrame) -> DataFrame:
    bad = decoded.where(F.col("reject_reason").isNotNull()).select(*RECORD_ID, "reject_reason")
    held = conformed.where(F.col("quarantined")).select(*RECORD_ID, F.lit("quarantined").alias("reject_reason"))
    return bad.unionByName(held)


def write_rejects(rejects: DataFrame, path: str, batch_id: int) -> None:
    """Write what a batch rejected to a folder of its own, which a replay of the batch replaces."""
    query = rejects.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    rejects.write.mode("overwrite").parquet(f"{path}/query={query}/batch_id={batch_id}")


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Every rejected or quarantined record once, however often it was read."""
    return spark.read.parquet(path).select(*RECORD_ID, "reject_reason").dropDuplicates(RECORD_ID)


def _outcomes(good: DataFrame, rejects: DataFrame) -> DataFrame:
    """What each record of a batch counts for."""
    label = F.when(F.col("reject_reason") == "quarantined", "quarantined").otherwise("parse_error")
    every = good.select(*RECORD_ID, F.lit("success").alias("label")).unionByName(rejects.select(*RECORD_ID, label.alias("label")))
    return every.withColumn("metric", F.lit("events_consumed_total"))


def match_event_batch(records: DataFrame, topic: str, cache: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rows to store, rejected or quarantined records, decoded) of one batch of match-event records.

    With ``cache`` the decoded rows are persisted, so the two sinks that read
    them decode the batch once; the caller unpersists ``decoded``.
    """
    decoded = rec.decode_match_records(records, topic)
    if cache:
        decoded = decoded.persist()
    conformed = cf.conform_match_events(decoded, carry=("ts_imputed",))
    good = conformed.where(~F.col("quarantined")).select(*MATCH_STORED)
    return good, _rejects(decoded, conformed), decoded


def engagement_batch(records: DataFrame, topic: str, cache: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rows to store, rejected or quarantined records, decoded) of one batch of engagement records."""
    decoded = rec.decode_engagement_records(records, topic)
    if cache:
        decoded = decoded.persist()
    conformed = cf.conform_engagements(decoded, carry=("ts_imputed",))
    good = conformed.where(~F.col("quarantined")).select(*ENGAGEMENT_STORED)
    return good, _rejects(decoded, conformed), decoded


def _start(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool, processing_time: str | None, topic: str | None = None) -> StreamingQuery:
    # Per-batch input counts appear in each progress report (``observedMetrics``).
    if topic is not None:
        stream = stream.observe(
            "loader_input", F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("topic") == topic).alias("topic_records"),
            F.max("timestamp").alias("latest_record_time"))
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def store_failures(records: DataFrame, path: str, topic: str = rec.RETRY_TOPIC, max_retries: int = 3) -> DataFrame:
    """Write records whose load failed to the tables ``retry`` and ``dead`` under ``path``; returns each one's route.

    Retry records have the loader's input form and can be streamed from their
    table. A record that fails again gets a new retry record with a higher
    count, so the key holds the count and the topic on which the load failed.
    """
    routed = rt.route_failures(records, max_retries, topic)
    retry = routed.where(F.col("outcome") == "retry").select(
        F.lit(rec.RETRY_TOPIC).alias("topic"), "partition", "offset", F.col("out_key").alias("key"),
        F.col("out_value").alias("value"), F.col("out_headers").alias("headers"),
        F.col("record_time").alias("timestamp"), F.lit(topic).alias("failed_topic"), "retry_count")
    append_new_rows(retry, f"{path}/retry", ["failed_topic", "partition", "offset", "retry_count"])
    dead = rt.dead_letters(routed).withColumn("failed_topic", F.lit(topic))
    append_new_rows(dead, f"{path}/dead", ["failed_topic", "partition", "offset"])
    return routed


def stream_match_events(records: DataFrame, table_path: str, rejects_path: str, checkpoint: str,
                        topic: str = rec.MATCH_TOPIC, failures_path: str | None = None, metrics_path: str | None = None,
                        writer: Callable[[DataFrame, str, list[str]], None] = write_match_events,
                        available_now: bool = True, processing_time: str | None = "1 second") -> StreamingQuery:
    """Load match-event records from a stream into the match-event table.

    A batch whose write fails is routed, record by record, to retry or
    dead-letter tables under ``failures_path`` (when given) and the stream
    moves on; without ``failures_path`` the failure stops the stream so the
    batch is replayed after a restart. ``metrics_path`` collects the loader's
    counters (see ``reporting``).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        good, rejects, decoded = match_event_batch(batch, topic, cache=True)
        stored = True
        try:
            writer(good, table_path, RECORD_ID)
        except Exception:
            stored = False
            if failures_path is None:
                decoded.unpersist()
                raise
            store_failures(batch, failures_path, topic)
        write_rejects(rejects, rejects_path, batch_id)
        if metrics_path:
            report_batch(batch, _outcomes(good if stored else good.limit(0), rejects), metrics_path, batch_id, topic, "match_events")
        decoded.unpersist()

    return _start(records, handle, checkpoint, available_now, processing_time, topic)


def stream_engagements(records: DataFrame, table_path: str, rejects_path: str, checkpoint: str,
                       topic: str = rec.ENGAGEMENT_TOPIC, metrics_path: str | None = None,
                       writer: Callable[[DataFrame, str, list[str]], None] = write_engagements,
                       available_now: bool = True, processing_time: str | None = "200 milliseconds") -> StreamingQuery:
    """Load engagement records from a stream into the engagement table.

    A failed write fails the micro-batch (and the query), so Spark replays
    the same batch after a restart instead of dropping it.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        good, rejects, decoded = engagement_batch(batch, topic, cache=True)
        try:
            writer(good, table_path, RECORD_ID)
            write_rejects(rejects, rejects_path, batch_id)
            if metrics_path:
                report_batch(batch, _outcomes(good, rejects), metrics_path, batch_id, topic, "engagement_events")
        finally:
            decoded.unpersist()

    return _start(records, handle, checkpoint, available_now, processing_time, topic)


def stream_failures(records: DataFrame, failures_path: str, checkpoint: str, metrics_path: str | None = None,
                    topic: str = rec.RETRY_TOPIC, available_now: bool = True,
                    processing_time: str | None = "1 second") -> StreamingQuery:
    """Route the failed records of a topic to the retry and dead-letter tables as they arrive."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = store_failures(batch, failures_path, topic)
        if metrics_path:
            metric = F.when(F.col("outcome") == "dead", "dead_letter_events_total").otherwise("retry_events_total")
            counted = routed.select(F.lit(topic).alias("topic"), "partition", "offset", metric.alias("metric"), F.lit("").alias("label"))
            report_batch(batch, counted, metrics_path, batch_id, topic)

    return _start(records, handle, checkpoint, available_now, processing_time, topic)
