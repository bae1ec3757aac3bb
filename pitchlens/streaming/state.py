"""Streaming jobs whose result is a current table: session upserts, session tracking,
alert episodes and the concurrency timeline.

The current-table jobs publish a new generation per micro-batch (numbered by the batch id):
the data folder is complete before its pointer is written, readers follow
the newest pointer, and a replayed batch whose generation is already
published is skipped, so replays and restarts change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchlens.operators import metrics as mx
from pitchlens.operators.sessions import (concurrent_viewers_timeline, latest_sessions, session_partials,
                                          sessions_from_partials)
from pitchlens.sources.sinks import (current_generation, generation_path, publish_generation, read_current, single_writer,
                                     read_if_exists)
from pitchlens.sources.tables import ACTIVE_SESSIONS, METRIC_SAMPLES


def _start(stream: DataFrame, handle, checkpoint: str, available_now: bool, every: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def merge_session_versions(stream: DataFrame, current_root: str, checkpoint: str,
                           available_now: bool = True, compact_every: int = 20) -> StreamingQuery:
    """Upsert arriving session snapshots into the current-sessions table.

    Each batch writes only its own winning versions under
    ``batches/batch_id=N`` (a replay overwrites the same folder), so a batch
    costs its own rows, not the table. Readers (``read_current_sessions``)
    take the latest compacted generation plus later batches and keep the
    winning version per key; every ``compact_every`` batches the logs are
    folded into a new generation. Because the winning-version choice is
    associative, commutative and idempotent, the table does not depend on
    arrival order, batch boundaries or replays.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest_sessions(batch).write.mode("overwrite").parquet(f"{current_root}/batches/batch_id={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_sessions(spark, current_root)

    return _start(stream, single_writer(current_root, handle), checkpoint, available_now, "5 seconds")


def _session_logs(spark, root: str) -> DataFrame | None:
    return read_if_exists(spark, f"{root}/batches", ACTIVE_SESSIONS + ", batch_id long")


def _sessions_upto(spark, root: str, newest: int | None) -> DataFrame | None:
    """Generation rows plus logged versions after it (up to ``newest`` when given)."""
    gen = current_generation(spark, f"{root}/compacted")
    parts = []
    if gen is not None:
        parts.append(spark.read.schema(ACTIVE_SESSIONS).parquet(generation_path(f"{root}/compacted", gen)))
    logs = _session_logs(spark, root)
    if logs is not None:
        if gen is not None:
            logs = logs.where(F.col("batch_id") > gen)
        if newest is not None:
            logs = logs.where(F.col("batch_id") <= newest)
        parts.append(logs.drop("batch_id"))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_current_sessions(spark, root: str) -> DataFrame | None:
    """The current-sessions table: the winning version of every session seen so far."""
    rows = _sessions_upto(spark, root, None)
    return None if rows is None else latest_sessions(rows)


def compact_sessions(spark, root: str) -> int | None:
    """Fold the logged versions into a new generation (numbered by the last batch it covers)."""
    logs = _session_logs(spark, root)
    gen = current_generation(spark, f"{root}/compacted")
    if logs is None:
        return gen
    newest = logs.agg(F.max("batch_id")).collect()[0][0]
    if newest is None or (gen is not None and newest <= gen):
        return gen
    publish_generation(latest_sessions(_sessions_upto(spark, root, int(newest))), f"{root}/compacted", int(newest))
    return int(newest)


def track_sessions_stream(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Derive session versions from an engagement stream.

    Each batch stores mergeable per-session partials (first time, last row,
    count) under ``partials/batch_id=N`` and appends, for the sessions it
    touched, their version as of all partials so far. The latest version per
    session then equals the batch derivation over every row.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = session_partials(batch)
        parts.write.mode("overwrite").parquet(f"{root}/partials/batch_id={batch_id}")
        every = spark.read.parquet(f"{root}/partials").where(F.col("batch_id") <= batch_id).drop("batch_id")
        touched = parts.select("match_id", "user_id", "session_id")
        versions = sessions_from_partials(every.join(touched, ["match_id", "user_id", "session_id"], "left_semi"))
        versions.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{root}/versions/batch_id={batch_id}")

    return _start(stream, single_writer(root, handle), checkpoint, available_now, "5 seconds")


CONDITIONS = "alert string, t timestamp, hold int"


def stream_sustained_alerts(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain alert episodes as monitoring samples arrive, in any order.

    Samples are kept per batch. A sample can only change the conditions of
    grid minutes from its own minute to five minutes (the longest trailing
    window) after it, so each batch recomputes the per-minute conditions of
    just that span, and of the minutes since the newest sample before it (reading the samples of the span and the five minutes
    before it), replaces those minutes in the stored condition table, and
    republishes the episodes from the condition table, a few rows per minute.
    A late sample therefore still changes the minutes it belongs to, and
    every episode appears once in the current generation.
    """
    spark = stream.sparkSession
    back = mx.ALERT_LOOKBACK_SECONDS

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = current_generation(spark, f"{root}/alerts")
        if (done is not None and done >= batch_id) or batch.isEmpty():
            return
        batch.write.mode("overwrite").parquet(f"{root}/samples/batch_id={batch_id}")
        known = spark.read.schema(METRIC_SAMPLES + ", batch_id long").parquet(f"{root}/samples").where(F.col("batch_id") <= batch_id)
        samples = known.drop("batch_id")
        arrived = spark.read.schema(METRIC_SAMPLES).parquet(f"{root}/samples/batch_id={batch_id}")
        # Minutes after the newest sample were not computed yet, though their windows may hold earlier samples.
        newest = known.where(F.col("batch_id") < batch_id).select(F.max("ts")).scalar()
        lo = F.date_trunc("minute", F.least(arrived.select(F.min("ts")).scalar(), newest))
        hi = arrived.select(F.max("ts")).scalar() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(back))
        nearby = samples.where((F.col("ts") > lo - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(2 * back)))
                               & (F.col("ts") <= hi))
        fresh = (mx.alert_conditions(nearby, end=samples.select(F.max("ts")).scalar())
                 .where((F.col("t") >= lo) & (F.col("t") <= hi)))
        previous = read_current(spark, f"{root}/conditions", CONDITIONS, below=batch_id)
        if previous is not None:
            fresh = fresh.unionByName(previous.where((F.col("t") < lo) | (F.col("t") > hi)))
        publish_generation(fresh, f"{root}/conditions", batch_id)
        conditions = read_current(spark, f"{root}/conditions", CONDITIONS)
        publish_generation(mx.alert_episodes(conditions), f"{root}/alerts", batch_id)

    return _start(stream, single_writer(root, handle), checkpoint, available_now, "15 seconds")


def read_alerts(spark, root: str) -> DataFrame | None:
    return read_current(spark, f"{root}/alerts")


def read_session_versions(spark, root: str) -> DataFrame | None:
    found = read_if_exists(spark, f"{root}/versions")
    return None if found is None else found.drop("batch_id")


TIMELINE = ("t timestamp, match_id string, concurrent_viewers bigint, mobile_viewers bigint, "
            "desktop_viewers bigint, tablet_viewers bigint, tv_viewers bigint")


def stream_concurrency_timeline(stream: DataFrame, root: str, checkpoint: str, start: str, end: str,
                                available_now: bool = True) -> StreamingQuery:
    """Keep the per-minute concurrency timeline current as session snapshots arrive.

    A snapshot with heartbeat ``h`` can only change the minutes in
    ``[h, h + 5 min)`` (before ``h`` it is not yet known, and it is live at
    most five minutes), and those minutes depend only on snapshots with a
    heartbeat in the five minutes before them. Each batch therefore
    recomputes just the span its snapshots cover, from the stored snapshots
    of that span, and replaces those minutes in the current timeline. A
    minute only ever uses versions whose heartbeat is at or before it, so
    the final generation equals the batch timeline.
    """
    spark = stream.sparkSession
    live = 300

    def interval(seconds: int):
        return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = current_generation(spark, f"{root}/timeline")
        if (done is not None and done >= batch_id) or batch.isEmpty():
            return
        batch.write.mode("overwrite").parquet(f"{root}/snapshots/batch_id={batch_id}")
        snapshots = (spark.read.schema(ACTIVE_SESSIONS + ", batch_id long").parquet(f"{root}/snapshots")
                     .where(F.col("batch_id") <= batch_id).drop("batch_id"))
        arrived = spark.read.schema(ACTIVE_SESSIONS).parquet(f"{root}/snapshots/batch_id={batch_id}")
        lo = F.date_trunc("minute", arrived.select(F.min("last_heartbeat")).scalar())
        hi = arrived.select(F.max("last_heartbeat")).scalar() + interval(live)
        nearby = snapshots.where((F.col("last_heartbeat") > lo - interval(live))
                                 & (F.col("last_heartbeat") <= hi))
        fresh = (concurrent_viewers_timeline(nearby, start, end)
                 .where((F.col("t") >= lo) & (F.col("t") <= hi)))
        previous = read_current(spark, f"{root}/timeline", TIMELINE, below=batch_id)
        if previous is not None:
            fresh = fresh.unionByName(previous.where((F.col("t") < lo) | (F.col("t") > hi)))
        publish_generation(fresh, f"{root}/timeline", batch_id)

    return _start(stream, single_writer(root, handle), checkpoint, available_now, "1 minute")


def read_timeline(spark, root: str) -> DataFrame | None:
    return read_current(spark, f"{root}/timeline")
