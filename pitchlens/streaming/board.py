"""The live board: score, latest event and audience of every match, kept current from the bus.

The board is read straight from the two topics, before any table is loaded. It
changes with every batch by what the batch adds, so a batch costs its own
records, the matches' totals (one row each) and a look at who has watched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchlens.sources import records as rec
from pitchlens.sources.sinks import (current_generation, generation_path, publish_generation, read_current, read_if_exists,
                                     single_writer)
from pitchlens.streaming.loaders import engagement_batch, match_event_batch
from pitchlens.streaming.offsets import take_unread

COUNTS = ["events", "score_home", "score_away", "engagements", "viewers"]
LATEST = "struct<timestamp: timestamp, event_id: string, partition: int, offset: bigint, event_type: string>"
TOTALS = f"match_id string, {', '.join(f'{c} bigint' for c in COUNTS)}, latest {LATEST}"
BOARD = ("match_id string, events bigint, score_home bigint, score_away bigint, last_event_type string, "
         "last_event_at timestamp, engagements bigint, viewers bigint")
VIEWERS = "match_id string, user_id string"


def _event_totals(events: DataFrame) -> DataFrame:
    """Events, goals and the latest event per match; all of them merge by adding and taking the greatest."""
    goal = F.col("event_type") == "goal"
    return events.groupBy("match_id").agg(
        F.count("*").alias("events"), F.count_if(goal & (F.col("team_id") == 1)).alias("score_home"),
        F.count_if(goal & (F.col("team_id") == 2)).alias("score_away"),
        F.max(F.struct("timestamp", "event_id", "partition", "offset", "event_type")).alias("latest"))


def _merge(parts: list[DataFrame]) -> DataFrame:
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    return every.groupBy("match_id").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS), F.max("latest").alias("latest"))


def _known_viewers(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """Who had watched which match before a batch: the folded list and the batches since."""
    folded = current_generation(spark, f"{root}/viewers", below=batch_id)
    since = read_if_exists(spark, f"{root}/new_viewers", f"{VIEWERS}, batch_id bigint")
    if since is None:
        return spark.createDataFrame([], VIEWERS)
    since = since.where((F.col("batch_id") < batch_id) & (F.col("batch_id") > (-1 if folded is None else folded)))
    if folded is None:
        return since.drop("batch_id")
    return spark.read.schema(VIEWERS).parquet(generation_path(f"{root}/viewers", folded)).unionByName(since.drop("batch_id"))


def stream_match_board(match_records: DataFrame, engagement_records: DataFrame, root: str, checkpoint: str,
                       fold_every: int = 50, available_now: bool = True, every: str = "5 seconds") -> StreamingQuery:
    """Keep the live board under ``root`` current from a stream of each topic.

    Only records that the loaders would store count, each (topic, partition,
    offset) once, however late and in whatever order they come. All state
    carries the number of the batch that wrote it: a batch that is replayed
    starts from the state before it, and one whose board is published is
    skipped. ``fold_every`` batches, the list of viewers is folded into one.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = current_generation(spark, f"{root}/board")
        if done is not None and done >= batch_id:
            return
        fresh = take_unread(batch, root, batch_id).persist()
        events, _, _ = match_event_batch(fresh, rec.MATCH_TOPIC)
        engagements, _, _ = engagement_batch(fresh, rec.ENGAGEMENT_TOPIC)
        viewers = engagements.groupBy("match_id", "user_id").agg(F.count("*").alias("engagements")).persist()
        known = _known_viewers(spark, root, batch_id)
        arrived = f"{root}/new_viewers/batch_id={batch_id}"
        (viewers.select("match_id", "user_id").join(known, ["match_id", "user_id"], "left_anti")
         .sortWithinPartitions("match_id").write.mode("overwrite").parquet(arrived))
        parts = [_event_totals(events).select("*", *(F.lit(0).cast("bigint").alias(c) for c in ("engagements", "viewers"))),
                 viewers.groupBy("match_id").agg(F.sum("engagements").alias("engagements")),
                 spark.read.schema(VIEWERS).parquet(arrived).groupBy("match_id").agg(F.count("*").alias("viewers"))]
        before = read_current(spark, f"{root}/board", TOTALS, below=batch_id)
        publish_generation(_merge(parts if before is None else [*parts, before]), f"{root}/board", batch_id)
        if (batch_id + 1) % fold_every == 0:
            publish_generation(_known_viewers(spark, root, batch_id + 1), f"{root}/viewers", batch_id)
        viewers.unpersist()
        fresh.unpersist()

    records = (match_records.where(F.col("topic") == rec.MATCH_TOPIC)
               .unionByName(engagement_records.where(F.col("topic") == rec.ENGAGEMENT_TOPIC)))
    writer = records.writeStream.foreachBatch(single_writer(root, handle)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)).start()


def read_match_board(spark: SparkSession, root: str) -> DataFrame:
    """The board as of the last batch; empty before the first."""
    totals = read_current(spark, f"{root}/board", TOTALS)
    if totals is None:
        return spark.createDataFrame([], BOARD)
    return totals.select("match_id", "events", "score_home", "score_away", F.col("latest.event_type").alias("last_event_type"),
                         F.col("latest.timestamp").alias("last_event_at"), "engagements", "viewers")
