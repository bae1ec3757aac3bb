"""The live board against one computation over all records, after any order of arrival, replays and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitchlens.sources.sinks import generation_path
from pitchlens.sources.tables import read_table, stream_folder
from pitchlens.streaming import board, loaders
from pitchlens.streaming.offsets import extend_spans, unread_records
from tests.compare import rows_of_spark


def whole_board(records):
    """The board from all records at once, without any state."""
    events, _, _ = loaders.match_event_batch(records, "live.match-events")
    engagements, _, _ = loaders.engagement_batch(records, "live.engagements")
    events.createOrReplaceTempView("board_events")
    engagements.createOrReplaceTempView("board_engagements")
    return records.sparkSession.sql("""
        WITH e AS (SELECT match_id, count(*) events, count_if(event_type = 'goal' AND team_id = 1) home,
                          count_if(event_type = 'goal' AND team_id = 2) away FROM board_events GROUP BY 1),
             l AS (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY timestamp DESC, event_id DESC, partition DESC,
                                                offset DESC) n FROM board_events),
             a AS (SELECT match_id, count(*) engagements, count(DISTINCT user_id) viewers FROM board_engagements GROUP BY 1)
        SELECT match_id, coalesce(events, 0L), coalesce(home, 0L), coalesce(away, 0L), l.event_type, l.timestamp,
               coalesce(engagements, 0L), coalesce(viewers, 0L)
        FROM e FULL JOIN a USING (match_id) LEFT JOIN (SELECT * FROM l WHERE n = 1) l USING (match_id)""")


def test_board_equals_one_computation(spark, sf_dir, scratch_dir):
    records = read_table(spark, sf_dir, "topic_records")
    first, second = records.orderBy(F.rand(3)).randomSplit([0.5, 0.5], seed=1)
    source, root = f"{scratch_dir}/records", f"{scratch_dir}/board"
    first.repartition(2).write.parquet(source)

    def run():
        streams = [stream_folder(spark, source, "topic_records", max_files_per_trigger=1) for _ in range(2)]
        board.stream_match_board(*streams, root, f"{scratch_dir}/checkpoint", fold_every=2).awaitTermination()

    run()
    assert rows_of_spark(board.read_match_board(spark, root)) == rows_of_spark(whole_board(spark.read.parquet(source)))
    # The rest arrives after a stop, with records that were read before.
    second.union(first.limit(500)).repartition(2).write.mode("append").parquet(source)
    run()
    run()
    want = rows_of_spark(whole_board(records))
    assert rows_of_spark(board.read_match_board(spark, root)) == want
    totals = spark.read.parquet(generation_path(f"{root}/board", 1))
    assert 0 < totals.count() <= len(want)


def test_a_replayed_batch_counts_once(spark, sf_dir, scratch_dir, monkeypatch):
    records = read_table(spark, sf_dir, "topic_records")
    records.repartition(2).write.parquet(f"{scratch_dir}/records")
    publish, failed = board.publish_generation, []

    def fail_once(df, path, batch_id):
        if batch_id == 1 and not failed:
            failed.append(path)
            raise OSError("the store is away")
        publish(df, path, batch_id)

    monkeypatch.setattr(board, "publish_generation", fail_once)
    for _ in range(2):
        streams = [stream_folder(spark, f"{scratch_dir}/records", "topic_records", max_files_per_trigger=1) for _ in range(2)]
        query = board.stream_match_board(*streams, f"{scratch_dir}/board", f"{scratch_dir}/checkpoint")
        try:
            query.awaitTermination()
        except Exception:  # the first run stops in its second batch
            assert failed
    assert rows_of_spark(board.read_match_board(spark, f"{scratch_dir}/board")) == rows_of_spark(whole_board(records))


def test_spans_close_their_gaps(spark):
    def records(*offsets):
        return spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset bigint")

    spans = extend_spans(records(0, 1, 2, 7, 7, 5), None)
    assert sorted((r.first, r.last) for r in spans.collect()) == [(0, 2), (5, 5), (7, 7)]
    assert sorted(r.offset for r in unread_records(records(0, 2, 3, 3, 5, 6, 9), spans).collect()) == [3, 6, 9]
    assert sorted((r.first, r.last) for r in extend_spans(records(3, 4, 6), spans).collect()) == [(0, 7)]


def test_long_logs_are_compared_in_blocks(spark):
    def records(first, end):
        return spark.range(first, end).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))

    spans = extend_spans(records(0, 250_000).union(records(299_999, 300_001)).union(records(350_000, 350_002)), None).localCheckpoint()
    assert sorted((r.first, r.last) for r in spans.collect()) == [(0, 249_999), (299_999, 300_000), (350_000, 350_001)]
    assert sorted(r.offset for r in unread_records(records(249_998, 250_002), spans).collect()) == [250_000, 250_001]
    assert sorted((r.first, r.last) for r in extend_spans(records(250_000, 299_999), spans).collect()) == [(0, 300_000), (350_000, 350_001)]
    plan = extend_spans(records(0, 10), spans)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("block" in line for line in windows)
