"""What the loaders report while they run, and stored tables sent back to their topics."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from pitchlens.operators import routing
from pitchlens.sources import records as rec
from pitchlens.sources import topics
from pitchlens.sources.tables import read_table, stream_folder
from pitchlens.streaming import loaders, reporting


def test_reported_totals_equal_a_batch_count(spark, sf_dir, scratch_dir):
    records = read_table(spark, sf_dir, "topic_records")
    half = f"{scratch_dir}/records"
    records.where("offset % 3 > 0").repartition(2).write.parquet(half)

    def run():
        def stream():
            return stream_folder(spark, half, "topic_records", max_files_per_trigger=1)

        metrics = f"{scratch_dir}/metrics"
        running = [loaders.stream_match_events(stream(), f"{scratch_dir}/m", f"{scratch_dir}/mr", f"{scratch_dir}/c1", metrics_path=metrics),
                   loaders.stream_engagements(stream(), f"{scratch_dir}/e", f"{scratch_dir}/er", f"{scratch_dir}/c2", metrics_path=metrics),
                   loaders.stream_failures(stream(), f"{scratch_dir}/f", f"{scratch_dir}/c3", metrics)]
        for query in running:
            query.awaitTermination()
        return {tuple(r)[:3]: r.value for r in reporting.loader_metrics(spark, metrics).collect()}

    run()
    records.where("offset % 3 = 0 OR offset % 10 = 1").coalesce(1).write.mode("append").parquet(half)  # some come again
    got = run()

    want: Counter = Counter()
    for batch, topic in ((loaders.match_event_batch, rec.MATCH_TOPIC), (loaders.engagement_batch, rec.ENGAGEMENT_TOPIC)):
        good, rejects, _ = batch(records, topic)
        want["events_consumed_total", topic, "success"] += good.count()
        for row in rejects.collect():
            want["events_consumed_total", topic, "quarantined" if row.reject_reason == "quarantined" else "parse_error"] += 1
    for row in routing.route_failures(records).collect():
        want["dead_letter_events_total" if row.outcome == "dead" else "retry_events_total", rec.RETRY_TOPIC, ""] += 1
    want = +want
    messages = {(r.topic, r.partition, r.offset): len(r.value or b"") for r in records.collect()}
    for (topic, *_), size in messages.items():
        for bound in (*reporting.MESSAGE_BYTES, "+Inf"):
            want["message_size_bytes_bucket", topic, str(bound)] += bound == "+Inf" or size <= bound
        want["message_size_bytes_sum", topic, ""] += size
        want["message_size_bytes_count", topic, ""] += 1
    assert {k: v for k, v in got.items() if not k[0].startswith("insert_")} == dict(want)
    stored = want["events_consumed_total", rec.MATCH_TOPIC, "success"]
    assert got["insert_batch_size_sum", "match_events", ""] == stored and got["insert_batch_size_count", "match_events", ""] >= 2


def test_replayed_tables_are_stored_again(spark, sf_dir, scratch_dir):
    events = read_table(spark, sf_dir, "match_events")
    first = rec.publish_match_events(events.where("match_id < 'match-000010'"))
    second = rec.publish_match_events(events.where("match_id >= 'match-000010'"))
    for records in (first, second):
        topics.write_to_topic(records.repartition(5), scratch_dir, rec.MATCH_TOPIC)
    sent = topics.read_topics(spark, scratch_dir).collect()
    assert Counter((bytes(r.key), bytes(r.value), r.timestamp) for r in sent) == Counter(
        (bytes(r.key), bytes(r.value), r.record_time) for r in first.union(second).collect())
    partition_of, latest = {}, {}
    for number in range(3):
        log = sorted((r for r in sent if r.partition == number), key=lambda r: r.offset)
        assert log and [r.offset for r in log] == list(range(len(log)))
        for r in log:
            assert partition_of.setdefault(bytes(r.key), number) == number
            assert latest.get(bytes(r.key), r.timestamp) <= r.timestamp
            latest[bytes(r.key)] = r.timestamp
    stream = stream_folder(spark, f"{scratch_dir}/{rec.MATCH_TOPIC}", "topic_records")
    loaders.stream_match_events(stream, f"{scratch_dir}/_table", f"{scratch_dir}/_rejects", f"{scratch_dir}/_checkpoint").awaitTermination()
    rejected = loaders.read_rejects(spark, f"{scratch_dir}/_rejects").count()
    stored = spark.read.parquet(f"{scratch_dir}/_table")
    assert stored.count() + rejected == events.count() and stored.count() > 0.9 * events.count()
    assert stored.select("event_id", F.date_trunc("second", "timestamp")).subtract(
        events.select("event_id", F.date_trunc("second", "timestamp"))).count() == 0
