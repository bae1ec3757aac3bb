"""Streaming jobs: stream equals batch across several micro-batches, restarts and replays."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pitchlens.operators import conform as cf
from pitchlens.operators import engagement as eng
from pitchlens.operators import sessions as ses
from pitchlens.operators import traffic as tr
from pitchlens.sources import records as rec
from pitchlens.sources.sinks import write_engagements
from pitchlens.sources.tables import read_table, stream_folder
from pitchlens.streaming import loaders as ld
from pitchlens.streaming import rollups as ru
from pitchlens.streaming import state as st
from tests.compare import rows_of_spark

PARTS = 4


def _split(spark, tables, name, folder):
    """Write a table as several files in random row order, to be read one file per trigger."""
    read_table(spark, tables, name).repartition(PARTS).write.parquet(folder)
    return folder


def _stream(spark, folder, name):
    return stream_folder(spark, folder, name, max_files_per_trigger=1)


def _run(query):
    query.awaitTermination()
    return query


def test_match_loader_equals_batch_and_survives_restart_and_replay(spark, sf_dir, scratch_dir):
    src = _split(spark, sf_dir, "topic_records", f"{scratch_dir}/src")
    table, rejects = f"{scratch_dir}/me", f"{scratch_dir}/rejects"
    q = _run(ld.stream_match_events(_stream(spark, src, "topic_records"), table, rejects, f"{scratch_dir}/ck"))
    assert len(q.recentProgress) >= PARTS
    observed = [p["observedMetrics"]["loader_input"]["records"] for p in q.recentProgress
                if "loader_input" in p.get("observedMetrics", {})]
    assert sum(observed) == read_table(spark, sf_dir, "topic_records").count()
    # restart from the same checkpoint: nothing new
    _run(ld.stream_match_events(_stream(spark, src, "topic_records"), table, rejects, f"{scratch_dir}/ck"))
    # replay every batch into the same table from a fresh checkpoint: still one row per record
    _run(ld.stream_match_events(_stream(spark, src, "topic_records"), table, rejects, f"{scratch_dir}/ck2"))
    got = spark.read.parquet(table).drop("event_date")
    decoded = rec.decode_match_records(read_table(spark, sf_dir, "topic_records"))
    want = (cf.conform_match_events(decoded, carry=("ts_imputed",)).where(~F.col("quarantined"))
            .select(*[c for c in ld.MATCH_STORED if c != "event_date"]))
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)
    n_rej = ld.read_rejects(spark, rejects).count()
    n_all = read_table(spark, sf_dir, "topic_records").where("topic = 'live.match-events'") \
        .select("partition", "offset").distinct().count()
    assert n_rej + got.count() == n_all


def _failing_writer(df, path, key):
    raise OSError("sink unavailable")


def test_failed_match_batches_are_routed(spark, sf_dir, scratch_dir):
    src = _split(spark, sf_dir, "topic_records", f"{scratch_dir}/src")
    _run(ld.stream_match_events(_stream(spark, src, "topic_records"), f"{scratch_dir}/me", f"{scratch_dir}/rej",
                                f"{scratch_dir}/ck", failures_path=f"{scratch_dir}/failed", writer=_failing_writer))
    retry = spark.read.parquet(f"{scratch_dir}/failed/retry")
    accepted = rec.decode_match_records(read_table(spark, sf_dir, "topic_records")).where("reject_reason IS NULL")
    dead = spark.read.parquet(f"{scratch_dir}/failed/dead").count() if retry is not None else 0
    assert retry.count() + dead == accepted.count()
    # retry records are in the loader's input form: feeding them back stores each event once
    _run(ld.stream_match_events(stream_folder(spark, f"{scratch_dir}/failed/retry", "topic_records"),
                                f"{scratch_dir}/me", f"{scratch_dir}/rej", f"{scratch_dir}/ck-retry",
                                topic=rec.RETRY_TOPIC))
    assert spark.read.parquet(f"{scratch_dir}/me").count() == retry.count()


def test_event_that_keeps_failing_becomes_one_dead_letter(spark, sf_dir, scratch_dir):
    event = rec.decode_match_records(read_table(spark, sf_dir, "topic_records")).where("reject_reason IS NULL").first()
    one = read_table(spark, sf_dir, "topic_records").where(
        (F.col("topic") == rec.MATCH_TOPIC) & (F.col("partition") == event.partition) & (F.col("offset") == event.offset))
    one.write.parquet(f"{scratch_dir}/src")
    out = [f"{scratch_dir}/{name}" for name in ("me", "rej")]
    failed = f"{scratch_dir}/failed"
    _run(ld.stream_match_events(_stream(spark, f"{scratch_dir}/src", "topic_records"), *out, f"{scratch_dir}/ck",
                                failures_path=failed, writer=_failing_writer))
    for _ in range(3):
        assert spark.read.parquet(f"{failed}/dead").count() == 0
        _run(ld.stream_match_events(_stream(spark, f"{failed}/retry", "topic_records"), *out, f"{scratch_dir}/ck-retry",
                                    topic=rec.RETRY_TOPIC, failures_path=failed, writer=_failing_writer))
    assert [r.retry_count for r in spark.read.parquet(f"{failed}/retry").orderBy("retry_count").collect()] == [1, 2, 3]
    dead = spark.read.parquet(f"{failed}/dead").collect()
    assert [(r.partition, r.offset) for r in dead] == [(event.partition, event.offset)]


def test_engagement_loader_fails_then_replays(spark, sf_dir, scratch_dir):
    src = _split(spark, sf_dir, "topic_records", f"{scratch_dir}/src")
    table, ck = f"{scratch_dir}/ee", f"{scratch_dir}/ck"
    with pytest.raises(StreamingQueryException):
        _run(ld.stream_engagements(_stream(spark, src, "topic_records"), table, f"{scratch_dir}/rej", ck,
                                   writer=_failing_writer))
    _run(ld.stream_engagements(_stream(spark, src, "topic_records"), table, f"{scratch_dir}/rej", ck,
                               writer=write_engagements))
    decoded = rec.decode_engagement_records(read_table(spark, sf_dir, "topic_records"))
    want = cf.conform_engagements(decoded).where(~F.col("quarantined"))
    got = spark.read.parquet(table)
    assert got.count() == want.count()
    assert got.select("partition", "offset").distinct().count() == got.count()


def test_rollups_resume_after_compaction_and_match_recomputation(spark, sf_dir, scratch_dir):
    ee = read_table(spark, sf_dir, "engagement_events")
    api = read_table(spark, sf_dir, "api_events")
    first, second = ee.randomSplit([0.5, 0.5], seed=7)
    src = f"{scratch_dir}/ee"
    first.repartition(2).write.parquet(src)
    root, ck = f"{scratch_dir}/rollups", f"{scratch_dir}/ck"
    _run(ru.maintain_engagement_rollups(_stream(spark, src, "engagement_events"), root, ck))
    ru.compact(spark, root, ru.PER_MINUTE)
    second.repartition(2).write.mode("append").parquet(src)  # more files arrive after the fold
    _run(ru.maintain_engagement_rollups(_stream(spark, src, "engagement_events"), root, ck))
    _run(ru.maintain_engagement_rollups(_stream(spark, src, "engagement_events"), root, ck))  # restart: no-op
    want = eng.engagement_per_minute(ee)
    assert rows_of_spark(ru.read_rollup(spark, root, ru.PER_MINUTE).select(*want.columns)) == rows_of_spark(want)
    api_src = _split(spark, sf_dir, "api_events", f"{scratch_dir}/api")
    _run(ru.maintain_api_rollup(_stream(spark, api_src, "api_events"), root, f"{scratch_dir}/ck2"))
    assert rows_of_spark(ru.read_rollup(spark, root, ru.API_HOURLY)) == rows_of_spark(tr.api_events_hourly(api))


def test_rollup_batch_replay_changes_nothing(spark, sf_dir, scratch_dir):
    ee = read_table(spark, sf_dir, "engagement_events")
    root = f"{scratch_dir}/rollups"
    for batch_id, part in enumerate(ee.randomSplit([0.3, 0.3, 0.4], seed=3)):
        for name, partial in ru.engagement_partials(part).items():
            ru.write_batch_partials(partial, root, name, batch_id)
    before = rows_of_spark(ru.read_rollup(spark, root, ru.BY_TYPE))
    replay = ee.randomSplit([0.3, 0.3, 0.4], seed=3)[1]
    ru.write_batch_partials(ru.engagement_partials(replay)[ru.BY_TYPE], root, ru.BY_TYPE, 1)
    assert rows_of_spark(ru.read_rollup(spark, root, ru.BY_TYPE)) == before == rows_of_spark(eng.engagement_by_type(ee))


def test_rollups_exact_and_compaction_is_invisible(spark, sf_dir, scratch_dir):
    ee_src = _split(spark, sf_dir, "engagement_events", f"{scratch_dir}/ee")
    root = f"{scratch_dir}/rollups"
    _run(ru.maintain_engagement_rollups(_stream(spark, ee_src, "engagement_events"), root, f"{scratch_dir}/ck"))
    ee = read_table(spark, sf_dir, "engagement_events")
    before = {n: rows_of_spark(ru.read_rollup(spark, root, n)) for n in (ru.PER_MINUTE, ru.BY_TYPE, ru.BY_DEVICE)}
    assert before[ru.PER_MINUTE] == rows_of_spark(eng.engagement_per_minute(ee).select(
        "match_id", "game_minute", "engagement_type", "window_start", "engagement_count", "unique_users"))
    assert before[ru.BY_TYPE] == rows_of_spark(eng.engagement_by_type(ee))
    assert before[ru.BY_DEVICE] == rows_of_spark(eng.engagement_by_device(ee))
    for n in before:
        ru.compact(spark, root, n)
        assert rows_of_spark(ru.read_rollup(spark, root, n)) == before[n]
        ru.compact(spark, root, n)
        assert rows_of_spark(ru.read_rollup(spark, root, n)) == before[n]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_session_upserts_equal_latest_versions(spark, data_dir, folder, scratch_dir):
    tables = f"{data_dir}/{folder}"
    src = _split(spark, tables, "active_sessions", f"{scratch_dir}/src")
    cur = f"{scratch_dir}/current"
    _run(st.merge_session_versions(_stream(spark, src, "active_sessions"), cur, f"{scratch_dir}/ck", compact_every=2))
    want = ses.latest_sessions(read_table(spark, tables, "active_sessions"))
    assert rows_of_spark(st.read_current_sessions(spark, cur).select(*want.columns)) == rows_of_spark(want)
    st.compact_sessions(spark, cur)
    assert rows_of_spark(st.read_current_sessions(spark, cur).select(*want.columns)) == rows_of_spark(want)
    # a fresh checkpoint numbers its batches from 0 again, which would overwrite or skip rows: it is refused
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        _run(st.merge_session_versions(_stream(spark, src, "active_sessions"), cur, f"{scratch_dir}/ck2", compact_every=0))
    _run(st.merge_session_versions(_stream(spark, src, "active_sessions"), cur, f"{scratch_dir}/ck", compact_every=0))
    assert rows_of_spark(st.read_current_sessions(spark, cur).select(*want.columns)) == rows_of_spark(want)


def test_streamed_session_tracking_equals_batch(spark, sf_dir, scratch_dir):
    src = _split(spark, sf_dir, "engagement_events", f"{scratch_dir}/src")
    root = f"{scratch_dir}/sessions"
    _run(st.track_sessions_stream(_stream(spark, src, "engagement_events"), root, f"{scratch_dir}/ck"))
    versions = st.read_session_versions(spark, root)
    want = ses.track_sessions(read_table(spark, sf_dir, "engagement_events"))
    assert rows_of_spark(ses.latest_sessions(versions).select(*want.columns)) == rows_of_spark(want)


def test_streamed_concurrency_timeline_equals_batch(spark, sf_dir, scratch_dir):
    src = _split(spark, sf_dir, "active_sessions", f"{scratch_dir}/src")
    root = f"{scratch_dir}/timeline"
    start, end = "2026-03-14 19:30:00", "2026-03-14 21:30:00"
    _run(st.stream_concurrency_timeline(_stream(spark, src, "active_sessions"), root, f"{scratch_dir}/ck", start, end))
    want = ses.concurrent_viewers_timeline(read_table(spark, sf_dir, "active_sessions"), start, end)
    assert rows_of_spark(st.read_timeline(spark, root)) == rows_of_spark(want)


def test_streamed_concurrency_timeline_with_late_snapshots(spark, sf_dir, scratch_dir):
    sessions = read_table(spark, sf_dir, "active_sessions")
    cut = sessions.selectExpr("percentile_approx(unix_micros(last_heartbeat), 0.5) AS m").collect()[0].m
    src, root, ck = f"{scratch_dir}/src", f"{scratch_dir}/timeline", f"{scratch_dir}/ck"
    start, end = "2026-03-14 19:30:00", "2026-03-14 21:30:00"
    sessions.where(F.unix_micros("last_heartbeat") > cut).repartitionByRange(2, "last_heartbeat").write.parquet(src)
    _run(st.stream_concurrency_timeline(_stream(spark, src, "active_sessions"), root, ck, start, end))
    sessions.where(F.unix_micros("last_heartbeat") <= cut).repartitionByRange(2, "last_heartbeat") \
        .write.mode("append").parquet(src)  # earlier snapshots arrive last
    _run(st.stream_concurrency_timeline(_stream(spark, src, "active_sessions"), root, ck, start, end))
    want = ses.concurrent_viewers_timeline(sessions, start, end)
    assert rows_of_spark(st.read_timeline(spark, root)) == rows_of_spark(want)


def test_read_topic_from_exported_files(spark, sf_dir, scratch_dir):
    from pitchlens.sources.tables import read_topic
    src = _split(spark, sf_dir, "topic_records", f"{scratch_dir}/bus")
    stream = read_topic(spark, src, topics=[rec.ENGAGEMENT_TOPIC], max_per_trigger=1)
    assert stream.isStreaming
    q = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/ck") \
        .trigger(availableNow=True).start(f"{scratch_dir}/out")
    q.awaitTermination()
    got = spark.read.parquet(f"{scratch_dir}/out")
    want = read_table(spark, sf_dir, "topic_records").where(F.col("topic") == rec.ENGAGEMENT_TOPIC)
    assert got.count() == want.count()


def test_scan_events_prunes_day_partitions(spark, sf_dir, scratch_dir):
    from pitchlens.sources.sinks import write_engagements
    from pitchlens.sources.tables import scan_events
    ee = read_table(spark, sf_dir, "engagement_events").withColumn("event_date", F.to_date("timestamp"))
    write_engagements(ee, f"{scratch_dir}/ee", ["event_id", "user_id", "timestamp", "content"])
    df = scan_events(spark, f"{scratch_dir}/ee", match_id="match-100000", days=("2026-03-14", "2026-03-14"))
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")  # show scan metadata whole
    plan = df._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.maxMetadataStringLength", old)
    assert "PartitionFilters: [isnotnull(event_date" in plan and "EqualTo(match_id,match-100000)" in plan
    want = ee.where("match_id = 'match-100000' AND event_date = DATE'2026-03-14'").dropDuplicates(
        ["event_id", "user_id", "timestamp", "content"])
    assert df.count() == want.count()


def test_sketch_rollup_counts_exactly_and_estimates_users_across_batches_and_compaction(spark, sf_dir, scratch_dir):
    src = _split(spark, sf_dir, "engagement_events", f"{scratch_dir}/ee")
    root, ck = f"{scratch_dir}/rollups", f"{scratch_dir}/ck"
    _run(ru.maintain_sketch_rollup(_stream(spark, src, "engagement_events"), root, ck))
    ru.compact(spark, root, ru.SKETCHES)
    ee = spark.read.parquet(src)
    ee.limit(500).write.mode("append").parquet(src)
    _run(ru.maintain_sketch_rollup(_stream(spark, src, "engagement_events"), root, ck))

    ee = spark.read.parquet(src)
    rollup = ru.read_rollup(spark, root, ru.SKETCHES)
    exact = {(r.match_id, r.game_minute): r for r in eng.peak_engagement(ee).collect()}
    found = eng.peak_engagement_from_sketches(rollup).collect()
    assert len(found) == len(exact)
    for r in found:
        want = exact[r.match_id, r.game_minute]
        assert r.total_engagements == want.total_engagements
        assert r.unique_users_estimate == pytest.approx(want.unique_users, rel=0.02)

    mix = eng.engagement_mix_from_sketches(rollup)
    reactions = (mix.where("engagement_type = 'reaction'")
                 .select("match_id", F.col("engagement_subtype").alias("reaction_type"), F.col("engagements").alias("count")))
    assert rows_of_spark(reactions) == rows_of_spark(eng.reaction_breakdown(ee))
    shares = mix.groupBy("match_id").agg(F.sum("percentage").alias("all")).collect()
    assert all(r["all"] == pytest.approx(100) for r in shares)
