"""Retention and the other upkeep of stored tables: which rows stay, which files change, and what the scan reads."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pitchlens import jobs
from pitchlens.operators import upkeep as up
from pitchlens.operators.retention import is_expired
from pitchlens.sources.versioned import VersionedTable
from tests.compare import assert_same, duck, rows_of_spark

AS_OF = "2026-04-05 00:00:00"
SCHEMA = "id int, user_id string, timestamp timestamp"


@pytest.fixture()
def stored(spark, scratch_dir):
    """A made-up table: one expired day, one that expires in part, and one live day, loaded twice."""
    rows = [(0, "a", "2026-01-05 00:00:00"), (1, "a", "2026-01-05 00:00:01"), (2, "b", "2026-01-05 23:59:59"),
            (3, "b", "2025-12-31 12:00:00"), (4, "c", "2026-04-01 08:00:00"), (5, "a2", "2026-04-01 09:00:00"), (6, None, "2026-04-01 09:00:00")]
    events = (spark.createDataFrame(rows, "id int, user_id string, at string")
              .select("id", "user_id", F.to_timestamp("at").alias("timestamp"), F.substring("at", 1, 10).alias("day")))
    table = VersionedTable(spark, scratch_dir, SCHEMA, "day")
    for part in (events.where("id % 2 = 0"), events.where("id % 2 = 1")):
        table.append(part.repartition(3))
    return table


def ids(table) -> list[int]:
    return sorted(r.id for r in table.read().collect())


def test_rows_expire_exactly_at_their_age(stored):
    before = stored.folders()
    report = up.expire_rows(stored, "events", "timestamp", 90, AS_OF).collect()
    assert [tuple(r) for r in report] == [("events", 5, 2)]
    assert ids(stored) == [1, 2, 4, 5, 6]
    live = {f for f in before if f[0] == "2026-04-01"}
    assert live < stored.folders() and len(live) == 2 and "2025-12-31" not in {value for value, _ in stored.folders()}
    after = stored.folders()
    assert [tuple(r) for r in up.expire_rows(stored, "events", "timestamp", 90, AS_OF).collect()] == [("events", 5, 0)]
    assert stored.folders() == after


def test_compaction_keeps_rows_in_few_files(stored):
    was = stored.read()
    rows = rows_of_spark(was.where("day <> '2025-12-31'"))
    report = up.compact_table(stored, "events", "timestamp", 90, AS_OF, ["id"])
    assert sorted(tuple(r)[1:] for r in report.collect()) == [
        ("2025-12-31", 1, True, 0), ("2026-01-05", 3, False, 3), ("2026-04-01", 3, False, 3)]
    assert rows_of_spark(stored.read()) == rows
    assert {r.value: r.files for r in stored.files().collect()} == {"2026-01-05": 1, "2026-04-01": 1}
    assert rows_of_spark(was.where("day <> '2025-12-31'")) == rows  # a reader that started before still finds its files
    after = stored.folders()
    up.compact_table(stored, "events", "timestamp", 90, AS_OF, ["id"])
    assert stored.folders() == after


def test_large_partitions_get_several_files(spark, scratch_dir):
    rows = spark.range(20_000).select(F.col("id").cast("int").alias("id"), F.sha2(F.col("id").cast("string"), 256).alias("user_id"),
                                      F.timestamp_seconds("id").alias("timestamp"), F.lit("d").alias("day"))
    table = VersionedTable(spark, scratch_dir, SCHEMA, "day")
    table.append(rows.repartition(12))
    assert up.merge_small_files(table, ["id"], file_bytes=200_000) == ["d"]
    done = table.files().first()
    assert done.rows == 20_000 and 2 <= done.files < 12 and done.bytes / done.files >= 200_000
    assert up.merge_small_files(table, ["id"], file_bytes=200_000) == []


def test_erased_users_are_in_no_file(spark, stored, scratch_dir):
    untouched = {f for f in stored.folders() if f[0] == "2026-04-01"}
    report = up.erase_users({"events": stored}, ["a", "A"])
    assert sorted(map(tuple, report.collect())) == [("events", "A", 0, 5), ("events", "a", 2, 5)]
    assert ids(stored) == [2, 3, 4, 5, 6] and untouched < stored.folders()
    files = [os.path.join(folder, name) for folder, _, names in os.walk(f"{scratch_dir}/data") for name in names if name.endswith(".parquet")]
    assert not [f for f in files if spark.read.parquet(f).where("user_id = 'a'").count()]
    assert {r.erased for r in up.erase_users({"events": stored}, ["a", "A"]).collect()} == {0}


def test_files_of_other_jobs_are_left(spark, stored, scratch_dir):
    was = stored.folders()
    later = VersionedTable(spark, scratch_dir, SCHEMA, "day")
    later.replace(None, ["2026-01-05"])
    left = later.clear_replaced(was)
    assert len(left) == 2 and all("day=2026-01-05" in path and os.path.isdir(path) for path in left)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(jobs.compact_event_tables, up.COMPACT_EVENT_TABLES_SQL), (jobs.erase_viewers, up.ERASE_VIEWERS_SQL)])
def test_upkeep_against_reference_sql(spark, data_dir, folder, job, sql):
    tables = f"{data_dir}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)


def test_age_filter_reaches_the_scan(spark, scratch_dir):
    spark.range(3).select(F.timestamp_seconds("id").alias("timestamp")).write.parquet(f"{scratch_dir}/rows")
    kept = spark.read.parquet(f"{scratch_dir}/rows").where(~is_expired("timestamp", 30, "2026-04-05 00:00:00"))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(timestamp" in plan


def test_larger_tables_are_loaded_in_more_parts(spark, sf_dir, scratch_dir):
    table = jobs._stored_by_day(spark, sf_dir, scratch_dir, "match_events", load_rows=20)
    rows = jobs.read_table(spark, sf_dir, "match_events").count()
    sizes = table.read().groupBy(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)).count().collect()
    assert rows > 8 * 20 and max(r["count"] for r in sizes) <= 20 + 8


def test_partitions_merged_into_one_file_are_not_shuffled(spark, scratch_dir):
    rows = spark.range(4000).select(F.col("id").cast("int").alias("id"), F.lit("a").alias("user_id"),
                                    F.timestamp_seconds("id").alias("timestamp"), (F.col("id") % 40).cast("string").alias("day"))
    table = VersionedTable(spark, scratch_dir, SCHEMA, "day")
    table.append(rows.repartition(3))
    replace = table.replace

    def check(merged, values):
        assert len(values) == 40 and merged.rdd.getNumPartitions() == 40
        assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()
        replace(merged, values)

    table.replace = check
    assert len(up.merge_small_files(table, ["id"])) == 40
    assert {(r.rows, r.files) for r in table.files().collect()} == {(100, 1)}
