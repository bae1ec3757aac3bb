"""Upkeep of stored tables: merge small files, let old rows go, and erase viewers on request.

Each job finds the partitions that it has to change, rewrites those in one
Spark job and swaps them in (see ``sources.versioned``). The others keep their
files, so the cost follows what changes and not the size of the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.operators.retention import is_expired
from pitchlens.sources.versioned import NO_VALUE, VersionedTable

#: Merged files have at least this many bytes, unless the partition has fewer.
FILE_BYTES = 128 << 20


def _value(table: VersionedTable):
    return F.coalesce(F.col(table.partition), F.lit(NO_VALUE))


def merge_small_files(table: VersionedTable, sort_by: list[str], file_bytes: int = FILE_BYTES) -> list[str]:
    """Rewrite the partitions that lie in more files than their size needs; returns them.

    A task writes one file. Where a partition needs only one, the task reads the
    small files themselves; else the rows are dealt evenly over the new files. They are
    sorted inside each, so lookups skip most of a file. Estimates leave a quarter for
    better compression.
    """
    wanted = F.greatest(F.floor(F.col("bytes") / (file_bytes * 1.25)), F.lit(1)).cast("int")
    crowded = table.files().withColumn("wanted", wanted).where("files > wanted").select("value", "wanted").collect()
    if crowded:
        values = [r.value for r in crowded]
        rows = table.read(values)

        def merged(value: str, files: int) -> DataFrame:
            own = rows.where(_value(table) == value)
            return own.coalesce(1) if files == 1 else own.repartition(files, *sort_by)

        # Else Spark takes single-task parts for rows that belong together and gives all partitions to one task.
        conf, setting = table.spark.conf, "spark.sql.unionOutputPartitioning"
        was = conf.get(setting, None)
        conf.set(setting, "false")
        try:
            table.replace(reduce(DataFrame.unionByName, [merged(*r) for r in crowded])
                          .sortWithinPartitions(table.partition, *sort_by), values)
        finally:
            conf.unset(setting) if was is None else conf.set(setting, was)
    return [r.value for r in crowded]


def partition_ages(table: VersionedTable, time: str, days: int, as_of: str) -> DataFrame:
    """Rows and expired rows of every partition."""
    return table.read().groupBy(_value(table).alias("value")).agg(
        F.count("*").alias("rows"), F.count_if(is_expired(time, days, as_of)).alias("expired"))


def compact_table(table: VersionedTable, name: str, time: str, days: int, as_of: str, sort_by: list[str],
                  file_bytes: int = FILE_BYTES) -> DataFrame:
    """Drop the partitions whose rows have all expired and merge the files of the others.

    Returns a row per partition that held rows: ``table_name``,
    ``partition_value``, ``rows_before``, ``dropped`` and ``rows_after``, the
    last one counted anew. Expired rows in other partitions stay.
    """
    spark = table.spark
    ages = partition_ages(table, time, days, as_of).collect()
    gone = [r.value for r in ages if r.rows == r.expired]
    if gone:
        table.replace(None, gone)
    merge_small_files(table, sort_by, file_bytes)
    before = spark.createDataFrame([(r.value, r.rows, r.rows == r.expired) for r in ages],
                                   "partition_value string, rows_before bigint, dropped boolean")
    after = table.files().select(F.col("value").alias("partition_value"), F.col("rows").alias("rows_after"))
    return (before.join(after, "partition_value", "left")
            .select(F.lit(name).alias("table_name"), "partition_value", "rows_before", "dropped",
                    F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after")))


def expire_rows(table: VersionedTable, name: str, time: str, days: int, as_of: str) -> DataFrame:
    """Remove the expired rows: whole partitions where all are, a rewrite of those where some are.

    Returns ``table_name`` with the rows ``kept`` and ``dropped``.
    """
    ages = partition_ages(table, time, days, as_of).where("expired > 0").collect()
    mixed = [r.value for r in ages if r.rows > r.expired]
    if ages:
        table.replace(table.read(mixed).where(~is_expired(time, days, as_of)) if mixed else None, [r.value for r in ages])
    dropped = sum(r.expired for r in ages)
    return table.read().agg(F.count("*").alias("kept")).select(F.lit(name).alias("table_name"), "kept",
                                                               F.lit(dropped).cast("bigint").alias("dropped"))


def erase_users(tables: dict[str, VersionedTable], users: list[str]) -> DataFrame:
    """Erase all rows of some users from every table and certify it.

    Only partitions with such rows are rewritten, and their old files emptied
    as far as ``clear_replaced`` may. Returns a row per table and user:
    ``erased`` rows of that user, and the rows ``kept`` in the table.
    """
    reports = []
    for name, table in tables.items():
        spark, was = table.spark, table.folders()
        theirs = F.col("user_id").isin(users)
        found = (table.read().where(theirs).groupBy(_value(table).alias("value"), "user_id").agg(F.count("*").alias("rows")).collect())
        values = sorted({r.value for r in found})
        if values:
            table.replace(table.read(values).where(~F.coalesce(theirs, F.lit(False))), values)
            table.clear_replaced(was)
        erased = spark.createDataFrame([(name, user, sum(r.rows for r in found if r.user_id == user)) for user in users],
                                       "table_name string, user_id string, erased bigint")
        kept = table.read().agg(F.count("*").alias("kept")).withColumn("table_name", F.lit(name))
        reports.append(erased.join(F.broadcast(kept), "table_name").select("table_name", "user_id", "erased", "kept"))
    return reduce(DataFrame.unionByName, reports)


COMPACT_EVENT_TABLES_SQL = """
WITH p AS (
  SELECT 'match_events' AS table_name, strftime(timestamp AT TIME ZONE 'UTC', '%Y-%m-%d') AS partition_value,
         timestamp + INTERVAL 90 DAY <= TIMESTAMPTZ '2026-04-05 00:00:00+00' AS expired FROM match_events
  UNION ALL
  SELECT 'engagement_events', strftime(timestamp AT TIME ZONE 'UTC', '%Y-%m-%d'),
         timestamp + INTERVAL 30 DAY <= TIMESTAMPTZ '2026-04-05 00:00:00+00' FROM engagement_events
  UNION ALL
  SELECT 'api_events', strftime(timestamp AT TIME ZONE 'UTC', '%Y-%m'),
         timestamp + INTERVAL 90 DAY <= TIMESTAMPTZ '2026-04-05 00:00:00+00' FROM api_events)
SELECT table_name, partition_value, count(*) AS rows_before, bool_and(expired) AS dropped,
       CASE WHEN bool_and(expired) THEN 0 ELSE count(*) END AS rows_after
FROM p GROUP BY 1, 2
"""

ERASE_VIEWERS_SQL = """
WITH r AS (SELECT 'engagement_events' AS table_name, user_id FROM engagement_events
           UNION ALL SELECT 'active_sessions', user_id FROM active_sessions
           UNION ALL SELECT 'api_events', user_id FROM api_events),
k AS (SELECT table_name, count(*) FILTER (user_id NOT IN ('user-12', 'user-24', 'user-179')) AS kept FROM r GROUP BY 1)
SELECT k.table_name, u.user_id, count(r.user_id) AS erased, any_value(k.kept) AS kept
FROM k CROSS JOIN (VALUES ('user-12'), ('user-24'), ('user-179')) u(user_id)
LEFT JOIN r ON r.table_name = k.table_name AND r.user_id = u.user_id
GROUP BY 1, 2
"""
