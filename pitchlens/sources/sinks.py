"""Writing stored tables so that re-runs, replays and restarts never duplicate rows.

Plain Parquet has no transactions, so two idioms are used:

* ``append_new_rows`` appends only rows whose key is not yet stored. The
  check is an anti-join against the stored keys of the same partitions,
  so a replayed batch, a restarted job or a record read twice adds nothing.
  A crash mid-append is healed by the next run, which appends what is
  missing.
* Generations: a derived table is rewritten into a new ``gen=N`` folder and
  only then published by writing a small pointer file. Readers follow the
  greatest pointer, so they see the old generation until the new one is
  complete, and never a mix.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        df = reader.parquet(path)
        df.schema  # resolves the listing, raising when the folder does not exist
        return df
    except AnalysisException:
        return None


def append_new_rows(df: DataFrame, path: str, key: list[str], partition_by: list[str] | None = None,
                    sort_by: list[str] | None = None, bloom_columns: list[str] | None = None) -> None:
    """Append the rows of ``df`` whose ``key`` is not stored at ``path`` yet.

    Rows repeated within ``df`` collapse to one per key first. With
    ``partition_by`` the anti-join also matches on the partition columns, so
    Spark only lists and reads the stored keys of the partitions the new
    rows fall into. Nulls match nulls, in keys and in partitions.
    """
    partition_by = partition_by or []
    spark = df.sparkSession
    rows = df.dropDuplicates(key)
    existing = read_if_exists(spark, path)
    if existing is not None:
        stored = existing.select(*key, *[c for c in partition_by if c not in key])
        match_on = list(dict.fromkeys(key + partition_by))
        if partition_by:
            # Only the partitions the new rows fall into: a semi-join on the
            # partition columns lets dynamic partition pruning skip every other
            # folder (an anti-join alone would read all stored keys). The
            # distinct partition values of one batch are a handful of days.
            touched = F.broadcast(rows.select(*partition_by).distinct())
            # Rows without a partition value lie in a folder of their own.
            undated = reduce(or_, [F.col(c).isNull() for c in partition_by])
            stored = stored.join(touched, partition_by, "left_semi").unionByName(stored.where(undated))
        # Keep only stored keys that the new rows carry. The new rows are the
        # build side here, so a small batch is broadcast and the stored keys
        # are probed in place instead of being shuffled; the anti-join below
        # then works on two small sets.
        wanted = rows.select(*[F.col(c).alias(f"_{c}") for c in match_on])
        stored = stored.join(wanted, reduce(and_, [stored[c].eqNullSafe(wanted[f"_{c}"]) for c in match_on]), "left_semi")
        stored = stored.select(*[F.col(c).alias(f"_{c}") for c in match_on])
        rows = rows.join(stored, reduce(and_, [rows[c].eqNullSafe(stored[f"_{c}"]) for c in match_on]), "left_anti")
    if sort_by:
        rows = rows.sortWithinPartitions(*(partition_by + sort_by))
    writer = rows.write.mode("append")
    for col in bloom_columns or []:
        writer = writer.option(f"parquet.bloom.filter.enabled#{col}", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _pointer_dir(root: str) -> str:
    return f"{root}/_generations"


def current_generation(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """Number of the latest published generation under ``root``, of those ``below`` a number if given (None if none)."""
    try:
        ptr = spark.read.json(_pointer_dir(root))
        if "gen" not in ptr.columns:
            return None
        if below is not None:
            ptr = ptr.where(F.col("gen") < below)
        row = ptr.agg(F.max("gen").alias("g")).collect()[0]
        return None if row.g is None else int(row.g)
    except AnalysisException:
        return None


def generation_path(root: str, gen: int) -> str:
    return f"{root}/gen={gen:012d}"


def publish_generation(df: DataFrame, root: str, gen: int, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as generation ``gen`` under ``root``, then publish it.

    The data folder is complete before its pointer exists; earlier
    generations stay in place until a cleanup removes them.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(generation_path(root, gen))
    spark = df.sparkSession
    (spark.createDataFrame([(True,)], "published boolean").coalesce(1)
     .write.mode("overwrite").json(f"{_pointer_dir(root)}/gen={gen}"))


def single_writer(root: str, handle: Callable[[DataFrame, int], None],
                  state: str = "state") -> Callable[[DataFrame, int], None]:
    """A batch handler that refuses state under ``root`` that another streaming query has built.

    Batch numbers start again with a new checkpoint, so its batches would be
    taken for replays of old ones, or counted twice. The id of the query that
    owns the state lies beside it; it stays the same as long as the checkpoint does.
    ``state`` tells apart several states under one root.
    """
    checked = []

    def guarded(batch: DataFrame, batch_id: int) -> None:
        if not checked:
            spark = batch.sparkSession
            query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            owner = read_if_exists(spark, f"{root}/_owner-{state}", "query string")
            owners = [] if owner is None else [r.query for r in owner.collect()]
            if not owners:
                spark.createDataFrame([(query,)], "query string").coalesce(1).write.mode("overwrite").parquet(f"{root}/_owner-{state}")
            elif query not in owners:
                raise ValueError(f"{root} holds the state of another checkpoint; use that checkpoint or a new state folder")
            checked.append(query)
        handle(batch, batch_id)

    return guarded


def read_current(spark: SparkSession, root: str, schema: str | None = None, below: int | None = None) -> DataFrame | None:
    """The latest published generation under ``root``, or the latest ``below`` a number (None before the first)."""
    gen = current_generation(spark, root, below)
    if gen is None:
        return None
    return read_if_exists(spark, generation_path(root, gen), schema)


def write_match_events(df: DataFrame, path: str, key: list[str]) -> None:
    """Append stored match events, partitioned by UTC day and sorted by match and time.

    Sorting inside each file keeps row-group statistics tight on
    ``match_id``, so a lookup of one match skips most row groups.
    """
    append_new_rows(df, path, key, partition_by=["event_date"], sort_by=["match_id", "timestamp"],
                    bloom_columns=["event_id"])


def write_engagements(df: DataFrame, path: str, key: list[str]) -> None:
    """Append stored engagements, partitioned by UTC day and sorted by match, type and time.

    Bloom filters on the id columns let lookups by user, session or related
    game event skip row groups that cannot hold the value.
    """
    append_new_rows(df, path, key, partition_by=["event_date"],
                    sort_by=["match_id", "engagement_type", "timestamp"],
                    bloom_columns=["event_id", "user_id", "session_id", "related_game_event_id"])
