"""Incrementally maintained rollups with exact, mergeable partial state.

Each micro-batch writes its partials under ``<rollup>/batches/batch_id=N``
(overwritten when batch N is replayed, so a replay changes nothing). A
partial keeps one row per (bucket, user) with a count, a user set in long
form: merging adds counts per (bucket, user) and then counts users, so the
merged ``unique_users`` is the exact distinct count, never a sum of
per-batch counts, and no bucket's user set is ever gathered into one row.
Late rows simply land in their own, old bucket.

Compaction folds the batch partials into a generation that records the
last batch it covers; readers take that generation plus the batches after
it, so a bucket is never counted twice while a fold is in progress.

The sketch rollup keeps one row per bucket whatever the number of users: a
count and a sketch of its users. Views that accept estimated user counts
read it instead of the engagement table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchlens.operators import engagement as en
from pitchlens.operators import traffic as tr
from pitchlens.sources.sinks import current_generation, generation_path, publish_generation, single_writer, read_if_exists

PER_MINUTE = "engagement_per_minute"
BY_TYPE = "engagement_by_type"
BY_DEVICE = "engagement_by_device"
API_HOURLY = "api_events_hourly"
SKETCHES = "engagement_sketches"

KEYS = {
    PER_MINUTE: ["match_id", "game_minute", "engagement_type", "window_start"],
    BY_TYPE: ["match_id", "engagement_type", "engagement_subtype", "hour"],
    BY_DEVICE: ["match_id", "device_type", "platform", "hour"],
    API_HOURLY: ["hour", "endpoint", "method", "response_time_ms"],
    SKETCHES: ["match_id", "game_minute", "engagement_type", "engagement_subtype"],
}
COUNT_NAMES = {PER_MINUTE: "engagement_count", BY_TYPE: "total_count", BY_DEVICE: "engagement_count"}


ENGAGEMENT_ROLLUPS = (PER_MINUTE, BY_TYPE, BY_DEVICE)
# Every bucket column of the three engagement rollups, in storage order.
BUCKET_COLUMNS = ["match_id", "game_minute", "engagement_type", "window_start", "engagement_subtype", "hour",
                  "device_type", "platform"]
ENGAGEMENT_PARTIALS_SCHEMA = (
    "match_id string, game_minute int, engagement_type string, window_start timestamp, engagement_subtype string, "
    "hour timestamp, device_type string, platform string, user_id string, n bigint")


def engagement_partials_frame(ee: DataFrame) -> DataFrame:
    """Partial state of all three engagement rollups from one scan, tagged by ``rollup``.

    One grouping-sets aggregate computes the (bucket, user) counts of every
    rollup: the rows are expanded and combined map-side, then shuffled once.
    Columns that are not part of a rollup's bucket are null in its rows.
    """
    df = ee.select(*[c for c in BUCKET_COLUMNS if c not in ("window_start", "hour")], "user_id",
                   F.date_trunc("minute", "timestamp").alias("window_start"),
                   F.date_trunc("hour", "timestamp").alias("hour"))
    cols = BUCKET_COLUMNS + ["user_id"]
    sets = [KEYS[name] + ["user_id"] for name in ENGAGEMENT_ROLLUPS]
    grouped = df.groupingSets(sets, *cols).agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid"))
    rollup = None
    for name, kept in zip(ENGAGEMENT_ROLLUPS, sets):
        # grouping_id sets a bit for each column left out of the set, most significant first
        gid = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in kept)
        cond = F.col("_gid") == gid
        rollup = F.when(cond, F.lit(name)) if rollup is None else rollup.when(cond, F.lit(name))
    return grouped.select(*cols, "n", rollup.alias("rollup"))


def engagement_partials(ee: DataFrame) -> dict[str, DataFrame]:
    """Partial state of each engagement rollup for a set of rows (one frame per rollup)."""
    frame = engagement_partials_frame(ee)
    return {name: frame.where(F.col("rollup") == name).select(*KEYS[name], "user_id", "n")
            for name in ENGAGEMENT_ROLLUPS}


def merge_engagement_partials(partials: DataFrame, name: str) -> DataFrame:
    """Fold partials of any number of batches into the rollup rows."""
    key = KEYS[name]
    per_user = partials.groupBy(*key, "user_id").agg(F.sum("n").alias("n"))
    return per_user.groupBy(*key).agg(F.sum("n").cast("bigint").alias(COUNT_NAMES[name]),
                                      F.count("user_id").alias("unique_users"))


def _batches(root: str, name: str) -> str:
    if name in ENGAGEMENT_ROLLUPS:
        return f"{root}/engagement_partials"
    return f"{root}/{name}/batches"


def _compacted(root: str, name: str) -> str:
    return f"{root}/{name}/compacted"


def write_engagement_batch(ee: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's partials of all engagement rollups (a replay overwrites the same folder)."""
    (engagement_partials_frame(ee).write.mode("overwrite").partitionBy("rollup")
     .parquet(f"{_batches(root, PER_MINUTE)}/batch_id={batch_id}"))


def write_batch_partials(partials: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Write one batch's partials of a single rollup (a replay overwrites the same folder)."""
    if name in ENGAGEMENT_ROLLUPS:
        partials.write.mode("overwrite").parquet(f"{_batches(root, name)}/batch_id={batch_id}/rollup={name}")
    else:
        partials.write.mode("overwrite").parquet(f"{_batches(root, name)}/batch_id={batch_id}")


def _read_batches(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Per-batch partials of one rollup, with their ``batch_id``."""
    if name in ENGAGEMENT_ROLLUPS:
        found = read_if_exists(spark, _batches(root, name),
                               ENGAGEMENT_PARTIALS_SCHEMA + ", batch_id int, rollup string")
        if found is None:
            return None
        return found.where(F.col("rollup") == name).select(*KEYS[name], "user_id", "n", "batch_id")
    return read_if_exists(spark, _batches(root, name))


def read_partials(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """All partial state of a rollup: the compacted generation plus later batches."""
    hwm = current_generation(spark, _compacted(root, name))
    parts = []
    if hwm is not None:
        parts.append(spark.read.parquet(generation_path(_compacted(root, name), hwm)))
    batches = _read_batches(spark, root, name)
    if batches is not None:
        later = batches if hwm is None else batches.where(F.col("batch_id") > hwm)
        parts.append(later.drop("batch_id"))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_rollup(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The merged rollup as readers see it."""
    partials = read_partials(spark, root, name)
    if partials is None:
        return None
    if name == API_HOURLY:
        return tr.merge_api_hourly(partials)
    if name == SKETCHES:
        return _fold(partials, name)
    return merge_engagement_partials(partials, name)


def _fold(partials: DataFrame, name: str) -> DataFrame:
    """Merge partial rows that share a key, keeping the partial schema."""
    key = KEYS[name]
    if name == API_HOURLY:
        return partials.groupBy(*key).agg(F.sum("n").alias("n"), F.sum("errors").alias("errors"),
                                          F.sum("req_bytes").alias("req_bytes"),
                                          F.sum("resp_bytes").alias("resp_bytes"))
    if name == SKETCHES:
        return partials.groupBy(*key).agg(F.sum("engagement_count").alias("engagement_count"),
                                          F.hll_union_agg("users_sketch").alias("users_sketch"))
    return partials.groupBy(*key, "user_id").agg(F.sum("n").alias("n"))


def compact(spark: SparkSession, root: str, name: str) -> int | None:
    """Fold a rollup's partials into a new generation and publish it.

    The generation is numbered by the last batch it covers. Until its
    pointer is written, readers keep using the previous generation and the
    batches after it; afterwards, the new generation and the batches after
    it. Either way each batch is counted exactly once, and the previous
    generation stays on disk until the switch.
    """
    compacted = _compacted(root, name)
    hwm = current_generation(spark, compacted)
    batches = _read_batches(spark, root, name)
    if batches is None:
        return hwm
    newest = batches.agg(F.max("batch_id")).collect()[0][0]
    if newest is None or (hwm is not None and newest <= hwm):
        return hwm
    window = batches.where(F.col("batch_id") <= newest)
    parts = window if hwm is None else window.where(F.col("batch_id") > hwm)
    parts = parts.drop("batch_id")
    if hwm is not None:
        parts = spark.read.parquet(generation_path(compacted, hwm)).unionByName(parts)
    publish_generation(_fold(parts, name), compacted, int(newest))
    return int(newest)


def maintain_engagement_rollups(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the per-minute, by-type and by-device rollups current from an engagement stream."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_engagement_batch(batch, root, batch_id)

    writer = stream.writeStream.foreachBatch(single_writer(root, handle, "engagement")).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="200 milliseconds")
    return writer.start()


def maintain_api_rollup(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the hourly API rollup current from an API-event stream."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partials(tr.api_hourly_partials(batch), root, API_HOURLY, batch_id)

    writer = stream.writeStream.foreachBatch(single_writer(root, handle, "api")).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def maintain_sketch_rollup(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep counts and user sketches per match minute, type and subtype current from an engagement stream."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partials(en.engagement_sketches(batch, KEYS[SKETCHES]), root, SKETCHES, batch_id)

    writer = stream.writeStream.foreachBatch(single_writer(root, handle, "sketches")).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()
