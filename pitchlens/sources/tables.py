"""Declared schemas of the stored tables and readers for them.

Schemas are declared, never inferred: a reader that infers types would let a
bad file silently change a column's type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

MATCH_EVENTS = (
    "event_id string, match_id string, event_type string, team_id int, player_id string, "
    "game_minute int, metadata string, timestamp timestamp"
)

ENGAGEMENT_EVENTS = (
    "event_id string, match_id string, user_id string, session_id string, engagement_type string, "
    "engagement_subtype string, related_game_event_id string, game_minute int, device_type string, "
    "platform string, country_code string, content string, metadata string, timestamp timestamp"
)

ENGAGEMENT_COLUMNS = [c.strip().split(" ")[0] for c in ENGAGEMENT_EVENTS.split(",")]
MATCH_COLUMNS = [c.strip().split(" ")[0] for c in MATCH_EVENTS.split(",")]

API_EVENTS = (
    "event_id string, timestamp timestamp, endpoint string, method string, status_code int, "
    "response_time_ms bigint, request_size_bytes bigint, response_size_bytes bigint, user_agent string, "
    "ip_address string, user_id string, session_id string, extra map<string,string>"
)

ACTIVE_SESSIONS = (
    "match_id string, user_id string, session_id string, device_type string, platform string, "
    "country_code string, joined_at timestamp, last_heartbeat timestamp, left_at timestamp, "
    "total_watch_time_seconds bigint, engagement_count bigint"
)

SESSION_COLUMNS = [c.strip().split(" ")[0] for c in ACTIVE_SESSIONS.split(",")]

METRIC_SAMPLES = "metric string, labels map<string,string>, ts timestamp, value double"

TOPIC_RECORDS = (
    "topic string, partition int, offset bigint, key binary, value binary, "
    "headers array<struct<key:string,value:binary>>, timestamp timestamp"
)

CONSUMER_COMMITS = (
    "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp"
)

REQUEST_BODIES = "request_id bigint, received_at timestamp, route string, body string"

REQUEST_LOG = "log_id bigint, line string"

ROSTER = "team_id int, number int, name string, position string"

SCHEMAS = {
    "match_events": MATCH_EVENTS,
    "engagement_events": ENGAGEMENT_EVENTS,
    "api_events": API_EVENTS,
    "active_sessions": ACTIVE_SESSIONS,
    "metric_samples": METRIC_SAMPLES,
    "topic_records": TOPIC_RECORDS,
    "consumer_commits": CONSUMER_COMMITS,
    "request_bodies": REQUEST_BODIES,
    "request_log": REQUEST_LOG,
    "roster": ROSTER,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (one Parquet file or folder)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of a stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a stored table with its declared schema.

    The file source watches folders; a table stored as a single file is
    watched through its folder with a file-name filter.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def stream_folder(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of every Parquet file in ``folder`` with the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_topic(spark: SparkSession, source: str, topics: list[str] | None = None,
               kafka_options: dict[str, str] | None = None, max_per_trigger: int | None = None) -> DataFrame:
    """A stream of keyed records ``topic, partition, offset, key, value, headers, timestamp``.

    With ``kafka_options`` (at least ``kafka.bootstrap.servers``) ``source`` is
    the topic pattern read from the earliest offset with headers included;
    the checkpoint then resumes from the last committed offsets. Otherwise
    ``source`` is a folder of Parquet files with the same columns (a bus
    export), read file by file. ``topics`` keeps only those topics.
    """
    if kafka_options:
        reader = (spark.readStream.format("kafka").options(**kafka_options)
                  .option("subscribePattern", source).option("startingOffsets", "earliest")
                  .option("includeHeaders", "true"))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        stream = reader.load().select("topic", "partition", "offset", "key", "value", "headers", "timestamp")
    else:
        stream = stream_folder(spark, source, "topic_records", max_per_trigger)
    if topics:
        from pyspark.sql import functions as F
        stream = stream.where(F.col("topic").isin(*topics))
    return stream


def scan_events(spark: SparkSession, path: str, match_id: str | None = None, user_id: str | None = None,
                session_id: str | None = None, related_game_event_id: str | None = None,
                minutes: tuple[int, int] | None = None, days: tuple[str, str] | None = None,
                table: str = "engagement_events") -> DataFrame:
    """Pruned lookup of stored events by match, user and session, related game event or match minutes.

    Every given key becomes a predicate that Spark pushes into the Parquet
    scan (row groups whose statistics or bloom filters exclude the value are
    skipped); ``days`` filters the ``event_date`` partition column, so whole
    day folders are pruned before any file is opened.
    """
    from pyspark.sql import functions as F
    df = spark.read.parquet(path) if days else read_table_at(spark, path, table)
    conds = []
    if match_id is not None:
        conds.append(F.col("match_id") == match_id)
    if user_id is not None:
        conds.append(F.col("user_id") == user_id)
    if session_id is not None:
        conds.append(F.col("session_id") == session_id)
    if related_game_event_id is not None:
        conds.append(F.col("related_game_event_id") == related_game_event_id)
    if minutes is not None:
        conds.append(F.col("game_minute").between(minutes[0], minutes[1]))
    if days is not None:
        conds.append(F.col("event_date").between(F.lit(days[0]).cast("date"), F.lit(days[1]).cast("date")))
    for c in conds:
        df = df.where(c)
    return df


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Batch read of table ``name`` stored at ``path`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)
