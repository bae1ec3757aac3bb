"""Topics kept as files: keyed records with gapless offsets, in the form that the loaders stream.

A topic lies in a folder of its own. To send records to a message bus instead,
write their key, value and headers with Spark's Kafka sink; it numbers them itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlens.sources.sinks import read_if_exists
from pitchlens.sources.tables import TOPIC_RECORDS

_FIELDS = ["topic", "partition", "offset", "key", "value", "headers", "timestamp"]


def write_to_topic(records: DataFrame, root: str, topic: str, partitions: int = 3) -> None:
    """Add published records (``key``, ``value``, ``headers``, ``record_time``) to a topic under ``root``.

    Records with equal keys share a partition, where they keep the order of
    their times. Offsets go on from the partition's last one without gaps. They
    are numbered in parallel: the records are sorted into slices by
    partition and time, every slice is counted, and a record's offset is
    the sum of the slices before its own plus its place there. One job at a time
    may write to a topic.
    """
    spark = records.sparkSession
    stored = read_if_exists(spark, f"{root}/{topic}", TOPIC_RECORDS)
    ends = {} if stored is None else {r[0]: r[1] for r in stored.groupBy("partition").agg(F.max("offset") + 1).collect()}
    load = 0 if stored is None else sum(ends.values())
    sorted_path = f"{root}/_sorted/{topic}/{load}"
    order = ["partition", "record_time", F.xxhash64("key", "value")]
    (records.select(F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"), "key", "value", "headers", "record_time")
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("place", F.monotonically_increasing_id()).write.mode("overwrite").parquet(sorted_path))
    rows = spark.read.parquet(sorted_path)

    # A place is the number of its slice, shifted by 33 bits, and the row's number inside.
    slice_no = F.shiftright("place", 33).alias("slice")
    before = Window.partitionBy("partition").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (rows.groupBy("partition", slice_no).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
              .select("partition", "slice", "first", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("earlier")))
    end = F.coalesce(F.try_element_at(F.create_map(*(F.lit(x) for p, n in (ends or {0: 0}).items() for x in (p, n))), F.col("partition")),
                     F.lit(0))
    (rows.withColumn("slice", slice_no).join(F.broadcast(slices), ["partition", "slice"])
     .select(F.lit(topic).alias("topic"), "partition", (end + F.col("earlier") + F.col("place") - F.col("first")).cast("bigint").alias("offset"),
             "key", "value", "headers", F.col("record_time").alias("timestamp"))
     .write.mode("append").parquet(f"{root}/{topic}"))


def read_topics(spark: SparkSession, root: str) -> DataFrame:
    """The records of all topics under ``root``."""
    return spark.read.schema(TOPIC_RECORDS).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(root)
