"""Counters and histograms that the running loaders report, one small table per batch.

A batch's figures lie in a folder with its number, so a batch that is replayed
replaces its own, and records that an earlier batch held count nothing. Totals
are sums over all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.sources.records import RECORD_KEY
from pitchlens.sources.sinks import read_if_exists
from pitchlens.streaming.offsets import take_unread

MESSAGE_BYTES = [100, 500, 1000, 5000, 10000, 50000, 100000]
INSERTED_ROWS = [1, 10, 50, 100, 500, 1000, 5000, 10000]
FIGURES = "metric string, topic string, label string, value bigint"


def _histogram(rows: DataFrame, key: str, size: str, metric: str, bounds: list[int]) -> DataFrame:
    """Cumulative buckets, sum and count of ``size`` per ``key``, one row each."""
    figures = [(f"{metric}_bucket", str(b), F.count_if(F.col(size) <= b)) for b in bounds]
    figures += [(f"{metric}_bucket", "+Inf", F.count("*")), (f"{metric}_sum", "", F.sum(size)), (f"{metric}_count", "", F.count("*"))]
    cells = F.array(*(F.struct(F.lit(m).alias("metric"), F.lit(label).alias("label"), F.col(f"_{n}").alias("value"))
                      for n, (m, label, _) in enumerate(figures)))
    return (rows.groupBy(key).agg(*(value.cast("bigint").alias(f"_{n}") for n, (*_, value) in enumerate(figures)))
            .select(F.col(key).alias("topic"), F.inline(cells)).select("metric", "topic", "label", "value"))


def report_batch(batch: DataFrame, outcomes: DataFrame, root: str, batch_id: int, topic: str, table: str | None = None) -> None:
    """Store the figures of one batch of a topic.

    ``outcomes`` names the ``metric`` and ``label`` that each record counts for. With ``table``, the rows
    that the batch added to it go into a histogram too: its records with the label ``success``.
    """
    fresh = take_unread(batch.where(F.col("topic") == topic), f"{root}/{topic}", batch_id).persist()
    sizes = fresh.select("topic", F.coalesce(F.octet_length("value"), F.lit(0)).alias("bytes"))
    counted = outcomes.join(fresh.select(*RECORD_KEY), RECORD_KEY, "left_semi").groupBy("metric", "topic", "label").agg(F.count("*").alias("value"))
    counted = counted.persist()
    figures = counted.unionByName(_histogram(sizes, "topic", "bytes", "message_size_bytes", MESSAGE_BYTES))
    if table:
        inserted = counted.where("label = 'success'").select(F.lit(table).alias("table"), F.col("value").alias("rows"))
        figures = figures.unionByName(_histogram(inserted, "table", "rows", "insert_batch_size", INSERTED_ROWS))
    figures.coalesce(1).write.mode("overwrite").parquet(f"{root}/figures/source={topic}/batch_id={batch_id}")
    counted.unpersist()
    fresh.unpersist()


def loader_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The totals of all figures so far; ``topic`` holds the table's name for rows per insert."""
    figures = read_if_exists(spark, f"{root}/figures", f"{FIGURES}, source string, batch_id bigint")
    if figures is None:
        return spark.createDataFrame([], FIGURES)
    return figures.groupBy("metric", "topic", "label").agg(F.sum("value").alias("value"))
