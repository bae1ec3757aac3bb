"""Spreading CPU-heavy per-row work (JSON decoding, validation) over every core."""

from __future__ import annotations

from pyspark.sql import DataFrame


def decode_partitions(df: DataFrame) -> int:
    """Partitions for CPU-bound decoding of ``df``.

    At least one per core of the cluster, and at least as many as the input
    has splits: file splits are bounded in size (``maxPartitionBytes``), so a
    large input keeps partitions of about one split each, while a small one
    still uses every core.
    """
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions())


def spread_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` into ``decode_partitions(df)`` partitions.

    A following aggregation or de-duplication on the same keys reuses this
    partitioning (no second shuffle). The explicit count keeps adaptive
    execution from merging a small but CPU-heavy input into a single task;
    keys that name one record each cannot be skewed.
    """
    return df.repartition(decode_partitions(df), *keys)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cores when it arrives in fewer partitions than cores.

    Inputs that already come in many splits (the usual case for large tables)
    are left as they are, so no shuffle is added where none is needed.
    """
    n = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= n:
        return df
    return df.repartition(n)
