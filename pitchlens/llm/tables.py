"""Helpers for plans that read an intermediate result several times or hold very frequent keys."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlens.session import run_dir


@contextmanager
def few_texts_at_once(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Jobs that run inside hand Python workers ``rows`` rows at a time, so neither side holds many texts in memory."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def working_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then agree on one copy of the rows, whatever executors are
    lost, and Spark knows the table's size when it picks a join. The files stay
    in the shared folder, since the caller's result may still read them.
    """
    path = run_dir(df.sparkSession, name)
    with few_texts_at_once(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_table(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """A working table for the jobs inside; its files are replaced by an empty one afterwards."""
    path = run_dir(df.sparkSession, name)
    with few_texts_at_once(df.sparkSession):
        df.write.parquet(path)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        df.sparkSession.createDataFrame([], df.schema).coalesce(1).write.mode("overwrite").parquet(path)


def count_before(rows: DataFrame, group: str, key: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group with a smaller ``key``.

    ``key`` is a 64-bit hash, so cutting its range into equal slices cuts every
    group evenly, the largest too. Slices are summed first, then rows inside a
    slice; with about sqrt(rows) slices neither step gives one task more than
    that order of rows. Rows with equal keys are taken by ascending ``value``.
    ``rows`` is read more than once and should be a stored table. A null group
    is a group like any other.
    """
    slices = math.isqrt(rows.count()) + 1
    slice_no = F.least(F.floor((F.col(key).cast("double") / F.lit(2.0**64) + 0.5) * slices), F.lit(slices - 1))
    rows = rows.withColumn("_slice", slice_no.cast("long"))
    up_to_here = (Window.unboundedPreceding, -1)
    sums = rows.groupBy(group, "_slice").agg(F.sum(value).alias("_sum"))
    slices_before = Window.partitionBy(group).orderBy("_slice").rowsBetween(*up_to_here)
    starts = sums.select(F.col(group).alias("_group"), F.col("_slice").alias("_at"),
                         F.coalesce(F.sum("_sum").over(slices_before), F.lit(0)).alias("_start"))
    rows_before = Window.partitionBy(group, "_slice").orderBy(key, value).rowsBetween(*up_to_here)
    rows = rows.withColumn("_inside", F.coalesce(F.sum(value).over(rows_before), F.lit(0)))
    return (rows.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_at")))
            .withColumn(name, F.col("_start") + F.col("_inside"))
            .drop("_slice", "_group", "_at", "_start", "_inside"))


def join_frequent(rows: DataFrame, values: DataFrame, key: str, copies: str, share: int = 1000) -> DataFrame:
    """Left-join ``values`` (one row per key, with its number of ``copies`` in ``rows``) to ``rows``.

    Keys that hold more than one ``share``-th of the rows would fill single
    tasks. There are fewer than ``share`` of them, so they are broadcast; all
    other keys are joined by a shuffle.
    """
    total = values.agg(F.sum(copies)).first()[0] or 0
    frequent = F.col(copies) > total / share
    hot = F.broadcast(values.where(frequent))
    return (rows.join(hot, key)
            .unionByName(rows.join(hot.select(key), key, "left_anti")
                         .join(values.where(~frequent), key, "left")))


def small_side(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """Mark a narrow stored table for broadcast if it has at most ``rows`` rows; beyond that Spark shuffles both sides."""
    return F.broadcast(df) if df.count() <= rows else df


def join_decisions(rows: DataFrame, decisions: DataFrame, name: str) -> DataFrame:
    """Join what was decided per ``place`` to the stored rows, which may hold long texts.

    Up to a checked size the narrow decisions are broadcast and the texts stay where they are.
    """
    return rows.join(small_side(working_table(decisions, name)), "place").drop("place")


def without(df: DataFrame, names: set[str]) -> list[Column]:
    """The columns of ``df`` whose names an operator doesn't itself return."""
    return [F.col(f"`{c}`") for c in df.columns if c not in names]
