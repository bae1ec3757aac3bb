"""Find documents whose texts are equal up to white space, by sorting them so that equal texts are neighbours.

The sort key is the first 24 bytes of the normalised text, then its SHA-256:
texts with the same beginning are in order of their hash, which keeps long texts
out of the splitters. Sampled splitters range-partition the rows by this key,
each partition is sorted with spilling to disk, and a pass over the sorted rows
compares every text in full with its neighbour. The document id is the last
part of the sort key, so a group with very many copies spreads over several
partitions; the pieces of such a group are joined afterwards at the partition
borders, of which there are at most two per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.llm.tables import working_table

#: White space that isn't a single space already; replacing it by one space normalises a text.
EXTRA_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

RUNS = "doc_id long, text_sha256 string, run long, place long, first boolean, last boolean"


def mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal texts in one sorted partition and flag the partition's first and last row.

    Memory: one batch of rows and the text before it.
    """
    run, place, previous = TaskContext.get().partitionId() << 32, -1, None
    names = ["doc_id", "text_sha256", "run", "place", "first", "last"]
    held = None
    for batch in batches:
        runs, places = [], []
        for content in batch.column("content").to_pylist():
            if previous is None or content == previous:
                place += 1
            else:
                run, place = run + 1, 0
            previous = content
            runs.append(run)
            places.append(place)
        if not runs:
            continue
        if held:
            yield pa.RecordBatch.from_arrays(held, names)
        first = [held is None] + [False] * (len(runs) - 1)
        held = [batch.column("doc_id"), batch.column("text_sha256"), pa.array(runs, pa.int64()),
                pa.array(places, pa.int64()), pa.array(first), pa.array([False] * len(runs))]
    if held:
        held[-1] = pa.array([False] * (len(held[0]) - 1) + [True])
        yield pa.RecordBatch.from_arrays(held, names)


def exact_copies(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Needs ``doc_id`` and ``text``; other columns are ignored. ``keep_id`` is
    the smallest id among the rows with the same normalised text, and exactly
    one row of each group is kept, also when ids repeat. A null text counts as
    empty. Null ids come last; a group with no other ids has a null ``keep_id``.
    ``text_sha256`` is the hexadecimal digest of the normalised text in UTF-8.
    """
    content = F.regexp_replace(F.coalesce("text", F.lit("")), EXTRA_SPACE, " ").cast("binary")
    ordered = (documents.select("doc_id", content.alias("content"))
               .select("doc_id", "content", F.substring("content", 1, 24).alias("lead"),
                       F.sha2("content", 256).alias("text_sha256"))
               .repartitionByRange("lead", "text_sha256", F.col("doc_id").asc_nulls_last())
               .sortWithinPartitions("lead", "text_sha256", "content", F.col("doc_id").asc_nulls_last()))
    runs = working_table(ordered.select("doc_id", "text_sha256", "content").mapInArrow(mark_runs, RUNS), "exact-copies")

    # Runs at partition borders, in sort order: one that starts its partition with the text that ended the one before
    # belongs to the same group.
    border = (runs.where(F.col("first") | F.col("last")).groupBy("run")
              .agg(F.max("first").alias("first"), F.max("text_sha256").alias("digest")))
    in_order = Window.orderBy("run")
    starts_group = ~(F.col("first") & F.col("digest").eqNullSafe(F.lag("digest").over(in_order)))
    border = border.select("run", F.when(starts_group, F.col("run")).alias("head"))
    border = border.select("run", F.last("head", ignorenulls=True).over(in_order).alias("head"))
    pieces = (runs.join(F.broadcast(border), "run").groupBy("head", "run")
              .agg(F.count("*").alias("rows"), F.min("doc_id").alias("smallest")))
    groups = pieces.groupBy("head").agg(F.sum("rows").alias("rows"), F.min("smallest").alias("smallest"))
    border = border.join(groups, "head")

    piece = Window.partitionBy("run")
    inside = runs.select("*", F.count("*").over(piece).alias("count"), F.min("doc_id").over(piece).alias("least"))
    at_border = F.col("head").isNotNull()
    return inside.join(F.broadcast(border), "run", "left").select(
        "doc_id",
        F.when(at_border, F.col("smallest")).otherwise(F.col("least")).alias("keep_id"),
        F.when(at_border, F.col("rows")).otherwise(F.col("count")).alias("group_size"),
        ((F.col("place") == 0) & (~at_border | (F.col("head") == F.col("run")))).alias("kept"),
        "text_sha256")
