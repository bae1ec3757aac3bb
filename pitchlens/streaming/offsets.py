"""Which records of a topic a job has handled, so that one read again in a later batch counts once.

Offsets that are handled form spans. A log read in order leaves one span per
partition, so this state stays tiny; records that arrive in any other order
leave gaps, which close when the missing ones come. Offsets are compared
within blocks, so a long log is not one task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitchlens.sources.records import RECORD_KEY
from pitchlens.sources.sinks import publish_generation, read_current

SPANS = "topic string, partition int, first bigint, last bigint"
#: Offsets in a block.
BLOCK = 100_000


def _up_to(last: int, *order: str) -> WindowSpec:
    return Window.partitionBy("topic", "partition", "block").orderBy("first", *order).rowsBetween(Window.unboundedPreceding, last)


def _with_spans(records: DataFrame, spans: DataFrame | None) -> DataFrame:
    """The records' offsets and the spans, which are cut where a block ends."""
    marks = records.select("topic", "partition", F.col("offset").alias("first"), F.col("offset").alias("last"),
                           F.lit(True).alias("new"), F.expr(f"offset div {BLOCK}").alias("block")).distinct()
    if spans is None:
        return marks
    start = F.col("block") * BLOCK
    cut = spans.withColumn("block", F.explode(F.expr(f"sequence(first div {BLOCK}, last div {BLOCK})")))
    return marks.unionByName(cut.select("topic", "partition", F.greatest("first", start).alias("first"),
                                        F.least("last", start + BLOCK - 1).alias("last"), F.lit(False).alias("new"), "block"))


def _joined(spans: DataFrame) -> DataFrame:
    """Spans of a block that touch become one."""
    starts = F.coalesce(F.col("first") > F.max("last").over(_up_to(-1, "last")) + 1, F.lit(True)).cast("int")
    return (spans.withColumn("starts", starts).withColumn("span", F.sum("starts").over(_up_to(0, "last")))
            .groupBy("topic", "partition", "block", "span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("span"))


def unread_records(records: DataFrame, spans: DataFrame | None) -> DataFrame:
    """The records outside ``spans``, each (topic, partition, offset) once."""
    reach = F.max(F.when(~F.col("new"), F.col("last"))).over(_up_to(0, "new"))
    unread = (_with_spans(records, spans).withColumn("reach", reach)
              .where(F.col("new") & (F.col("reach").isNull() | (F.col("reach") < F.col("first"))))
              .select("topic", "partition", F.col("first").alias("offset")))
    return records.dropDuplicates(RECORD_KEY).join(unread, RECORD_KEY, "left_semi")


def extend_spans(records: DataFrame, spans: DataFrame | None) -> DataFrame:
    """The spans with the records added; spans that touch become one."""
    within = _joined(_with_spans(records, spans))
    at_edge = (F.col("first") % BLOCK == 0) | (F.col("last") % BLOCK == BLOCK - 1)
    # Only spans at the edge of a block can go on in the next one.
    return _joined(within.withColumn("block", F.when(~at_edge, F.col("block")))).drop("block")


def take_unread(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """The records of a batch that no earlier one held, and note them as handled.

    The note carries the batch's number, so a batch that is replayed finds
    the state before it and takes the same records.
    """
    spans = read_current(batch.sparkSession, f"{root}/handled", SPANS, below=batch_id)
    publish_generation(extend_spans(batch, spans), f"{root}/handled", batch_id)
    return unread_records(batch, spans)
