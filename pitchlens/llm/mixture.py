"""Mix sources to target weights: how often, and how much of, each document goes into a training mix.

Documents get hash-random keys and are sorted by them within their source.
Distributed prefix sums of the token counts then place every document on its
source's axis, and the source's budget is cut off exactly there. A budget
beyond the source's size takes the whole source first (an epoch) and starts
again. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.llm.tables import count_before, join_decisions, without, working_table

#: Weights of the sources in code-point order, repeating; what ``source_targets`` and ``mix`` use unless told otherwise.
WEIGHTS = (5, 2, 1)

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   max_epochs: float = 2.0) -> DataFrame:
    """Each source's size and target in tokens, from rows of (source, size).

    The mix holds ``share`` times all tokens, split by weight. No source gives
    more than ``max_epochs`` times its own tokens; what it can't give is shared
    again among the others by weight. Filling every source to the same level
    per weight, each up to its cap, leads to the same targets: with sources
    ordered by cap per weight, the level is the highest that any cut between
    capped and free sources needs. The table has one row per source.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    position = F.row_number().over(in_order) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (position % len(weights) + 1).cast("int"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", weight)
               .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs))))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    free = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    return (sources.withColumn("level", (total - capped) / free)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target")))


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, max_epochs: float = 2.0,
        seed: int = 0) -> DataFrame:
    """Every document with the number of its words that the mix takes.

    Needs ``doc_id``, ``source`` and ``text``; all columns are kept, and
    ``size`` (words), ``source_size``, ``target`` (the source's, in words) and
    ``taken`` (words, repeats counted) are added, replacing columns of those
    names. The sum of ``taken`` over a source is its target rounded to whole
    words, so one document per source may be taken in part.

    Null and empty texts have size 0 and are never taken. A null source is a
    source of its own, last in order. Repeated rows count like others. The
    result depends on the rows and ``seed`` only, not on partitioning.
    """
    added = {"size", "source_size", "target", "taken"}
    rows = working_table(documents.select(
        F.monotonically_increasing_id().alias("place"), F.struct(*without(documents, added)).alias("row"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("key")), "mixture")
    targets = working_table(source_targets(rows, weights, share, max_epochs).withColumnRenamed("source", "of"),
                            "mixture-targets")
    placed = (count_before(rows.drop("row"), "source", "key", "size", "before")
              .join(targets, F.col("source").eqNullSafe(F.col("of"))))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - epochs * F.col("source_size") - F.col("before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    decided = placed.select("place", "size", "source_size", "target", taken.alias("taken"))
    return (join_decisions(rows.select("place", "row"), decided, "mixture-taken")
            .select("row.*", "size", "source_size", "target", "taken"))


def draw_mix(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each document repeated as often as ``mix`` begins to take it.

    Documents stay whole, so a source exceeds its target by less than one
    document. Same columns as ``documents``, those included that ``mix`` would replace.
    """
    kept = {c: f"_own_{c}" for c in ("size", "source_size", "target", "taken") if c in documents.columns}
    mixed = mix(documents.withColumnsRenamed(kept), **options)
    copies = F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return (mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies)))
            .select(*[F.col(f"`{kept.get(c, c)}`").alias(c) for c in documents.columns]))
