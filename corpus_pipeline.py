"""From raw documents to training shards: drop bad texts, near copies and benchmark leaks, then mix and shard.

Each stage works on what the one before kept, written as Parquet in the shared
folder. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.llm import decontaminate, mixture, ngram_join, quality, shards
from pitchlens.llm.tables import working_table


def drop_bad_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. It learns from all labels."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.keep_good(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of similar ones."""
    return ngram_join.keep_one_of_similar(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw from every source by its target weight; documents of favoured sources repeat."""
    return mixture.draw_mix(docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in eight shards."""
    return shards.assign_shards(docs, shards.even_tree(8))


STAGES = [
    ("quality", drop_bad_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("mixture", mix_sources),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = working_table(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
