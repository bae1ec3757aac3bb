"""The operators applied to whole tables of a folder: each query takes a session and the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.llm import (centroids, decontaminate, exact_copies, mixture, ngram_join, ngram_model, page_text, quality, shards,
                           token_lengths)
from pitchlens.llm.tables import working_table


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column, folds: int = 5) -> Column:
    """The part of the documents that an id falls in, from 0; a null id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that holds 150% of the corpus, weighing sources 5, 2, 1."""
    return (mixture.mix(_table(spark, folder, "documents").select("doc_id", "source", "text"))
            .select("doc_id", "size", "source_size", "target", "taken", "source"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of all documents with its text."""
    return exact_copies.exact_copies(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the alignment score and the words they span."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards by id, and where each document would go with a ninth."""
    tree = shards.even_tree(8)
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    grown = shards.shard_of(F.col("doc_id"), shards.grow(tree, 8))
    return shards.assign_shards(rows, tree).withColumn("grown_shard", grown)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their runs of five words."""
    return ngram_join.link_similar(_table(spark, folder, "documents"))


def context_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """What each context limit means for the documents: how many fit, and how many tokens truncation leaves."""
    histogram = token_lengths.length_histogram(_table(spark, folder, "documents"))
    return token_lengths.context_limits(working_table(histogram, "token-lengths"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return (page_text.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to a model of four fifths of them."""
    documents = _table(spark, folder, "documents")
    scored = ngram_model.score_language(documents, fold(F.col("doc_id")) != 1)
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document as the labels of four fifths of them teach it."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id")) == 0
    model = quality.fit_quality(documents, _table(spark, folder, "labels").where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings, after ten rounds of moving their centroids."""
    return centroids.cluster_vectors(_table(spark, folder, "embeddings"), seed=3)
