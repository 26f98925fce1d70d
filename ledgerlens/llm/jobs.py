"""The corpus jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    byte_pairs, decontamination, filter_audit, importance_sampling, line_dedup, near_duplicates, packing, page_text,
    quality, surrogates, toxicity, vector_search)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every raw page."""
    return page_text.page_texts(table(spark, data_dir, "pages"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages inside every document."""
    return decontamination.benchmark_overlap(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by exact integer inner product."""
    vectors = vector_search.quantized(table(spark, data_dir, "embeddings"))
    return vector_search.exact_top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences, with the tokenizer folder that TOKENIZER_DIR names."""
    return packing.packed_pieces(table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


# A document is called toxic from this score on.
TOXIC_SCORE = 0.3


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; the rest is held out."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit_toxicity(documents, table(spark, data_dir, "labels").where(~held_out))
    return (documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                             toxicity.toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned without labels."""
    return quality.quality_scores(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"))


def lines_kept_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that occur earlier, and how many left it."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(documents, "removed_lines")


# Replacements are only as secret as this key; a run over private data names its own.
SURROGATE_KEY = "change-me"


def private_data_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates for personal data and secrets, and how many it had."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(documents, SURROGATE_KEY, "n_entities")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove from each source, in every order in which they could run."""
    return filter_audit.filter_interactions(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, with the tokenizer folder that TOKENIZER_DIR names."""
    return byte_pairs.encoding_digests(table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that resemble the benchmark most, drawn by importance; all documents with their weights."""
    scored = importance_sampling.importance_scores(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return importance_sampling.with_draw_ranks(scored).select("doc_id", "n_features", "weight", "score", "rank")
