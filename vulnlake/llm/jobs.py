"""The operators applied to whole tables: each job takes the session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm import (
    contamination,
    filter_audit,
    fingerprints,
    language,
    licenses,
    mixing,
    packing,
    passages,
    personal_data,
    simhash,
    token_alignment,
    vectors,
)
from vulnlake.llm.text import word_count


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embedding vectors with equal labels and a cosine of 0.93 or more."""
    return vectors.vector_links(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_documents(spark, tables_dir))


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    return personal_data.personal_data(_documents(spark, tables_dir))


def licenses_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.license_matches(_documents(spark, tables_dir))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence and offset of every document."""
    return packing.pack_documents(_documents(spark, tables_dir))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix by source weights takes of every document."""
    sized = _documents(spark, tables_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.mix(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "shards")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents share."""
    return passages.repeated_passages(_documents(spark, tables_dir))


def languages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with the documents kept from training marked."""
    return language.language_of_documents(_documents(spark, tables_dir))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MinHash fingerprints of every document and of an edited version of it."""
    return fingerprints.edited_fingerprints(_documents(spark, tables_dir))


def filter_interactions_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes in every order of them, per language."""
    return filter_audit.filter_interactions(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")).drop("filter")


def token_alignment_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level BPE and a sentencepiece model agree on the tokens of every document."""
    return token_alignment.token_alignment(_documents(spark, tables_dir))


def benchmark_text_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold text of benchmark items: words hit, and a digest of the items."""
    found = contamination.benchmark_overlap(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("bigint").alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
