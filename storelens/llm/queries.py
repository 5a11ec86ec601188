"""Jobs over whole tables of a folder, one per operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.llm import byte_bpe, decontamination, jaccard_join, language_id, nearest_vectors, quality, secrets, token_counts, vector_copies
from storelens.sources.tables import read_table


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; token counts and digests of both."""
    return byte_bpe.digests(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document."""
    return language_id.predict_languages(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality from labelled ones."""
    return quality.predict_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the unigram tokens of every document."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark passages in every document."""
    return decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find credentials in every document and tell live ones from copied examples."""
    return secrets.find_secrets(read_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return nearest_vectors.nearest(read_table(spark, folder, "embeddings"), "vec_id % 50 = 0")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near duplicates among all documents."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near duplicates among all embeddings of the same label."""
    return vector_copies.near_duplicates(read_table(spark, folder, "embeddings"))
