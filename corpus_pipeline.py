"""Turns raw documents into token ids for training, stage by stage.

Each stage takes all documents that the one before it kept.  Its result is
written as Parquet and read again, so a lost executor never costs more than
the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import byte_bpe, decontamination, jaccard_join, language_id, secrets
from storelens.llm.key_filter import KeyFilter, admitted
from storelens.llm.storage import stored, stored_alone
from storelens.sources.tables import read_table

#: Near duplicates: shingles of five words, Jaccard similarity of 80 % or more.
COPY_WORDS = 5
COPY_PERCENT = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts in no language: null, empty or without a letter."""
    model = language_id.fit(docs)
    if not model.languages:  # no text is labelled, so no language can be told
        return docs.where(F.col("text").rlike(r"\p{L}"))
    guess = language_id.identify(spark, model)
    return docs.withColumn("_guess", guess).where(f"_guess.lang_pred <> '{language_id.UNDETERMINED}'").drop("_guess")


def _with_row_ids(docs: DataFrame) -> DataFrame:
    """doc_id and text, with the text's hash in doc_id: one id may hold several texts."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ids, as in ``_with_row_ids``, are in ``dropped``.

    Only rows that a filter takes for dropped ones are joined, so the other texts are not shuffled.
    """
    ids = dropped.select("doc_id.*").distinct()
    suspect = admitted(docs, F.xxhash64("doc_id", F.xxhash64("text")), KeyFilter(ids.select(F.xxhash64("doc_id", "text_hash"))))
    suspects = docs.where(suspect)
    same = suspects["doc_id"].eqNullSafe(ids["doc_id"]) & (F.xxhash64(suspects["text"]) == ids["text_hash"])
    return docs.where(~suspect).unionByName(suspects.join(ids, same, "left_anti"))


def _without_repeats(docs: DataFrame) -> DataFrame:
    """One row of each doc_id and text; only rows that repeat are shuffled with their texts."""
    key = F.xxhash64("doc_id", "text")
    repeated = stored(docs.groupBy(key.alias("_key")).count().where("count > 1").select("_key"), "repeated")
    keyed = docs.withColumn("_key", key)
    once = keyed.join(repeated, "_key", "left_anti").select(docs.columns)
    return once.unionByName(keyed.join(repeated, "_key", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    docs = _without_repeats(docs)
    groups = lambda: jaccard_join.near_duplicates(_with_row_ids(docs), COPY_WORDS, COPY_PERCENT)
    return _without(docs, stored_alone(lambda: groups().where("component_id <> doc_id").select("doc_id"), "copies"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is copied from the benchmark."""
    found = lambda: decontamination.contamination(_with_row_ids(docs), read_table(spark, sf_dir, "benchmark"))
    return _without(docs, stored_alone(lambda: found().where("contaminated").select("doc_id"), "contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials inside the texts; all documents stay."""
    return secrets.redact_secrets(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids and pre-token offsets of every document."""
    return byte_bpe.encode(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scan", redact_secrets),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
