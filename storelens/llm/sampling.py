"""Folds by document id and bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How many times the wanted rows of a label are ranked, on average; fewer than
#: wanted would take luck beyond one in 10^100 for samples of 400 rows or more.
SPARE = 4


def fold(key: str, folds: int) -> Column:
    """Which of ``folds`` parts a row is in: CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_label: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts of at most ``rows_per_label`` labelled rows for each label.

    Rows are chosen by the hash of their key, so the sample is spread over the
    table and the same every time.  The choice reads keys and labels only.  The
    number of a label's keys says below which hash enough of them lie, so few
    are ranked, however many there are.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).where("key IS NOT NULL AND label IS NOT NULL")
    share = F.lit(float(SPARE * rows_per_label)) / F.approx_count_distinct("key")
    shares = known.groupBy("label").agg(share.alias("share"))
    place_of_hash = F.xxhash64("key") / 2.0**64 + 0.5  # 0 to 1
    order = Window.partitionBy("label").orderBy(F.xxhash64("key"), "key")
    chosen = (
        known.join(shares, "label")
        .where(place_of_hash <= F.col("share"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= rows_per_label)
        .drop("place", "share")
    )
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text IS NOT NULL")
    return texts.join(F.broadcast(chosen), "key").select("key", "label", "text")
