"""Repeatable per-group sampling of an exact size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(
    df: DataFrame, by: str, n: int = 200, seed: int = 42, key: str = "record_id"
) -> DataFrame:
    """Exactly ``min(group size, n)`` rows per group, without replacement.

    Rows are ordered by a seeded hash of their key (ties by the key), so the
    draw depends only on the data and the seed -- never on partitioning or
    file order.  Rows with a NULL group are dropped.  For ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark keeps only the
    first ``n`` rows per group on the map side, so a group holding most rows
    costs no more than a small one after the shuffle.
    """
    w = Window.partitionBy(by).orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key))
    return (
        df.where(F.col(by).isNotNull())
        .withColumn("_draw", F.row_number().over(w))
        .where(F.col("_draw") <= n)
        .drop("_draw")
    )
