"""Previous-row values per key without gathering a key in one task.

``Window.partitionBy(key).orderBy(...)`` with ``lag`` sends every row of a
key to one task; a key holding a third of all rows then sets the job's pace
and memory.  ``with_previous`` cuts each key into buckets along its order and
puts the last row of each bucket in front of the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame, key: str, order: list[str], cols: list[str], bucket: Column, prefix: str = "prev_"
) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: its value on the previous row of
    the same ``key`` in ``order`` (NULL on a key's first row).

    ``order`` must be unique within a key (e.g. crawl time, then record id).
    ``bucket`` must follow from the row and never fall along ``order`` (e.g.
    the week of the crawl time).  NULL keys form one key; NULLs sort first.
    """
    rows = df.withColumn("_bucket", bucket)
    needed = list(dict.fromkeys([key, *order, *cols]))
    last = rows.groupBy(key, "_bucket").agg(F.max_by(F.struct(*needed), F.struct(*order)).alias("_last"))
    following = F.lead("_bucket").over(Window.partitionBy(key).orderBy("_bucket"))
    carried = (
        last.select("_last", following.alias("_bucket"))
        .where(F.col("_bucket").isNotNull())
        .select("_last.*", "_bucket", F.lit(True).alias("_carried"))
    )
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    return (
        rows.withColumn("_carried", F.lit(False))
        .unionByName(carried, allowMissingColumns=True)
        .withColumns({f"{prefix}{c}": F.lag(c).over(w) for c in cols})
        .where(~F.col("_carried"))
        .drop("_bucket", "_carried")
    )


def with_number(df: DataFrame, key: str, order: list[str], bucket: Column, out: str) -> DataFrame:
    """Number the rows of each ``key`` from 1 along ``order``; ``bucket`` as in ``with_previous``.

    Rows are numbered within their bucket, and the rows of the buckets before
    it are added.
    """
    rows = df.withColumn("_bucket", bucket)
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select(F.col(key).alias("_key"), F.col("_bucket").alias("_at"), F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(*order))
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col("_bucket").eqNullSafe(F.col("_at"))
    return rows.join(starts, same).withColumn(out, (F.col("_start") + within).cast("int")).drop("_bucket", "_key", "_at", "_start")
