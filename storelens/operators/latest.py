"""Latest-record-per-key reduction and a keyed table that merges by it.

``latest_per_key`` keeps, per key, the row with the greatest ordering tuple
(e.g. crawl time, then record id).  It is an associative, commutative and
idempotent reduction, computed with ``max_by`` so that each partition reduces
its rows before the shuffle: a key holding a third of all rows sends one row
per partition, not all of them.

``LatestTable`` keeps such a table as Parquet snapshots.  A merge reduces the
newest complete snapshot together with the updates and writes the next one.
Because the reduction ignores order and repetition, merging input in any order,
or twice, gives the same table, and a merge that stopped half-way is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.files import committed_children, delete_folder, has_success_marker

#: Complete snapshots that stay for their readers; older ones of the same run are deleted.
KEPT_SNAPSHOTS = 2


def latest_per_key(df: DataFrame, key, order) -> DataFrame:
    """One row per ``key``: the row whose ``order`` tuple is greatest."""
    keys = [key] if isinstance(key, str) else list(key)
    order_cols = [order] if isinstance(order, str) else list(order)
    cols = df.columns
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order_cols)).alias("_row")
    )
    return picked.select(*[F.col("_row")[c].alias(c) for c in cols])


def as_of(df: DataFrame, ts, key="app_id", order=("crawled_at", "record_id"), time_col="crawled_at") -> DataFrame:
    """Latest row per key among rows with ``time_col <= ts``."""
    return latest_per_key(df.where(F.col(time_col) <= ts), key, order)


class LatestTable:
    """A table keyed by ``key`` that keeps the row with the greatest ``order``.

    One job at a time may merge.
    """

    def __init__(self, spark: SparkSession, path: str, key, order):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order = order
        self._written: list[str] = []

    def merge(self, updates: DataFrame) -> None:
        """Write the next snapshot: the table with ``updates`` merged in."""
        started = committed_children(self.spark, self.path, "snapshot=")
        number = int(started[-1].rsplit("=", 1)[1]) + 1 if started else 0
        current = self.read()
        rows = updates if current is None else current.unionByName(updates)
        target = f"{self.path}/snapshot={number:012d}"
        latest_per_key(rows, self.key, self.order).write.mode("errorifexists").parquet(target)
        self._written.append(target)
        for old in self._written[:-KEPT_SNAPSHOTS]:
            delete_folder(self.spark, old)
        self._written = self._written[-KEPT_SNAPSHOTS:]

    def read(self) -> DataFrame | None:
        """The newest complete snapshot, or None when nothing was merged yet."""
        complete = [p for p in committed_children(self.spark, self.path, "snapshot=") if has_success_marker(self.spark, p)]
        return self.spark.read.parquet(complete[-1]) if complete else None
