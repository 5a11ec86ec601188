"""Parquet sink and scan, and build-if-absent materialisation."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storelens.sources.files import committed_children, has_success_marker


def parquet_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path``, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def complete_builds(spark: SparkSession, path: str) -> list[str]:
    """The complete builds under ``path`` (``build=*`` folders with ``_SUCCESS``), oldest first."""
    return [p for p in committed_children(spark, path, "build=") if has_success_marker(spark, p)]


def materialize_if_absent(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> tuple[DataFrame, bool]:
    """Load the table kept at ``path``, building it first if no complete copy exists.

    Each build writes its own ``build=<time>-<id>`` folder and readers take the
    oldest complete one, so a write that stopped half-way is ignored and
    rebuilt, and builders racing on the same path never overwrite each other.
    There is no staleness check.  Returns the loaded table and whether this
    call built it.
    """
    done = complete_builds(spark, path)
    built = False
    if not done:
        target = f"{path.rstrip('/')}/build={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        build().write.mode("errorifexists").parquet(target)
        built = True
        done = complete_builds(spark, path)
    return parquet_scan(spark, done[0]), built
