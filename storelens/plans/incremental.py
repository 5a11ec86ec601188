"""Cleaning the export one delivered batch group at a time, resumable.

Batches are taken in delivery order (ties by batch id); batch ids found in
the export but missing from the batch table come last.  Each step cleans a
group of consecutive batches sized by their row count, writes it to its own data folder and then
records the group in a commit log.  A restart reads the log, so it resumes
after the last committed group; a group whose data was written but not
committed is written again over itself, so nothing is lost or repeated.
Readers only see committed groups.  Copies of a record come in its own batch,
so a group never looks at earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators.cleaning import clean_catalog
from storelens.sources.files import committed_children, has_success_marker, work_dir

LOG_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("commit_no", T.IntegerType())])


def _committed(spark: SparkSession, out_dir: str) -> list[str]:
    return [p for p in committed_children(spark, f"{out_dir}/commits", "commit=") if has_success_marker(spark, p)]


def _log(spark: SparkSession, out_dir: str) -> DataFrame | None:
    done = _committed(spark, out_dir)
    return spark.read.schema(LOG_SCHEMA).parquet(*done) if done else None


def read_incremental(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """The clean rows of every committed group (empty with the full schema if none)."""
    done = _committed(spark, out_dir)
    if not done:
        return clean_catalog(raw).limit(0)
    names = [p.rsplit("/", 1)[1] for p in done]
    return spark.read.parquet(*[f"{out_dir}/data/{n}" for n in names])


def incremental_clean(
    spark: SparkSession,
    raw: DataFrame,
    batches: DataFrame,
    out_dir: str,
    rows_per_commit: int = 5_000_000,
    max_batches_per_commit: int = 1000,
    max_commits: int | None = None,
) -> DataFrame:
    """Clean and append pending batches group by group; return the committed table.

    Each commit takes the next batches in delivery order until their export
    rows reach ``rows_per_commit`` (at least one batch, at most
    ``max_batches_per_commit``, the only ids read to the driver), so the
    number of commits follows the data volume, not the number of batches.
    Per-batch row counts are computed once and checkpointed.  ``max_commits``
    stops after that many groups (the job may also be killed at any point);
    calling again resumes.  The batch filter reaches the Parquet scan.
    """
    work_dir(spark)
    delivered = batches.select("batch_id", "delivered_at")
    orphans = (
        raw.select("batch_id")
        .distinct()
        .join(batches.select("batch_id"), "batch_id", "left_anti")
        .withColumn("delivered_at", F.lit(None).cast(delivered.schema["delivered_at"].dataType))
    )
    sizes = raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"))
    queue = (
        delivered.unionByName(orphans)
        .join(sizes, "batch_id", "left")
        .na.fill(0, ["n_rows"])
        .checkpoint(eager=True)
    )
    commits = 0
    while max_commits is None or commits < max_commits:
        log = _log(spark, out_dir)
        pending = queue if log is None else queue.join(log.select("batch_id"), "batch_id", "left_anti")
        head = (
            pending.orderBy(F.col("delivered_at").asc_nulls_last(), "batch_id")
            .limit(max_batches_per_commit)
            .collect()
        )
        group, total = [], 0
        for row in head:
            if group and total + row["n_rows"] > rows_per_commit:
                break
            group.append(row["batch_id"])
            total += row["n_rows"]
        if not group:
            break
        commit_no = len(_committed(spark, out_dir))
        name = f"commit={commit_no:08d}"
        rows = clean_catalog(raw.where(F.col("batch_id").isin(group)))
        rows.write.mode("overwrite").parquet(f"{out_dir}/data/{name}")
        entry = spark.createDataFrame([(int(b), commit_no) for b in group], LOG_SCHEMA)
        entry.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/commits/{name}")
        commits += 1
    return read_incremental(spark, raw, out_dir)
