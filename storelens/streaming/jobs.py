"""Streaming jobs over export tables that grow by arriving Parquet files.

Each job reads a table folder (or a single file) as a file stream, keeps its
progress and state in a checkpoint under the shared work folder, and writes
an output table that a restart continues exactly:

* parsed export records go to a Parquet file sink, whose commit log makes
  every micro-batch appear once;
* running label counts are a small complete-mode aggregate written as a new
  version per micro-batch;
* the current catalog and daily per-app counts are update-mode aggregates
  merged by key into a ``LatestTable``, whose merge ignores order and
  repetition, so a re-run micro-batch changes nothing.

Record ids seen before are remembered in the state store (no watermark:
a copy is recognised however late it arrives).  For very large state, run
with Spark's RocksDB state store provider.

``run_*`` functions start the stream and return the ``StreamingQuery``;
the ``(spark, folder)`` jobs drain what is available and return the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.operators.cleaning import clean_records
from storelens.operators.latest import LatestTable
from storelens.sources import csv_export
from storelens.sources.files import committed_children, has_success_marker, output_path
from storelens.sources.tables import read_table_stream

LATEST_ORDER = ("crawled_at", "record_id")
# Source files taken per micro-batch, so a large backlog is drained in
# bounded batches (the available-now trigger honours the limit).
MAX_FILES_PER_TRIGGER = 1000


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed with the
    query) instead of executor memory; call before a query's first run --
    a checkpoint keeps the provider it was started with."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _start(writer, checkpoint: str, available_now: bool, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(path) if path else writer.start()


# --- export files ------------------------------------------------------------------

def run_export_files(spark: SparkSession, folder: str, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse arriving export files and append their records to a Parquet table."""
    files = read_table_stream(spark, folder, "export_files", MAX_FILES_PER_TRIGGER)
    records = csv_export.csv_export_scan(files)
    writer = records.writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, available_now, out)


def streaming_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the export-file stream into its record table and return the records."""
    base = output_path(spark, "stream_export_files", folder)
    run_export_files(spark, folder, f"{base}/records", f"{base}/checkpoint").awaitTermination()
    return spark.read.schema(csv_export.SCANNED_RECORD_SCHEMA).parquet(f"{base}/records")


# --- label counts ----------------------------------------------------------------------

def run_label_counts(spark: SparkSession, folder: str, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running item counts per label over distinct clean records."""
    raw = read_table_stream(spark, folder, "app_snapshots", MAX_FILES_PER_TRIGGER)
    records = clean_records(raw).select("record_id", "labels").dropDuplicates(["record_id"])
    counts = records.select(F.explode("labels").alias("label")).groupBy("label").agg(
        F.count(F.lit(1)).alias("n_items")
    )

    def write_version(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/version={batch_id:012d}")

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_version)
    return _start(writer, checkpoint, available_now)


def read_label_counts(spark: SparkSession, out: str) -> DataFrame | None:
    """The newest committed label-count version, or None before the first batch."""
    versions = [p for p in committed_children(spark, out, "version=") if has_success_marker(spark, p)]
    return spark.read.parquet(versions[-1]) if versions else None


def streaming_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the export stream into the running label counts and return them."""
    base = output_path(spark, "stream_label_counts", folder)
    run_label_counts(spark, folder, f"{base}/counts", f"{base}/checkpoint").awaitTermination()
    counts = read_label_counts(spark, f"{base}/counts")
    if counts is None:
        return spark.createDataFrame([], "label string, n_items bigint")
    return counts


# --- current catalog ---------------------------------------------------------------------

def run_current_catalog(spark: SparkSession, folder: str, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert each app's latest clean record into a table keyed by app id."""
    raw = read_table_stream(spark, folder, "app_snapshots", MAX_FILES_PER_TRIGGER)
    clean = clean_records(raw)
    cols = clean.columns
    latest = clean.groupBy("app_id").agg(
        F.max_by(F.struct(*cols), F.struct(*LATEST_ORDER)).alias("_row")
    ).select(*[F.col("_row")[c].alias(c) for c in cols])
    table = LatestTable(spark, out, "app_id", LATEST_ORDER)

    writer = latest.writeStream.outputMode("update").foreachBatch(lambda batch, _: table.merge(batch))
    return _start(writer, checkpoint, available_now)


def streaming_current_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the export stream into the current-catalog table and return it."""
    base = output_path(spark, "stream_current_table", folder)
    run_current_catalog(spark, folder, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    current = LatestTable(spark, f"{base}/table", "app_id", LATEST_ORDER).read()
    if current is None:
        return clean_records(spark.read.parquet(f"{folder}/app_snapshots.parquet")).limit(0)
    return current


# --- daily crawl counts -----------------------------------------------------------------------

def run_daily_crawl_counts(spark: SparkSession, folder: str, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Distinct records per (crawl day, app), merged by key as they arrive."""
    raw = read_table_stream(spark, folder, "app_snapshots", MAX_FILES_PER_TRIGGER)
    records = raw.select(
        "record_id", "app_id", F.to_date("crawled_at").alias("crawl_date")
    ).dropDuplicates(["record_id"])
    per_app = records.groupBy("crawl_date", "app_id").agg(F.count(F.lit(1)).alias("n_records"))
    table = LatestTable(spark, out, ["crawl_date", "app_id"], ["n_records"])

    writer = per_app.writeStream.outputMode("update").foreachBatch(lambda batch, _: table.merge(batch))
    return _start(writer, checkpoint, available_now)


def read_daily_crawl_counts(spark: SparkSession, out: str) -> DataFrame | None:
    """Daily records and distinct apps from the per-(day, app) table, or None."""
    per_app = LatestTable(spark, out, ["crawl_date", "app_id"], ["n_records"]).read()
    if per_app is None:
        return None
    return per_app.groupBy("crawl_date").agg(
        F.sum("n_records").alias("n_records"), F.count(F.lit(1)).alias("n_apps")
    )


def streaming_daily_crawl_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the export stream into the daily crawl counts and return them."""
    base = output_path(spark, "stream_daily_crawls", folder)
    run_daily_crawl_counts(spark, folder, f"{base}/per_app", f"{base}/checkpoint").awaitTermination()
    counts = read_daily_crawl_counts(spark, f"{base}/per_app")
    if counts is None:
        return spark.createDataFrame([], "crawl_date date, n_records bigint, n_apps bigint")
    return counts
