"""Readers for the export tables stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.sources.files import is_directory

EXPORT_TABLES = ("app_snapshots", "export_batches", "export_files", "threshold_pairs")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan table ``name`` of ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder, or a one-file glob."""
    if is_directory(spark, path):
        return path
    head, _, tail = path.rstrip("/").rpartition("/")
    return f"{head}/{{{tail}}}"


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` as a stream of arriving Parquet files (schema from the files)."""
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))
