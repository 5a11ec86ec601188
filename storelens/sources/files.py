"""File-system helpers that work on any Hadoop-compatible store (HDFS, S3, local)."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a complete Spark write (its ``_SUCCESS`` file)."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def committed_children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Sub-directories of ``path`` whose names start with ``prefix``, sorted."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            out.append(f"{path.rstrip('/')}/{name}")
    return sorted(out)


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A short hash of every file under ``path``: name, length and modification time.

    Changes whenever a file is added, replaced or removed, so outputs keyed by
    it are never served for different input.  The listing is a Spark job over
    the ``binaryFile`` source with the content column pruned (no file is
    read), reduced by order-independent sums of per-file hashes.
    """
    from pyspark.sql import functions as F

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    h1 = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    h2 = F.hash("path", "length", "modificationTime").cast("decimal(38,0)")
    row = files.agg(F.count(F.lit(1)), F.sum(h1), F.sum(h2)).first()
    text = f"{path}|{row[0]}|{row[1]}|{row[2]}"
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the same run wrote."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Taken from ``spark.checkpoint.dir`` (the folder a cluster shares with all
    executors).  Only a local session without one gets a fresh private
    folder, which then also becomes its checkpoint directory.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="storelens-")
        spark.conf.set("spark.checkpoint.dir", d)
    if not spark.sparkContext.getCheckpointDir():
        # Set as a runtime option only, the folder is unknown to checkpoint().
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def source_key(*parts: str) -> str:
    """A short stable name for outputs derived from the given source paths."""
    text = "|".join(os.path.abspath(p) if "://" not in p else p for p in parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def output_path(spark: SparkSession, job: str, *sources: str) -> str:
    """Where ``job`` keeps its output for the given sources, under the work folder.

    The path names only the job and the sources, so checkpoints and merged
    tables outlive a new version of the code.  Outputs that a change of rules
    makes stale carry the version of those rules in ``job``.
    """
    return f"{work_dir(spark)}/storelens/{job}/{source_key(*sources)}"
