"""Resumable incremental cleaning, keyed merges and streaming restarts."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from storelens.operators.cleaning import clean_catalog
from storelens.operators.latest import LatestTable, latest_per_key
from storelens.plans.incremental import incremental_clean
from storelens.sources.tables import read_table
from storelens.streaming import jobs as streaming


def same(a, b):
    cols = a.columns
    rows_a = sorted(map(tuple, a.select(*cols).collect()), key=repr)
    rows_b = sorted(map(tuple, b.select(*cols).collect()), key=repr)
    return rows_a == rows_b


def test_incremental_resumes(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    raw = read_table(spark, folder, "app_snapshots")
    batches = read_table(spark, folder, "export_batches")
    out = os.path.join(scratch, "inc")
    first = incremental_clean(spark, raw, batches, out, max_batches_per_commit=2, max_commits=1)
    assert 0 < first.count() < clean_catalog(raw).count()
    again = incremental_clean(spark, raw, batches, out, max_batches_per_commit=2, max_commits=1)
    assert again.count() > first.count()
    final = incremental_clean(spark, raw, batches, out, max_batches_per_commit=2)
    assert same(final, clean_catalog(raw))
    rerun = incremental_clean(spark, raw, batches, out, max_batches_per_commit=2)
    assert rerun.count() == final.count()
    by_rows = incremental_clean(spark, raw, batches, os.path.join(scratch, "rows"), rows_per_commit=1500)
    assert same(by_rows, clean_catalog(raw))
    assert len(os.listdir(os.path.join(scratch, "rows", "commits"))) >= 2


def test_latest_table_order_free(spark, data_dir, scratch):
    catalog = clean_catalog(read_table(spark, os.path.join(data_dir, "sf0.01"), "app_snapshots"))
    early = catalog.where(F.col("crawled_at") < "2025-06-01")
    late = catalog.where(F.col("crawled_at") >= "2025-06-01")
    order = ("crawled_at", "record_id")
    a = LatestTable(spark, os.path.join(scratch, "a"), "app_id", order)
    a.merge(late)
    a.merge(early)
    a.merge(early)
    b = LatestTable(spark, os.path.join(scratch, "b"), "app_id", order)
    b.merge(early)
    b.merge(late)
    expected = latest_per_key(catalog, "app_id", order)
    assert same(a.read(), expected) and same(b.read(), expected)
    assert len(os.listdir(os.path.join(scratch, "a"))) == 2


def test_unfinished_merge_is_ignored(spark, scratch):
    path = os.path.join(scratch, "t")
    LatestTable(spark, path, "k", ["v"]).merge(spark.createDataFrame([(1, 1), (3, 1)], "k int, v int"))
    os.makedirs(os.path.join(path, "snapshot=000000000001"))  # made up: a merge that stopped before it was complete
    table = LatestTable(spark, path, "k", ["v"])
    assert sorted(map(tuple, table.read().collect())) == [(1, 1), (3, 1)]
    table.merge(spark.createDataFrame([(1, 2), (2, 1)], "k int, v int"))
    assert sorted(map(tuple, table.read().collect())) == [(1, 2), (2, 1), (3, 1)]


def _split_table(src, dst, parts):
    """Copy a Parquet table into ``parts`` files so a stream sees several arrivals."""
    table = pq.read_table(src)
    os.makedirs(dst, exist_ok=True)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def test_streams_resume_after_stop(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    src = os.path.join(scratch, "src")
    staged = os.path.join(scratch, "staged")
    table_dir = os.path.join(src, "app_snapshots.parquet")
    names = _split_table(os.path.join(folder, "app_snapshots.parquet"), staged, 4)
    os.makedirs(table_dir)
    raw = spark.read.parquet(os.path.join(folder, "app_snapshots.parquet"))
    runs = {
        "labels": (streaming.run_label_counts, lambda out: streaming.read_label_counts(spark, out)),
        "current": (
            streaming.run_current_catalog,
            lambda out: LatestTable(spark, out, "app_id", ("crawled_at", "record_id")).read(),
        ),
        "daily": (streaming.run_daily_crawl_counts, lambda out: streaming.read_daily_crawl_counts(spark, out)),
    }
    for step, name in enumerate(names):
        os.link(name, os.path.join(table_dir, os.path.basename(name)))
        if step not in (1, 3):
            continue
        for key, (run, _) in runs.items():
            run(spark, src, os.path.join(scratch, key, "out"), os.path.join(scratch, key, "ckpt")).awaitTermination()
    catalog = clean_catalog(raw)
    labels = runs["labels"][1](os.path.join(scratch, "labels", "out"))
    exp_labels = catalog.select(F.explode("labels").alias("label")).groupBy("label").agg(F.count(F.lit(1)).alias("n_items"))
    assert same(labels, exp_labels)
    current = runs["current"][1](os.path.join(scratch, "current", "out"))
    assert same(current, latest_per_key(catalog, "app_id", ("crawled_at", "record_id")))
    daily = runs["daily"][1](os.path.join(scratch, "daily", "out"))
    distinct = raw.dropDuplicates(["record_id"]).withColumn("crawl_date", F.to_date("crawled_at"))
    exp_daily = distinct.groupBy("crawl_date").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("app_id").alias("n_apps")
    )
    assert same(daily, exp_daily)


def test_streaming_export_files_matches_scan(spark, data_dir):
    from storelens.plans import jobs

    folder = os.path.join(data_dir, "sf0.01")
    streamed = streaming.streaming_export_files(spark, folder)
    again = streaming.streaming_export_files(spark, folder)
    scanned = jobs.csv_export_scan(spark, folder)
    assert same(streamed, scanned) and same(again, scanned)


def test_streams_in_small_batches(spark, data_dir, scratch, monkeypatch):
    folder = os.path.join(data_dir, "sf0.01")
    src = os.path.join(scratch, "src")
    table_dir = os.path.join(src, "app_snapshots.parquet")
    _split_table(os.path.join(folder, "app_snapshots.parquet"), table_dir, 4)
    monkeypatch.setattr(streaming, "MAX_FILES_PER_TRIGGER", 1)
    out, ckpt = os.path.join(scratch, "cur", "out"), os.path.join(scratch, "cur", "ckpt")
    streaming.run_current_catalog(spark, src, out, ckpt).awaitTermination()
    table = LatestTable(spark, out, "app_id", ("crawled_at", "record_id"))
    raw = spark.read.parquet(os.path.join(folder, "app_snapshots.parquet"))
    assert same(table.read(), latest_per_key(clean_catalog(raw), "app_id", ("crawled_at", "record_id")))
    daily_out = os.path.join(scratch, "daily", "out")
    streaming.run_daily_crawl_counts(spark, src, daily_out, os.path.join(scratch, "daily", "ckpt")).awaitTermination()
    distinct = raw.dropDuplicates(["record_id"]).withColumn("crawl_date", F.to_date("crawled_at"))
    expected = distinct.groupBy("crawl_date").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("app_id").alias("n_apps")
    )
    assert same(streaming.read_daily_crawl_counts(spark, daily_out), expected)


def test_second_delivery_keeps_earlier_apps(spark, data_dir, scratch):
    from storelens.plans import jobs

    snapshots = spark.read.parquet(f"{data_dir}/sf0.001/app_snapshots.parquet")
    apps, sizes = set(), []
    for rest in (0, 1, 0):
        snapshots.where(f"pmod(hash(app_id), 2) = {rest}").write.mode("overwrite").parquet(f"{scratch}/app_snapshots.parquet")
        found = {r.app_id for r in jobs.current_catalog_upsert(spark, scratch).select("app_id").collect()}
        assert apps <= found
        apps = found
        sizes.append(len(found))
    assert 0 < sizes[0] < sizes[1] == sizes[2]
