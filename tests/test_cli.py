"""The command-line entry lists every job and runs one."""

import os

from storelens.__main__ import available_jobs, main


def test_lists_jobs():
    names = set(available_jobs())
    assert {"clean_catalog", "top_labels_by_sales", "label_display_names", "streaming_label_counts"} <= names
    assert len(names) >= 60
    assert "catalog_store_path" not in names


def test_runs_a_job(spark, data_dir, scratch):
    out = os.path.join(scratch, "top")
    assert main(["top_labels_by_count", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_passes_parameters_to_a_job(spark, data_dir, scratch):
    counts = []
    for name, ccu_min in (("all", 0), ("few", 100000000)):
        out = os.path.join(scratch, name)
        argv = ["reception_profiles", os.path.join(data_dir, "sf0.001"), "--set", f"ccu_min={ccu_min}", "--out", out]
        assert main(argv) == 0
        counts.append(spark.read.parquet(out).count())
    assert counts[0] > counts[1] == 0
