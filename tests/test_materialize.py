"""Build-if-absent materialisation and export-version keyed catalogs."""

import os
import shutil

from storelens.plans import jobs
from storelens.sources.files import input_fingerprint
from storelens.sources.parquet import complete_builds, materialize_if_absent


def test_complete_copy_is_reused_and_partial_rebuilt(spark, scratch):
    path = os.path.join(scratch, "table")
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    df, built = materialize_if_absent(spark, path, build)
    assert built and df.count() == 5
    df, built = materialize_if_absent(spark, path, build)
    assert not built and len(calls) == 1
    (first,) = complete_builds(spark, path)
    os.remove(os.path.join(first, "_SUCCESS"))
    df, built = materialize_if_absent(spark, path, build)
    assert built and len(calls) == 2 and df.count() == 5
    assert len(complete_builds(spark, path)) == 1


def test_build_catalog_if_absent_builds_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    store = jobs.catalog_store_path(spark, folder)
    first = jobs.build_catalog_if_absent(spark, folder).count()
    builds = complete_builds(spark, store)
    assert jobs.build_catalog_if_absent(spark, folder).count() == first
    assert complete_builds(spark, store) == builds and len(builds) == 1


def test_changed_export_is_cleaned_again(spark, data_dir, scratch):
    folder = os.path.join(scratch, "export")
    os.makedirs(folder)
    table = os.path.join(folder, "app_snapshots.parquet")
    shutil.copy(os.path.join(data_dir, "sf0.001", "app_snapshots.parquet"), table)
    before = input_fingerprint(spark, table)
    small = jobs.catalog_headline(spark, folder).first().n_items
    os.remove(table)
    shutil.copy(os.path.join(data_dir, "sf0.01", "app_snapshots.parquet"), table)
    assert input_fingerprint(spark, table) != before
    assert jobs.catalog_headline(spark, folder).first().n_items > small


def test_concurrent_builders_do_not_clash(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor

    path = os.path.join(scratch, "shared")
    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(lambda i: materialize_if_absent(spark, path, lambda: spark.range(100))[0].count(), range(4)))
    assert results == [100] * 4
