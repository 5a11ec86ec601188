"""Sampling is exact and repeatable; the threshold sweep equals per-pair runs."""

import os

import pytest
from pyspark.sql import functions as F

from storelens.operators.cleaning import clean_catalog
from storelens.operators.sampling import stratified_sample
from storelens.operators.sweep import profile_threshold_sweep
from storelens.plans import analyses
from storelens.sources.tables import read_table


def test_sample_sizes_exact_and_repeatable(spark):
    df = spark.range(0, 5000).select(
        F.col("id").alias("record_id"),
        F.when(F.col("id") % 10 < 7, "hot").when(F.col("id") % 10 < 9, "warm").otherwise("cold").alias("g"),
    ).union(spark.createDataFrame([(9999, None)], "record_id long, g string"))
    a = stratified_sample(df, "g", n=200, seed=7)
    b = stratified_sample(df.repartition(13), "g", n=200, seed=7)
    sizes = {r.g: r["count"] for r in a.groupBy("g").count().collect()}
    assert sizes == {"hot": 200, "warm": 200, "cold": 200}
    assert sorted(r.record_id for r in a.collect()) == sorted(r.record_id for r in b.collect())
    assert a.select("record_id").distinct().count() == 600
    small = stratified_sample(df.where(F.col("record_id") < 5), "g", n=200)
    assert small.count() == 5
    other = stratified_sample(df, "g", n=200, seed=8)
    assert sorted(r.record_id for r in other.collect()) != sorted(r.record_id for r in a.collect())


def _brute_force(catalog, c, r):
    rows = analyses.reception_profiles(catalog, ccu_min=c, reviews_min=r).collect()
    counts = {p: 0 for p in ["Blockbuster", "Hidden Gem", "Polarized", "Disappointing", "Mainstream"]}
    for row in rows:
        counts[row.profile] += 1
    threshold = rows[0].threshold if rows else None
    return threshold, counts


def test_sweep_equals_per_pair_profiles(spark, data_dir):
    catalog = clean_catalog(read_table(spark, os.path.join(data_dir, "sf0.01"), "app_snapshots")).cache()
    grid = [(1, 100, 100), (2, 1000, 1000), (3, 5000, 200), (4, 100, 5000), (5, 10000, 100), (6, 10**9, 100)]
    pairs = spark.createDataFrame(grid, "pair_id long, ccu_min long, reviews_min long")
    got = {}
    for row in profile_threshold_sweep(catalog, pairs).collect():
        got.setdefault(row.pair_id, [row.threshold, {}])[1][row.profile] = row.n_items
    for pid, c, r in grid:
        threshold, counts = _brute_force(catalog, c, r)
        assert got[pid][1] == counts, (pid, c, r)
        if threshold is None:
            assert got[pid][0] is None
        else:
            assert got[pid][0] == threshold


def test_sweep_with_ties_and_nulls(spark):
    rows = [(None if v is None else float(v), None if rev is None else float(rev), s) for v, rev, s in [
        (150, 200, 0.95), (150, 200, 0.2), (150, 300, 0.6), (400, 300, None), (400, 250, 0.91),
        (900, 150, 0.1), (101, 100, 0.5), (None, 500, 0.9), (700, None, 0.9), (900, 400, 0.99),
    ]]
    items = spark.createDataFrame(rows, "peak_ccu double, total_reviews double, satisfaction_ratio double")
    grid = [(i, c, r) for i, (c, r) in enumerate([(c, r) for c in (100, 150, 400, 900) for r in (100, 200, 300)])]
    pairs = spark.createDataFrame(grid, "pair_id long, ccu_min long, reviews_min long")
    got = {}
    for row in profile_threshold_sweep(items, pairs).collect():
        got.setdefault(row.pair_id, [row.threshold, {}])[1][row.profile] = row.n_items
    import numpy as np
    for pid, c, r in grid:
        cohort = [x for x in rows if x[0] is not None and x[1] is not None and x[0] > c and x[1] >= r]
        if not cohort:
            assert got[pid][0] is None and sum(got[pid][1].values()) == 0
            continue
        t = float(np.quantile([x[0] for x in cohort], 0.85))
        assert got[pid][0] == pytest.approx(t)
        exp = {p: 0 for p in got[pid][1]}
        for v, _, s in cohort:
            if s is not None and s >= 0.9:
                exp["Blockbuster" if v > t else "Hidden Gem"] += 1
            elif s is not None and s < 0.5:
                exp["Polarized" if v > t else "Disappointing"] += 1
            else:
                exp["Mainstream"] += 1
        assert got[pid][1] == exp, (pid, c, r)
