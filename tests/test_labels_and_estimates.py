"""Label paths, wide-form round trips, estimators and learned segments."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.operators.cleaning import clean_catalog, item_labels
from storelens.operators.labels import (
    assign_principal_label,
    label_display_names,
    label_rank_by_count,
    multi_hot_encode,
    unpivot_indicators,
)
from storelens.operators.quantiles import approx_quantile, exact_quantile
from storelens.plans import analyses
from storelens.schema import DEFAULT_LABEL
from storelens.sources.tables import read_table


@pytest.fixture(scope="module")
def catalog(spark, data_dir):
    return clean_catalog(read_table(spark, os.path.join(data_dir, "sf0.01"), "app_snapshots")).cache()


def test_principal_label_is_the_best_ranked_own_label(catalog):
    rank = {r.label: r["rank"] for r in label_rank_by_count(catalog).collect()}
    got = assign_principal_label(catalog, label_rank_by_count(catalog)).select("record_id", "labels", "principal_label")
    for row in got.collect():
        assert row.principal_label == (min(row.labels, key=rank.get) if row.labels else DEFAULT_LABEL)


def test_unranked_labels_are_never_principal(spark):
    items = spark.createDataFrame(
        [(1, ["New", "Rare"]), (2, ["New"]), (3, []), (4, None)], "record_id long, labels array<string>"
    )
    ranking = spark.createDataFrame([("Common", 1), ("Rare", 2)], "label string, rank int")
    got = {r.record_id: r.principal_label for r in assign_principal_label(items, ranking).collect()}
    assert got == {1: "Rare", 2: DEFAULT_LABEL, 3: DEFAULT_LABEL, 4: DEFAULT_LABEL}


def test_multi_hot_round_trip(catalog):
    wide = multi_hot_encode(catalog.select("record_id", "labels")).drop("labels")
    back = unpivot_indicators(wide, ["record_id"])
    expected = item_labels(catalog).where(~F.col("label").contains("_")).withColumn(
        "label", F.col("label")
    )
    got = back.where(F.col("label").isin([r.label for r in expected.select("label").distinct().collect()]))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    unlabelled = wide.join(catalog.where(F.size("labels") == 0).select("record_id"), "record_id")
    ind = [c for c in wide.columns if c.startswith("Genre_")]
    assert unlabelled.where(F.coalesce(*[F.col(f"`{c}`") for c in ind]).isNotNull()).count() == 0


def test_indicator_collisions_rejected(spark):
    df = spark.createDataFrame([(1, ["A B", "A_B"])], "record_id long, labels array<string>")
    with pytest.raises(ValueError):
        multi_hot_encode(df)
    df2 = spark.createDataFrame([(1, ["Indie", "indie"])], "record_id long, labels array<string>")
    with pytest.raises(ValueError):
        multi_hot_encode(df2)
    vocab = spark.createDataFrame([("A B",), ("A_B",)], "label string")
    with pytest.raises(Exception):
        label_display_names(vocab).collect()


def _np_quantile(values, q):
    return float(np.quantile(np.array(values, dtype=float), q))


def test_exact_and_approx_quantiles(spark):
    rng = np.random.default_rng(3)
    for n in [1, 2, 3, 10, 257, 20000]:
        vals = [float(x) for x in rng.integers(0, 500, size=n)]
        df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
        assert exact_quantile(df, "x", 0.85).first()[0] == pytest.approx(_np_quantile(vals, 0.85))
        est = approx_quantile(df, "x", 0.5).first()[0]
        assert _np_quantile(vals, 0.49) - 1e-9 <= est <= _np_quantile(vals, 0.51) + 1e-9
        est85 = approx_quantile(df, "x", 0.85).first()[0]
        assert _np_quantile(vals, 0.84) - 1e-9 <= est85 <= _np_quantile(vals, 0.86) + 1e-9
    empty = spark.createDataFrame([(None,)], "x double")
    assert approx_quantile(empty, "x", 0.5).first()[0] is None


def test_approx_jobs_within_tolerance(catalog):
    exact = {r.record_id: r for r in analyses.reception_profiles(catalog).collect()}
    approx = analyses.reception_profiles_approx(catalog).collect()
    peaks = [r.peak_ccu for r in exact.values()]
    lo, hi = _np_quantile(peaks, 0.84), _np_quantile(peaks, 0.86)
    assert {r.record_id for r in approx} == set(exact)
    for r in approx:
        assert lo - 1e-9 <= r.threshold <= hi + 1e-9
        if not (lo <= r.peak_ccu <= hi):
            assert r.profile == exact[r.record_id].profile
    est = analyses.retention_median_approx(catalog).first()
    cohort = [r.avg_playtime_forever for r in analyses.retention_intensity(catalog).collect()]
    assert est.n_items == len(cohort)
    assert _np_quantile(cohort, 0.49) - 1e-9 <= est.median_estimate <= _np_quantile(cohort, 0.51) + 1e-9


def test_distinct_apps_estimate(catalog):
    est = {r.label: r.n_apps_estimate for r in analyses.label_distinct_apps_approx(catalog).collect()}
    exact = {
        r.label: r.n
        for r in catalog.select("app_id", F.explode("labels").alias("label"))
        .groupBy("label").agg(F.count_distinct("app_id").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for label, n in exact.items():
        if n <= 100:
            assert est[label] == n
        else:
            assert abs(est[label] - n) <= 0.05 * n


def test_reception_clusters_recover_blobs(spark):
    rng = np.random.default_rng(5)
    rows, truth = [], {}
    centres = [(1e3, 0.2), (1e3, 0.95), (1e5, 0.6)]
    rid = 0
    for k, (peak, sat) in enumerate(centres):
        for _ in range(60):
            rid += 1
            p = float(peak * 10 ** rng.normal(0, 0.05))
            s = float(min(1.0, max(0.0, sat + rng.normal(0, 0.02))))
            rows.append((rid, f"made-up {rid}", p, s, 5000.0))
            truth[rid] = k
    items = spark.createDataFrame(rows, "record_id long, name string, peak_ccu double, satisfaction_ratio double, total_reviews double")
    got = {r.record_id: r.segment for r in analyses.reception_clusters(items, ccu_min=0, reviews_min=0, k=3).collect()}
    assert len(got) == len(rows)
    for k in range(3):
        members = {got[i] for i, t in truth.items() if t == k}
        assert len(members) == 1
    assert len(set(got.values())) == 3


def test_grouped_quantiles_with_a_hot_group(spark):
    from storelens.operators.quantiles import grouped_exact_medians, grouped_exact_quantiles

    rng = np.random.default_rng(11)
    rows = []
    for i in range(30000):
        group = "hot" if i % 3 else f"g{i % 13}"
        value = None if i % 97 == 0 else float(rng.normal(0, 1))
        rows.append((group, value, float(i % 5)))
    rows += [("single", 2.5, None), ("empty", None, None)]
    df = spark.createDataFrame(rows, "g string, v double, w double").repartition(7)
    by_group = {}
    for g, v, _ in rows:
        if v is not None:
            by_group.setdefault(g, []).append(v)
    result = grouped_exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p85": 0.85}, count_as="n")
    got = {r.g: r for r in result.collect()}
    assert set(got) == set(by_group)
    for g, vals in by_group.items():
        assert got[g].n == len(vals)
        assert got[g].p50 == pytest.approx(float(np.quantile(vals, 0.5)), abs=1e-12)
        assert got[g].p85 == pytest.approx(float(np.quantile(vals, 0.85)), abs=1e-12)
    medians = {r.g: (r.mv, r.mw) for r in grouped_exact_medians(df, ["g"], {"mv": "v", "mw": "w"}).collect()}
    assert medians["single"] == (2.5, None)
    assert medians["hot"][1] == float(np.median([w for g, _, w in rows if g == "hot"]))


def test_exact_quantiles_without_groups(spark):
    from storelens.operators.quantiles import grouped_exact_quantiles

    vals = [float(x) for x in np.random.default_rng(2).normal(size=5000)] + [0.5] * 700
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "v double").repartition(9)
    row = grouped_exact_quantiles(df, [], "v", {"m": 0.5, "p": 0.85, "top": 1.0}, count_as="n").first()
    assert row.n == len(vals)
    assert row.m == pytest.approx(float(np.quantile(vals, 0.5)), abs=1e-12)
    assert row.p == pytest.approx(float(np.quantile(vals, 0.85)), abs=1e-12)
    assert row.top == max(vals)


def test_exact_quantiles_keep_a_null_group_and_odd_values(spark):
    from storelens.operators.quantiles import grouped_exact_quantiles

    rows = [(None, -5.0), (None, 1e300), (None, -0.001), ("a", float("inf")), ("a", 0.0), ("a", -0.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.m) for r in grouped_exact_quantiles(df, ["g"], "v", {"m": 0.5}, count_as="n").collect()}
    assert got == {None: (3, -0.001), "a": (3, 0.0)}
