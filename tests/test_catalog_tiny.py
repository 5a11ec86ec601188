"""Cleaning and analyses on the tiny export, against literal expected values."""

import pytest
from pyspark.sql import functions as F

from storelens.operators.cleaning import clean_catalog, quarantine_rejected, reduce_export
from storelens.plans import analyses
from tiny_catalog import EXPECTED, raw_frame


@pytest.fixture(scope="module")
def catalog(spark):
    return clean_catalog(raw_frame(spark)).cache()


def test_clean_catalog_values(catalog):
    rows = {r.record_id: r for r in catalog.collect()}
    assert sorted(rows) == list(range(1, 11))
    for rid, (year, owners, total, sat, ret, skew, _, _) in EXPECTED.items():
        r = rows[rid]
        assert r.release_year == year
        assert r.owners_mid == owners
        assert r.total_reviews == total
        assert r.satisfaction_ratio == pytest.approx(sat) if sat is not None else r.satisfaction_ratio is None
        assert r.retention_ratio == pytest.approx(ret) if ret is not None else r.retention_ratio is None
        assert r.playtime_skew == pytest.approx(skew) if skew is not None else r.playtime_skew is None
    assert rows[4].labels == ["Indie", "RPG"]
    assert rows[2].genres == "Action"
    assert rows[3].genres == ",Indie"
    assert rows[7].labels == [] and rows[7].genres is None
    assert rows[8].price is None


def test_quarantine(spark):
    got = {(r.record_id, r.reason) for r in quarantine_rejected(raw_frame(spark)).collect()}
    assert got == {(11, "before_2014"), (12, "no_date")}


def test_reduce_export_keeps_copies_and_year_suffix(spark):
    raw = raw_frame(spark).withColumn("header_image", F.lit("x"))
    for c in ["full_audio_languages", "required_age", "achievements", "notes", "website", "support_url",
              "support_email", "discount", "dlc_count", "about_the_game"]:
        raw = raw.withColumn(c, F.lit("x"))
    ids = sorted(r.record_id for r in reduce_export(raw).collect())
    assert ids == [1, 1, 2, 3, 5, 6, 7, 9, 10]


def test_reduce_export_unknown_column(spark):
    with pytest.raises(ValueError):
        reduce_export(raw_frame(spark))


def test_principal_and_focus(catalog):
    principal = {r.record_id: r.principal_label for r in analyses.principal_labels(catalog).collect()}
    focus = {r.record_id: r.focus_label for r in analyses.focus_labels(catalog).collect()}
    for rid, exp in EXPECTED.items():
        assert principal[rid] == exp[6]
        assert focus.get(rid) == exp[7]


def test_top_labels(catalog):
    by_count = [(r.label, r.n_items, r.rank, r.is_leader) for r in analyses.top_labels_by_count(catalog).orderBy("rank").collect()]
    assert by_count[:2] == [("Indie", 5, 1, True), ("Action", 2, 2, False)]
    assert [r[0] for r in by_count[2:]] == ["Casual", "Free to Play", "Massively Multiplayer", "RPG", "Racing"]
    by_sales = [(r.label, r.weight) for r in analyses.top_labels_by_sales(catalog).orderBy("rank").collect()]
    assert by_sales == [
        ("Action", 2250000.0), ("Indie", 1555000.0), ("Massively Multiplayer", 75000.0),
        ("Free to Play", 10000.0), ("RPG", 10000.0), ("Casual", 0.0), ("Racing", 0.0),
    ]


def test_headline(catalog):
    h = analyses.catalog_headline(catalog).first()
    assert tuple(h) == (10, 2014, 2027, 7, 0.0, 59.99)


def test_cohorts(catalog):
    sample = sorted(r.record_id for r in analyses.price_satisfaction_sample(catalog).collect())
    assert sample == [1, 2, 3, 6]
    popular = sorted(r.record_id for r in analyses.popularity_reception(catalog).collect())
    assert popular == [1, 2, 3, 4, 5, 6, 9]


def test_reception_profiles(catalog):
    rows = analyses.reception_profiles(catalog).collect()
    thresholds = {r.threshold for r in rows}
    assert len(thresholds) == 1 and thresholds.pop() == pytest.approx(76250.0)
    got = {r.record_id: r.profile for r in rows}
    assert got == {1: "Blockbuster", 2: "Polarized", 3: "Hidden Gem", 4: "Disappointing",
                   5: "Mainstream", 6: "Mainstream", 7: "Mainstream", 8: "Mainstream"}


def test_retention(catalog):
    rows = analyses.retention_quadrants(analyses.retention_intensity(catalog)).collect()
    got = {r.record_id: (r.high_retention, r.high_intensity, r.cohort_median) for r in rows}
    assert got == {1: (False, True, 350.0), 2: (True, True, 350.0), 3: (True, False, 350.0), 4: (False, False, 350.0)}


def test_empty_cohorts_keep_schema(spark, catalog):
    empty = catalog.limit(0)
    for df in [
        analyses.reception_profiles(empty),
        analyses.retention_intensity(empty),
        analyses.top_labels_by_count(empty),
        analyses.price_satisfaction_sample(empty),
    ]:
        assert df.count() == 0 and len(df.columns) >= 4
    profiles = analyses.reception_profiles(catalog, ccu_min=10**9)
    assert profiles.count() == 0
    assert "threshold" in profiles.columns
