"""Every analysis accepts an empty catalog and returns no rows with its columns."""

import inspect

import pytest

from storelens.operators.cleaning import clean_catalog
from storelens.plans import analyses
from tiny_catalog import raw_frame

CATALOG_ANALYSES = [
    f
    for name, f in inspect.getmembers(analyses, inspect.isfunction)
    if f.__module__ == analyses.__name__
    and list(inspect.signature(f).parameters)[:1] in (["catalog"], ["current"])
]


@pytest.mark.parametrize("analysis", CATALOG_ANALYSES, ids=lambda f: f.__name__)
def test_empty_catalog(spark, analysis):
    empty = clean_catalog(raw_frame(spark)).limit(0)
    result = analysis(empty)
    rows = result.collect()
    assert len(result.columns) >= 2
    if analysis in (analyses.catalog_headline, analyses.retention_median_approx):
        assert len(rows) == 1 and rows[0][0] == 0
    else:
        assert rows == []


def test_clusters_with_fewer_items_than_segments(spark):
    # Made-up items for the test.
    items = spark.createDataFrame(
        [(1, "a", 5000.0, 0.9, 3000.0), (2, "b", 90000.0, 0.3, 4000.0)],
        "record_id long, name string, peak_ccu double, satisfaction_ratio double, total_reviews double",
    )
    rows = analyses.reception_clusters(items, ccu_min=0, reviews_min=0, k=5).collect()
    assert len(rows) == 2 and {r.segment for r in rows} <= {0, 1}
