"""Results do not depend on how the input is partitioned."""

import os

import pytest

from storelens.operators.cleaning import clean_catalog
from storelens.plans import analyses
from storelens.sources.tables import read_table

ANALYSES = [
    analyses.top_labels_by_sales,
    analyses.principal_labels,
    analyses.reception_profiles,
    analyses.retention_intensity,
    analyses.price_satisfaction_sample,
    analyses.label_reception_stats,
    analyses.label_cooccurrence,
]


@pytest.mark.parametrize("analysis", ANALYSES, ids=lambda f: f.__name__)
def test_same_result_under_any_partitioning(spark, data_dir, analysis):
    raw = read_table(spark, os.path.join(data_dir, "sf0.01"), "app_snapshots")
    results = []
    for parts in (1, 5, 17):
        catalog = clean_catalog(raw.repartition(parts))
        results.append(sorted(map(tuple, analysis(catalog).collect()), key=repr))
    assert results[0] == results[1] == results[2]
