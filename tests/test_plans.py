"""Physical plan shape: no Python evaluation, the expected exchanges, no
cross joins, and per-group limits applied before the shuffle."""

import os
import re

import pytest

from storelens.operators.cleaning import clean_catalog
from storelens.operators.sampling import stratified_sample
from storelens.plans import analyses
from storelens.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    # Cached frames of other tests would replace these plans by cache scans.
    spark.catalog.clearCache()
    return read_table(spark, os.path.join(data_dir, "sf0.01"), "app_snapshots")


def test_cleaning_is_one_exchange_and_no_python(raw):
    plan = physical(clean_catalog(raw))
    assert not any(n in plan for n in PYTHON_NODES)
    exchanges = re.findall(r"Exchange (\w+)\(([^)]*)", plan)
    assert len(exchanges) == 1, exchanges
    assert exchanges[0][0] == "hashpartitioning" and "record_id" in exchanges[0][1], exchanges


def test_scan_reads_only_needed_columns(raw):
    df = analyses.top_labels_by_sales(clean_catalog(raw))
    text = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all("about_the_game" not in s and "header_image" not in s for s in schemas)


@pytest.mark.parametrize(
    "analysis",
    [
        analyses.top_labels_by_count,
        analyses.principal_labels,
        analyses.focus_labels,
        analyses.popularity_reception,
        analyses.reception_profiles,
        analyses.retention_intensity,
        analyses.label_cooccurrence,
        analyses.label_reception_stats,
        analyses.catalog_headline,
    ],
    ids=lambda f: f.__name__,
)
def test_analyses_have_no_python_and_no_cross_join(raw, analysis):
    plan = physical(analysis(clean_catalog(raw)))
    assert not any(n in plan for n in PYTHON_NODES + CROSS_NODES)


def test_group_limit_before_shuffle(raw):
    catalog = clean_catalog(raw)
    plans = [
        physical(stratified_sample(catalog.select("record_id", "release_year"), "release_year", n=50)),
        physical(analyses.top_apps_by_label(catalog)),
    ]
    for plan in plans:
        assert "WindowGroupLimit" in plan and "Partial" in plan
