"""Filters of keys: none is lost, and rows that no table holds are not shuffled."""

import pytest

import corpus_pipeline


@pytest.fixture()
def no_broadcast_joins(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(table):
    return table._jdf.queryExecution().executedPlan().toString()


def test_texts_that_stay_are_not_shuffled(spark, no_broadcast_joins):
    rows = [(1, "ba ko"), (1, "ti"), (2, "ba ko"), (None, "ti"), (None, None), (3, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    dropped = corpus_pipeline._with_row_ids(docs.where("doc_id = 1 AND text = 'ti' OR text IS NULL")).select("doc_id")
    kept = corpus_pipeline._without(docs, dropped)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[2], rows[3], rows[6]], key=str)
    before_join = plan(corpus_pipeline._without(docs, dropped)).split("SortMergeJoin")[0]
    assert "Scan" in before_join and "Exchange" not in before_join
