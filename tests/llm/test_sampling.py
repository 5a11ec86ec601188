"""Bounded samples of labelled rows against a plain ranking by hash."""

import pyarrow as pa
from pyspark.sql import functions as F

from storelens.llm.sampling import labelled_sample
from storelens.llm.text_arrays import blocks


def test_sample_is_the_first_rows_by_hash(spark):
    # Label 0 has most rows, label 2 fewer than wanted; label 3 is one key given many times.
    rows = [(i, 0 if i % 50 else 1 + i % 100 // 50) for i in range(30_000)] + [(99_999, 3)] * 3000 + [(7, None), (None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, label int").withColumn("text", F.lit("x"))
    hashed = docs.select("doc_id", "label", F.xxhash64("doc_id").alias("hash")).where("doc_id < 30000 AND label IS NOT NULL").collect()
    got = labelled_sample(docs.where("label IS NOT NULL OR doc_id IS NULL").dropDuplicates(["doc_id"]), docs, "label", 400).collect()
    for label in (0, 1, 2):
        first = sorted((r for r in hashed if r.label == label), key=lambda r: r.hash)[:400]
        assert sorted(r.key for r in got if r.label == label) == sorted(r.doc_id for r in first)
    assert {r.key for r in got if r.label == 3} == {99_999}


def test_blocks_hold_few_rows():
    batch = pa.RecordBatch.from_arrays([pa.array(["a"] * 10 + ["b" * 50, None, ""])], ["text"])
    parts = list(blocks(batch, "text", limit=40, most_rows=4))
    assert [p.num_rows for p in parts] == [4, 4, 2, 1, 2]
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
