"""The pipeline on a few made-up documents, credentials included."""

import random

from made_up import documents, words

import corpus_pipeline
from storelens.llm import byte_bpe


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(8)
    rows = [(i, t + " " + words(rng, "aa", 12), lang) for i, t, lang in documents(40)]
    copy, passage = rows[3][1], words(rng, "bb", 15)
    rows += [(100, None, "aa"), (101, "123 !", None), (102, copy.upper(), None), (103, passage, "bb"), (104, "ba ko token=abcdefgh12 ti", "aa")]
    docs = spark.createDataFrame([(*r, "s", 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert sorted(texts) == [*range(40), 104] and texts[104] == "ba ko [SECRET] ti"
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id: bytes(r.decoded).decode() for r in byte_bpe.decode(result).collect()} == texts


def test_unlabelled_texts_with_letters_stay(spark):
    rows = [(1, "ba ko ti", None), (2, "wöl", None), (3, None, None), (4, "", None), (5, "123 !", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 2]


def test_copies_are_told_by_id_and_text(spark, tmp_path):
    rng = random.Random(5)
    first, second, third, passage = (words(rng, x, 20) for x in ("aa", "bb", "cc", "bb"))
    rows = [(1, first), (1, first), (2, second), (3, second), (3, third), (4, passage), (4, first + " ba"), (None, words(rng, "cc", 20))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[2], rows[4], rows[5], rows[7]], key=str)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(4, passage), (4, third)], docs.schema)
    assert [tuple(r) for r in corpus_pipeline.drop_benchmark_copies(spark, docs, str(tmp_path)).collect()] == [(4, third)]
