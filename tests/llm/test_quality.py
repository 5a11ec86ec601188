"""Quality votes: held-out accuracy on made-up good and junk texts, odd rows."""

import random

from made_up import words

from storelens.llm import quality


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(3)
    texts = [words(rng, "aa", rng.randint(5, 80)) for _ in range(300)]
    texts = [t if i % 3 else " | ".join(w.upper() for w in t.split()) for i, t in enumerate(texts)]
    odd = [(1000, None), (1001, ""), (1002, "ba " * 400_000), (1002, "ba " * 400_000)]
    docs = spark.createDataFrame([*enumerate(texts), *odd], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(1000, 1), (1001, None), (7777, 0)], "doc_id long, quality int")
    got = quality.predict_quality(docs, labels).collect()
    assert len(got) == 304 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in got)
    held_out = [r for r in got if r.held_out and r.doc_id < 300]
    assert len(held_out) > 30 and all(r.predicted == int(r.doc_id % 3 > 0) for r in held_out)


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality.predict_quality(docs, labels).collect()] == [0.5]
    assert quality.predict_quality(docs.limit(0), labels).collect() == []
