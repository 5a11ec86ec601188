"""Language identification: held-out accuracy, exact code lengths, odd rows."""

from math import log2

import numpy as np
import pytest
from made_up import documents, words

from storelens.llm import language_id
from storelens.llm.language_id import ContextTrees


def slow_bits(texts, order, text):
    """Prediction by partial matching straight from its definition, for one language."""
    counts = {}
    for t in texts:
        for i, b in enumerate(t):
            for d in range(min(order, i) + 1):
                counts.setdefault(t[i - d : i], {}).setdefault(b, 0)
                counts[t[i - d : i]][b] += 1

    def probability(context, b):
        shorter = (lambda x: probability(context[1:], x)) if context else (lambda x: 1 / 256)
        if context not in counts:
            return shorter(b)
        here = counts[context]
        total, kinds = sum(here.values()), len(here)
        if b in here:
            return here[b] / (total + kinds)
        left = 1 - sum(shorter(x) for x in here)
        return kinds / (total + kinds) * shorter(b) / max(left, 1e-9)

    return -sum(log2(probability(text[max(0, i - order) : i], b)) for i, b in enumerate(text))


def test_code_lengths_equal_the_definition():
    known = {"x": ["abab ba", "aab"], "y": ["ccd é", "dcc"]}
    trees = ContextTrees.fit(known)
    texts = [b"abba", b"", "cdé a?".encode(), b"zz"]
    got = trees.code_lengths(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    for row, text in zip(got, texts, strict=True):
        assert row == pytest.approx([slow_bits([t.encode() for t in known[x]], 4, text) for x in "xy"], rel=1e-5)


def test_held_out_accuracy_and_odd_rows(spark):
    rows = documents(300)
    odd = [(1000, None, "aa"), (1001, "", None), (1002, "12 !?", "bb"), (1003, "x" * 3_000_000, None), (1003, "x" * 3_000_000, None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows + odd], "doc_id long, text string, lang string, score double")
    got = [r.asDict() for r in language_id.predict_languages(docs).collect()]
    assert len(got) == len(rows) + len(odd)
    truth = {i: lang for i, _, lang in rows}
    held_out = [r for r in got if r["held_out"] and r["doc_id"] in truth]
    assert len(held_out) > 60 and sum(r["lang_pred"] == truth[r["doc_id"]] for r in held_out) > 0.95 * len(held_out)
    for r in got:
        assert 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") == (r["doc_id"] in (1000, 1001, 1002))


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert [tuple(r)[2:] for r in language_id.predict_languages(docs).collect()] == [("und", 0.0)]
    assert language_id.predict_languages(docs.limit(0)).collect() == []
