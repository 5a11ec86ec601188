"""Benchmark contamination against a plain search for every window."""

import hashlib
import random
import re

from storelens.llm.decontamination import contamination


def plain_words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items):
    words = plain_words(text)
    hit, found = set(), set()
    for item, passage in items:
        parts = plain_words(passage)
        size = min(13, len(parts))
        for w in range(len(parts) - size + 1) if size else ():
            for p in range(len(words) - size + 1):
                if words[p : p + size] == parts[w : w + size]:
                    hit |= set(range(p, p + size))
                    found |= {str(item)} if item is not None else set()
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)


def test_equals_plain_search(spark):
    rng = random.Random(11)
    some = lambda n: " ".join(rng.choices(["the", "of", "Ab", "cé", "É", "x1", "zu", "ko", "ba"], k=n))
    items = [(i, some(rng.choice([1, 3, 13, 14, 20, 40]))) for i in range(2, 14)]
    items += [(14, None), (15, " .! "), (None, "lonely words here"), (16, items[0][1]), (16, items[0][1]), (17, "aa " * 30)]
    texts = [some(rng.randint(0, 60)) for _ in range(40)]
    for _, passage in items[:12] * 2:
        words = (passage or "").split()
        cut = words[rng.randint(0, 3) :]
        texts.append(f"{some(rng.randint(0, 400))}, {'! '.join(cut).upper()} - {some(5)}")
    texts += [None, "", "...", "Lonely words HERE", "aa " * 50, some(100_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x")], "doc_id long, text string, term string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contamination(docs, benchmark).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        if row.n_words < 50_000:
            assert tuple(row)[1:6] == expected(texts[row.doc_id], items), row


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert [r.n_hit for r in contamination(docs, benchmark.limit(0)).collect()] == [0]
    assert contamination(docs.limit(0), benchmark).collect() == []


def test_proximity_of_reordered_words(spark):
    docs = spark.createDataFrame([(1, "beta far alpha then gamma"), (2, "alpha " + "x " * 60 + "beta gamma")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string")
    assert {r.doc_id: (r.n_hit, r.n_near_items) for r in contamination(docs, benchmark).collect()} == {1: (0, 1), 2: (0, 0)}
