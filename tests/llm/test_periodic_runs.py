"""Runs of words against all periods of small texts, and digests on written-out answers."""

import hashlib
import random

import numpy as np

from storelens.llm.periodic_runs import find_runs, run_report, runs_of, suffix_tree
from storelens.llm.text_arrays import BLOCK_BYTES


def brute_force(words, shortest=12):
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(shortest, 2 * period):
                found.setdefault((start, end + period - start), period)  # the smallest period comes first
            start = end + 1
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    again = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in again)


def looping_texts(n, seed):
    """Made up: few different words, many of them in loops."""
    rng = random.Random(seed)
    for _ in range(n):
        words = [rng.choice("aAbcé"[: rng.randint(1, 5)]) for _ in range(rng.randint(0, 70))]
        if words and rng.random() < 0.6:
            a, p = rng.randrange(len(words)), rng.randint(1, 20)
            words = [words[min(a + (i - a) % p, i)] if i >= a else w for i, w in enumerate(words)]
        yield words


def test_suffix_order():
    rng = random.Random(2)
    for _ in range(200):
        words = [rng.randrange(3) for _ in range(rng.randint(1, 30))]
        suffixes, common = suffix_tree(words)
        closed = [*words, -1]
        assert suffixes.tolist() == sorted(range(len(closed)), key=lambda i: closed[i:])
        for k in range(1, len(closed)):
            a, b = closed[suffixes[k - 1] :], closed[suffixes[k] :]
            assert common[k] == next(i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y)


def test_runs_of_all_lengths():
    for words in looping_texts(400, 3):
        if words:
            codes = np.array([ord(w) for w in words])
            assert [tuple(r) for r in runs_of(codes, 2).tolist()] == brute_force(words, 2), words


def test_whole_table(spark):
    texts = [" ".join(w) for w in looping_texts(600, 4)]
    texts += [None, "", " \t\n", "a b " * 12, "\x0b" + "x\ty\r\n" * 9, " ".join("abcdefghijkl" * 3000), "w" * BLOCK_BYTES + " v" * 20, "one two " * 3 + "three " * 11]
    docs = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(docs).collect()]
    expected = []
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 36000, 12)] if len(words) > 30000 else brute_force(words)
        expected.append((i // 2, runs, collapsed(words, runs)))
    assert sorted(got) == sorted(expected)


def test_report(spark):
    text = "x " + "a b c " * 4 + "y " + "d " * 12 + "e"
    (row,) = run_report(find_runs(spark.createDataFrame([(1, text)], "doc_id int, text string"))).collect()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(row) == (1, 2, 1, 12, 3, 4000, sha("1,12,3\n14,12,1\n"), sha("x a b c y d e"))
    (row,) = run_report(find_runs(spark.createDataFrame([(1, None)], "doc_id int, text string"))).collect()
    assert tuple(row) == (1, 0, None, None, None, None, sha(""), sha(""))
    assert run_report(find_runs(spark.createDataFrame([], "doc_id int, text string"))).collect() == []
