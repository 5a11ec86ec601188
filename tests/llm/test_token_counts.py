"""Trie-shared token counts against a plain best-split search per word."""

import random

from made_up import documents

from storelens.llm.token_counts import LONG_WORD, PrefixTrie, count_tokens, unigram_scores


def slow_count(word: bytes, scores: dict[bytes, float]) -> int:
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        options = [(best[s][0] + scores[word[s:end]], best[s][1] + 1) for s in range(end) if word[s:end] in scores]
        best.append(max(options, key=lambda x: x[0]))
    return best[-1][1]


def test_trie_equals_plain_search():
    scores, rng = unigram_scores(), random.Random(5)
    trie = PrefixTrie(scores)
    words = ["".join(rng.choices(["the", "re", "s", "é", "tion", "a"], k=rng.randint(1, 6))).encode() for _ in range(300)]
    assert [trie.count(w) for w in words] == [slow_count(w, scores) for w in words]


def test_long_words_stay_out_of_the_trie():
    scores, rng = unigram_scores(), random.Random(6)
    trie = PrefixTrie(scores)
    for size in (LONG_WORD + 1, LONG_WORD + 300):
        word = "".join(rng.choices(["the", "re", "s", "é", "tion", "a"], k=size)).encode()[:size]
        assert trie.count(word) == slow_count(word, scores)
    assert len(trie.best) == 1


def test_whole_texts_and_odd_rows(spark):
    scores = unigram_scores()
    rows = [(i, t) for i, t, _ in documents(60)] + [(100, None), (101, ""), (102, " \n\t"), (103, "a b"), (103, "a b"), (104, "ab " * 500_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_tokens int")
    got = count_tokens(docs).collect()
    expected = []
    for i, text in rows:
        words = (text or "").encode().split()
        counts = {w: slow_count(b" " + w, scores) for w in set(words)}
        expected.append((i, len(words), sum(counts[w] for w in words)))
    assert sorted(map(tuple, got)) == sorted(expected)
    assert count_tokens(docs.limit(0)).collect() == []
