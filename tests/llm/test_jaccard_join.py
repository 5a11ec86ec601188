"""Near-duplicate groups against all pairs compared one by one."""

import random

from storelens.llm import jaccard_join
from storelens.llm.jaccard_join import near_duplicates


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    ids = sorted(sets)
    for x in ids:
        for y in ids:
            a, b = sets[x], sets[y]
            if x < y and a and b and 100 * len(a & b) >= 90 * len(a | b) and group[x] != group[y]:
                low, high = sorted((group[x], group[y]))
                group = {i: low if g == high else g for i, g in group.items()}
    return sorted((i, len(sets[i]), group[i]) for i, _ in rows)


def made_up_rows():
    rng = random.Random(9)
    some = lambda n: [rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 4) for _ in range(n)]
    common, rows = some(30), []
    for _ in range(12):  # families of copies with a few changed words
        base = some(rng.randint(20, 150)) + common
        for _ in range(12):
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = "changed" + str(rng.randint(0, 9))
            rows.append(" ".join(words))
    rows += [" ".join(some(rng.randint(1, 80)) + common) for _ in range(60)]
    rows += [None, "", " \n", "one", "ONE", "one two", "two one", "one two", "xa " * 20_000, "é É", "é é"]
    rng.shuffle(rows)
    return list(enumerate(rows)) + [(3, rows[3])]


def test_equals_all_pairs(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int")
    assert sorted(map(tuple, near_duplicates(docs).collect())) == brute_force(rows)
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 300)  # groups in many blocks
    assert sorted(map(tuple, near_duplicates(docs).collect())) == brute_force(rows)


def test_shingles_are_moved_once_to_find_what_they_share(spark):
    nodes = spark.createDataFrame([(1, 9, [4, 5]), (2, 9, [5, 6])], "node long, n long, prefix0 array<long>")
    meetings = jaccard_join._meetings(nodes, "prefix0", 90)
    assert [(r.node, r.pivots) for r in meetings.orderBy("node").collect()] == [(1, [1]), (2, [1])]
    plan = meetings._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(shingle") == 1


def test_equal_texts_of_a_batch_have_one_prefix(spark):
    docs = spark.createDataFrame([(i, "one two three four five") for i in range(50)], "doc_id long, text string").coalesce(1)
    prefixes = jaccard_join._prefixes(docs, 3, 90, jaccard_join.frequent_shingles(docs, 3))
    assert prefixes.where("size(prefix0) > 0").count() == 1
    assert sorted(map(tuple, near_duplicates(docs).collect())) == [(i, 3, 0) for i in range(50)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).collect() == []
