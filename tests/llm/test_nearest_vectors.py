"""Exact vector search against all inner products, with ties and odd vectors."""

import random
from math import floor, isfinite

from storelens.llm.nearest_vectors import nearest


def brute_force(rows, k):
    rows = sorted({(i, tuple(floor(256 * x) for x in v)) for i, v in rows if i is not None and v and all(x is not None and isfinite(x) for x in v)})
    out = []
    for q, a in rows:
        if q % 5 == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in rows if i != q and len(b) == len(a))
            out += [(q, r, i, -s) for r, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def test_equals_all_products(spark):
    rng = random.Random(4)
    rows = [(i, [rng.choice([-1.5, -0.3, 0.0, 0.25, 1.0]) for _ in range(3)]) for i in range(-20, 1500)]
    rows += [(2000, None), (2005, []), (2010, [1.0, None, 0.0]), (2015, [float("nan"), 1.0, 1.0]), (2020, [float("inf"), 0.0, 0.0])]
    rows += [(2025, [1.0, 2.0]), (2030, [-3.0, 2.0]), rows[0], rows[7], (2035, [3e9, -2e9, 1.0]), (None, [1.0, 1.0, 1.0])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int")
    assert sorted(map(tuple, nearest(vectors, "vec_id % 5 = 0").collect())) == brute_force(rows, 5)
    assert nearest(vectors.limit(0), "vec_id % 5 = 0").collect() == []
