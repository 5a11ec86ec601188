"""Near-duplicate vectors against all cosines, with crowded cells and odd vectors."""

import random
from math import inf, isfinite, nan, sqrt

import pytest

from storelens.llm import vector_copies
from storelens.llm.vector_copies import LatticeHasher, near_duplicates, nearest_point

SCHEMA = "vec_id long, embedding array<double>, label int, node int, links int"


def brute_force(rows, cosine=0.93):
    usable = [(i, v, label) for i, v, label in rows if label is not None and v and all(x is not None and isfinite(x) for x in v) and any(v)]
    near = {at: set() for at in range(len(rows))}
    places = [at for at, r in enumerate(rows) if r in usable]
    for a in places:
        for b in places:
            x, y = rows[a][1], rows[b][1]
            if a != b and rows[a][2] == rows[b][2] and len(x) == len(y):
                product = sum(p * q for p, q in zip(x, y, strict=True))
                if product / sqrt(sum(p * p for p in x)) / sqrt(sum(q * q for q in y)) >= cosine:
                    near[a].add(b)
    out = []
    for a in near:
        reached, waiting = {a}, [a]
        while waiting:
            new = near[waiting.pop()] - reached
            reached |= new
            waiting += new
        component = min(rows[b][0] for b in reached)
        out.append((rows[a][0], len(near[a]), component, component == rows[a][0]))
    return sorted(out)


def made_up_vectors(size=24):
    """Made up: groups of near copies, exact copies, chains of similar vectors, and vectors that cannot be compared."""
    rng = random.Random(5)
    fresh = lambda: [rng.gauss(0, 1) for _ in range(size)]
    rows, centre = [], fresh()
    rows += [(i, [x + rng.gauss(0, 0.05) for x in centre], 1) for i in range(100, 160)]
    rows += [(i, centre, 1 + i % 2) for i in range(200, 230)]
    turn = fresh()
    rows += [(300 + i, [x + i * 0.25 * y for x, y in zip(centre, turn, strict=True)], 3) for i in range(12)]
    rows += [(i, fresh(), i % 3) for i in range(400, 480)]
    rows += [(500, [2.5 * x for x in centre], 1), (501, [-x for x in centre], 1), (502, centre[:9], 1), (503, centre[:9], 1)]
    return rows + [(600, None, 1), (601, [], 1), (602, [0.0] * size, 1), (603, [nan] * size, 1), (604, [inf, *centre[1:]], 1), (605, [None, *centre[1:]], 1), (606, centre, None), (606, centre, None)]


@pytest.mark.parametrize("block", [vector_copies.BLOCK_MEMBERS, 10])
def test_equals_all_cosines(spark, monkeypatch, block):
    monkeypatch.setattr(vector_copies, "BLOCK_MEMBERS", block)
    rows = made_up_vectors()
    vectors = spark.createDataFrame([(*r, 7, 7) for r in rows], SCHEMA)
    assert sorted(map(tuple, near_duplicates(vectors).collect())) == brute_force(rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_lattice_cells_and_recall():
    np = pytest.importorskip("numpy")
    rng = np.random.default_rng(0)
    steps = LatticeHasher().steps
    assert len(np.unique(steps, axis=0)) == 240 and np.allclose((steps**2).sum(1), 2)
    x = rng.normal(size=(500, 8)) * 3
    near = nearest_point(x)
    assert (((x - near) ** 2).sum(1)[:, None] <= ((x[:, None] - near[:, None] - steps) ** 2).sum(2) + 1e-9).all()
    a = rng.normal(size=(4000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = rng.normal(size=a.shape)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.93 * a + (1 - 0.93**2) ** 0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
    hasher = LatticeHasher()
    p, q = (hasher.cells(v, np.ones(len(v))) for v in (a, b))
    assert ((p[:, :, :1] == q) | (q[:, :, :1] == p)).any((1, 2)).mean() > 0.97
