"""Histories, success factors, price elasticity, subtotals and frequent label sets."""

import datetime as dt
import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from storelens.operators.versions import change_history
from storelens.plans import jobs, reports
from storelens.plans import reports_sql as sql

CASES = {
    "catalog_change_history": (jobs.catalog_change_history, sql.CATALOG_CHANGE_HISTORY),
    "label_price_elasticity": (jobs.label_price_elasticity, sql.LABEL_PRICE_ELASTICITY),
    "catalog_cube": (jobs.catalog_cube, sql.CATALOG_CUBE),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, name, tables):
    job, query = CASES[name]
    folder = os.path.join(data_dir, tables)
    assert_same_rows(job(spark, folder), folder, query)


def test_history_agrees_with_the_catalog_at_any_time(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    history = jobs.catalog_change_history(spark, folder).cache()
    for moment in (dt.datetime(2024, 3, 1, 12), dt.datetime(2025, 1, 31), dt.datetime(2026, 12, 1)):
        at = F.lit(str(moment)).cast("timestamp_ntz")
        valid = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        pages = lambda df: sorted(map(repr, df.select("app_id", "name", "price", "labels", "developers").collect()))
        assert pages(valid) == pages(jobs.catalog_as_of(spark, folder, moment))


def test_versions_of_random_records(spark):
    rng, rows = random.Random(3), []
    for i in range(800):
        rows.append((rng.choice([1, 1, 1, 2, 3]), dt.datetime(2025, 1, 1) + dt.timedelta(hours=7 * rng.randrange(400)), i, rng.choice(["a", "A", None]), rng.choice([1.0, None])))
    expected = []
    for key in (1, 2, 3):
        states = {time: (x, y) for k, time, _, x, y in sorted(rows, key=lambda r: r[2]) if k == key}
        starts = [t for n, t in enumerate(sorted(states)) if not n or states[t] != states[sorted(states)[n - 1]]]
        expected += [(key, v, t, end, *states[t]) for v, (t, end) in enumerate(zip(starts, [*starts[1:], None], strict=True), 1)]
    records = spark.createDataFrame(rows, "k int, t timestamp_ntz, id int, x string, y double")
    assert sorted(map(repr, map(tuple, change_history(records, "k", "t", "id", ["x", "y"]).collect()))) == sorted(map(repr, expected))


def explained(columns, y):
    x = np.column_stack([np.ones(len(y)), *columns])
    rest = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    return 1 - (rest @ rest) / ((y - y.mean()) @ (y - y.mean()))


def made_up_apps(rng, n):
    """Made up: satisfaction depends on price and labels; 'twin' always comes with 'RPG'."""
    for i in range(n):
        labels = sorted(x for x in ("Action", "Casual", "Indie", "RPG") if rng.random() < 0.5)
        labels = labels + ["twin"] if "RPG" in labels else labels
        price, ccu, retention = rng.choice([4.99, 9.99, 59.99]), rng.uniform(50, 5000), rng.random()
        score = min(1.0, max(0.0, 0.5 + 0.004 * price + 0.1 * ("RPG" in labels) + rng.gauss(0, 0.1)))
        yield i, ccu, rng.choice([50.0, 500.0]), price if i % 9 else None, score if i % 7 else None, retention, labels


APPS = "app_id int, peak_ccu double, total_reviews double, price double, satisfaction_ratio double, retention_ratio double, labels array<string>"


def test_factors_equal_least_squares(spark):
    rows = list(made_up_apps(random.Random(2), 900))
    got = {r.factor: tuple(r)[1:] for r in reports.satisfaction_factors(spark.createDataFrame(rows, APPS)).collect()}
    cohort = [r for r in rows if r[1] > 100 and r[2] >= 100 and r[3] and r[4] is not None]
    y = np.array([r[4] for r in cohort])
    columns = {"price": [[r[3] for r in cohort]], "popularity": [np.log([r[1] for r in cohort])], "retention": [[r[5] for r in cohort]]}
    columns["labels"] = [[float(x in r[6]) for r in cohort] for x in ("Action", "Casual", "Indie", "RPG", "twin")]
    everything = sum(columns.values(), [])
    assert sorted(got) == sorted(columns)
    for factor, own in columns.items():
        without = [c for f in columns if f != factor for c in columns[f]]
        assert got[factor] == pytest.approx((len(cohort), explained(own, y), explained(without, y), explained(everything, y)), rel=1e-9)


def test_factors_that_do_not_vary(spark):
    app = lambda i, price, score: (i, 200.0 + i, 200.0, price, score, 0.5, [])
    same = [app(i, 0.1, i / 30) for i in range(20)]
    got = {r.factor: tuple(r)[1:] for r in reports.satisfaction_factors(spark.createDataFrame(same, APPS)).collect()}
    assert got["price"][:2] == got["labels"][:2] == (20, 0.0) and got["popularity"][1] > 0.9
    still = spark.createDataFrame([app(i, i + 1.0, 0.7) for i in range(20)], APPS)
    assert [tuple(r)[1:] for r in reports.satisfaction_factors(still).collect()] == [(20, None, None, None)] * 4
    assert reports.satisfaction_factors(still.limit(0)).collect() == []


def test_frequent_label_sets_equal_all_subsets(spark):
    rng = random.Random(9)
    rows = [(sorted(rng.sample(["RPG", "Racing", "a b", "é", "Indie"], rng.choice([0, 1, 2, 2, 3, 5]))), rng.choice([None, 10.0, 25.0])) for _ in range(700)]
    rows[:7] = [(["rare", "rarer"], None)] * 7  # exactly one in a hundred
    expected = []
    for size in range(1, 6):
        for found in combinations(sorted({x for labels, _ in rows for x in labels}), size):
            having = [(labels, owners) for labels, owners in rows if set(found) <= set(labels)]
            if len(having) * 100 >= len(rows) and having:
                expected.append((",".join(found), size, len(having), sum(len(x) == size for x, _ in having), sum(o or 0.0 for _, o in having)))
    catalog = spark.createDataFrame(rows, "labels array<string>, owners_mid double")
    assert sorted(map(tuple, reports.frequent_label_sets(catalog).collect())) == sorted(expected)
    assert reports.frequent_label_sets(catalog.limit(0)).collect() == []


def test_frequent_pairs_equal_cooccurrence(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    found = {r.label_set: r.n_items for r in jobs.frequent_label_sets(spark, folder).collect() if r.n_labels == 2}
    pairs = {f"{r.label_a},{r.label_b}": r.n_items for r in jobs.label_cooccurrence(spark, folder).collect()}
    assert found and found == {k: n for k, n in pairs.items() if n >= min(found.values())}
