"""Reception foretold from what is known at launch."""

import datetime as dt
import random
import statistics

import pytest

from storelens.operators.forecast import launch_reception

APPS = (
    "app_id bigint, total_reviews double, satisfaction_ratio double, labels array<string>, price double, "
    "release_date date, developers string, publishers string, supported_languages string"
)


def made_up_apps(score, n=1600):
    """Made-up apps: half carry 'RPG', some lack price, labels, studios or reviews."""
    rng = random.Random(11)
    for i in range(n):
        labels = sorted(x for x in ("Action", "Casual", "Indie", "RPG", "Racing") if rng.random() < 0.5)
        studio = rng.choice([None, *[f"Studio {k}" for k in range(300)]])
        day = dt.date(2014, 1, 1) + dt.timedelta(days=rng.randrange(4000))
        yield i, rng.choice([20.0, 500.0, 900.0, None] if i % 5 == 0 else [500.0]), score(labels, rng), labels, rng.choice([None, 0.0, 9.99, 59.99]), day, studio, studio, rng.choice([None, "['English', 'German']"])


def error_and_variance(rows):
    rated = [r for r in rows if r.satisfaction_ratio is not None]
    assert len(rated) > 1000
    return statistics.fmean((r.predicted - r.satisfaction_ratio) ** 2 for r in rated), statistics.pvariance(r.satisfaction_ratio for r in rated)


def test_one_label_decides(spark):
    apps = spark.createDataFrame(list(made_up_apps(lambda labels, rng: 0.9 if "RPG" in labels else 0.4)), APPS)
    rows = launch_reception(apps).collect()
    assert len(rows) == 1600 and all(0 <= r.predicted <= 1 for r in rows)
    error, variance = error_and_variance(rows)
    assert error < variance / 10


def test_chance_is_not_learned(spark):
    rows = list(made_up_apps(lambda labels, rng: rng.random()))
    got = launch_reception(spark.createDataFrame(rows, APPS)).collect()
    error, variance = error_and_variance(got)
    assert error < 1.05 * variance
    # An app's own reception plays no part in its prediction.
    own = lambda answer: next(r.predicted for r in answer if r.app_id == 1)
    changed = [(*r[:2], 1 - r[2], *r[3:]) if r[0] == 1 else r for r in rows]
    assert own(launch_reception(spark.createDataFrame(changed, APPS)).collect()) == pytest.approx(own(got), abs=1e-12)


def test_nothing_to_learn_from(spark):
    apps = spark.createDataFrame([(1, 5.0, 0.9, [], None, None, None, None, None)], APPS)
    assert [tuple(r) for r in launch_reception(apps).collect()] == [(1, None, 0.5)]
    assert launch_reception(apps.limit(0)).collect() == []
