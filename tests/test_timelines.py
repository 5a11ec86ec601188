"""Figures over deliveries, quarters and months."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from storelens.operators.moments import blocks_around, blocks_of_span, with_moments_before
from storelens.plans import jobs, timelines
from storelens.plans import timelines_sql as sql

CASES = {
    "catalog_headline_history": (jobs.catalog_headline_history, sql.CATALOG_HEADLINE_HISTORY),
    "profile_transitions": (jobs.profile_transitions, sql.PROFILE_TRANSITIONS),
    "retention_since_launch": (jobs.retention_since_launch, sql.RETENTION_SINCE_LAUNCH),
    "recent_review_reception": (jobs.recent_review_reception, sql.RECENT_REVIEW_RECEPTION),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, name, tables):
    job, query = CASES[name]
    folder = os.path.join(data_dir, tables)
    assert_same_rows(job(spark, folder), folder, query)


def test_blocks_hold_each_moment_of_a_span_once(spark):
    n = 21
    spans = spark.createDataFrame([(a, b) for a in range(n) for b in range(a + 1, n + 1)], "a bigint, b bigint")
    pieces = spans.withColumn("block", F.explode(blocks_of_span(F.col("a"), F.col("b"))))
    moments = spark.range(n).withColumn("block", F.explode(blocks_around(F.col("id"), F.lit(n))))
    held = pieces.join(moments, "block").groupBy("a", "b").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    rows = held.collect()
    assert len(rows) == n * (n + 1) // 2
    assert all(r.ids == list(range(r.a, r.b)) for r in rows)


def test_moments_before(spark):
    rng, start = random.Random(4), dt.datetime(2025, 3, 1)
    moments = [start + dt.timedelta(hours=rng.randrange(900)) for _ in range(60)]
    times = [start + dt.timedelta(hours=rng.randrange(-50, 1000)) for _ in range(300)]
    records = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    got = with_moments_before(records, "t", spark.createDataFrame([(m,) for m in moments], "m timestamp_ntz"), "m", "n").collect()
    assert sorted((r.t, r.n) for r in got) == sorted((t, sum(m < t for m in set(moments))) for t in times)


CRAWLS = "record_id bigint, app_id bigint, crawled_at timestamp_ntz, release_year int, price double, labels array<string>"


def test_headlines_equal_the_catalog_at_each_delivery(spark):
    """Made-up crawls: prices, years and labels come and go, and some deliveries are earlier than all crawls."""
    rng, start = random.Random(7), dt.datetime(2025, 1, 10)
    rows = [
        (i, rng.randrange(12), start + dt.timedelta(hours=rng.randrange(2000)), rng.randrange(2014, 2026), rng.choice([None, 1.0, 5.0, 60.0]), rng.sample("abcdefgh", rng.randrange(3)))
        for i in range(150)
    ]
    catalog = spark.createDataFrame(rows, CRAWLS)
    times = [start - dt.timedelta(days=3), start - dt.timedelta(days=1), *[start + dt.timedelta(hours=rng.randrange(2100)) for _ in range(9)], rows[0][2]]
    batches = spark.createDataFrame([(t,) for t in [*times, times[0]]], "delivered_at timestamp_ntz")
    expected = []
    for moment in sorted(set(times)):
        newest = {r[1]: r for r in sorted(rows, key=lambda r: (r[2], r[0])) if r[2] <= moment}.values()
        years, prices = [r[3] for r in newest], [r[4] for r in newest if r[4] is not None]
        labels = {x for r in newest for x in r[5]}
        expected.append((moment, len(newest), min(years, default=None), max(years, default=None), len(labels), min(prices, default=None), max(prices, default=None)))
    assert sorted(map(tuple, timelines.catalog_headline_history(catalog, batches).collect())) == expected
    empty = timelines.catalog_headline_history(catalog.limit(0), batches).collect()
    assert len(empty) == len(expected) and {tuple(r)[1:] for r in empty} == {(0, None, None, 0, None, None)}
    assert timelines.catalog_headline_history(catalog, batches.limit(0)).collect() == []


def test_profiles_that_arrive_leave_a_quarter_later(spark, data_dir):
    rows = jobs.profile_transitions(spark, os.path.join(data_dir, "sf0.01"), 100, 100).collect()
    moments = sorted({r.moment for r in rows})
    count = lambda side, moment, profile: sum(r.n_apps for r in rows if r.moment == moment and r[side] == profile)
    profiles = {r.to_profile for r in rows} - {timelines.OUTSIDE}
    assert len(moments) > 4 and len(profiles) > 3
    for before, after in zip(moments, moments[1:]):
        assert all(count("to_profile", before, p) == count("from_profile", after, p) for p in profiles)


def test_backlash(spark):
    """Made-up reviews of one app: praise, then a month of anger, a correction and a pause."""
    months = [(1, 900, 100), (2, 950, 300), (3, 940, 310), (5, 1040, 310)]
    rows = [(i, 7, dt.datetime(2025, m, 3), float(p), float(n), float(p + n), p / (p + n)) for i, (m, p, n) in enumerate(months)]
    catalog = spark.createDataFrame(rows, "record_id int, app_id int, crawled_at timestamp_ntz, positive double, negative double, total_reviews double, satisfaction_ratio double")
    got = sorted(map(tuple, timelines.recent_review_reception(catalog).collect()))
    assert got == [
        (7, dt.date(2025, 2, 1), 250.0, 0.2, 0.9, True),
        (7, dt.date(2025, 5, 1), 100.0, 1.0, 940 / 1250, False),
    ]
