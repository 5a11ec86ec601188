"""Previous-row values per key equal a per-key window, also for a dominant key, NULLs and extra columns."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from storelens.operators.sequences import with_previous


def test_with_previous_matches_lag(spark):
    rows = []
    for i in range(12000):
        app = 1 if i % 3 else (i % 40) + 2
        at = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=(i * 7919) % 50000)
        rows.append((app, i, at, None if i % 11 == 0 else float(i % 97)))
    rows += [(999, 1_000_000, dt.datetime(2025, 1, 1), 1.0), (None, -1, None, 2.0), (None, -2, dt.datetime(2025, 1, 3), 3.0)]
    df = spark.createDataFrame(rows, "app_id long, record_id long, crawled_at timestamp_ntz, x double").repartition(6).withColumn("extra", F.lit("z"))
    got = with_previous(df, "app_id", ["crawled_at", "record_id"], ["x", "record_id"], F.to_date("crawled_at"))
    w = Window.partitionBy("app_id").orderBy("crawled_at", "record_id")
    expected = df.withColumns({"prev_x": F.lag("x").over(w), "prev_record_id": F.lag("record_id").over(w)})
    cols = ["record_id", "prev_x", "prev_record_id"]
    want = sorted(map(str, expected.select(*cols).collect()))
    assert sorted(map(str, got.select(*cols).collect())) == want
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert sorted(map(str, got.select(*cols).collect())) == want
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
