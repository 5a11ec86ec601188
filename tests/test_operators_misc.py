"""Smaller operators: leaders with ties, top-label semi-join, year and ratio
filters, in-place typing and the export CSV reader."""

import datetime as dt
import os

from pyspark.sql import functions as F

from storelens.operators.cleaning import coerce_numeric, normalize_dates
from storelens.operators.cohorts import filter_min_year, filter_valid_ratio
from storelens.operators.labels import assign_focus_label, filter_top_labels, flag_leaders, top_labels
from storelens.sources.csv_export import csv_sink, read_export_csv


def test_flag_leaders_ties(spark):
    stats = spark.createDataFrame([("A", 5), ("B", 5), ("C", 3)], "label string, n long")
    got = {r.label: r.is_leader for r in flag_leaders(stats, "n").collect()}
    assert got == {"A": True, "B": True, "C": False}
    top = top_labels(stats, "n", n=2).collect()
    assert [(r.label, r.rank, r.is_leader) for r in sorted(top, key=lambda r: r.rank)] == [("A", 1, True), ("B", 2, True)]


def test_filter_top_labels_matches_focus(spark):
    items = spark.createDataFrame(
        [(1, ["A", "Z"]), (2, ["Z"]), (3, []), (4, ["B", "A"])], "record_id long, labels array<string>"
    )
    top = spark.createDataFrame([("B", 1), ("A", 2)], "label string, rank int")
    kept = sorted(r.record_id for r in filter_top_labels(items, top).collect())
    focus = {r.record_id: r.focus_label for r in assign_focus_label(items, top).collect()}
    assert kept == [1, 4] == sorted(focus)
    assert focus == {1: "A", 4: "B"}


def test_year_and_ratio_filters(spark):
    df = spark.createDataFrame(
        [(2013, 0.5), (2014, 1.0), (2030, 0.0), (None, 0.2), (2020, 1.5), (2020, None)], "release_year int, satisfaction_ratio double"
    )
    assert filter_min_year(df).count() == 4
    assert filter_valid_ratio(df).count() == 4


def test_in_place_typing(spark):
    df = spark.createDataFrame([("Oct 2018", " 1e3 ", "x")], "release_date string, price string, peak_ccu string")
    r = coerce_numeric(normalize_dates(df), ["price", "peak_ccu"]).first()
    assert (r.release_date, r.release_year, r.price, r.peak_ccu) == (dt.date(2018, 10, 1), 2018, 1000.0, None)


def test_read_export_csv(spark, scratch):
    # Made-up rows in the delivered header form.
    rows = [("1", "Alpha", "NA", "#N/A", ""), ("2", " Beta ", "Oct 2018", "0 - 20000", "x,y")]
    df = spark.createDataFrame(rows, "`AppID` string, `Name` string, `Release date` string, `Estimated owners` string, `Extra col` string")
    path = os.path.join(scratch, "export")
    csv_sink(df, path)
    back = read_export_csv(spark, path)
    assert back.columns == ["app_id", "name", "release_date", "estimated_owners", "Extra col"]
    got = sorted(map(tuple, back.collect()))
    assert got == [("1", "Alpha", None, None, None), ("2", " Beta ", "Oct 2018", "0 - 20000", "x,y")]
    assert back.where(F.col("app_id") == "1").first()["Extra col"] is None


def test_labels_are_ranked_by_value_then_name(spark):
    from storelens.operators.labels import rank_labels

    rows = [(f"L{i}", i % 37) for i in range(3000)]
    ranked = rank_labels(spark.createDataFrame(rows, "label string, n int").repartition(7), "n")
    expected = [(label, n, rank) for rank, (label, n) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), 1)]
    assert sorted(map(tuple, ranked.collect()), key=lambda r: r[2]) == expected
