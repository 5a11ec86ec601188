"""Column expressions on small hand-built rows, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storelens.functions import (
    bubble_size,
    classify_profile,
    clipped_ratio,
    display_name,
    indicator_name,
    numeric_status,
    parse_release_date,
    range_midpoint,
    satisfaction,
    split_labels,
    strip_pseudo_labels,
    strip_ws,
    to_number,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Oct 21, 2018", dt.date(2018, 10, 21)),
        ("October 21, 2018", dt.date(2018, 10, 21)),
        ("Oct 2018", dt.date(2018, 10, 1)),
        ("2018-10-21", dt.date(2018, 10, 21)),
        ("2018-1-5", dt.date(2018, 1, 5)),
        ("21 Oct, 2018", dt.date(2018, 10, 21)),
        ("10/21/2018", dt.date(2018, 10, 21)),
        ("03/04/2020", dt.date(2020, 3, 4)),
        ("2018", dt.date(2018, 1, 1)),
        ("  Oct 21, 2018\t", dt.date(2018, 10, 21)),
        ("May 2020", dt.date(2020, 5, 1)),
        ("Feb 30, 2020", None),
        ("Coming soon", None),
        ("To be announced", None),
        ("Q3 2025", None),
        ("", None),
        (None, None),
        ("oct 21, 2018", None),
        ("Sept 5, 2018", None),
        ("02018", None),
    ],
)
def test_release_date_forms(spark, text, expected):
    assert one_col(spark, [text], parse_release_date) == [expected]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("12", 12.0), ("12.0", 12.0), ("-1", -1.0), ("1e3", 1000.0), (" 42 ", 42.0), (".5", 0.5),
        ("+7", 7.0), ("1E-2", 0.01),
        (None, None), ("", None), ("NA", None), ("N/A", None), ("NaN", None), ("nan", None),
        ("None", None), ("null", None), ("#N/A", None), ("inf", None), ("Infinity", None),
        ("1,234", None), ("5d", None), ("0x10", None), ("$4.99", None), ("4,99", None),
        ("Free", None), ("tbd", None), ("--", None), ("1e400", None), ("bad", None),
    ],
)
def test_to_number(spark, text, expected):
    assert one_col(spark, [text], to_number) == [expected]


def test_numeric_status(spark):
    got = one_col(spark, [None, " ", "NA", "n/a", "12", "bad", "1,000"], numeric_status)
    assert got == ["missing", "missing", "missing", "missing", "converted", "invalid", "invalid"]


def test_strip_ws_unicode(spark):
    got = one_col(spark, ["\t a b　", " x\n", "y"], strip_ws)
    assert got == ["a b", "x", "y"]


@pytest.mark.parametrize(
    "genres, expected",
    [
        ("Action,Indie", ["Action", "Indie"]),
        ("Indie, RPG ,Indie", ["Indie", "RPG"]),
        ("Early Access,Indie", ["Indie"]),
        ("Indie,Early Access", ["Indie"]),
        ("Free To Play,Massively Multiplayer", ["Massively Multiplayer"]),
        ("Indie,Free to Play", ["Free to Play", "Indie"]),
        ("Early Access", []),
        ("\tIndie\t,Racing,", ["Indie", "Racing"]),
        ("Инди,Indie", ["Indie", "Инди"]),
        ("RPG,Racing", ["RPG", "Racing"]),
        ("", []),
        (None, []),
    ],
)
def test_labels(spark, genres, expected):
    assert one_col(spark, [genres], lambda c: split_labels(strip_pseudo_labels(c))) == [expected]


def test_pseudo_label_text_kept(spark):
    assert one_col(spark, ["Early Access,Indie", None], strip_pseudo_labels) == [",Indie", None]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1,000,000 - 2,000,000", 1500000.0), ("0 - 0", 0.0), ("0 - 20000", 10000.0),
        ("1 - 2 - 9", 1.5), ("0-20000", None), ("1.5 - 2", None), ("500", None),
        ("unknown", None), ("", None), (None, None), (" 1 - 2", None),
    ],
)
def test_range_midpoint(spark, text, expected):
    assert one_col(spark, [text], range_midpoint) == [expected]


@pytest.mark.parametrize(
    "num, den, retention, skew",
    [
        (5.0, 0.0, 1.0, 20.0),
        (-5.0, 0.0, 0.0, 1.0),
        (0.0, 0.0, None, None),
        (0.0, 5.0, 0.0, 1.0),
        (None, 5.0, None, None),
        (5.0, None, None, None),
        (1.0, 4.0, 0.25, 1.0),
        (100.0, 2.0, 1.0, 20.0),
        (-1.0, 0.5, 0.0, 1.0),
    ],
)
def test_clipped_ratios(spark, num, den, retention, skew):
    df = spark.createDataFrame([(num, den)], "n double, d double")
    r = df.select(
        clipped_ratio(F.col("n"), F.col("d"), 0.0, 1.0), clipped_ratio(F.col("n"), F.col("d"), 1.0, 20.0)
    ).first()
    assert (r[0], r[1]) == (retention, skew)


def test_satisfaction_and_bubble(spark):
    df = spark.createDataFrame(
        [(9000.0, 10000.0), (5.0, 0.0), (None, 3.0), (0.0, None), (0.5, 0.5)], "p double, t double"
    )
    rows = df.select(satisfaction(F.col("p"), F.col("t")), bubble_size(F.col("t"))).collect()
    assert [tuple(r) for r in rows] == [
        (0.9, 100.0), (None, 1.0), (None, 3.0 ** 0.5), (None, None), (1.0, 1.0)
    ]


def test_profiles(spark):
    rows = [
        (100.0, 0.95), (10.0, 0.95), (100.0, 0.3), (10.0, 0.3), (100.0, 0.7), (100.0, None), (50.0, 0.9), (50.0, 0.5)
    ]
    df = spark.createDataFrame(rows, "peak double, sat double")
    got = [r[0] for r in df.select(classify_profile(F.col("peak"), F.col("sat"), F.lit(50.0))).collect()]
    assert got == [
        "Blockbuster", "Hidden Gem", "Polarized", "Disappointing", "Mainstream", "Mainstream", "Hidden Gem", "Mainstream"
    ]


def test_indicator_names(spark):
    df = spark.createDataFrame([("Massively Multiplayer",), ("A_B",)], "label string")
    rows = df.select(indicator_name(F.col("label")).alias("i")).select("i", display_name(F.col("i"))).collect()
    assert [tuple(r) for r in rows] == [
        ("Genre_Massively_Multiplayer", "Massively Multiplayer"), ("Genre_A_B", "A B")
    ]


def test_final_line_end_is_no_digit(spark):
    from storelens.functions import range_midpoint

    df = spark.createDataFrame([("1 - 2\n",), ("1 - 2",)], "s string")
    assert [r[0] for r in df.select(range_midpoint(F.col("s"))).collect()] == [None, 1.5]
