"""A twelve-record raw export with literal expected results, plus one re-delivered copy.

The apps, names and numbers are made up for the tests.
"""

import datetime as dt

from pyspark.sql import types as T

from storelens.schema import NUMERIC_COLUMNS

COLUMNS = [
    "record_id", "name", "release_date", "estimated_owners", "genres", "price", "peak_ccu", "positive",
    "negative", "user_score", "metacritic_score", "recommendations", "avg_playtime_forever",
    "median_playtime_forever", "avg_playtime_2w", "median_playtime_2w",
]

ROWS = [
    (1, "Alpha", "Oct 21, 2018", "1,000,000 - 2,000,000", "Action,Indie", "19.99", "90000", "9000", "1000", "0", "0", "500", "600", "300", "150", "0"),
    (2, "Beta", "Jan 1, 2014", "500000 - 1000000", "Action,Early Access", "59.99", "80000", "2000", "3000", "0", "0", "400", "1200", "40", "1500", "0"),
    (3, "Gamma", "May 2020", "20000 - 50000", "Early Access,Indie", "9.99", "1500", "1900", "100", "0", "0", "300", "100", "200", "50", "0"),
    (4, "Delta", "2019-03-15", "0 - 20000", "Indie, RPG ,Indie", "4.99", "1200", "400", "600", "0", "0", "20", "61", "61", "0", "0"),
    (5, "Epsilon", "Feb 2, 2021", "50000 - 100000", "Free To Play,Massively Multiplayer", "0", "5000", "1500", "1500", "0", "0", "10", "300", "0", "30", "0"),
    (6, "Zeta", "Mar 3, 2022", "unknown", "Racing", "14.99", "2000", "2400", "600", "0", "0", "5", "60", "30", "30", "0"),
    (7, "Eta", "Apr 4, 2023", "0 - 0", None, "29.99", "1001", "2100", "900", "0", "0", "0", "0", "0", "10", "0"),
    (8, "Theta", "Jun 5, 2027", "0-20000", "Early Access", "tbd", "3000", "899", "101", "0", "0", "0", "400", "100", "", "0"),
    (9, "Iota", "Jul 6, 2016", "0 - 20000", "Indie,Free to Play", "0.99", "1000", "950", "50", "0", "0", "0", "0", "0", "0", "0"),
    (10, "Kappa", "Aug 7, 2017", None, "Casual,Indie", "2.99", "0", "0", "0", "0", "0", "0", "0", "5", "0", "0"),
    (11, "Lambda", "Dec 31, 2013", "0 - 20000", "Strategy", "99.99", "9000", "5000", "0", "0", "0", "0", "100", "100", "100", "0"),
    (12, "Mu", "Coming soon", "0 - 20000", "Sports", "5.99", "9000", "5000", "0", "0", "0", "0", "100", "100", "100", "0"),
]

SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("app_id", T.LongType()),
        T.StructField("crawled_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in COLUMNS[1:]]
    + [T.StructField(c, T.StringType()) for c in ("supported_languages", "developers", "publishers")]
)

# item_id: release_year, owners_mid, total_reviews, satisfaction, retention, skew, principal, focus
EXPECTED = {
    1: (2018, 1500000.0, 10000.0, 0.9, 0.25, 2.0, "Indie", "Action"),
    2: (2014, 750000.0, 5000.0, 0.4, 1.0, 20.0, "Action", "Action"),
    3: (2020, 35000.0, 2000.0, 0.95, 0.5, 1.0, "Indie", "Indie"),
    4: (2019, 10000.0, 1000.0, 0.4, 0.0, 1.0, "Indie", "Indie"),
    5: (2021, 75000.0, 3000.0, 0.5, 0.1, 20.0, "Massively Multiplayer", "Massively Multiplayer"),
    6: (2022, None, 3000.0, 0.8, 0.5, 2.0, "Racing", "Racing"),
    7: (2023, 0.0, 3000.0, 0.7, 1.0, None, "Other", None),
    8: (2027, None, 1000.0, 0.899, None, 4.0, "Other", None),
    9: (2016, 10000.0, 1000.0, 0.95, None, None, "Indie", "Indie"),
    10: (2017, None, 0.0, None, None, 1.0, "Indie", "Indie"),
}


def raw_rows(copies=(1,)):
    """Export rows: one per record, plus a re-delivered copy of each id in ``copies``."""
    out = []
    for r in ROWS:
        rid = r[0]
        full = (rid, 1, 100 + rid, dt.datetime(2025, 1, 1, 0, 0, rid), *r[1:], "['English']", "Dev", "Pub")
        out.append(full)
        if rid in copies:
            out.append(full)
    return out


def raw_frame(spark, copies=(1,)):
    return spark.createDataFrame(raw_rows(copies), SCHEMA)


assert all(c in COLUMNS for c in NUMERIC_COLUMNS)
