"""Column names and fixed vocabularies of the catalog export."""

from __future__ import annotations

# The eleven export columns that hold numbers as text.
NUMERIC_COLUMNS = [
    "price",
    "peak_ccu",
    "positive",
    "negative",
    "user_score",
    "metacritic_score",
    "recommendations",
    "avg_playtime_forever",
    "median_playtime_forever",
    "avg_playtime_2w",
    "median_playtime_2w",
]

# The eleven columns the working export leaves out of the original export.
UNUSED_EXPORT_COLUMNS = [
    "header_image",
    "full_audio_languages",
    "required_age",
    "achievements",
    "notes",
    "website",
    "support_url",
    "support_email",
    "discount",
    "dlc_count",
    "about_the_game",
]

# Tokens that CSV readers conventionally treat as a missing value.
CSV_MISSING_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "null",
    "NULL",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# Tokens counted as "missing" (rather than malformed) by the numeric audit.
AUDIT_MISSING_TOKENS = [
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "null",
    "NULL",
    "<NA>",
    "#NA",
    "#N/A",
]

# Header of a delivered CSV export file, in order, and the column each maps to.
EXPORT_CSV_HEADER = [
    ("AppID", "app_id"),
    ("Name", "name"),
    ("Release date", "release_date"),
    ("Estimated owners", "estimated_owners"),
    ("Peak CCU", "peak_ccu"),
    ("Price", "price"),
    ("Genres", "genres"),
    ("Positive", "positive"),
    ("Negative", "negative"),
    ("Recommendations", "recommendations"),
    ("Average playtime forever", "avg_playtime_forever"),
    ("Average playtime two weeks", "avg_playtime_2w"),
    ("Median playtime forever", "median_playtime_forever"),
    ("Median playtime two weeks", "median_playtime_2w"),
    ("User score", "user_score"),
    ("Metacritic score", "metacritic_score"),
    ("About the game", "about_the_game"),
]
EXPORT_CSV_COLUMNS = [c for _, c in EXPORT_CSV_HEADER]
EXPORT_CSV_HEADER_LINE = ",".join(h for h, _ in EXPORT_CSV_HEADER)

# Pseudo-labels removed from the genre text before it is split into labels.
PSEUDO_LABELS = ["Early Access", "Free To Play"]

# Release-date forms accepted by the date normaliser, shown for 21 October
# 2018, with the Spark pattern that parses each.  Missing day or month is 1.
RELEASE_DATE_FORMS = [
    ("Oct 21, 2018", "MMM d, yyyy", r"^[A-Z][a-z]{2} [0-9]{1,2}, [0-9]{4}$"),
    ("October 21, 2018", "MMMM d, yyyy", r"^[A-Z][a-z]+ [0-9]{1,2}, [0-9]{4}$"),
    ("Oct 2018", "MMM yyyy", r"^[A-Z][a-z]{2} [0-9]{4}$"),
    ("2018-10-21", "yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
    ("21 Oct, 2018", "d MMM, yyyy", r"^[0-9]{1,2} [A-Z][a-z]{2}, [0-9]{4}$"),
    ("10/21/2018", "M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    ("2018", "yyyy", r"^[0-9]{4}$"),
]

# Reception profiles, in report order.
PROFILES = ["Blockbuster", "Hidden Gem", "Polarized", "Disappointing", "Mainstream"]

# Columns of the clean catalog, in order.
CLEAN_CATALOG_COLUMNS = [
    "record_id",
    "batch_id",
    "app_id",
    "crawled_at",
    "name",
    "release_date",
    "release_year",
    "estimated_owners",
    "genres",
    "price",
    "peak_ccu",
    "positive",
    "negative",
    "user_score",
    "metacritic_score",
    "recommendations",
    "avg_playtime_forever",
    "median_playtime_forever",
    "avg_playtime_2w",
    "median_playtime_2w",
    "supported_languages",
    "developers",
    "publishers",
    "labels",
    "owners_mid",
    "total_reviews",
    "satisfaction_ratio",
    "retention_ratio",
    "playtime_skew",
]

DEFAULT_LABEL = "Other"
INDICATOR_PREFIX = "Genre_"
