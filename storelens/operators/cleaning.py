"""Cleaning: raw export records (all text) to the typed, enriched catalog.

Every step is a narrow projection or filter, so the whole chain runs in one
stage per input split; the only exchange is the de-duplication by record id.
Copies of a record are equal in every column, so de-duplicating after the
per-row work gives the same rows while shuffling fewer, typed bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import (
    clipped_ratio,
    parse_release_date,
    range_midpoint,
    satisfaction,
    split_labels,
    strip_pseudo_labels,
    to_number,
)
from storelens.schema import CLEAN_CATALOG_COLUMNS, NUMERIC_COLUMNS, UNUSED_EXPORT_COLUMNS

MIN_RELEASE_YEAR = 2014
#: Raise this when cleaning gives other rows or values: stored catalogs are then built again.
RULES_VERSION = 2


def dedupe_records(df: DataFrame, key: str = "record_id") -> DataFrame:
    """One row per ``key``; re-delivered copies are identical, so any copy will do.

    Copies are rare, so rows are dealt by ``key`` first and sorted once, not
    before and after the shuffle.
    """
    return df.repartition(key).dropDuplicates([key])


def with_release_date(df: DataFrame, col: str = "release_date") -> DataFrame:
    """Add ``release_date_parsed`` (date) and ``release_year`` (int) from raw text."""
    d = parse_release_date(F.col(col))
    return df.withColumns({"release_date_parsed": d, "release_year": F.year(d)})


def normalize_release_dates(raw: DataFrame) -> DataFrame:
    """record_id, release_date_raw, release_date, release_year per distinct record."""
    out = raw.select(
        "record_id",
        F.col("release_date").alias("release_date_raw"),
        parse_release_date(F.col("release_date")).alias("release_date"),
    ).withColumn("release_year", F.year("release_date"))
    return dedupe_records(out)


def normalize_dates(df: DataFrame, col: str = "release_date", forms=None) -> DataFrame:
    """Replace the text column ``col`` by its parsed date and add ``release_year``."""
    d = parse_release_date(F.col(col)) if forms is None else parse_release_date(F.col(col), forms)
    return df.withColumn(col, d).withColumn("release_year", F.year(col))


def coerce_numeric(df: DataFrame, cols=NUMERIC_COLUMNS) -> DataFrame:
    """Convert ``cols`` from text to doubles in place; malformed text becomes NULL."""
    return df.withColumns({c: to_number(F.col(c)) for c in cols})


def coerce_numeric_columns(raw: DataFrame, cols=NUMERIC_COLUMNS) -> DataFrame:
    """record_id and each numeric column as a double; malformed text becomes NULL."""
    out = raw.select("record_id", *[to_number(F.col(c)).alias(c) for c in cols])
    return dedupe_records(out)


def owners_midpoints(raw: DataFrame) -> DataFrame:
    """record_id, estimated_owners and the midpoint of its range."""
    out = raw.select(
        "record_id",
        "estimated_owners",
        range_midpoint(F.col("estimated_owners")).alias("owners_mid"),
    )
    return dedupe_records(out)


def total_reviews(df: DataFrame) -> DataFrame:
    """Add ``total_reviews = positive + negative`` (NULL if either is NULL)."""
    return df.withColumn("total_reviews", F.col("positive") + F.col("negative"))


def satisfaction_ratio(df: DataFrame) -> DataFrame:
    """Add ``satisfaction_ratio = positive / total_reviews``; NULL for a NULL or zero total."""
    return df.withColumn("satisfaction_ratio", satisfaction(F.col("positive"), F.col("total_reviews")))


def retention_ratio(df: DataFrame) -> DataFrame:
    """Add two-week over lifetime average playtime, clipped to [0, 1]."""
    return df.withColumn(
        "retention_ratio", clipped_ratio(F.col("avg_playtime_2w"), F.col("avg_playtime_forever"), 0.0, 1.0)
    )


def playtime_skew(df: DataFrame) -> DataFrame:
    """Add the mean-to-median lifetime playtime ratio, clipped to [1, 20]."""
    return df.withColumn(
        "playtime_skew", clipped_ratio(F.col("avg_playtime_forever"), F.col("median_playtime_forever"), 1.0, 20.0)
    )


def with_derived_metrics(df: DataFrame) -> DataFrame:
    """Add total_reviews, satisfaction_ratio, retention_ratio and playtime_skew.

    Expects the numeric columns already converted to doubles.
    """
    return df.transform(total_reviews).transform(satisfaction_ratio).transform(retention_ratio).transform(playtime_skew)


def typed_records(raw: DataFrame, *keys: str) -> DataFrame:
    """Per-row typing of raw export records, before any filter or de-duplication.

    Replaces the text of dates, genres and numbers and adds the release year
    (so callers can filter or quarantine on it), the labels and the owner
    midpoint; keeps ``keys`` and what else the clean catalog needs.
    """
    date = parse_release_date(F.col("release_date"))
    genres = strip_pseudo_labels(F.col("genres"))
    typed = {
        "release_date": date,
        "release_year": F.year(date),
        "genres": genres,
        "labels": split_labels(genres),
        "owners_mid": range_midpoint(F.col("estimated_owners")),
        **{c: to_number(F.col(c)) for c in NUMERIC_COLUMNS},
    }
    kept = [c for c in CLEAN_CATALOG_COLUMNS if c in raw.columns or c in typed]
    return raw.select(*keys, *[typed[c].alias(c) if c in typed else c for c in kept])


def clean_records(raw: DataFrame, min_year: int = MIN_RELEASE_YEAR) -> DataFrame:
    """Clean without de-duplication: type, keep release years >= ``min_year``, derive.

    For inputs already known to hold one row per record (a single delivery
    batch after its own de-duplication, or a stream with a separate
    de-duplication step).
    """
    typed = typed_records(raw).where(F.col("release_year") >= min_year)
    return with_derived_metrics(typed).select(*CLEAN_CATALOG_COLUMNS)


def clean_catalog(raw: DataFrame, min_year: int = MIN_RELEASE_YEAR, also: Sequence[str] = ()) -> DataFrame:
    """Raw export records to the clean catalog: one row per distinct record.

    Parse dates and drop rows without a date or released before ``min_year``
    (no upper bound); coerce the numeric columns; strip pseudo-labels and
    split the genre text into a sorted label array; add the owner midpoint
    and the review, satisfaction, retention and skew ratios.  ``also`` names
    further numeric columns of the export to keep.
    """
    typed = typed_records(coerce_numeric(raw, also), *also).where(F.col("release_year") >= min_year)
    return with_derived_metrics(dedupe_records(typed)).select(*CLEAN_CATALOG_COLUMNS, *also)


def clean_file_records(records: DataFrame, min_year: int = MIN_RELEASE_YEAR) -> DataFrame:
    """Parsed records of export files, cleaned by the rules of ``clean_catalog``.

    One row per record (file_id, record_no) released in ``min_year`` or later;
    nothing is merged, as the same app may be in many files.
    """
    return with_derived_metrics(typed_records(records, "file_id", "record_no").where(F.col("release_year") >= min_year))


def sort_out_deliveries(records: DataFrame, files: DataFrame, min_year: int = MIN_RELEASE_YEAR) -> DataFrame:
    """Parsed records of export files, typed, each with the ``reason`` to set it aside (NULL: keep).

    ``files`` says per ``file_id`` whether its header is right (``header_ok``)
    and when it was exported.  The first reason that applies counts:
    ``bad_header``, ``no_app_id``, ``no_date``, ``before_<min_year>``.
    """
    typed = typed_records(records.join(files, "file_id"), "file_id", "record_no", "exported_at", "header_ok")
    year = F.col("release_year")
    reason = (
        F.when(~F.col("header_ok"), "bad_header")
        .when(F.col("app_id").isNull(), "no_app_id")
        .when(year.isNull(), "no_date")
        .when(year < min_year, f"before_{min_year}")
    )
    return typed.withColumn("reason", reason).drop("header_ok")


def item_labels(catalog: DataFrame) -> DataFrame:
    """One row per (record_id, label) of the clean catalog."""
    return catalog.select("record_id", F.explode("labels").alias("label"))


def derived_metrics(catalog: DataFrame) -> DataFrame:
    """record_id and the four derived metrics of each clean record."""
    return catalog.select(
        "record_id", "total_reviews", "satisfaction_ratio", "retention_ratio", "playtime_skew"
    )


def drop_columns(df: DataFrame, cols) -> DataFrame:
    """Drop ``cols``; naming a column the frame lacks is an error (Spark ignores it)."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop unknown columns: {missing}")
    return df.drop(*cols)


def filter_year_suffix(df: DataFrame, col: str = "release_date", years=range(2014, 2027)) -> DataFrame:
    """Keep rows whose raw text ends with one of ``years``, exactly as stored."""
    return df.where(F.right(F.col(col), F.lit(4)).isin(*[str(y) for y in years]))


def reduce_export(raw: DataFrame, years=range(2014, 2027), unused=UNUSED_EXPORT_COLUMNS) -> DataFrame:
    """Original export to the working export: recent date text, unused columns gone.

    Repeated rows stay repeated; values pass through byte for byte.
    """
    return drop_columns(filter_year_suffix(raw, "release_date", years), unused)


def quarantine_rejected(raw: DataFrame, min_year: int = MIN_RELEASE_YEAR) -> DataFrame:
    """Distinct records that cleaning drops, with the reason.

    ``no_date`` when the release date does not parse, else ``before_<min_year>``.
    """
    d = parse_release_date(F.col("release_date"))
    out = (
        raw.select(
            "record_id",
            "app_id",
            F.col("release_date").alias("release_date_raw"),
            F.year(d).alias("release_year"),
        )
        .where(F.col("release_year").isNull() | (F.col("release_year") < min_year))
        .withColumn(
            "reason",
            F.when(F.col("release_year").isNull(), F.lit("no_date")).otherwise(
                F.lit(f"before_{min_year}")
            ),
        )
    )
    return dedupe_records(out)
