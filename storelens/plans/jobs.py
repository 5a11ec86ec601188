"""Jobs over a folder of export tables.

Each job takes a Spark session and the folder holding the export tables
(``app_snapshots``, ``export_batches``, ``export_files``, ``threshold_pairs``
as ``<name>.parquet``) and returns a DataFrame.  Jobs that keep a table
write it under the session's shared work folder (``spark.checkpoint.dir``),
in a sub-folder named after the job and the source folder, and return the
table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators import cleaning, profiling
from storelens.operators import labels as label_ops
from storelens.operators.labels import label_vocabulary as vocabulary, multi_hot_encode, unpivot_indicators
from storelens.operators.forecast import launch_reception
from storelens.operators.latest import LatestTable, as_of, latest_per_key
from storelens.operators.sweep import profile_threshold_sweep as sweep
from storelens.plans import analyses, reports, timelines
from storelens.plans.incremental import incremental_clean
from storelens.sources import csv_export
from storelens.sources.files import input_fingerprint, output_path
from storelens.sources.parquet import materialize_if_absent, parquet_scan, parquet_sink
from storelens.sources.tables import read_table, table_path

LATEST_ORDER = ("crawled_at", "record_id")
DEFAULT_AS_OF = dt.datetime(2025, 7, 1)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "app_snapshots")


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The clean catalog of ``folder``, cleaned once per version of the export.

    Stored under the work folder keyed by a fingerprint of the export's files,
    and the version of the cleaning rules, so every analysis reads typed,
    de-duplicated Parquet, and a changed export or rule cleans afresh.
    """
    source = table_path(folder, "app_snapshots")
    versions = output_path(spark, f"catalog_versions/rules-{cleaning.RULES_VERSION}", folder)
    path = f"{versions}/{input_fingerprint(spark, source)}"
    catalog, _ = materialize_if_absent(spark, path, lambda: cleaning.clean_catalog(_raw(spark, folder)))
    return catalog


def _discounted_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The clean catalog with each record's discount (percent off)."""
    return cleaning.clean_catalog(_raw(spark, folder), also=["discount"])


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return latest_per_key(_catalog(spark, folder), "app_id", LATEST_ORDER)


# --- export reduction and cleaning -------------------------------------------

REDUCED_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("app_id", T.LongType()),
        T.StructField("crawled_at", T.TimestampNTZType()),
    ]
    + [
        T.StructField(c, T.StringType())
        for c in [
            "name", "release_date", "estimated_owners", "peak_ccu", "price", "supported_languages",
            "metacritic_score", "user_score", "positive", "negative", "recommendations",
            "avg_playtime_forever", "avg_playtime_2w", "median_playtime_forever", "median_playtime_2w",
            "developers", "publishers", "genres",
        ]
    ]
)


def reduce_export(spark: SparkSession, folder: str) -> DataFrame:
    """Working export as a headed CSV: recent release-date text, unused columns dropped."""
    reduced = cleaning.reduce_export(_raw(spark, folder))
    path = output_path(spark, "reduce_export", folder)
    csv_export.csv_sink(reduced, path)
    schema = T.StructType([REDUCED_EXPORT_SCHEMA[c] for c in reduced.columns])
    return csv_export.csv_scan(spark, path, schema)


def normalize_release_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed release date and year of every distinct export record, with the raw text."""
    return cleaning.normalize_release_dates(_raw(spark, folder))


def coerce_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven numeric export columns of every distinct record as doubles (malformed text NULL)."""
    return cleaning.coerce_numeric_columns(_raw(spark, folder))


def owners_midpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Owner-range midpoint of every distinct record."""
    return cleaning.owners_midpoints(_raw(spark, folder))


def item_labels(spark: SparkSession, folder: str) -> DataFrame:
    """One row per clean record and label."""
    return cleaning.item_labels(_catalog(spark, folder))


def derived_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Review total, satisfaction, retention and playtime-skew ratios of each clean record."""
    return cleaning.derived_metrics(_catalog(spark, folder))


def clean_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the export and write the catalog as Parquet, replacing earlier output."""
    path = output_path(spark, "clean_catalog", folder)
    parquet_sink(cleaning.clean_catalog(_raw(spark, folder)), path)
    return parquet_scan(spark, path)


def catalog_store_path(spark: SparkSession, folder: str) -> str:
    """Where ``build_catalog_if_absent`` keeps the clean catalog of ``folder``."""
    return output_path(spark, f"catalog_store/rules-{cleaning.RULES_VERSION}", folder)


def build_catalog_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stored clean catalog, building it only when no complete copy exists."""
    df, _ = materialize_if_absent(
        spark, catalog_store_path(spark, folder), lambda: cleaning.clean_catalog(_raw(spark, folder))
    )
    return df


def quarantine_rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records cleaning drops, with the reason, written beside the clean table."""
    path = output_path(spark, "quarantine", folder)
    parquet_sink(cleaning.quarantine_rejected(_raw(spark, folder)), path)
    return parquet_scan(spark, path)


def dedupe_export_records(spark: SparkSession, folder: str) -> DataFrame:
    """The export with re-delivered copies removed, written as a table."""
    path = output_path(spark, "dedupe_export", folder)
    parquet_sink(cleaning.dedupe_records(_raw(spark, folder)), path)
    return parquet_scan(spark, path)


def incremental_clean_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Clean batch groups in delivery order into an appended, resumable table."""
    out = output_path(spark, "incremental_clean", folder)
    return incremental_clean(spark, _raw(spark, folder), read_table(spark, folder, "export_batches"), out)


# --- audits -------------------------------------------------------------------

def date_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records per release-date text that gives no date, so silent drops can be reviewed."""
    return profiling.date_parse_failures(_raw(spark, folder))


def numeric_coercion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric column: distinct records, missing, malformed and converted values."""
    return profiling.numeric_coercion_audit(_raw(spark, folder))


def export_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per text column of the raw export: rows, NULLs, blanks, distinct values, longest value."""
    return profiling.export_column_profile(_raw(spark, folder))


def export_batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each export batch's declared record count against the rows and records delivered."""
    return profiling.export_batch_reconciliation(_raw(spark, folder), read_table(spark, folder, "export_batches"))


def app_crawl_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per app: records, first and last crawl, highest peak users and latest name."""
    return profiling.app_crawl_history(_raw(spark, folder))


# --- CSV export files ----------------------------------------------------------

def csv_export_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the delivered CSV export files, with file id and record number."""
    return csv_export.csv_export_scan(read_table(spark, folder, "export_files"))


def csv_export_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the parsed records as a headed CSV output and read it back."""
    path = output_path(spark, "csv_export_roundtrip", folder)
    csv_export.csv_sink(csv_export_scan(spark, folder), path)
    return csv_export.csv_scan(spark, path, csv_export.SCANNED_RECORD_SCHEMA)


def export_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered CSV file: header check, record count, short records, CRLF line ends."""
    return csv_export.export_file_validation(read_table(spark, folder, "export_files"))


def clean_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """From delivered CSV files to the clean table, written as Parquet in place of earlier output.

    ``path`` holds the files, each in a folder that names it (``file_id=7/...``).
    """
    out = output_path(spark, "clean_csv_export", path)
    parquet_sink(cleaning.clean_file_records(csv_export.read_export_files(spark, path)), out)
    return parquet_scan(spark, out)


def set_aside_path(spark: SparkSession, folder: str) -> str:
    """Where ``catalog_from_deliveries`` writes the records that it does not use."""
    return output_path(spark, "deliveries_set_aside", folder)


def catalog_from_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered CSV files into the current catalog: each app's newest exported record.

    Records of files with a wrong header, without an app id or a release date,
    or released before 2014 are written aside with the reason
    (``set_aside_path``).  Files may come in any order, or again.
    """
    files, batches = read_table(spark, folder, "export_files"), read_table(spark, folder, "export_batches")
    checked = csv_export.export_file_validation(files).select("file_id", "batch_id", "header_ok")
    dated = checked.join(batches.select("batch_id", "exported_at"), "batch_id", "left").drop("batch_id")
    records = cleaning.sort_out_deliveries(csv_export.csv_export_scan(files), dated)
    parquet_sink(records.where("reason IS NOT NULL").select("file_id", "record_no", "reason"), set_aside_path(spark, folder))
    table = LatestTable(spark, output_path(spark, "delivered_catalog", folder), "app_id", ("exported_at", "file_id", "record_no"))
    kept = cleaning.with_derived_metrics(records.where("reason IS NULL").drop("reason"))
    table.merge(kept.select(*dict.fromkeys(["app_id", "file_id", "record_no", "exported_at", *kept.columns])))
    return table.read()


# --- current catalog -------------------------------------------------------------

def current_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the clean records into the current-catalog table keyed by app id.

    Earlier deliveries to the folder stay merged; the latest crawl per app
    wins whatever the order of deliveries.
    """
    table = LatestTable(spark, output_path(spark, "current_catalog_table", folder), "app_id", LATEST_ORDER)
    table.merge(cleaning.clean_catalog(_raw(spark, folder)))
    return table.read()


def catalog_as_of(spark: SparkSession, folder: str, ts: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each app's latest clean record crawled at or before ``ts``."""
    # Built from text: crawl times carry no time zone, and neither may the bound.
    bound = F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")
    return as_of(_catalog(spark, folder), bound, "app_id", LATEST_ORDER)


def top_apps_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Per label, the ten current apps with the most peak users."""
    return analyses.top_apps_by_label(_current(spark, folder))


def top_labels_by_count_current(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten labels by distinct apps in the current catalog, so often-crawled apps weigh once."""
    return analyses.top_labels_by_count_current(_current(spark, folder))


# --- labels -------------------------------------------------------------------------

def label_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct labels of the clean catalog."""
    return vocabulary(_catalog(spark, folder))


def rank_labels_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every label ranked by the items carrying it."""
    return analyses.rank_labels_by_count(_catalog(spark, folder))


def rank_labels_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every label ranked by estimated sales (summed owner midpoints)."""
    return analyses.rank_labels_by_sales(_catalog(spark, folder))


def top_labels_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """The ten labels carried by most items, with the leader flagged."""
    return analyses.top_labels_by_count(_catalog(spark, folder))


def top_labels_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The ten labels with the greatest estimated sales, with the leader flagged."""
    return analyses.top_labels_by_sales(_catalog(spark, folder))


def principal_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's label carried by the most items in the catalog, or 'Other'."""
    return analyses.principal_labels(_catalog(spark, folder))


def focus_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's best-selling label among the ten top sellers (items without one are absent)."""
    return analyses.focus_labels(_catalog(spark, folder))


def label_display_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each label's wide indicator column name and the display name read back from it."""
    return label_ops.label_display_names(vocabulary(_catalog(spark, folder)))


def multi_hot_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write the catalog in wide form: one 0/1 column per label, NULL when unlabelled."""
    wide = multi_hot_encode(_catalog(spark, folder)).drop("labels")
    path = output_path(spark, "multi_hot_catalog", folder)
    parquet_sink(wide, path)
    return parquet_scan(spark, path)


def unpivot_indicator_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Labels recovered from the wide indicator form of the catalog."""
    wide = multi_hot_encode(_catalog(spark, folder).select("record_id", "labels")).drop("labels")
    return unpivot_indicators(wide, ["record_id"])


def label_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Items per label and release year."""
    return analyses.label_year_counts(_catalog(spark, folder))


def label_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Items per unordered pair of labels carried together."""
    return analyses.label_cooccurrence(_catalog(spark, folder))


def label_sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated sales per label and release year."""
    return analyses.label_sales_by_year(_catalog(spark, folder))


def label_reception_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per label: items and exact medians of price, satisfaction and peak users."""
    return analyses.label_reception_stats(_catalog(spark, folder))


def label_distinct_apps_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct apps per label across all crawls (exact for small labels)."""
    return analyses.label_distinct_apps_approx(_catalog(spark, folder))


# --- headline figures --------------------------------------------------------------

def catalog_headline(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures: items, release-year range, labels and price range."""
    return analyses.catalog_headline(_catalog(spark, folder))


def yearly_catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures per release year."""
    return analyses.yearly_catalog_summary(_catalog(spark, folder))


# --- price and satisfaction ------------------------------------------------------------

def price_satisfaction_sample(
    spark: SparkSession, folder: str, min_reviews: float = 2000, sample_size: int = 200, seed: int = 42
) -> DataFrame:
    """At most ``sample_size`` paid, much-reviewed items per top-selling focus label, repeatably drawn."""
    return analyses.price_satisfaction_sample(_catalog(spark, folder), min_reviews, sample_size, seed)


def price_satisfaction_correlation(spark: SparkSession, folder: str, min_reviews: float = 2000) -> DataFrame:
    """Per focus label, the Pearson correlation of price and satisfaction (unsampled)."""
    return analyses.price_satisfaction_correlation(_catalog(spark, folder), min_reviews)


def price_satisfaction_fit(spark: SparkSession, folder: str, min_reviews: float = 2000) -> DataFrame:
    """Per focus label, the least-squares line of satisfaction on price and its R squared."""
    return analyses.price_satisfaction_fit(_catalog(spark, folder), min_reviews)


def popularity_reception(spark: SparkSession, folder: str, ccu_min: float = 100, reviews_min: float = 100) -> DataFrame:
    """Active, reviewed items carrying a top-selling label, with their focus label."""
    return analyses.popularity_reception(_catalog(spark, folder), ccu_min, reviews_min)


def satisfaction_band_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Popularity-reception items flagged when satisfaction lies in [0.80, 1.0]."""
    return analyses.satisfaction_band_flags(popularity_reception(spark, folder))


def satisfaction_band_share_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Per focus label, the share of popularity-reception items in the high band."""
    return analyses.satisfaction_band_share_by_label(satisfaction_band_flags(spark, folder))


# --- reception profiles ------------------------------------------------------------------

def reception_profiles(spark: SparkSession, folder: str, ccu_min: float = 1000, reviews_min: float = 1000) -> DataFrame:
    """Reception profile of each active item (exact 0.85-quantile popularity threshold)."""
    return analyses.reception_profiles(_catalog(spark, folder), ccu_min, reviews_min)


def reception_profiles_approx(
    spark: SparkSession, folder: str, ccu_min: float = 1000, reviews_min: float = 1000
) -> DataFrame:
    """Reception profiles with a sketch-based popularity threshold, for very large cohorts."""
    return analyses.reception_profiles_approx(_catalog(spark, folder), ccu_min, reviews_min)


def profile_counts_by_label(
    spark: SparkSession, folder: str, ccu_min: float = 1000, reviews_min: float = 1000
) -> DataFrame:
    """Reception profiles per principal label."""
    return analyses.profile_counts_by_label(reception_profiles(spark, folder, ccu_min, reviews_min))


def profile_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Profile counts for every slider position of the threshold table."""
    return sweep(_catalog(spark, folder), read_table(spark, folder, "threshold_pairs"))


def reception_clusters(spark: SparkSession, folder: str, ccu_min: float = 1000, reviews_min: float = 1000) -> DataFrame:
    """Reception segments of active items learned by k-means instead of fixed rules."""
    return analyses.reception_clusters(_catalog(spark, folder), ccu_min, reviews_min)


# --- retention -----------------------------------------------------------------------------

def retention_intensity(spark: SparkSession, folder: str, min_playtime: float = 60) -> DataFrame:
    """Engaged items with retention and skew ratios and the cohort's exact median playtime."""
    return analyses.retention_intensity(_catalog(spark, folder), min_playtime)


def retention_quadrants(spark: SparkSession, folder: str) -> DataFrame:
    """Engaged items placed in retention-by-intensity quadrants."""
    return analyses.retention_quadrants(retention_intensity(spark, folder))


def quadrant_counts_by_label(spark: SparkSession, folder: str, min_playtime: float = 60) -> DataFrame:
    """Engaged items per principal label and retention-intensity quadrant."""
    return analyses.quadrant_counts_by_label(_catalog(spark, folder), min_playtime)


def label_retention_stats(spark: SparkSession, folder: str, min_playtime: float = 60) -> DataFrame:
    """Per principal label of engaged items: exact medians of retention and skew."""
    return analyses.label_retention_stats(_catalog(spark, folder), min_playtime)


def retention_median_approx(spark: SparkSession, folder: str, min_playtime: float = 60) -> DataFrame:
    """Engaged items and a sketch-based median of their lifetime playtime."""
    return analyses.retention_median_approx(_catalog(spark, folder), min_playtime)


# --- further reports ----------------------------------------------------------------------------

def label_satisfaction_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per label and release year: items, rated items and exact median satisfaction."""
    return analyses.label_satisfaction_trend(_catalog(spark, folder))


def price_band_reception(spark: SparkSession, folder: str) -> DataFrame:
    """Per price band and label: items, rated items and exact median satisfaction."""
    return analyses.price_band_reception(_catalog(spark, folder))


def app_metric_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per app: first and latest crawl and the change of peak users, reviews and price."""
    return analyses.app_metric_drift(_catalog(spark, folder))


def developer_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Per developer of the current catalog: apps, labels, summed owner midpoints, median satisfaction."""
    return analyses.developer_portfolio(_current(spark, folder))


def review_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Per app: reviews gained per day between consecutive crawls (median and maximum)."""
    return analyses.review_velocity(_catalog(spark, folder))


def label_churn_by_crawl_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per label and crawl month: apps that gained or lost the label since their previous crawl."""
    return analyses.label_churn_by_crawl_month(_catalog(spark, folder))


def language_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per supported language of the current catalog: apps, labels and median satisfaction."""
    return analyses.language_reach(_current(spark, folder))


def catalog_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each app's title, price, discount, labels and studios, with validity periods."""
    return reports.catalog_change_history(_discounted_catalog(spark, folder))


def satisfaction_factors(spark: SparkSession, folder: str, ccu_min: float = 100, reviews_min: float = 100) -> DataFrame:
    """How much of satisfaction price, popularity, retention and labels explain, alone and together."""
    return reports.satisfaction_factors(_current(spark, folder), ccu_min, reviews_min)


def launch_reception_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each current app's satisfaction as foretold from what is known at its launch."""
    return launch_reception(_current(spark, folder))


def label_price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Per label, how peak users respond to discounts between consecutive crawls."""
    return reports.label_price_elasticity(_discounted_catalog(spark, folder))


def catalog_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Items, estimated sales and median satisfaction by label, year and price band, with all subtotals."""
    return reports.catalog_cube(_catalog(spark, folder))


def frequent_label_sets(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Label combinations that at least ``min_share`` of all items carry."""
    return reports.frequent_label_sets(_catalog(spark, folder), min_share)


# --- developments over time ------------------------------------------------------------------------

def catalog_headline_history(spark: SparkSession, folder: str) -> DataFrame:
    """The headline figures of the current catalog as it stood at every delivery."""
    return timelines.catalog_headline_history(_catalog(spark, folder), read_table(spark, folder, "export_batches"))


def profile_transitions(spark: SparkSession, folder: str, ccu_min: float = 1000, reviews_min: float = 1000) -> DataFrame:
    """Apps that moved from one reception profile to another, quarter by quarter."""
    return timelines.profile_transitions(_catalog(spark, folder), ccu_min, reviews_min)


def retention_since_launch(spark: SparkSession, folder: str) -> DataFrame:
    """Per label and months since release, how many of their launch players apps keep."""
    return timelines.retention_since_launch(_catalog(spark, folder))


def recent_review_reception(spark: SparkSession, folder: str) -> DataFrame:
    """New reviews of each app and month against its earlier ones, with backlashes flagged."""
    return timelines.recent_review_reception(_catalog(spark, folder))


# --- page start-up ---------------------------------------------------------------------------

def dashboard_startup(spark: SparkSession, folder: str) -> DataFrame:
    """Build or load the clean catalog, then compute and store every static table
    of the catalog page.  Returns one row per table: its name, rows and location."""
    catalog = build_catalog_if_absent(spark, folder)
    figures = {
        "catalog_headline": analyses.catalog_headline(catalog),
        "top_labels_by_count": analyses.top_labels_by_count(catalog),
        "top_labels_by_sales": analyses.top_labels_by_sales(catalog),
        "price_satisfaction_sample": analyses.price_satisfaction_sample(catalog),
        "retention_intensity": analyses.retention_intensity(catalog),
        "reception_profiles": analyses.reception_profiles(catalog),
    }
    base = output_path(spark, "dashboard", folder)
    rows = []
    for name, df in figures.items():
        path = f"{base}/{name}"
        parquet_sink(df, path)
        rows.append((name, parquet_scan(spark, path).count(), path))
    return spark.createDataFrame(rows, "figure string, n_rows bigint, path string")
