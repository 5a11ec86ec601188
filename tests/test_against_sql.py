"""Each job equals its oracle SQL (DuckDB) on the shared test tables."""

import os

import pytest

from compare import assert_same_rows
from storelens.plans import duckdb_sql as sql
from storelens.plans import jobs
from storelens.streaming import jobs as streaming

CASES = {
    "satisfaction_band_share_by_label": (jobs.satisfaction_band_share_by_label, sql.SATISFACTION_BAND_SHARE_BY_LABEL),
    "yearly_catalog_summary": (jobs.yearly_catalog_summary, sql.YEARLY_CATALOG_SUMMARY),
    "label_retention_stats": (jobs.label_retention_stats, sql.LABEL_RETENTION_STATS),
    "price_satisfaction_correlation": (jobs.price_satisfaction_correlation, sql.PRICE_SATISFACTION_CORRELATION),
    "price_satisfaction_fit": (jobs.price_satisfaction_fit, sql.PRICE_SATISFACTION_FIT),
    "reduce_export": (jobs.reduce_export, sql.REDUCE_EXPORT),
    "normalize_release_dates": (jobs.normalize_release_dates, sql.NORMALIZE_RELEASE_DATES),
    "coerce_numeric_columns": (jobs.coerce_numeric_columns, sql.COERCE_NUMERIC_COLUMNS),
    "owners_midpoints": (jobs.owners_midpoints, sql.OWNERS_MIDPOINTS),
    "item_labels": (jobs.item_labels, sql.ITEM_LABELS),
    "derived_metrics": (jobs.derived_metrics, sql.DERIVED_METRICS),
    "clean_catalog": (jobs.clean_catalog, sql.CLEAN_CATALOG),
    "build_catalog_if_absent": (jobs.build_catalog_if_absent, sql.CLEAN_CATALOG),
    "date_parse_failures": (jobs.date_parse_failures, sql.DATE_PARSE_FAILURES),
    "numeric_coercion_audit": (jobs.numeric_coercion_audit, sql.NUMERIC_COERCION_AUDIT),
    "catalog_headline": (jobs.catalog_headline, sql.CATALOG_HEADLINE),
    "principal_labels": (jobs.principal_labels, sql.PRINCIPAL_LABELS),
    "top_labels_by_count": (jobs.top_labels_by_count, sql.TOP_LABELS_BY_COUNT),
    "top_labels_by_sales": (jobs.top_labels_by_sales, sql.TOP_LABELS_BY_SALES),
    "popularity_reception": (jobs.popularity_reception, sql.POPULARITY_RECEPTION),
    "reception_profiles": (jobs.reception_profiles, sql.RECEPTION_PROFILES),
    "retention_intensity": (jobs.retention_intensity, sql.RETENTION_INTENSITY),
    "dedupe_export_records": (jobs.dedupe_export_records, sql.DEDUPE_EXPORT_RECORDS),
    "current_catalog_upsert": (jobs.current_catalog_upsert, sql.CURRENT_CATALOG),
    "incremental_clean_by_batch": (jobs.incremental_clean_by_batch, sql.CLEAN_CATALOG),
    "export_batch_reconciliation": (jobs.export_batch_reconciliation, sql.EXPORT_BATCH_RECONCILIATION),
    "quarantine_rejected_records": (jobs.quarantine_rejected_records, sql.QUARANTINE_REJECTED_RECORDS),
    "export_column_profile": (jobs.export_column_profile, sql.EXPORT_COLUMN_PROFILE),
    "app_crawl_history": (jobs.app_crawl_history, sql.APP_CRAWL_HISTORY),
    "top_apps_by_label": (jobs.top_apps_by_label, sql.TOP_APPS_BY_LABEL),
    "satisfaction_band_flags": (jobs.satisfaction_band_flags, sql.SATISFACTION_BAND_FLAGS),
    "retention_quadrants": (jobs.retention_quadrants, sql.RETENTION_QUADRANTS),
    "profile_threshold_sweep": (jobs.profile_threshold_sweep, sql.PROFILE_THRESHOLD_SWEEP),
    "label_vocabulary": (jobs.label_vocabulary, sql.LABEL_VOCABULARY),
    "unpivot_indicator_catalog": (jobs.unpivot_indicator_catalog, sql.UNPIVOT_INDICATOR_CATALOG),
    "label_display_names": (jobs.label_display_names, sql.LABEL_DISPLAY_NAMES),
    "rank_labels_by_count": (jobs.rank_labels_by_count, sql.RANK_LABELS_BY_COUNT),
    "rank_labels_by_sales": (jobs.rank_labels_by_sales, sql.RANK_LABELS_BY_SALES),
    "focus_labels": (jobs.focus_labels, sql.FOCUS_LABELS),
    "catalog_as_of": (jobs.catalog_as_of, sql.CATALOG_AS_OF),
    "top_labels_by_count_current": (jobs.top_labels_by_count_current, sql.TOP_LABELS_BY_COUNT_CURRENT),
    "streaming_label_counts": (streaming.streaming_label_counts, sql.STREAMING_LABEL_COUNTS),
    "streaming_current_catalog": (streaming.streaming_current_catalog, sql.CURRENT_CATALOG),
    "streaming_daily_crawl_counts": (streaming.streaming_daily_crawl_counts, sql.STREAMING_DAILY_CRAWL_COUNTS),
    "label_year_counts": (jobs.label_year_counts, sql.LABEL_YEAR_COUNTS),
    "label_cooccurrence": (jobs.label_cooccurrence, sql.LABEL_COOCCURRENCE),
    "label_sales_by_year": (jobs.label_sales_by_year, sql.LABEL_SALES_BY_YEAR),
    "label_reception_stats": (jobs.label_reception_stats, sql.LABEL_RECEPTION_STATS),
    "profile_counts_by_label": (jobs.profile_counts_by_label, sql.PROFILE_COUNTS_BY_LABEL),
    "quadrant_counts_by_label": (jobs.quadrant_counts_by_label, sql.QUADRANT_COUNTS_BY_LABEL),
    "label_satisfaction_trend": (jobs.label_satisfaction_trend, sql.LABEL_SATISFACTION_TREND),
    "price_band_reception": (jobs.price_band_reception, sql.PRICE_BAND_RECEPTION),
    "app_metric_drift": (jobs.app_metric_drift, sql.APP_METRIC_DRIFT),
    "developer_portfolio": (jobs.developer_portfolio, sql.DEVELOPER_PORTFOLIO),
    "review_velocity": (jobs.review_velocity, sql.REVIEW_VELOCITY),
    "label_churn_by_crawl_month": (jobs.label_churn_by_crawl_month, sql.LABEL_CHURN_BY_CRAWL_MONTH),
    "language_reach": (jobs.language_reach, sql.LANGUAGE_REACH),
}

# Tables with nulls, repeated rows and repeated keys: every job with oracle SQL.
ODD_CASES = sorted(CASES)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, name):
    job, query = CASES[name]
    folder = os.path.join(data_dir, "sf0.01")
    assert_same_rows(job(spark, folder), folder, query)


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_sql_on_odd_rows(spark, data_dir, name):
    job, query = CASES[name]
    folder = os.path.join(data_dir, "odd")
    assert_same_rows(job(spark, folder), folder, query)
