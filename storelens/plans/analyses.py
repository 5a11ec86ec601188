"""Analyses of the clean catalog: each takes the catalog DataFrame (one row per
item) and returns the table a chart or report is drawn from.

Label rankings always come from the whole catalog passed in, never from a
filtered cohort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import bubble_size, classify_profile, parse_quoted_list
from storelens.operators import cohorts
from storelens.operators.clustering import reception_segments
from storelens.operators.labels import (
    explode_labels,
    label_counts,
    label_rank_by_count,
    label_rank_by_sales,
    label_vocabulary,
    label_weights,
    top_labels,
    with_focus_label,
    with_principal_label,
)
from storelens.operators.quantiles import approx_quantile, exact_quantile_value, grouped_exact_medians
from storelens.operators.sampling import stratified_sample
from storelens.operators.sequences import with_previous
from storelens.operators.stats import linear_fit_by_group, pearson_by_group

# Distinct-count estimates at or below this are replaced by exact counts.
EXACT_DISTINCT_CUTOFF = 150


def catalog_headline(catalog: DataFrame) -> DataFrame:
    """n_items, year_min, year_max, n_labels, price_min, price_max (one row)."""
    figures = catalog.agg(
        F.count(F.lit(1)).alias("n_items"),
        F.min("release_year").alias("year_min"),
        F.max("release_year").alias("year_max"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
    )
    n_labels = label_vocabulary(catalog).agg(F.count(F.lit(1))).scalar()
    return figures.select(
        "n_items", "year_min", "year_max", n_labels.alias("n_labels"), "price_min", "price_max"
    )


def yearly_catalog_summary(catalog: DataFrame) -> DataFrame:
    """Per release year: items, distinct labels, price range, summed owner midpoints."""
    per_year = catalog.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
        F.coalesce(F.sum("owners_mid"), F.lit(0.0)).alias("total_owners"),
    )
    labels = (
        explode_labels(catalog, "release_year")
        .groupBy("release_year", "label")
        .agg(F.lit(1).alias("_one"))
        .groupBy("release_year")
        .agg(F.count(F.lit(1)).alias("n_labels"))
    )
    return per_year.join(labels, "release_year", "left").select(
        "release_year",
        "n_items",
        F.coalesce(F.col("n_labels"), F.lit(0)).cast("bigint").alias("n_labels"),
        "price_min",
        "price_max",
        "total_owners",
    )


def top_labels_by_count(catalog: DataFrame, n: int = 10) -> DataFrame:
    return top_labels(label_counts(catalog), "n_items", n).select("label", "n_items", "rank", "is_leader")


def top_labels_by_sales(catalog: DataFrame, n: int = 10) -> DataFrame:
    return top_labels(label_weights(catalog), "weight", n).select("label", "weight", "rank", "is_leader")


def rank_labels_by_count(catalog: DataFrame) -> DataFrame:
    return label_rank_by_count(catalog).select("label", "n_items", "rank")


def rank_labels_by_sales(catalog: DataFrame) -> DataFrame:
    return label_rank_by_sales(catalog).select("label", "weight", "rank")


def principal_labels(catalog: DataFrame) -> DataFrame:
    return with_principal_label(catalog, catalog).select("record_id", "principal_label")


def focus_labels(catalog: DataFrame, n: int = 10) -> DataFrame:
    return with_focus_label(catalog, catalog, n).select("record_id", "focus_label")


def popularity_reception(catalog: DataFrame, ccu_min: float = 100, reviews_min: float = 100) -> DataFrame:
    """Active, reviewed items with a top-ten selling label, unsampled."""
    cohort = with_focus_label(cohorts.active(catalog, ccu_min, reviews_min), catalog)
    return cohort.select(
        "record_id", "name", "focus_label", "peak_ccu", "satisfaction_ratio", "recommendations", "total_reviews"
    )


def satisfaction_band_flags(rows: DataFrame, lo: float = 0.80, hi: float = 1.0) -> DataFrame:
    """Flag rows whose satisfaction lies in [lo, hi]; NULL is outside."""
    in_band = F.coalesce(F.col("satisfaction_ratio").between(lo, hi), F.lit(False))
    return rows.select("record_id", "focus_label", "satisfaction_ratio", in_band.alias("in_band"))


def satisfaction_band_share_by_label(flags: DataFrame) -> DataFrame:
    g = flags.groupBy("focus_label").agg(
        F.count(F.lit(1)).alias("n_items"), F.count_if(F.col("in_band")).alias("n_in_band")
    )
    return g.withColumn("share_in_band", F.col("n_in_band").cast("double") / F.col("n_items"))


def price_satisfaction_cohort(catalog: DataFrame, min_reviews: float = 2000) -> DataFrame:
    """Paid, much-reviewed items with a valid ratio and a top-selling focus label."""
    return with_focus_label(cohorts.paid_reviewed(catalog, min_reviews), catalog)


def price_satisfaction_sample(
    catalog: DataFrame, min_reviews: float = 2000, sample_size: int = 200, seed: int = 42
) -> DataFrame:
    """At most ``sample_size`` items per focus label, repeatably drawn."""
    sample = stratified_sample(price_satisfaction_cohort(catalog, min_reviews), "focus_label", sample_size, seed)
    return sample.select(
        "record_id",
        "name",
        "focus_label",
        "price",
        "satisfaction_ratio",
        "total_reviews",
        "peak_ccu",
        bubble_size(F.col("total_reviews")).alias("bubble_size"),
    )


def price_satisfaction_correlation(catalog: DataFrame, min_reviews: float = 2000) -> DataFrame:
    return pearson_by_group(price_satisfaction_cohort(catalog, min_reviews), "focus_label", "price", "satisfaction_ratio")


def price_satisfaction_fit(catalog: DataFrame, min_reviews: float = 2000) -> DataFrame:
    return linear_fit_by_group(price_satisfaction_cohort(catalog, min_reviews), "focus_label", "price", "satisfaction_ratio")


def _profile_rows(cohort: DataFrame, catalog: DataFrame, threshold) -> DataFrame:
    labelled = with_principal_label(cohort, catalog)
    return labelled.select(
        "record_id",
        "name",
        "principal_label",
        "peak_ccu",
        "satisfaction_ratio",
        "total_reviews",
        threshold.alias("threshold"),
        classify_profile(F.col("peak_ccu"), F.col("satisfaction_ratio"), threshold).alias("profile"),
    )


def reception_profiles(
    catalog: DataFrame, ccu_min: float = 1000, reviews_min: float = 1000, q: float = 0.85
) -> DataFrame:
    """Profile of each active item; the threshold is the cohort's exact ``q`` quantile
    of peak users, computed once and shared by every row as a scalar subquery."""
    cohort = cohorts.active(catalog, ccu_min, reviews_min)
    return _profile_rows(cohort, catalog, exact_quantile_value(cohort, "peak_ccu", q))


def reception_profiles_approx(
    catalog: DataFrame, ccu_min: float = 1000, reviews_min: float = 1000, q: float = 0.85
) -> DataFrame:
    """As ``reception_profiles`` with a sketch-based threshold for very large cohorts."""
    cohort = cohorts.active(catalog, ccu_min, reviews_min)
    threshold = approx_quantile(cohort, "peak_ccu", q).scalar()
    return _profile_rows(cohort, catalog, threshold)


def profile_counts_by_label(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("principal_label", "profile").agg(F.count(F.lit(1)).alias("n_items"))


def retention_intensity(catalog: DataFrame, min_playtime: float = 60) -> DataFrame:
    """Engaged items with their ratios and the cohort's exact median playtime."""
    cohort = cohorts.engaged(catalog, min_playtime)
    median = exact_quantile_value(cohort, "avg_playtime_forever", 0.5)
    return cohort.select(
        "record_id",
        "name",
        "avg_playtime_forever",
        "median_playtime_forever",
        "retention_ratio",
        "playtime_skew",
        median.alias("cohort_median"),
    )


def retention_quadrants(rows: DataFrame, retention_cut: float = 0.5) -> DataFrame:
    """Retention-by-intensity quadrant flags; NULL counts as low."""
    high_ret = F.coalesce(F.col("retention_ratio") >= retention_cut, F.lit(False))
    high_int = F.coalesce(F.col("avg_playtime_forever") > F.col("cohort_median"), F.lit(False))
    return rows.select(
        "record_id",
        "retention_ratio",
        "avg_playtime_forever",
        "cohort_median",
        high_ret.alias("high_retention"),
        high_int.alias("high_intensity"),
    )


def quadrant_counts_by_label(catalog: DataFrame, min_playtime: float = 60) -> DataFrame:
    """Engaged items per principal label and retention-intensity quadrant."""
    cohort = cohorts.engaged(catalog, min_playtime)
    median = exact_quantile_value(cohort, "avg_playtime_forever", 0.5)
    labelled = with_principal_label(cohort, catalog).withColumn("cohort_median", median)
    high_ret = F.coalesce(F.col("retention_ratio") >= 0.5, F.lit(False))
    high_int = F.coalesce(F.col("avg_playtime_forever") > F.col("cohort_median"), F.lit(False))
    return labelled.groupBy(
        "principal_label", high_ret.alias("high_retention"), high_int.alias("high_intensity")
    ).agg(F.count(F.lit(1)).alias("n_items"))


def label_retention_stats(catalog: DataFrame, min_playtime: float = 60) -> DataFrame:
    """Per principal label of engaged items: exact medians of retention and skew."""
    cohort = with_principal_label(cohorts.engaged(catalog, min_playtime), catalog)
    counts = cohort.groupBy("principal_label").agg(F.count(F.lit(1)).alias("n_items"))
    medians = grouped_exact_medians(
        cohort, ["principal_label"], {"median_retention": "retention_ratio", "median_skew": "playtime_skew"}
    )
    return counts.join(medians, "principal_label", "left").select(
        "principal_label", "n_items", "median_retention", "median_skew"
    )


def retention_median_approx(catalog: DataFrame, min_playtime: float = 60) -> DataFrame:
    """n_items and a sketch-based median of lifetime playtime of the engaged cohort."""
    cohort = cohorts.engaged(catalog, min_playtime)
    median = approx_quantile(cohort, "avg_playtime_forever", 0.5).scalar()
    return cohort.agg(F.count(F.lit(1)).alias("n_items")).select("n_items", median.alias("median_estimate"))


def label_year_counts(catalog: DataFrame) -> DataFrame:
    return (
        explode_labels(catalog, "release_year")
        .groupBy("label", "release_year")
        .agg(F.count(F.lit(1)).alias("n_items"))
    )


def label_sales_by_year(catalog: DataFrame) -> DataFrame:
    return (
        explode_labels(catalog, "release_year", "owners_mid")
        .groupBy("label", "release_year")
        .agg(F.coalesce(F.sum("owners_mid"), F.lit(0.0)).alias("weight"))
    )


def label_cooccurrence(catalog: DataFrame) -> DataFrame:
    """Items per unordered pair of labels carried together (label_a < label_b).

    Pairs are formed inside each item's own sorted label array, so their
    number per item is fixed by that item's labels; they are then counted
    with a map-side-combined aggregate.
    """
    labels = F.col("labels")
    pairs = F.flatten(
        F.transform(
            labels,
            lambda a, i: F.transform(
                F.slice(labels, i + 2, F.greatest(F.size(labels) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("label_a"), b.alias("label_b")),
            ),
        )
    )
    exploded = catalog.where(F.size(labels) >= 2).select(F.explode(pairs).alias("p"))
    return exploded.groupBy("p.label_a", "p.label_b").agg(F.count(F.lit(1)).alias("n_items"))


def label_reception_stats(catalog: DataFrame) -> DataFrame:
    """Per label: items and exact medians of price, satisfaction and peak users.

    Medians are computed so that a label carried by most items is spread over
    many tasks (``grouped_exact_medians``).
    """
    rows = explode_labels(catalog, "price", "satisfaction_ratio", "peak_ccu")
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n_items"))
    medians = grouped_exact_medians(
        rows,
        ["label"],
        {"median_price": "price", "median_satisfaction": "satisfaction_ratio", "median_peak_ccu": "peak_ccu"},
    )
    return counts.join(medians, "label", "left").select(
        "label", "n_items", "median_price", "median_satisfaction", "median_peak_ccu"
    )


def label_distinct_apps_approx(catalog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct apps per label (HyperLogLog++), exact for small labels.

    Labels whose estimate is at most ``EXACT_DISTINCT_CUTOFF`` are recounted
    exactly; they are few apps each, so the recount is cheap.
    """
    pairs = explode_labels(catalog, "app_id")
    est = pairs.groupBy("label").agg(F.approx_count_distinct("app_id", rsd).alias("n_est"))
    small = est.where(F.col("n_est") <= EXACT_DISTINCT_CUTOFF).select("label")
    exact = (
        pairs.join(small, "label", "left_semi")
        .groupBy("label")
        .agg(F.count_distinct("app_id").alias("n_exact"))
    )
    return est.join(exact, "label", "left").select(
        "label", F.coalesce(F.col("n_exact"), F.col("n_est")).cast("bigint").alias("n_apps_estimate")
    )


def top_apps_by_label(current: DataFrame, n: int = 10) -> DataFrame:
    """Per label, the ``n`` apps with the most peak users (ties by app id).

    The per-label limit is applied on the map side before the shuffle.
    """
    rows = explode_labels(current.where(F.col("peak_ccu").isNotNull()), "app_id", "name", "peak_ccu")
    w = Window.partitionBy("label").orderBy(F.col("peak_ccu").desc(), F.col("app_id").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("label", "rank", "app_id", "name", "peak_ccu")


def top_labels_by_count_current(current: DataFrame, n: int = 10) -> DataFrame:
    return top_labels(label_counts(current, "n_apps"), "n_apps", n).select("label", "n_apps", "rank", "is_leader")


def reception_clusters(catalog: DataFrame, ccu_min: float = 1000, reviews_min: float = 1000, k: int = 5) -> DataFrame:
    """Reception segments of active, reviewed items learned by k-means."""
    cohort = cohorts.active(catalog, ccu_min, reviews_min)
    seg = reception_segments(cohort, k=k)
    return seg.select(
        "record_id",
        "name",
        "peak_ccu",
        "satisfaction_ratio",
        "total_reviews",
        "log_ccu",
        "segment",
        "center_log_ccu",
        "center_satisfaction",
    )


def price_band(price: Column) -> Column:
    """Price band of a price in dollars (upper bounds exclusive): 'free' (0 or
    less), 'under_5', '5_to_15', '15_to_30', '30_plus', or 'unknown' without one."""
    return (
        F.when(price.isNull(), F.lit("unknown"))
        .when(price <= 0, F.lit("free"))
        .when(price < 5, F.lit("under_5"))
        .when(price < 15, F.lit("5_to_15"))
        .when(price < 30, F.lit("15_to_30"))
        .otherwise(F.lit("30_plus"))
    )


def label_satisfaction_trend(catalog: DataFrame) -> DataFrame:
    """Per label and release year: items, items with a satisfaction ratio, and
    the exact median satisfaction (NULL when none) -- do labels age well?"""
    rows = explode_labels(catalog, "release_year", "satisfaction_ratio")
    keys = ["label", "release_year"]
    counts = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_items"), F.count("satisfaction_ratio").alias("n_rated")
    )
    medians = grouped_exact_medians(rows, keys, {"median_satisfaction": "satisfaction_ratio"})
    return counts.join(medians, keys, "left").select(*keys, "n_items", "n_rated", "median_satisfaction")


def price_band_reception(catalog: DataFrame) -> DataFrame:
    """Per price band and label: items, reviewed items and the exact median
    satisfaction -- does paying more go with better reception?"""
    rows = explode_labels(catalog.withColumn("price_band", price_band(F.col("price"))), "price_band", "satisfaction_ratio")
    keys = ["price_band", "label"]
    counts = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_items"), F.count("satisfaction_ratio").alias("n_rated")
    )
    medians = grouped_exact_medians(rows, keys, {"median_satisfaction": "satisfaction_ratio"})
    return counts.join(medians, keys, "left").select(*keys, "n_items", "n_rated", "median_satisfaction")


def app_metric_drift(catalog: DataFrame) -> DataFrame:
    """Per app: first and latest clean crawl and how peak users, total reviews
    and price moved between them.

    ``min_by``/``max_by`` over (crawled_at, record_id) are partial aggregates,
    so a constantly crawled app reduces per partition before the shuffle.
    """
    key = F.struct("crawled_at", "record_id")
    first = F.min_by(F.struct("crawled_at", "peak_ccu", "total_reviews", "price"), key)
    last = F.max_by(F.struct("crawled_at", "peak_ccu", "total_reviews", "price"), key)
    g = catalog.groupBy("app_id").agg(F.count(F.lit(1)).alias("n_records"), first.alias("f"), last.alias("l"))
    return g.select(
        "app_id",
        "n_records",
        F.col("f.crawled_at").alias("first_crawled_at"),
        F.col("l.crawled_at").alias("last_crawled_at"),
        F.col("f.peak_ccu").alias("first_peak_ccu"),
        F.col("l.peak_ccu").alias("last_peak_ccu"),
        (F.col("l.peak_ccu") - F.col("f.peak_ccu")).alias("peak_ccu_change"),
        (F.col("l.total_reviews") - F.col("f.total_reviews")).alias("total_reviews_change"),
        (F.col("l.price") - F.col("f.price")).alias("price_change"),
    )


def developer_portfolio(current: DataFrame) -> DataFrame:
    """Per developer of the current catalog (one row per app): apps, distinct
    labels covered, summed owner midpoints and the exact median satisfaction.

    The developer text is taken as stored; apps without one are left out.
    """
    apps = current.where(F.col("developers").isNotNull())
    per_dev = apps.groupBy("developers").agg(
        F.count(F.lit(1)).alias("n_apps"),
        F.coalesce(F.sum("owners_mid"), F.lit(0.0)).alias("total_owners"),
    )
    labels = (
        explode_labels(apps, "developers")
        .groupBy("developers", "label")
        .agg(F.lit(1).alias("_one"))
        .groupBy("developers")
        .agg(F.count(F.lit(1)).alias("n_labels"))
    )
    medians = grouped_exact_medians(apps, ["developers"], {"median_satisfaction": "satisfaction_ratio"})
    return (
        per_dev.join(labels, "developers", "left")
        .join(medians, "developers", "left")
        .select(
            F.col("developers").alias("developer"),
            "n_apps",
            F.coalesce(F.col("n_labels"), F.lit(0)).cast("bigint").alias("n_labels"),
            "total_owners",
            "median_satisfaction",
        )
    )


def crawl_week() -> Column:
    return F.date_trunc("week", F.col("crawled_at").cast("date"))


def review_velocity(catalog: DataFrame) -> DataFrame:
    """Per app: how fast reviews accrue between consecutive clean crawls.

    Each crawl is paired with the app's previous crawl (by crawl time, then
    record id) with ``with_previous``, so the constantly crawled app is not
    gathered into one task.  An interval's velocity is the change of total
    reviews per day; intervals of zero length or with unknown totals have
    none.  Output: n_intervals (intervals with a velocity), median and
    maximum reviews per day (exact median), and total reviews gained.
    """
    cols = ["crawled_at", "total_reviews"]
    paired = with_previous(catalog.select("app_id", "record_id", *cols), "app_id", ["crawled_at", "record_id"], cols, crawl_week())
    # Crawl times carry no time zone, so the difference is taken as stored.
    days = F.timestamp_diff("MICROSECOND", F.col("prev_crawled_at"), F.col("crawled_at")) / F.lit(86400e6)
    gained = F.col("total_reviews") - F.col("prev_total_reviews")
    intervals = paired.where(F.col("prev_crawled_at").isNotNull()).select(
        "app_id", gained.alias("gained"), F.when(days > 0, gained / days).alias("per_day")
    )
    stats = intervals.groupBy("app_id").agg(
        F.count("per_day").alias("n_intervals"),
        F.max("per_day").alias("max_reviews_per_day"),
        F.coalesce(F.sum("gained"), F.lit(0.0)).alias("reviews_gained"),
    )
    medians = grouped_exact_medians(intervals, ["app_id"], {"median_reviews_per_day": "per_day"})
    return stats.join(medians, "app_id", "left").select(
        "app_id", "n_intervals", "median_reviews_per_day", "max_reviews_per_day", "reviews_gained"
    )


def label_churn_by_crawl_month(catalog: DataFrame) -> DataFrame:
    """Per label and crawl month: distinct apps whose labels gained or lost it
    between consecutive clean crawls (the month of the later crawl).

    Crawls are paired per app with ``with_previous``; an app's first crawl
    changes nothing.  Labels are compared as sets.
    """
    paired = with_previous(
        catalog.select("app_id", "record_id", "crawled_at", "labels"),
        "app_id",
        ["crawled_at", "record_id"],
        ["labels"],
        crawl_week(),
    ).where(F.col("prev_labels").isNotNull())
    month = F.date_trunc("month", F.col("crawled_at")).cast("date")
    changes = paired.select(
        "app_id",
        month.alias("crawl_month"),
        F.array_except("labels", "prev_labels").alias("gained"),
        F.array_except("prev_labels", "labels").alias("lost"),
    )
    events = changes.select(
        "app_id",
        "crawl_month",
        F.explode(
            F.concat(
                F.transform("gained", lambda l: F.struct(l.alias("label"), F.lit(True).alias("is_gain"))),
                F.transform("lost", lambda l: F.struct(l.alias("label"), F.lit(False).alias("is_gain"))),
            )
        ).alias("e"),
    ).select("app_id", "crawl_month", "e.label", "e.is_gain")
    return events.groupBy("label", "crawl_month").agg(
        F.count_distinct(F.when(F.col("is_gain"), F.col("app_id"))).alias("n_apps_gained"),
        F.count_distinct(F.when(~F.col("is_gain"), F.col("app_id"))).alias("n_apps_lost"),
    )


def language_reach(current: DataFrame) -> DataFrame:
    """Per supported language of the current catalog (one row per app): apps,
    distinct labels among them and their exact median satisfaction."""
    apps = current.select("app_id", "labels", "satisfaction_ratio", F.explode(parse_quoted_list(F.col("supported_languages"))).alias("language"))
    per_lang = apps.groupBy("language").agg(F.count(F.lit(1)).alias("n_apps"))
    labels = (
        apps.select("language", F.explode("labels").alias("label"))
        .groupBy("language", "label")
        .agg(F.lit(1).alias("_one"))
        .groupBy("language")
        .agg(F.count(F.lit(1)).alias("n_labels"))
    )
    medians = grouped_exact_medians(apps, ["language"], {"median_satisfaction": "satisfaction_ratio"})
    return (
        per_lang.join(labels, "language", "left")
        .join(medians, "language", "left")
        .select(
            "language",
            "n_apps",
            F.coalesce(F.col("n_labels"), F.lit(0)).cast("bigint").alias("n_labels"),
            "median_satisfaction",
        )
    )
