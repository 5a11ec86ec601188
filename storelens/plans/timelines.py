"""How the catalog and its apps develop: figures over deliveries, quarters and months.

``catalog`` is the clean catalog with all crawls of each app.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import classify_profile
from storelens.operators.cohorts import active
from storelens.operators.labels import explode_labels
from storelens.operators.latest import latest_per_key
from storelens.operators.moments import blocks_around, blocks_of_span, standing_records, with_moments_before
from storelens.operators.quantiles import grouped_exact_quantiles

NEWEST = ("crawled_at", "record_id")
OUTSIDE = "Outside"


def catalog_headline_history(catalog: DataFrame, batches: DataFrame) -> DataFrame:
    """The headline figures of the current catalog as it stood at every delivery.

    One pass over the catalog for any number of deliveries: each crawl counts
    for a span of deliveries, and equal spans are summed up first.
    """
    in_order = Window.orderBy("delivered_at")
    numbers = {"moment": F.row_number().over(in_order).cast("bigint") - 1, "n_moments": F.count(F.lit(1)).over(Window.partitionBy())}
    deliveries = batches.select("delivered_at").distinct().withColumns(numbers)
    n_moments = deliveries.agg(F.max("n_moments")).scalar()
    crawls = catalog.select("app_id", *NEWEST, "release_year", "price", "labels")
    placed = with_moments_before(crawls, "crawled_at", deliveries, "delivered_at", "moment").where(F.col("moment") < n_moments)
    standing = standing_records(placed, "app_id", NEWEST, "moment", "until").withColumn("until", F.coalesce("until", n_moments))

    figures = {"year_min": F.min("release_year"), "year_max": F.max("release_year"), "price_min": F.min("price"), "price_max": F.max("price")}
    spans = standing.groupBy("moment", "until").agg(F.count(F.lit(1)).alias("n_items"), *[v.alias(k) for k, v in figures.items()])
    merged = [F.sum("n_items").alias("n_items"), *[(F.min if k.endswith("min") else F.max)(k).alias(k) for k in figures]]
    blocks = spans.withColumn("block", F.explode(blocks_of_span(F.col("moment"), F.col("until")))).groupBy("block").agg(*merged)
    around = deliveries.withColumn("block", F.explode(blocks_around(F.col("moment"), F.col("n_moments"))))
    items = around.join(blocks, "block", "left").groupBy("delivered_at", "moment").agg(*merged)

    n_labels = F.coalesce(F.sum("change").over(in_order), F.lit(0)).alias("n_labels")
    with_labels = items.join(_label_changes(standing), "moment", "left")
    return with_labels.select("delivered_at", F.coalesce("n_items", F.lit(0)).alias("n_items"), "year_min", "year_max", n_labels, "price_min", "price_max")


def _label_changes(standing: DataFrame) -> DataFrame:
    """Per moment, how many more labels are in use than at the moment before."""
    ends = F.explode(F.array(F.struct(F.col("moment"), F.lit(1).alias("n")), F.struct(F.col("until").alias("moment"), F.lit(-1).alias("n"))))
    per_label = explode_labels(standing, "moment", "until").select("label", ends.alias("end")).groupBy("label", "end.moment").agg(F.sum("end.n").alias("n"))
    by_moment = Window.partitionBy("label").orderBy("moment")
    used = per_label.withColumn("used", (F.sum("n").over(by_moment) > 0).cast("int"))
    change = F.col("used") - F.lag("used", 1, 0).over(by_moment)
    return used.select("moment", change.alias("change")).groupBy("moment").agg(F.sum("change").alias("change"))


def _quarter(time: str) -> Column:
    return F.trunc(F.col(time).cast("date"), "quarter")


def profile_transitions(catalog: DataFrame, ccu_min: float = 1000, reviews_min: float = 1000, q: float = 0.85) -> DataFrame:
    """Apps per change of reception profile from one quarter's first day to the next.

    Profiles are those of the current catalog at each such moment, with that
    moment's own popularity threshold.  Apps that are inactive or not yet in the
    catalog are 'Outside'.
    """
    crawls = catalog.select("app_id", *NEWEST, "peak_ccu", "total_reviews", "satisfaction_ratio")
    starts = F.col("crawled_at") == _quarter("crawled_at").cast("timestamp_ntz")
    placed = crawls.withColumn("since", F.when(starts, _quarter("crawled_at")).otherwise(F.add_months(_quarter("crawled_at"), 3)))
    first, last = crawls.agg(F.min(_quarter("crawled_at"))).scalar(), placed.agg(F.max("since")).scalar()
    standing = active(standing_records(placed, "app_id", NEWEST, "since", "until"), ccu_min, reviews_min)
    quarters = F.sequence("since", F.coalesce(F.add_months("until", -3), last), F.expr("INTERVAL 3 MONTHS"))
    members = standing.select("app_id", "peak_ccu", "satisfaction_ratio", F.explode(quarters).alias("moment"))

    thresholds = grouped_exact_quantiles(members, ["moment"], "peak_ccu", {"threshold": q})
    profile = classify_profile(F.col("peak_ccu"), F.col("satisfaction_ratio"), F.col("threshold"))
    profiled = members.join(thresholds, "moment").select("app_id", "moment", profile.alias("profile"))
    # A profile is the new one at its own moment and the old one at the next.
    arrived = profiled.select("app_id", "moment", F.col("profile").alias("to_profile"))
    left = profiled.select("app_id", F.add_months("moment", 3).alias("moment"), F.col("profile").alias("from_profile"))
    sides = [F.coalesce(F.max(c), F.lit(OUTSIDE)).alias(c) for c in ("from_profile", "to_profile")]
    moves = arrived.unionByName(left, allowMissingColumns=True).where((F.col("moment") > first) & (F.col("moment") <= last)).groupBy("app_id", "moment").agg(*sides)
    return moves.groupBy(F.col("moment").cast("timestamp_ntz").alias("moment"), "from_profile", "to_profile").agg(F.count(F.lit(1)).alias("n_apps"))


def retention_since_launch(catalog: DataFrame) -> DataFrame:
    """Per label and age in calendar months, the median share of its launch month's players that an app has.

    An app's players in a month are its highest peak of that month, so often
    crawled apps weigh no more; labels and release date are its newest ones.
    """
    month = F.trunc(F.col("crawled_at").cast("date"), "month").alias("month")
    page = F.max_by(F.struct(*NEWEST, "release_date", "labels"), F.struct(*NEWEST)).alias("page")
    monthly = catalog.groupBy("app_id", month).agg(F.max("peak_ccu").alias("players"), page)
    app = Window.partitionBy("app_id")
    described = monthly.withColumn("page", F.max_by("page", "month").over(app)).select("app_id", "month", "players", "page.release_date", "page.labels")
    age = 12 * (F.year("month") - F.year("release_date")) + F.month("month") - F.month("release_date")
    aged = described.withColumn("age_months", age)
    launch = aged.withColumn("launch", F.max(F.when(F.col("age_months") == 0, F.col("players"))).over(app))
    retained = launch.where("launch > 0 AND age_months >= 0 AND players IS NOT NULL").withColumn("retained", F.col("players") / F.col("launch"))
    medians = grouped_exact_quantiles(
        explode_labels(retained, "age_months", "retained"), ["label", "age_months"], "retained", {"median_retained": 0.5}, count_as="n_apps"
    )
    return medians.select("label", "age_months", "n_apps", "median_retained")


def recent_review_reception(catalog: DataFrame, min_new: float = 100, liked: float = 0.80, disliked: float = 0.50) -> DataFrame:
    """Per app and month, how the reviews gained since its last crawled month compare with the earlier ones.

    A backlash is a month with at least ``min_new`` new reviews, of which fewer
    than ``disliked`` are positive, on an app that ``liked`` or more had praised.
    Months in which a count fell, or none rose, are left out.
    """
    known = catalog.where("positive IS NOT NULL AND negative IS NOT NULL")
    month = F.trunc(F.col("crawled_at").cast("date"), "month")
    values = ["positive", "negative", "total_reviews", "satisfaction_ratio"]
    monthly = latest_per_key(known.select("app_id", *NEWEST, *values, month.alias("month")), ["app_id", "month"], NEWEST)
    by_month = Window.partitionBy("app_id").orderBy("month")
    compared = monthly.withColumns({f"earlier_{c}": F.lag(c).over(by_month) for c in values})
    grown = compared.where("positive >= earlier_positive AND negative >= earlier_negative AND total_reviews > earlier_total_reviews")
    new = F.col("total_reviews") - F.col("earlier_total_reviews")
    rows = grown.select(
        "app_id",
        "month",
        new.alias("new_reviews"),
        ((F.col("positive") - F.col("earlier_positive")) / new).alias("new_satisfaction"),
        F.col("earlier_satisfaction_ratio").alias("earlier_satisfaction"),
    )
    turned = (F.col("new_reviews") >= min_new) & (F.col("earlier_satisfaction") >= liked) & (F.col("new_satisfaction") < disliked)
    return rows.withColumn("is_backlash", F.coalesce(turned, F.lit(False)))
