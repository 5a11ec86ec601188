"""Further analyses of the clean catalog: histories, success factors and reports over many dimensions."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.cohorts import active
from storelens.operators.labels import explode_labels
from storelens.operators.quantiles import grouped_exact_medians
from storelens.operators.regression import Products
from storelens.operators.sequences import with_previous
from storelens.operators.versions import change_history
from storelens.plans.analyses import crawl_week
from storelens.sources.files import work_dir

DESCRIPTION = ["name", "release_date", "price", "discount", "labels", "developers", "publishers"]


def catalog_change_history(catalog: DataFrame) -> DataFrame:
    """What each app's page said, and when: versions of its description with validity periods.

    ``catalog`` also holds ``discount``.
    """
    return change_history(catalog, "app_id", "crawled_at", "record_id", DESCRIPTION)


def satisfaction_factors(current: DataFrame, ccu_min: float = 100, reviews_min: float = 100) -> DataFrame:
    """How much of the satisfaction of active, paid apps each factor explains.

    Per factor (price, popularity as the logarithm of peak users, retention,
    labels): n_items, the share explained by it alone, by the other three, and
    by all four.  No rows for an empty cohort; shares are NULL if satisfaction
    does not vary.
    """
    work_dir(current.sparkSession)
    known = active(current, ccu_min, reviews_min).where("price > 0 AND satisfaction_ratio IS NOT NULL AND retention_ratio IS NOT NULL")
    cohort = known.select(
        "labels", "price", F.log("peak_ccu").alias("popularity"), F.col("retention_ratio").alias("retention"), F.col("satisfaction_ratio").alias("satisfaction")
    ).checkpoint()
    products = Products(cohort, ["price", "popularity", "retention", "satisfaction"])
    factors = ["price", "popularity", "retention", "labels"]
    share = lambda used: products.explained("satisfaction", used)
    rows = [(f, products.n_items, share([f]), share([g for g in factors if g != f]), share(factors)) for f in factors if products.n_items]
    return current.sparkSession.createDataFrame(rows, "factor string, n_items bigint, r2_alone double, r2_without double, r2_all double")


def label_price_elasticity(catalog: DataFrame) -> DataFrame:
    """Per label, how peak users follow price cuts between consecutive crawls of an app.

    Each crawl is compared with the one before it.  Both must have a price,
    peak users and a discount from 0 to below 100.  The elasticity is the slope
    of the line through the logarithms of the changes of users and of price.
    ``catalog`` also holds ``discount``.
    """
    columns = ["price", "peak_ccu", "discount"]
    pairs = with_previous(catalog.select("app_id", "record_id", "crawled_at", "labels", *columns), "app_id", ["crawled_at", "record_id"], columns, crawl_week())
    usable = " AND ".join(f"{p}price > 0 AND {p}peak_ccu > 0 AND {p}discount >= 0 AND {p}discount < 100" for p in ("", "prev_"))
    cheaper = F.log((100 - F.col("discount")) / (100 - F.col("prev_discount"))).alias("x")
    changes = explode_labels(pairs.where(usable), cheaper, F.log(F.col("peak_ccu") / F.col("prev_peak_ccu")).alias("y"), (F.col("discount") != F.col("prev_discount")).alias("changed"))
    return changes.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if("changed").alias("n_changes"),
        F.when(F.min("x") < F.max("x"), F.regr_slope("y", "x")).alias("elasticity"),
    )


def price_range(price: Column) -> Column:
    """The price band of a report: lower bounds belong to their band."""
    bands = F.when(price.isNull(), "unknown").when(price <= 0, "free").when(price < 5, "under 5")
    return bands.when(price < 15, "5-15").when(price < 30, "15-30").otherwise("30 plus")


def catalog_cube(catalog: DataFrame) -> DataFrame:
    """Items, estimated sales and median satisfaction by label, release year and price band, with all subtotals.

    NULL in a dimension means all its values.  An item counts under each of its
    labels, and once where the label is NULL.
    """
    keys, everything = ["label", "release_year", "price_band"], ("", -1, "")
    values = {"label": F.concat("labels", F.array(F.lit(everything[0])))}
    values["release_year"] = F.array(F.col("release_year"), F.lit(everything[1]))
    values["price_band"] = F.array(price_range(F.col("price")), F.lit(everything[2]))
    rows = catalog.select("owners_mid", "satisfaction_ratio", *[v.alias(k) for k, v in values.items()])
    for key in keys:
        rows = rows.withColumn(key, F.explode(key))
    figures = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_items"), F.coalesce(F.sum("owners_mid"), F.lit(0.0)).alias("total_owners"))
    medians = grouped_exact_medians(rows, keys, {"median_satisfaction": "satisfaction_ratio"})
    named = [F.nullif(F.col(k), F.lit(v)).alias(k) for k, v in zip(keys, everything, strict=True)]
    return figures.join(medians, keys, "left").select(*named, "n_items", "total_owners", "median_satisfaction")


def frequent_label_sets(catalog: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Label combinations of any size that at least ``min_share`` of all items carry.

    Found by frequent-pattern growth.  Items are then summed up per exact label
    set, and each of these meets only the frequent sets that begin with one of
    its labels.  Returns label_set (comma-joined, sorted), n_labels, n_items,
    n_exact (items with no other label) and total_owners.
    """
    work_dir(catalog.sparkSession)
    kinds = catalog.groupBy("labels").agg(F.count(F.lit(1)).alias("n"), F.sum("owners_mid").alias("owners")).checkpoint()
    total = kinds.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    least = max(1, -(-Fraction(str(min_share)) * total // 1))
    # Spark rounds the share times the number of items up; half an item less keeps that exact.
    growth = FPGrowth(itemsCol="labels", minSupport=float((least - Fraction(1, 2)) / max(total, 1)))
    frequent = growth.fit(catalog.select("labels")).freqItemsets.select(F.array_sort("items").alias("found"), F.col("freq").alias("n_items"))
    among = explode_labels(kinds.withColumnRenamed("labels", "all").withColumn("labels", F.col("all")), "all", "n", "owners")
    together = frequent.withColumn("label", F.get("found", F.lit(0))).join(among, "label").where(F.size(F.array_except("found", "all")) == 0)
    exact = F.sum(F.when(F.size("all") == F.size("found"), F.col("n")).otherwise(0))
    return together.groupBy("found", "n_items").agg(exact.alias("n_exact"), F.coalesce(F.sum("owners"), F.lit(0.0)).alias("total_owners")).select(
        F.array_join("found", ",").alias("label_set"), F.size("found").alias("n_labels"), "n_items", "n_exact", "total_owners"
    )
