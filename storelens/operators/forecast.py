"""Forecasts of how well an app will be received, from what is known at its launch."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import parse_quoted_list
from storelens.sources.files import work_dir

FOLDS = 5
#: A label or studio counts fully only if many more training apps than this have it.
PRIOR_APPS = 25
#: Columns for labels and studios; all products of two columns are summed up in one pass.
HASHED_FEATURES = 1000


def _known_at_launch(apps: DataFrame) -> DataFrame:
    """Add the vector ``features`` from labels, studios, price, release date and languages."""
    tagged = lambda kind, values: F.transform(values, lambda v: F.concat(F.lit(f"{kind}:"), v))
    studios = F.array_compact(F.array("developers", "publishers"))
    price = F.array(F.when(F.col("price").isNull(), "no price").when(F.col("price") <= 0, "free").otherwise("paid"))
    described = apps.select(
        "app_id",
        "satisfaction_ratio",
        F.concat(tagged("label", F.col("labels")), tagged("studio", studios), price).alias("words"),
        F.log1p(F.greatest(F.coalesce("price", F.lit(0.0)), F.lit(0.0))).alias("price"),
        F.coalesce(F.months_between("release_date", F.lit("2014-01-01").cast("date")) / 120, F.lit(0.0)).alias("age"),
        F.log1p(F.size(F.coalesce(parse_quoted_list(F.col("supported_languages")), F.array().cast("array<string>")))).alias("languages"),
    )
    hashed = HashingTF(numFeatures=HASHED_FEATURES, binary=True, inputCol="words", outputCol="hashed").transform(described)
    return VectorAssembler(inputCols=["price", "age", "languages", "hashed"], outputCol="features").transform(hashed)


def launch_reception(current: DataFrame, reviews_min: float = 100) -> DataFrame:
    """app_id, its own ``satisfaction_ratio`` if rated, and the ``predicted`` one, from 0 to 1.

    Rated apps have ``reviews_min`` reviews and a ratio from 0 to 1.  Apps fall
    into ``FOLDS`` parts by their id, and each part is predicted by a linear
    model that learned from the rated apps of the others, so no app's own
    reception takes part.  Without rated apps elsewhere the prediction is 0.5.
    """
    work_dir(current.sparkSession)
    rated = (F.col("total_reviews") >= reviews_min) & F.col("satisfaction_ratio").between(0.0, 1.0)
    fold = F.pmod(F.xxhash64("app_id"), F.lit(FOLDS)).alias("fold")
    apps = _known_at_launch(current.withColumn("satisfaction_ratio", F.when(rated, F.col("satisfaction_ratio"))))
    # One order of rows for every run, so that sums of doubles come out alike.
    apps = apps.select("app_id", "satisfaction_ratio", "features", fold).repartition("app_id").sortWithinPartitions("app_id").checkpoint()
    rated_per_fold = {r.fold: r.n for r in apps.groupBy("fold").agg(F.count("satisfaction_ratio").alias("n")).collect()}
    parts = []
    for part in range(FOLDS):
        own, others = apps.where(F.col("fold") == part), apps.where((F.col("fold") != part) & F.col("satisfaction_ratio").isNotNull())
        n_others = sum(n for other, n in rated_per_fold.items() if other != part)
        predicted = own.withColumn("predicted", F.lit(0.5))
        if n_others:
            learner = LinearRegression(
                labelCol="satisfaction_ratio", predictionCol="predicted", solver="normal", regParam=PRIOR_APPS / n_others, standardization=False
            )
            predicted = learner.fit(others).transform(own)
        parts.append(predicted.select("app_id", "satisfaction_ratio", F.least(F.greatest("predicted", F.lit(0.0)), F.lit(1.0)).alias("predicted")))
    everything = parts[0]
    for part in parts[1:]:
        everything = everything.unionByName(part)
    return everything
