"""Reception-profile counts for a whole grid of slider positions in one job.

For a grid pair (c, r) the cohort is items with ``peak_ccu > c`` and
``total_reviews >= r``; its popularity threshold t is the exact 0.85 quantile
of cohort peak users, and profile counts follow from how many cohort items
of each satisfaction class lie above t.

Joining every item to every pair would multiply the catalog by the grid
size.  Instead:

1. Each item gets its review level k: how many distinct review thresholds
   it passes.  Items are counted per (level, peak, class) -- an aggregate
   whose size is bounded by distinct peak values, not by items.
2. Counts are spread to every level they pass and accumulated in ascending
   peak order per level, giving for level k the number of items (and of
   high- and low-satisfaction items) with peak at most v.
3. Each pair's ccu_min joins the cumulative pass as a zero-count row, which
   yields the counts at c (items left out of the cohort).  One ordered
   look-up then finds the values at the two sorted positions around
   ``0.85 * (n - 1)`` -- the interpolated threshold, computed exactly as
   Spark's ``percentile`` does -- together with the counts at those values,
   which give the counts at t.  The look-up is a window over the union of a
   level's cumulative rows and its pairs' probes, so no pair meets more than
   its own level's rows and nothing is cross-joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.schema import PROFILES
from storelens.sources.files import work_dir

QUANTILE = 0.85


def _level(total_reviews: Column, thresholds: Column) -> Column:
    # Number of review thresholds (sorted ascending) the item passes.
    return F.size(F.filter(thresholds, lambda t: t <= total_reviews))


def _side(which: str, col: str) -> Column:
    # The value of ``col`` on the probe row of one side ('lo' or 'hi').
    return F.max(F.when(F.col("which") == which, F.col(col)))


def _value_at_rank(table: DataFrame, probes: DataFrame) -> DataFrame:
    """For each probe (k, pair_id, which, rank): the smallest peak v of level k
    whose cumulative count reaches ``rank``, with the cumulative counts at v.

    Rows are walked in descending cumulative count (table rows before probes
    on ties), so the answer is the last table row seen before the probe: a
    running frame that Spark evaluates incrementally.
    """
    payload = ["v", "cum_all", "cum_hi", "cum_lo"]
    t = table.select(
        "k", F.col("cum_all").alias("_key"), F.lit(1).alias("_kind"),
        F.lit(None).cast("long").alias("pair_id"), F.lit(None).cast("string").alias("which"), *payload,
    )
    p = probes.select(
        "k", F.col("rank").alias("_key"), F.lit(0).alias("_kind"), "pair_id", "which",
        F.lit(None).cast("double").alias("v"), *[F.lit(None).cast("long").alias(c) for c in payload[1:]],
    )
    w = (
        Window.partitionBy("k")
        .orderBy(F.col("_key").desc(), F.col("_kind").desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    u = t.unionByName(p)
    looked = u.select("_kind", "pair_id", "which", *[F.last(c, ignorenulls=True).over(w).alias(c) for c in payload])
    return looked.where(F.col("_kind") == 0).drop("_kind")


def profile_threshold_sweep(
    items: DataFrame,
    pairs: DataFrame,
    high: float = 0.90,
    low: float = 0.50,
    q: float = QUANTILE,
) -> DataFrame:
    """pair_id, ccu_min, reviews_min, threshold, profile, n_items: five rows per pair.

    ``items`` needs peak_ccu, total_reviews and satisfaction_ratio; ``pairs``
    needs pair_id, ccu_min and reviews_min.  threshold is NULL for an empty
    cohort, whose counts are all 0.
    """
    thresholds = pairs.agg(F.array_sort(F.collect_set(F.col("reviews_min").cast("double"))).alias("t")).scalar()
    min_ccu = pairs.agg(F.min("ccu_min").cast("double")).scalar()

    sat = F.col("satisfaction_ratio")
    leveled = items.where(F.col("peak_ccu").isNotNull() & (F.col("peak_ccu") > min_ccu)).withColumn(
        "_thresholds", thresholds
    ).select(
        F.col("peak_ccu").cast("double").alias("v"),
        _level(F.col("total_reviews"), F.col("_thresholds")).alias("level"),
        F.when(sat >= high, 1).otherwise(0).alias("hi"),
        F.when(sat < low, 1).otherwise(0).alias("lo"),
    ).where(F.col("level") > 0)
    grouped = leveled.groupBy("level", "v").agg(
        F.count(F.lit(1)).alias("n_all"), F.sum("hi").alias("n_hi"), F.sum("lo").alias("n_lo")
    )
    per_level = (
        grouped.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("level"))))
        .groupBy("k", "v")
        .agg(F.sum("n_all").alias("n_all"), F.sum("n_hi").alias("n_hi"), F.sum("n_lo").alias("n_lo"))
    )
    keyed = pairs.select(
        "pair_id",
        "ccu_min",
        "reviews_min",
        F.array_position(thresholds, F.col("reviews_min").cast("double")).cast("int").alias("k"),
    )
    # Each pair's ccu_min rides along in the cumulative pass as a zero-count
    # row placed after the table rows of equal value, so the running sums at
    # it count the items left out of the cohort (peak <= ccu_min).
    table_rows = per_level.select("k", "v", "n_all", "n_hi", "n_lo", F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("pair_id"))
    c_probes = keyed.select(
        "k", F.col("ccu_min").cast("double").alias("v"), *[F.lit(0).cast("long").alias(c) for c in ("n_all", "n_hi", "n_lo")],
        F.lit(1).alias("_kind"), "pair_id",
    )
    w_cum = Window.partitionBy("k").orderBy("v", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    combined = table_rows.unionByName(c_probes).select(
        "k",
        "v",
        "_kind",
        "pair_id",
        F.sum("n_all").over(w_cum).alias("cum_all"),
        F.sum("n_hi").over(w_cum).alias("cum_hi"),
        F.sum("n_lo").over(w_cum).alias("cum_lo"),
    )
    # The cumulative table (levels x distinct peak values) is read by the
    # look-ups below; a reliable checkpoint keeps them from replaying the catalog.
    work_dir(combined.sparkSession)
    combined = combined.checkpoint(eager=True)
    cum = combined.where(F.col("_kind") == 0).select("k", "v", "cum_all", "cum_hi", "cum_lo")
    payload = ["cum_all", "cum_hi", "cum_lo"]
    at_c = combined.where(F.col("_kind") == 1).select(
        "pair_id", *[F.coalesce(F.col(c), F.lit(0)).alias(f"{c}_c") for c in payload]
    )
    totals = cum.groupBy("k").agg(
        F.max("cum_all").alias("tot_all"), F.max("cum_hi").alias("tot_hi"), F.max("cum_lo").alias("tot_lo")
    )
    base = (
        keyed.join(at_c, "pair_id")
        .join(totals, "k", "left")
        .na.fill(0, ["tot_all", "tot_hi", "tot_lo"])
        .withColumn("n", F.col("tot_all") - F.col("cum_all_c"))
        .withColumn("pos", (F.col("n") - 1).cast("double") * F.lit(q))
        .withColumn("lo_i", F.floor("pos"))
        .withColumn("hi_i", F.ceil("pos"))
    )
    nonempty = base.where(F.col("n") > 0)
    probes = nonempty.select(
        "k",
        "pair_id",
        F.explode(
            F.array(
                F.struct(F.lit("lo").alias("which"), (F.col("cum_all_c") + F.col("lo_i") + 1).alias("rank")),
                F.struct(F.lit("hi").alias("which"), (F.col("cum_all_c") + F.col("hi_i") + 1).alias("rank")),
            )
        ).alias("p"),
    ).select("k", "pair_id", "p.which", "p.rank")
    values = (
        _value_at_rank(cum, probes)
        .groupBy("pair_id")
        .agg(
            _side("lo", "v").alias("v_lo"),
            _side("hi", "v").alias("v_hi"),
            *[_side("lo", c).alias(f"{c}_lo") for c in payload],
            *[_side("hi", c).alias(f"{c}_hi") for c in payload],
        )
    )
    interp = (F.col("hi_i").cast("double") - F.col("pos")) * F.col("v_lo") + (
        F.col("pos") - F.col("lo_i").cast("double")
    ) * F.col("v_hi")
    with_t = nonempty.join(values, "pair_id").withColumn(
        "threshold",
        F.when((F.col("lo_i") == F.col("hi_i")) | (F.col("v_lo") == F.col("v_hi")), F.col("v_lo")).otherwise(interp),
    )
    # v_lo and v_hi are neighbours in sorted order, so no peak value lies
    # strictly between them: the counts at the threshold are those at v_lo,
    # or at v_hi when the threshold reaches it.
    at_t = {
        c: F.when(F.col("threshold") >= F.col("v_hi"), F.col(f"{c}_hi")).otherwise(F.col(f"{c}_lo"))
        for c in payload
    }
    counted = with_t.withColumns({f"{c}_t": at_t[c] for c in payload})
    blockbuster = F.col("tot_hi") - F.col("cum_hi_t")
    hidden_gem = F.col("cum_hi_t") - F.col("cum_hi_c")
    polarized = F.col("tot_lo") - F.col("cum_lo_t")
    disappointing = F.col("cum_lo_t") - F.col("cum_lo_c")
    mainstream = F.col("n") - blockbuster - hidden_gem - polarized - disappointing
    counts = dict(zip(PROFILES, [blockbuster, hidden_gem, polarized, disappointing, mainstream]))
    full = counted.select(
        "pair_id", "threshold", *[counts[p].cast("bigint").alias(f"n_{i}") for i, p in enumerate(PROFILES)]
    )
    result = keyed.join(full, "pair_id", "left")
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(p).alias("profile"), F.coalesce(F.col(f"n_{i}"), F.lit(0).cast("bigint")).alias("n_items"))
                for i, p in enumerate(PROFILES)
            ]
        )
    )
    return result.select(
        F.col("pair_id").cast("bigint").alias("pair_id"),
        F.col("ccu_min").cast("bigint").alias("ccu_min"),
        F.col("reviews_min").cast("bigint").alias("reviews_min"),
        F.col("threshold").cast("double").alias("threshold"),
        rows.alias("r"),
    ).select("pair_id", "ccu_min", "reviews_min", "threshold", "r.profile", "r.n_items")
