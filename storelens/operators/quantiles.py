"""Exact and approximate quantiles, overall or per group.

Exact quantiles are linearly interpolated between the sorted values at
position ``q * (n - 1)`` (Spark's ``percentile``).  Spark's own aggregate
keeps all distinct values of a group in one task; ``grouped_exact_quantiles``
spreads them over buckets of close values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000
# Buckets between a value and its double; ratios in [0, 1] get this many in all.
BUCKETS_PER_DOUBLING = 256


def exact_quantile(df: DataFrame, col: str, q: float, out: str = "value") -> DataFrame:
    """One row: the exact ``q`` quantile of the non-NULL values of ``col`` (NULL if none).

    Computed with ``grouped_exact_quantiles`` and no group key.
    """
    per_group = grouped_exact_quantiles(df, [], col, {out: q})
    return per_group.agg(F.max(out).alias(out))


def exact_quantile_value(df: DataFrame, col: str, q: float) -> Column:
    """The exact quantile as a scalar-subquery column."""
    return exact_quantile(df, col, q).scalar()


def approx_quantile(
    df: DataFrame, col: str, q: float, accuracy: int = DEFAULT_ACCURACY, out: str = "value"
) -> DataFrame:
    """One row: an approximate ``q`` quantile, interpolated like the exact one.

    The count of values is taken first (one small job), so the two sorted
    positions around ``q * (n - 1)`` can be queried from a quantile sketch
    and interpolated.  The sketch's rank error is at most ``n / accuracy``:
    below ``accuracy`` values the result is exact, above it the error is a
    small fraction of a percentile.
    """
    vals = df.where(F.col(col).isNotNull())
    n = vals.count()
    if n == 0:
        return vals.sparkSession.range(1).select(F.lit(None).cast("double").alias(out))
    pos = q * (n - 1)
    lo_i, hi_i = int(pos // 1), int(-(-pos // 1))
    # Rank r (0-based) is returned by the sketch for percentage (r + 0.5) / n.
    pcts = [(lo_i + 0.5) / n, (hi_i + 0.5) / n]
    sk = vals.agg(F.percentile_approx(F.col(col).cast("double"), pcts, accuracy).alias("v"))
    lo_v, hi_v = F.col("v")[0], F.col("v")[1]
    interp = F.lit(float(hi_i) - pos) * lo_v + F.lit(pos - float(lo_i)) * hi_v
    value = F.when((F.lit(lo_i == hi_i)) | (lo_v == hi_v), lo_v).otherwise(interp)
    return sk.select(value.alias(out))


def _bucket(value: Column) -> Column:
    """A number that never falls as ``value`` grows, equal for values close together."""
    return F.signum(value) * F.floor(F.log2(F.abs(value) + 1) * BUCKETS_PER_DOUBLING)


def grouped_exact_quantiles(
    df: DataFrame, groups: list[str], col: str, qs: dict[str, float], count_as: str | None = None
) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``col`` per group, for groups of any size.

    Values are counted per (group, value) and summed up per bucket of close
    values.  Running totals over the buckets tell which bucket holds each of
    the two sorted positions around ``q * (n - 1)``; only the values of those
    buckets are then ranked.  No task holds a whole group, and since a bucket
    follows from the value alone, a repeated evaluation gives the same one.

    Returns the group columns, ``count_as`` (the non-NULL count, if named) and
    one column per entry of ``qs``; groups without values are absent, a NULL
    group is a group like any other.
    """
    g = list(groups)
    values = df.where(F.col(col).isNotNull()).select(*g, F.col(col).cast("double").alias("_v"))
    counted = values.groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_c")).withColumn("_bucket", _bucket(F.col("_v")))
    group = Window.partitionBy(*g)
    sizes = (
        counted.groupBy(*g, "_bucket")
        .agg(F.sum("_c").alias("_size"))
        .withColumns({"_n": F.sum("_size").over(group), "_upto": F.sum("_size").over(group.orderBy("_bucket"))})
    )
    probes = []
    for name, q in qs.items():
        pos = (F.col("_n") - 1).cast("double") * F.lit(float(q))
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            probes.append(F.struct(F.lit(name).alias("_q"), F.lit(side).alias("_side"), rank.alias("_r"), pos.alias("_pos")))
    before = F.col("_upto") - F.col("_size")
    wanted = (
        sizes.withColumn("_t", F.explode(F.array(*probes)))
        .where((before <= F.col("_t._r")) & (F.col("_t._r") < F.col("_upto")))
        .select(
            *[F.col(c).alias(f"_g{i}") for i, c in enumerate(g)],
            F.col("_bucket").alias("_wanted"),
            "_n",
            before.alias("_before"),
            "_t.*",
        )
    )
    same = F.col("_bucket") == F.col("_wanted")
    for i, c in enumerate(g):
        same &= F.col(c).eqNullSafe(F.col(f"_g{i}"))
    upto = F.col("_before") + F.sum("_c").over(Window.partitionBy(*g, "_q", "_side").orderBy("_v"))
    hits = (
        counted.join(wanted, same)
        .withColumn("_upto", upto)
        .where((F.col("_upto") - F.col("_c") <= F.col("_r")) & (F.col("_r") < F.col("_upto")))
    )
    lo, hi = F.col("_side") == "lo", F.col("_side") == "hi"
    picked = hits.groupBy(*g, "_n", "_q").agg(
        F.max(F.when(lo, F.col("_v"))).alias("_lo_v"),
        F.max(F.when(lo, F.col("_r"))).alias("_lo_r"),
        F.max(F.when(hi, F.col("_v"))).alias("_hi_v"),
        F.max(F.when(hi, F.col("_r"))).alias("_hi_r"),
        F.max("_pos").alias("_pos"),
    )
    between = (F.col("_hi_r") - F.col("_pos")) * F.col("_lo_v") + (F.col("_pos") - F.col("_lo_r")) * F.col("_hi_v")
    value = F.when(F.col("_lo_v") == F.col("_hi_v"), F.col("_lo_v")).otherwise(between)
    wide = picked.groupBy(*g, "_n").pivot("_q", list(qs)).agg(F.first(value))
    out = [*g] + ([F.col("_n").alias(count_as)] if count_as else []) + [F.col(f"`{name}`") for name in qs]
    return wide.select(*out)


def grouped_exact_medians(df: DataFrame, groups: list[str], cols: dict[str, str]) -> DataFrame:
    """Exact medians of several columns per group in one pass.

    ``cols`` maps output names to input columns.  The columns are stacked
    into (group, metric, value) rows and ``grouped_exact_quantiles`` runs
    once with the metric as an extra group key.  Groups without any value of
    a column get NULL for it; groups with no value at all are absent.
    """
    g = list(groups)
    stacked = df.select(
        *g,
        F.explode(
            F.array(*[F.struct(F.lit(out).alias("_metric"), F.col(c).cast("double").alias("_value")) for out, c in cols.items()])
        ).alias("_m"),
    ).select(*g, "_m._metric", "_m._value")
    long = grouped_exact_quantiles(stacked, [*g, "_metric"], "_value", {"_median": 0.5})
    wide = long.groupBy(*g).pivot("_metric", list(cols)).agg(F.first("_median"))
    return wide.select(*g, *[F.col(f"`{name}`") for name in cols])
