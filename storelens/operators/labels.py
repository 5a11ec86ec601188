"""Label statistics, rankings and per-item label assignment.

Per-label tables are as small as the label vocabulary.  One label may cover
most items, so items never meet labels in a plain join on the label: top-n
rankings travel to the items as a scalar subquery of at most ``n`` labels, and
the join to the full ranking splits every label into shares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import display_name, indicator_name
from storelens.schema import DEFAULT_LABEL, INDICATOR_PREFIX

# Shares into which the items of one label are split when joined to a ranking.
LABEL_SHARES = 32


def explode_labels(df: DataFrame, *keep: str) -> DataFrame:
    """One row per (item, label); unlabelled items give none."""
    return df.select(*keep, F.explode("labels").alias("label"))


def label_vocabulary(catalog: DataFrame) -> DataFrame:
    """Distinct labels of the catalog."""
    return explode_labels(catalog).distinct()


def label_counts(catalog: DataFrame, out: str = "n_items") -> DataFrame:
    """Items per label; an item counts once under each of its labels."""
    return explode_labels(catalog).groupBy("label").agg(F.count(F.lit(1)).alias(out))


def label_weights(catalog: DataFrame, weight: str = "owners_mid", out: str = "weight") -> DataFrame:
    """Sum of ``weight`` per label, each item giving its full weight to every label.

    NULL weights are skipped; a label whose weights are all NULL gets 0.
    """
    return (
        explode_labels(catalog, weight)
        .groupBy("label")
        .agg(F.coalesce(F.sum(weight), F.lit(0.0)).alias(out))
    )


def _order(value: str) -> list[Column]:
    # Ties are broken by label in binary (code point) order.
    return [F.col(value).desc(), F.col("label").asc()]


def rank_labels(stats: DataFrame, value: str) -> DataFrame:
    """Add ``rank`` 1..n by ``value`` descending, ties by label; ranks are distinct.

    ``stats`` holds one row per label, already aggregated: one window numbers
    the vocabulary, sorting on disk if it must.
    """
    w = Window.orderBy(*_order(value))
    return stats.withColumn("rank", F.row_number().over(w).cast("int"))


def flag_leaders(df: DataFrame, value: str, out: str = "is_leader") -> DataFrame:
    """Mark every row whose ``value`` equals the largest; for short tables such
    as a top-n ranking (the window has no partition key)."""
    return df.withColumn(out, F.col(value) == F.max(value).over(Window.partitionBy()))


def top_labels(stats: DataFrame, value: str, n: int = 10) -> DataFrame:
    """The ``n`` best labels with ``rank`` and ``is_leader``.

    Ties at the cut do not extend the list; ``is_leader`` marks every returned
    row whose value equals the largest.
    """
    top = stats.orderBy(*_order(value)).limit(n)
    # At most n rows: one window numbers them.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_order(value))).cast("int"))
    return flag_leaders(ranked, value)


def ranked_label_array(ranking: DataFrame) -> Column:
    """Scalar subquery: the ranking's labels as one array, best first."""
    arr = ranking.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "label"))), lambda s: s["label"]
        ).alias("ranked")
    )
    return arr.scalar()


def filter_top_labels(items: DataFrame, top: DataFrame) -> DataFrame:
    """Semi-join: keep items carrying at least one label of the short ranking ``top``."""
    ranked = F.col("_ranked")
    return (
        items.withColumn("_ranked", ranked_label_array(top))
        .where(F.arrays_overlap(F.col("labels"), ranked))
        .drop("_ranked")
    )


def assign_focus_label(items: DataFrame, top: DataFrame, out: str = "focus_label") -> DataFrame:
    """Keep items carrying a label of ``top`` and give each its best-ranked one.

    ``top`` is a short ranking (``rank``, ``label``), such as a top ten; it
    reaches the items as a scalar subquery, so there is no join and no shuffle
    on the item side.  The label's position in the item's text is irrelevant.
    """
    ranked = F.col("_ranked")
    best = F.get(F.filter(ranked, lambda l: F.array_contains(F.col("labels"), l)), 0)
    return (
        items.withColumn("_ranked", ranked_label_array(top))
        .withColumn(out, best)
        .drop("_ranked")
        .where(F.col(out).isNotNull())
    )


def assign_principal_label(
    items: DataFrame, ranking: DataFrame, out: str = "principal_label", default: str = DEFAULT_LABEL
) -> DataFrame:
    """Give every item its best-ranked own label under ``ranking``, or ``default``.

    Labels missing from the ranking do not count.  Item labels are joined to
    the ranking by label and share, so the items of a label that most of them
    carry are spread over ``LABEL_SHARES`` keys; the best label of each
    ``record_id`` is then joined back.
    """
    share = F.pmod(F.xxhash64("record_id"), F.lit(LABEL_SHARES))
    shares = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(LABEL_SHARES - 1).cast("bigint")))
    best = (
        explode_labels(items, "record_id", share.alias("_share"))
        .join(ranking.select("label", "rank", shares.alias("_share")), ["label", "_share"])
        .groupBy("record_id")
        .agg(F.min_by("label", "rank").alias(out))
    )
    return items.join(best, "record_id", "left").withColumn(out, F.coalesce(F.col(out), F.lit(default)))


def label_rank_by_count(catalog: DataFrame) -> DataFrame:
    """Every label with ``n_items`` and its rank by item count."""
    return rank_labels(label_counts(catalog), "n_items")


def label_rank_by_sales(catalog: DataFrame, weight: str = "owners_mid") -> DataFrame:
    """Every label with ``weight`` (estimated sales) and its rank."""
    return rank_labels(label_weights(catalog, weight), "weight")


def top_selling_labels(catalog: DataFrame, n: int = 10, weight: str = "owners_mid") -> DataFrame:
    """The ``n`` labels with the greatest estimated sales."""
    return top_labels(label_weights(catalog, weight), "weight", n)


def with_principal_label(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Principal label from the item-count ranking of the whole ``catalog``."""
    return assign_principal_label(items, label_rank_by_count(catalog))


def with_focus_label(items: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """Focus label from the top ``n`` selling labels of the whole ``catalog``."""
    return assign_focus_label(items, top_selling_labels(catalog, n))


def label_display_names(vocabulary: DataFrame, prefix: str = INDICATOR_PREFIX) -> DataFrame:
    """label, its indicator column name and the display name recovered from it.

    Labels whose indicator names coincide, exactly or apart from letter case,
    raise an error when the result is computed.
    """
    named = vocabulary.select("label", indicator_name(F.col("label"), prefix).alias("indicator_name"))
    w = Window.partitionBy(F.lower("indicator_name"))
    clash = F.count(F.lit(1)).over(w) > 1
    checked = named.withColumn(
        "indicator_name",
        F.when(
            clash,
            F.raise_error(F.concat(F.lit("indicator name collision: "), F.col("indicator_name"))),
        ).otherwise(F.col("indicator_name")).cast("string"),
    )
    return checked.withColumn("display_name", display_name(F.col("indicator_name"), prefix))


def multi_hot_encode(
    catalog: DataFrame,
    prefix: str = INDICATOR_PREFIX,
    vocabulary: list[str] | None = None,
) -> DataFrame:
    """Append one 0/1 indicator column per label, in label order.

    Column names are the prefix plus the label with spaces as '_'.
    Unlabelled items get NULL in every indicator.  The vocabulary is read to
    the driver, as it names the columns; names that collide (also apart from case) are
    rejected because Spark resolves column names case-insensitively.
    """
    if vocabulary is None:
        rows = label_vocabulary(catalog).orderBy("label").collect()
        vocabulary = [r["label"] for r in rows]
    names = [prefix + label.replace(" ", "_") for label in vocabulary]
    seen: dict[str, str] = {}
    for label, name in zip(vocabulary, names):
        other = seen.setdefault(name.lower(), label)
        if other != label:
            raise ValueError(f"labels {other!r} and {label!r} map to one indicator column")
    has_labels = F.size("labels") > 0
    cols = [
        F.when(has_labels, F.array_contains("labels", label).cast("int")).alias(name)
        for label, name in zip(vocabulary, names)
    ]
    return catalog.select("*", *cols)


def unpivot_indicators(wide: DataFrame, ids: list[str], prefix: str = INDICATOR_PREFIX) -> DataFrame:
    """Recover (ids..., label) rows from indicator columns found by name prefix.

    A row is produced per item and indicator whose value exceeds 0.5; the
    label is the column name with every prefix removed and '_' as a space.
    """
    cols = [c for c in wide.columns if c.startswith(prefix)]
    if not cols:
        return wide.select(*ids).limit(0).withColumn("label", F.lit(None).cast("string"))
    values = [F.col(f"`{c}`").cast("double").alias(c) for c in cols]
    long = wide.unpivot(ids, values, "indicator", "flag")
    return long.where(F.col("flag") > 0.5).select(
        *ids, display_name(F.col("indicator"), prefix).alias("label")
    )
