"""Audits of the raw export: coercion failures, column profiles, batches, apps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions import numeric_status, parse_release_date, strip_ws, to_number
from storelens.operators.cleaning import dedupe_records
from storelens.schema import NUMERIC_COLUMNS


def date_parse_failures(raw: DataFrame) -> DataFrame:
    """Distinct records per stored release-date text that yields no date.

    NULL text forms its own row; texts that parse never appear.
    """
    recs = dedupe_records(raw.select("record_id", "release_date"))
    failed = recs.where(parse_release_date(F.col("release_date")).isNull())
    return failed.groupBy(F.col("release_date").alias("release_date_raw")).agg(
        F.count(F.lit(1)).alias("n_records")
    )


def numeric_coercion_audit(raw: DataFrame, cols=NUMERIC_COLUMNS) -> DataFrame:
    """Per numeric column: distinct records, missing, malformed and converted values.

    One pass computes every counter; ``stack`` turns the single result row
    into one row per column.
    """
    recs = dedupe_records(raw.select("record_id", *cols))
    aggs = [F.count(F.lit(1)).alias("n_records")]
    for c in cols:
        st = numeric_status(F.col(c))
        aggs += [
            F.count_if(st == "missing").alias(f"{c}__missing"),
            F.count_if(st == "invalid").alias(f"{c}__invalid"),
            F.count_if(st == "converted").alias(f"{c}__converted"),
        ]
    wide = recs.agg(*aggs)
    args = ", ".join(f"'{c}', n_records, `{c}__missing`, `{c}__invalid`, `{c}__converted`" for c in cols)
    return wide.selectExpr(
        f"stack({len(cols)}, {args}) AS (column_name, n_records, n_missing, n_invalid, n_converted)"
    )


def export_column_profile(raw: DataFrame) -> DataFrame:
    """Per text column: rows, NULLs, blanks, exact distinct values, longest value.

    Values are first counted per (column, value) -- a map-side-combined
    aggregate, so frequent values such as NULL or '0' shrink before the
    shuffle -- and the per-column profile is an aggregate of those counts.
    """
    cols = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)]
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    )
    long = raw.select(pairs.alias("p")).select("p.column_name", "p.value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.coalesce(
            F.sum(F.when(F.col("value").isNotNull() & (strip_ws(F.col("value")) == ""), F.col("n"))),
            F.lit(0),
        ).alias("n_blank"),
        F.count("value").alias("n_distinct"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )


def export_batch_reconciliation(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """Declared record count of each export batch against what was delivered."""
    stats = raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("record_id").alias("n_records")
    )
    joined = batches.select("batch_id", "declared_rows").join(stats, "batch_id", "left")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint")
    n_records = F.coalesce(F.col("n_records"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("declared_rows") == n_records, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        "batch_id", "declared_rows", n_rows.alias("n_rows"), n_records.alias("n_records"), status.alias("status")
    )


def app_crawl_history(raw: DataFrame) -> DataFrame:
    """Per app: records, first and last crawl, highest peak users, latest name.

    A partial aggregate per app, so the constantly crawled app reduces to one
    row per partition before the shuffle.
    """
    recs = dedupe_records(raw.select("record_id", "app_id", "crawled_at", "name", "peak_ccu"))
    return recs.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("crawled_at").alias("first_crawled_at"),
        F.max("crawled_at").alias("last_crawled_at"),
        F.max(to_number(F.col("peak_ccu"))).alias("max_peak_ccu"),
        F.max_by(F.col("name"), F.struct("crawled_at", "record_id")).alias("latest_name"),
    )
