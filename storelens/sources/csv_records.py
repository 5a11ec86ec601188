"""Headed CSV texts cut into records and fields with Spark functions.

A line end or comma counts only outside quotes, that is after an even number
of double quotes, and doubled quotes do not change whether that number is
even.  Texts held in a column are cut in place.  Files on disk are read line
by line in blocks, so that one large file is spread over many tasks: each
block counts its quotes, and the counts of the blocks before it tell whether
its first line continues a quoted field.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "﻿"

#: Marks inside a text while it is cut: a mark that was there before, the end of a record, the end of a field.
_OWN, _RECORD, _FIELD = "\x010", "\x011", "\x012"


def _cut(text: Column, mark: str, marked: Callable[[Column], Column]) -> Column:
    """Cut ``text`` where ``marked`` puts ``mark`` outside quotes."""
    parts = F.split(F.replace(text, F.lit(_OWN[0]), F.lit(_OWN)), '"')
    whole = F.array_join(F.transform(parts, lambda part, i: F.when(i % 2 == 0, marked(part)).otherwise(part)), '"')
    return F.transform(F.split(whole, mark), lambda part: F.replace(part, F.lit(_OWN), F.lit(_OWN[0])))


def without_byte_order_mark(text: Column) -> Column:
    return F.when(F.startswith(text, F.lit(BYTE_ORDER_MARK)), F.substr(text, F.lit(2))).otherwise(text)


def split_records(body: Column) -> Column:
    """The records of a CSV text, header first, without blank lines; lines end in LF or CRLF."""
    ends = lambda part: F.replace(F.replace(part, F.lit("\r\n"), F.lit(_RECORD)), F.lit("\n"), F.lit(_RECORD))
    return F.filter(_cut(without_byte_order_mark(body), _RECORD, ends), lambda record: record != "")


def split_fields(record: Column) -> Column:
    """The fields of a record as they were before they were quoted."""
    fields = _cut(record, _FIELD, lambda part: F.replace(part, F.lit(","), F.lit(_FIELD)))
    quoted = lambda field: F.regexp_replace(F.substr(field, F.lit(2)), '"("?)', "$1")
    return F.transform(fields, lambda field: F.when(F.startswith(field, F.lit('"')), quoted(field)).otherwise(field))


def _before(value: str) -> Column:
    """Sum of ``value`` over the earlier blocks of the same file."""
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(earlier), F.lit(0))


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all CSV files under ``path``: file_path, record_no (0: header) and record.

    Columns that Spark finds in folder names (``name=value``) are kept.  Blank
    lines between records do not count.  No task reads more than a block of a
    file (``spark.sql.files.maxPartitionBytes``).
    """
    text = spark.read.option("lineSep", "\n").text(path)
    kept = [c for c in text.columns if c != "value"]
    lines = text.select(
        *kept,
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"),
    )
    place = ["file_path", "block"]
    within = Window.partitionBy(*place).orderBy("line")
    opened = lines.groupBy(*place).agg(F.sum("quotes").alias("quotes")).select(*place, _before("quotes").alias("opened"))
    earlier = F.coalesce(F.sum("quotes").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    told = lines.join(opened, place).withColumn("quoted", (F.col("opened") + earlier) % 2 == 1).where("quoted OR value NOT IN ('', '\r')")
    begins = (~F.col("quoted")).cast("long")
    numbers = told.groupBy(*place).agg(F.sum(begins).alias("records")).select(*place, _before("records").alias("records"))
    record_no = F.col("records") + F.sum(begins).over(within.rowsBetween(Window.unboundedPreceding, 0)) - 1
    numbered = told.join(numbers, place).withColumn("record_no", record_no.cast("int"))
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    record = F.regexp_replace(F.array_join(F.transform(parts, lambda part: part["value"]), "\n"), "\r\\z", "")
    grouped = numbered.groupBy(*kept, "file_path", "record_no").agg(record.alias("record"))
    return grouped.withColumn("record", F.when(F.col("record_no") == 0, without_byte_order_mark(F.col("record"))).otherwise(F.col("record")))
