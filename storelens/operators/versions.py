"""Histories of records as versions with validity periods."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.latest import latest_per_key
from storelens.operators.sequences import with_number, with_previous


def _week(time: str) -> Column:
    return F.date_trunc("week", F.col(time).cast("date"))


def change_history(records: DataFrame, key: str, time: str, tie: str, values: list[str]) -> DataFrame:
    """Versions of each ``key``: successive records whose ``values`` all stay the same.

    Of records with equal ``time`` only the one with the greatest ``tie``
    counts.  NULL equals NULL, and values that return start a new version.
    Returns key, version (from 1), valid_from, valid_to (NULL for the last
    version) and the values.  Records are compared and versions numbered week
    by week, so a key with most of the records is spread over many tasks.
    """
    states = latest_per_key(records.select(key, time, tie, *values), [key, time], tie)
    compared = with_previous(states, key, [time], [time, *values], _week(time))
    same = reduce(lambda a, b: a & b, [F.col(v).eqNullSafe(F.col(f"prev_{v}")) for v in values])
    started = compared.where(F.col(f"prev_{time}").isNull() | ~same).select(key, F.col(time).alias("valid_from"), *values)
    numbered = with_number(started, key, ["valid_from"], _week("valid_from"), "version")
    # Read backwards, the previous version is the next one.
    back = numbered.withColumn("_back", -F.unix_micros(F.col("valid_from").cast("timestamp")))
    closed = with_previous(back, key, ["_back"], ["valid_from"], -F.unix_date(_week("valid_from").cast("date")))
    return closed.select(key, "version", "valid_from", F.col("prev_valid_from").alias("valid_to"), *values)
