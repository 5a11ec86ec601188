"""Keyed records as they stood at a series of moments.

The moments are numbered from 0.  A record stands from the first moment at or
after its time until the key's next record takes over, so it is one span of
moments, however many those are.  Figures that merge (counts, least and greatest
values) are summed up for blocks of moments whose sizes are powers of two: each
span is cut into few blocks, and each moment lies in few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.latest import latest_per_key


def with_moments_before(records: DataFrame, time: str, moments: DataFrame, at: str, out: str) -> DataFrame:
    """Add ``out``: how many distinct values ``at`` of ``moments`` lie before ``time``.

    That is the number of the first moment at or after ``time``.  Records meet
    their own day's moments and a running count of the earlier ones, a table of
    one row a day.
    """
    day = lambda column: F.col(column).cast("date").alias("_day")
    days = moments.select(day(at), F.col(at).alias("_at")).unionByName(records.select(day(time)).distinct(), allowMissingColumns=True)
    earlier = F.sum(F.size("_times")).over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
    calendar = days.groupBy("_day").agg(F.collect_set("_at").alias("_times")).withColumn("_earlier", F.coalesce(earlier, F.lit(0)))
    same_day = F.size(F.filter("_times", lambda t: t < F.col(time)))
    return records.withColumn("_day", day(time)).join(calendar, "_day").withColumn(out, F.col("_earlier") + same_day).drop("_day", "_times", "_earlier")


def standing_records(records: DataFrame, key: str, order: tuple[str, ...], moment: str, until: str) -> DataFrame:
    """The records that stand at some moment: per ``key`` and ``moment`` the greatest by ``order``.

    ``until`` is the moment at which the next one takes over, NULL for the last.
    """
    following = F.lead(moment).over(Window.partitionBy(key).orderBy(moment))
    return latest_per_key(records, [key, moment], order).withColumn(until, following)


def _block(level: Column, place: Column) -> Column:
    return F.struct(level.alias("level"), place.alias("place"))


def blocks_of_span(start: Column, end: Column) -> Column:
    """The fewest blocks that together hold the moments from ``start`` up to, not including, ``end``."""

    def at_level(level: Column) -> Column:
        first, stop = -F.call_function("shiftright", -start, level), F.call_function("shiftright", end, level)
        left = F.when((first < stop) & (first % 2 == 1), _block(level, first))
        right = F.when((first < stop) & (stop % 2 == 1), _block(level, stop - 1))
        return F.array_compact(F.array(left, right))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.length(F.bin(end - start)) - 1), at_level))


def blocks_around(moment: Column, n_moments: Column) -> Column:
    """Every block that holds ``moment``, one of each size up to ``n_moments``."""
    levels = F.sequence(F.lit(0), F.length(F.bin(n_moments)) - 1)
    return F.transform(levels, lambda level: _block(level, F.call_function("shiftright", moment, level)))
