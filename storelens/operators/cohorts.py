"""Cohort filters.  A NULL in a tested column fails every predicate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def paid_reviewed(df: DataFrame, min_reviews: float = 2000) -> DataFrame:
    """Paid, much-reviewed items with a valid satisfaction ratio."""
    return df.where(
        (F.col("total_reviews") >= min_reviews)
        & F.col("price").isNotNull()
        & (F.col("price") > 0)
        & F.col("satisfaction_ratio").between(0.0, 1.0)
    )


def active(df: DataFrame, ccu_min: float = 100, reviews_min: float = 100) -> DataFrame:
    """Items with ``peak_ccu > ccu_min`` and ``total_reviews >= reviews_min``."""
    return df.where((F.col("peak_ccu") > ccu_min) & (F.col("total_reviews") >= reviews_min))


def engaged(df: DataFrame, min_playtime: float = 60) -> DataFrame:
    """Items played more than ``min_playtime`` minutes on average, with a median
    playtime above zero and a known two-week average (zero passes)."""
    return df.where(
        (F.col("avg_playtime_forever") > min_playtime)
        & (F.col("median_playtime_forever") > 0)
        & F.col("avg_playtime_2w").isNotNull()
    )


def filter_min_year(df: DataFrame, min_year: int = 2014, col: str = "release_year") -> DataFrame:
    """Keep rows whose parsed year is at least ``min_year`` (no upper bound; NULL fails)."""
    return df.where(F.col(col) >= min_year)


def filter_valid_ratio(df: DataFrame, col: str = "satisfaction_ratio", lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Keep rows whose ``col`` lies in ``[lo, hi]``, both ends included."""
    return df.where(F.col(col).between(lo, hi))
