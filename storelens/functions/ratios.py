"""Ratios with explicit treatment of missing values and zero denominators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clipped_ratio(num: Column, den: Column, lo: float, hi: float) -> Column:
    """``num / den`` clipped to ``[lo, hi]``.

    NULL if either side is NULL; 0/0 is NULL; a positive numerator over zero
    gives ``hi`` and a negative one ``lo`` (division to +-infinity, then the
    clip).  NULL is tested before clipping, because ``least(greatest(NULL,
    lo), hi)`` would give ``lo``.
    """
    lo_c, hi_c = F.lit(float(lo)), F.lit(float(hi))
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den == 0, F.when(num > 0, hi_c).when(num < 0, lo_c))
        .otherwise(F.least(F.greatest(num / den, lo_c), hi_c))
    )


def satisfaction(positive: Column, total: Column) -> Column:
    """``positive / total``, NULL when the total is NULL or zero; not clipped."""
    return F.when(total.isNotNull() & (total != 0), positive / total)


def bubble_size(total_reviews: Column) -> Column:
    """Marker size of a scatter point: ``sqrt(max(total_reviews, 1))``; NULL stays NULL."""
    return F.when(total_reviews.isNotNull(), F.sqrt(F.greatest(total_reviews, F.lit(1.0))))
