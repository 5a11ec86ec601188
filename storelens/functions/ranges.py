"""Owner-range text to its midpoint."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"^[0-9]+\z"


def range_midpoint(c: Column, sep: str = " - ") -> Column:
    """``'1,000 - 2,000'`` to 1500.0.

    Commas are removed, the text is split on the exact separator, and both of
    the first two parts must be ASCII digit strings; a third part is ignored.
    Anything else (``'0-20000'``, ``'1.5 - 2'``, ``'500'``) gives NULL.
    """
    s = F.replace(c, F.lit(","), F.lit(""))
    lo = F.split_part(s, F.lit(sep), F.lit(1))
    hi = F.split_part(s, F.lit(sep), F.lit(2))
    ok = lo.rlike(_DIGITS) & hi.rlike(_DIGITS)
    return F.when(ok, (lo.cast("double") + hi.cast("double")) / F.lit(2.0))
