"""Strict text-to-number conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storelens.functions.text import strip_ws
from storelens.schema import AUDIT_MISSING_TOKENS

# Optional sign, digits with an optional fraction (or a fraction alone), and
# an optional exponent.  Spark's own double cast also accepts '5d', '0x1p3',
# 'NaN' and 'Infinity', hence the guard.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_number(c: Column) -> Column:
    """Text to double; malformed text, overflow and non-finite values become NULL."""
    s = strip_ws(c)
    v = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    # The pattern admits no NaN; only overflow ('1e400') can give +-infinity.
    # nullif evaluates its argument once, unlike a CASE that tests and returns v.
    return F.nullif(F.nullif(v, F.lit(float("inf"))), F.lit(float("-inf")))


def numeric_status(c: Column) -> Column:
    """'missing', 'invalid' or 'converted': how ``to_number`` treats a value."""
    s = strip_ws(c)
    return (
        F.when(c.isNull() | (s == "") | s.isin(*AUDIT_MISSING_TOKENS), F.lit("missing"))
        .when(to_number(c).isNull(), F.lit("invalid"))
        .otherwise(F.lit("converted"))
    )
