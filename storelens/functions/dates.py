"""Mixed-format release-date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storelens.functions.text import strip_ws
from storelens.schema import RELEASE_DATE_FORMS


def parse_release_date(c: Column, forms=RELEASE_DATE_FORMS) -> Column:
    """Parse release-date text written in one of ``forms`` into a date.

    Each form is guarded by a regular expression because Spark's parser is
    case-insensitive and lenient about digits; the guard keeps exactly the
    listed English forms.  Impossible dates (``Feb 30, 2020``) and anything
    else give NULL without raising.
    """
    s = strip_ws(c)
    parsed = [F.when(s.rlike(rx), F.try_to_date(s, fmt)) for _, fmt, rx in forms]
    return F.coalesce(*parsed)
