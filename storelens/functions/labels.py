"""Genre text to label arrays, and the wide indicator-column naming."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from storelens.functions.text import strip_ws
from storelens.schema import INDICATOR_PREFIX, PSEUDO_LABELS


def strip_pseudo_labels(c: Column, phrases=PSEUDO_LABELS) -> Column:
    """Delete each phrase (case-sensitive), with one comma directly before it.

    ``'Early Access,Indie'`` becomes ``',Indie'``; NULL stays NULL.
    """
    out = c
    for phrase in phrases:
        out = F.regexp_replace(out, ",?" + re.escape(phrase), "")
    return out


def split_labels(c: Column, sep: str = ",") -> Column:
    """Comma text to a sorted array of distinct, stripped, non-empty labels.

    NULL or empty text gives an empty array.  The order is ascending binary
    (code point) order, so the array is a canonical set.
    """
    parts = F.split(F.coalesce(c, F.lit("")), re.escape(sep))
    stripped = F.transform(parts, strip_ws)
    kept = F.filter(stripped, lambda t: F.length(t) > 0)
    return F.array_sort(F.array_distinct(kept))


def indicator_name(label: Column, prefix: str = INDICATOR_PREFIX) -> Column:
    """Wide-form column name of a label: prefix plus label, spaces as '_'."""
    return F.concat(F.lit(prefix), F.replace(label, F.lit(" "), F.lit("_")))


def display_name(name: Column, prefix: str = INDICATOR_PREFIX) -> Column:
    """Label shown for an indicator column: every prefix removed, '_' as space."""
    return F.replace(F.replace(name, F.lit(prefix), F.lit("")), F.lit("_"), F.lit(" "))


def parse_quoted_list(c: Column) -> Column:
    """List text such as ``['English', 'Spanish - Spain']`` to a sorted array of
    distinct items (the text between single quotes); NULL gives an empty array."""
    items = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(r"'([^']*)'"), F.lit(1))
    return F.array_sort(F.array_distinct(F.filter(items, lambda t: F.length(t) > 0)))
