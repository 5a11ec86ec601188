"""Column expressions: each takes and returns a ``pyspark.sql.Column``."""

from storelens.functions.text import strip_ws, null_if_missing_token
from storelens.functions.dates import parse_release_date
from storelens.functions.numbers import to_number, numeric_status
from storelens.functions.labels import (
    strip_pseudo_labels,
    split_labels,
    indicator_name,
    display_name,
    parse_quoted_list,
)
from storelens.functions.ranges import range_midpoint
from storelens.functions.ratios import clipped_ratio, satisfaction, bubble_size
from storelens.functions.profiles import classify_profile, quadrant_name

__all__ = [
    "strip_ws",
    "null_if_missing_token",
    "parse_release_date",
    "to_number",
    "numeric_status",
    "strip_pseudo_labels",
    "split_labels",
    "indicator_name",
    "display_name",
    "parse_quoted_list",
    "range_midpoint",
    "clipped_ratio",
    "satisfaction",
    "bubble_size",
    "classify_profile",
    "quadrant_name",
]
