"""Column expressions for long arrays and long texts inside one row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements folded together, and characters of a text block.
GROUP = 64
BLOCK = 4096


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _part(number: Column, size: int) -> Column:
    """Which part of ``size`` a position falls in."""
    return (number / size).cast("int")


def before(values: Column, fold: Callable[[Column, Column], Column]) -> Column:
    """For each element the fold of all earlier ones (0 for the first).

    Groups of elements are folded first, so long arrays do not take quadratic time.
    """

    def total(part: Column, first: Column | None = None) -> Column:
        return F.aggregate(part, F.lit(0) if first is None else first, fold)

    def scanned(items: Column) -> Column:
        groups = F.transform(F.sequence(F.lit(0), _part(F.size(items), GROUP)), lambda g: total(F.slice(items, g * GROUP + 1, GROUP)))
        firsts = let(groups, lambda sums: F.transform(sums, lambda _, g: total(F.slice(sums, 1, g))))
        return let(
            firsts,
            lambda first: F.transform(items, lambda _, i: total(F.slice(items, i - i % GROUP + 1, i % GROUP), first[_part(i, GROUP)])),
        )

    return let(values, scanned)


def text_blocks(text: Column) -> Column:
    """The text in blocks of ``BLOCK`` characters, for ``cut``."""
    return F.regexp_extract_all(text, F.lit(r"(?s).{1,%d}" % BLOCK), F.lit(0))


def cut(blocks: Column, start: Column, end: Column) -> Column:
    """Characters ``start`` to ``end`` (exclusive) without reading all that comes before."""
    first = _part(start, BLOCK)
    near = F.array_join(F.slice(blocks, first + 1, F.greatest(_part(end, BLOCK) - first + 1, F.lit(0))), "")
    return near.substr(start % BLOCK + 1, F.greatest(end - start, F.lit(0)))
