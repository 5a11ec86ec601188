"""Text helpers shared by the cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storelens.schema import CSV_MISSING_TOKENS

# Every Unicode White_Space character: tab, line feed, vertical tab, form
# feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space (U+2000-U+200A), line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space, Unicode spaces included (``trim`` keeps tabs).

    A character-set trim, not a regular expression, so it stays cheap when an
    expression repeats it.
    """
    return F.btrim(c, F.lit(WHITE_SPACE))


def null_if_missing_token(c: Column, tokens: list[str] | None = None) -> Column:
    """NULL for the conventional missing-value tokens of CSV readers, else the value."""
    tokens = CSV_MISSING_TOKENS if tokens is None else tokens
    return F.when(~c.isin(*tokens), c)
