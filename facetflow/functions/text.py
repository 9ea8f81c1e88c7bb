"""Whitespace and placeholder handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class for Unicode White_Space (tabs, no-break spaces, ideographic
# space, ...); Spark's own trim() removes only ASCII spaces.
WHITE_SPACE = r"\p{IsWhite_Space}"

# The same 25 characters of the Unicode White_Space property, listed, for
# btrim(): U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Remove Unicode white space at both ends; NULL stays NULL."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE_CHARS))


def is_blank(trimmed: Column) -> Column:
    """True for the placeholders '' and '-' (on an already trimmed value)."""
    return trimmed.isin("", "-")


def blank_to(c: Column | str, default: Column | str | None) -> Column:
    """Trim; map '' and '-' to ``default`` (NULL stays NULL)."""
    t = utrim(c)
    d = F.lit(default) if not isinstance(default, Column) else default
    return F.when(is_blank(t), d).otherwise(t)


def nullif_empty(c: Column) -> Column:
    """'' becomes NULL (regex misses in Spark yield '')."""
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)
