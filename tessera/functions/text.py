"""String parsing helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._util import as_col

# Whole decimal integers with an optional sign; anything else is not a number.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


# Characters stripped by ``trim_ws``: space, tab, LF, CR, FF and VT.
WHITESPACE = " \t\n\r\f\x0b"


def trim_ws(c) -> Column:
    """Strip surrounding white space (space, tab, LF, CR, FF, VT).

    Spark's one-argument ``trim`` removes spaces only, which would keep the
    ``\\r`` of Windows line endings; ``btrim`` with a character set needs no
    regular expression.
    """
    return F.btrim(as_col(c), F.lit(WHITESPACE))


def trim_line(c) -> Column:
    """Strip surrounding white space and control characters (code points up to U+0020)."""
    return F.regexp_replace(as_col(c), r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def field(parts, i: int) -> Column:
    """The i-th element of an already split array, trimmed; null when missing."""
    return trim_ws(F.get(as_col(parts), i))


def to_long(c, default=None) -> Column:
    """Whole-number text to bigint; anything else (``-``, ``1.5``, ``2OO``, empty) gives ``default``."""
    col = as_col(c)
    parsed = F.when(col.rlike(INTEGER_PATTERN), col.try_cast("bigint"))
    return parsed if default is None else F.coalesce(parsed, F.lit(default).cast("bigint"))


def to_int(c, default=None) -> Column:
    """Whole-number text to int; out of range or non-numeric gives ``default``."""
    col = as_col(c)
    parsed = F.when(col.rlike(INTEGER_PATTERN), col.try_cast("int"))
    return parsed if default is None else F.coalesce(parsed, F.lit(default).cast("int"))


def keywords(c) -> Column:
    """Comma-separated keywords: lower-case, then split on every comma, no trimming.

    ``"Love, cats,"`` gives ``["love", " cats", ""]``; null stays null.
    """
    return F.split(F.lower(as_col(c)), ",", -1)
