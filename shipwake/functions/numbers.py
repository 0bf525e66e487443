"""Strict text-to-number reading for transcribed log values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"(?U)^\s+|\s+$"

# The whole text, white space (Unicode classes) around it allowed, must be
# a plain decimal (optional sign, digits with optional fraction or a bare
# fraction, optional exponent) or an infinity with optional sign. Group 1
# is the number without the surrounding space; no match extracts ''.
_NUMBER_TEXT = (
    r"(?U)^\s*("
    r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|[+-]?(?i:inf|infinity)"
    r")\s*$"
)


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode classes)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def safe_double(c: Column | str) -> Column:
    """Read text as a double, or null when it is not a plain decimal number.

    Accepts '5', ' 5 ', '5.', '.5', '+5', '1e3' and 'inf'/'infinity' in any
    case. Rejects what Spark's own cast would accept but a strict reader
    must not: '5d', '5f', 'NaN', '0x10', '1,000', '1_000'. Never yields NaN.

    One anchored regex both trims and validates, and the cast reads what
    it extracts ('' for anything else, which casts to null), so the text is
    scanned once per row.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(c, _NUMBER_TEXT, 1).try_cast("double")


def is_finite(c: Column) -> Column:
    """True for a non-null value that is not infinite or NaN."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
