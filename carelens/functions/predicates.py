"""Predicates over validity periods and text.

Two families of NULL rules meet in the source system's datasets: SQL-style
comparisons, where a NULL operand drops the row, and dataframe-style negations,
where NULL rows survive.  Each helper states which rule it follows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def not_ended(end: str | Column, as_of: Column) -> Column:
    """Period still running after ``as_of``: end is NULL (open) or later than it.

    A period ending on ``as_of`` itself is over; the start date is ignored, so
    future periods count as running.
    """
    e = _c(end)
    return e.isNull() | (e > as_of)


def valid_through(end: str | Column, as_of: Column) -> Column:
    """End is on or after ``as_of``; a NULL end does not qualify."""
    return _c(end) >= as_of


def equals_ci(col: str | Column, value: str) -> Column:
    """Equality ignoring case; blanks count, NULL never matches."""
    return F.lower(_c(col)) == F.lit(value.lower())


def contains_any_ci(col: str | Column, fragments: Iterable[str]) -> Column:
    """The text contains any fragment as a substring, ignoring case.

    Accents are not folded and NULL never matches.  Fragments are literal text,
    not patterns.
    """
    c = F.lower(_c(col))
    out = None
    for frag in fragments:
        cond = F.contains(c, F.lit(frag.lower()))
        out = cond if out is None else (out | cond)
    return F.coalesce(out, F.lit(False)) if out is not None else F.lit(False)


def like_any_ci(col: str | Column, patterns: Iterable[str]) -> Column:
    """SQL ``LIKE`` against any pattern as a whole value, ignoring case.

    ``%`` matches any run of characters, ``_`` exactly one.  NULL never matches.
    """
    c = _c(col)
    out = None
    for p in patterns:
        cond = c.ilike(p)
        out = cond if out is None else (out | cond)
    return F.coalesce(out, F.lit(False)) if out is not None else F.lit(False)


def not_empty_string(col: str | Column) -> Column:
    """Drops only the exact empty string; NULL and blank-only values are kept."""
    return ~_c(col).eqNullSafe(F.lit(""))


def usable_text(col: str | Column) -> Column:
    """Non-NULL and not empty after trimming blanks."""
    c = _c(col)
    return c.isNotNull() & (F.trim(c) != F.lit(""))
