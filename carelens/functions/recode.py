"""Value recoding: exact replacement, containment relabelling, code decoding."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def replace_exact(col: str | Column, from_value, to_value) -> Column:
    """Cells equal to ``from_value`` (case and blanks count) become ``to_value``.

    NULL never matches and stays NULL.
    """
    c = _c(col)
    return F.when(c == F.lit(from_value), F.lit(to_value)).otherwise(c)


def replace_containing(col: str | Column, pattern: str, to_value: str, regex: bool = False) -> Column:
    """The whole cell becomes ``to_value`` when ``pattern`` occurs in it.

    Case-sensitive.  With ``regex`` the pattern is a Java regular expression
    searched anywhere in the cell, otherwise literal text.  NULL stays NULL.
    """
    c = _c(col)
    hit = c.rlike(pattern) if regex else F.contains(c, F.lit(pattern))
    return F.when(hit, F.lit(to_value)).otherwise(c)


def relabel_containing(col: str | Column, rules: Iterable[tuple[str, str]]) -> Column:
    """Apply ``replace_containing`` rules in order, each seeing the last result."""
    out = _c(col)
    for pattern, label in rules:
        out = replace_containing(out, pattern, label)
    return out


def decode_codes(col: str | Column, labels: Iterable[tuple[int, str]]) -> Column:
    """Map integer codes to labels; unknown codes become their decimal text.

    NULL stays NULL.
    """
    pairs = []
    for code, label in labels:
        pairs += [F.lit(code), F.lit(label)]
    c = _c(col)
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), c.cast("string"))


def contains_flag(col: str | Column, marker: str) -> Column:
    """Boolean: the text contains ``marker`` (case-sensitive); NULL stays NULL."""
    return F.contains(_c(col), F.lit(marker))
