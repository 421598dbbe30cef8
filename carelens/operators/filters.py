"""Row filters with explicit NULL rules.

SQL-style comparisons (``filter_codes``, ``match_text``) drop rows whose value
is NULL; exclusion of listed values (``exclude_values``, ``drop_empty``) keeps
them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions import like_any_ci, not_empty_string


def filter_codes(df: DataFrame, column: str, values: Iterable, negate: bool = False) -> DataFrame:
    """Rows whose code is (or, with ``negate``, is not) in ``values``; NULL codes are dropped."""
    c = F.col(column)
    hit = c.isin(list(values))
    return df.filter(c.isNotNull() & (~hit if negate else hit))


def match_text(df: DataFrame, columns: Sequence[str], patterns: Sequence[str]) -> DataFrame:
    """Rows where any column matches any SQL LIKE pattern, ignoring case."""
    cond = None
    for col in columns:
        hit = like_any_ci(col, patterns)
        cond = hit if cond is None else cond | hit
    return df.filter(cond)


def require_present(df: DataFrame, column: str) -> DataFrame:
    """Rows with a non-NULL value."""
    return df.filter(F.col(column).isNotNull())


def exclude_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Drops exact, case-sensitive values; NULL rows are kept."""
    c = F.col(column)
    return df.filter(c.isNull() | ~c.isin(list(values)))


def drop_empty(df: DataFrame, column: str) -> DataFrame:
    """Drops the exact empty string; NULL and blank-only values are kept."""
    return df.filter(not_empty_string(column))
