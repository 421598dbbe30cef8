"""Per-key aggregates and ordering helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct combinations of ``columns``; NULLs compare equal."""
    return df.select(*columns).distinct()


def group_extreme(df: DataFrame, key: str, column: str, latest: bool = True, name: str | None = None) -> DataFrame:
    """Per key the largest (or smallest) non-NULL value of ``column``."""
    agg = F.max(column) if latest else F.min(column)
    return df.groupBy(key).agg(agg.alias(name or column))


def presence_flag(df: DataFrame, key: str, predicate: Column, ts: str, flag: str) -> DataFrame:
    """One row per key having a row that meets ``predicate``: the latest ``ts``
    among those rows and a constant True column named ``flag``.  NULL keys form
    one group."""
    return df.filter(predicate).groupBy(key).agg(F.max(ts).alias(ts)).withColumn(flag, F.lit(True))


def override_where(df: DataFrame, condition: Column, values: dict[str, Column]) -> DataFrame:
    """Set several columns to new values on the rows meeting ``condition``.

    The condition is evaluated once on the incoming row, before any column
    changes, so a condition on a column that is itself overridden still sees
    its old value for every assignment.
    """
    flag = "__override_where"
    out = df.withColumn(flag, condition).withColumns(
        {name: F.when(F.col(flag), value).otherwise(F.col(name)) for name, value in values.items()}
    )
    return out.drop(flag)


def sort_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ascending sort by code point, NULLs last."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in columns])


def sorted_list_agg(df: DataFrame, key: str, value: str, sep: str = ", ") -> DataFrame:
    """Per non-NULL key: its distinct non-NULL values, sorted by code point and
    joined by ``sep``; NULL when it has none.

    The per-key set is bounded by the number of distinct labels, and sets are
    merged map-side, so a key owning many rows stays cheap.
    """
    labels = F.array_sort(F.collect_set(F.col(value)))
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(labels.alias("__labels"))
        .select(key, F.when(F.size("__labels") > 0, F.array_join("__labels", sep)).alias(value))
    )
