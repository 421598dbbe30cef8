"""Unions of day ranges per key.

Every interval job here first reduces the periods to signed day events per
(key, day) with a partial aggregation.  A key then holds at most one row per
distinct day, however many periods it owns, so the ordered pass per key that
follows is bounded by the calendar span of the data, not by the key's row
count.  That keeps a client owning a large share of all rows from landing in
one oversized task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sentinels for unbounded period ends, as date literals.
FAR_PAST = "0001-01-01"
FAR_FUTURE = "9999-12-31"


def far_past() -> Column:
    return F.lit(FAR_PAST).cast("date")


def far_future() -> Column:
    return F.lit(FAR_FUTURE).cast("date")


def day_events(df: DataFrame, keys: Sequence[str], begin: Column, end_exclusive: Column) -> DataFrame:
    """Per (keys, day): the running coverage after the day and the segment number.

    Periods are half-open day ranges ``[begin, end_exclusive)``; a NULL end is
    open.  Output columns: keys, day, delta, run (number of periods covering the
    day), segment (1-based number of the maximal covered run of days the day
    falls in, for covered days), starts (1 when a segment begins that day).
    """
    k = [F.col(c) for c in keys]
    p = df.select(*k, begin.alias("__b"), end_exclusive.alias("__e"))
    ev = p.select(*k, F.col("__b").alias("day"), F.lit(1).alias("delta")).unionByName(
        p.filter(F.col("__e").isNotNull()).select(*k, F.col("__e").alias("day"), F.lit(-1).alias("delta"))
    )
    ev = ev.groupBy(*keys, "day").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("run", F.sum("delta").over(w))
    ev = ev.withColumn("starts", ((F.col("run") - F.col("delta") == 0) & (F.col("run") > 0)).cast("int"))
    return ev.withColumn("segment", F.sum("starts").over(w))


def covered_segments(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Maximal covered segments from ``day_events``: keys, segment, segBegin,
    segEnd (exclusive; NULL when the last segment never closes)."""
    return (
        events.filter(F.col("segment") > 0)
        .groupBy(*keys, "segment")
        .agg(
            F.min(F.when(F.col("starts") == 1, F.col("day"))).alias("segBegin"),
            F.min(F.when(F.col("run") == 0, F.col("day"))).alias("segEnd"),
        )
    )
