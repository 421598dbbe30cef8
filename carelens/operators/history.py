"""Newest-record selection over record histories.

Both operators avoid a window partitioned by the key: one client may own a large
share of all rows, and a window would pull all of them into one task.  Instead
they aggregate per key (partial aggregation combines map-side, so a hot key
costs one row per partition) and, where all tied rows are wanted, join back on
(key, timestamp), which spreads a hot key over its timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_with_ties(
    df: DataFrame,
    key: str,
    ts: str,
    predicate: Column | None = None,
    strict: bool = False,
) -> DataFrame:
    """Every row of a key at the key's newest qualifying timestamp.

    ``t`` is the latest non-NULL ``ts`` among the key's rows meeting
    ``predicate``; rows with a NULL key are ignored.  All rows of the key with
    ``ts == t`` are returned (repeated rows stay repeated), also rows that do
    not meet the predicate unless ``strict``.
    """
    cand = df.filter(F.col(key).isNotNull() & F.col(ts).isNotNull())
    if predicate is not None:
        cand = cand.filter(predicate)
    latest = cand.groupBy(F.col(key).alias("__latest_key")).agg(F.max(ts).alias("__latest_ts"))
    rows = df.filter(predicate) if (strict and predicate is not None) else df
    cond = (F.col(key) == F.col("__latest_key")) & (F.col(ts) == F.col("__latest_ts"))
    return rows.join(latest, cond, "left_semi")


def pick_one_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    latest: bool = True,
) -> DataFrame:
    """At most one row per key: the largest (or smallest) by ``order``.

    NULL keys form one group; rows without a value in the first column of
    ``order`` are not candidates.  ``order`` should end in a unique column so the
    choice is deterministic (ties on the leading columns go to the highest,
    or lowest, unique value).  One aggregation, combined map-side.
    """
    df = df.filter(F.col(order[0]).isNotNull())
    cols = df.columns
    payload = [c for c in cols if c != key and c not in order]
    best = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    agg = F.max(best) if latest else F.min(best)
    picked = df.groupBy(key).agg(agg.alias("__best"))
    return picked.select(*[F.col(key) if c == key else F.col("__best")[c].alias(c) for c in cols])


def distinct_count_null_as_value(col: str) -> Column:
    """Distinct values of ``col``, counting NULL as one more value when present."""
    return F.count_distinct(F.col(col)) + F.coalesce(F.max(F.col(col).isNull().cast("long")), F.lit(0))
