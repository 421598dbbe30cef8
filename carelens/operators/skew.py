"""Lookups in which one key may belong to a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is crowded if one row in so many has it, so at most this many keys are.
CROWDS = 100


def crowded_keys(rows: DataFrame, key: str) -> list:
    """The keys that a hundredth of the rows or more share, NULL aside."""
    uses = rows.groupBy(key).count().filter(F.col(key).isNotNull() & (F.col("count") > 1))
    return [r[0] for r in uses.filter(F.col("count") * CROWDS >= rows.count()).collect()]


def look_up(rows: DataFrame, key: str, values: DataFrame, value: str, crowded: list, spread_by: str) -> DataFrame:
    """Add to each row the value of its key, of which ``values`` has one row each; NULL if there is none.

    Rows with a crowded key take it from a broadcast of those few and lie spread
    over all tasks by another column; the others meet their key's value by
    shuffle.
    """
    if not crowded:
        return rows.join(values, key, "left")
    few = values.filter(F.col(key).isin(crowded)).select(F.col(key).alias("__key"), F.col(value).alias("__value"))
    apart = F.when(F.col(key).isin(crowded), F.pmod(F.xxhash64(spread_by), F.lit(1 << 30)) + 1).otherwise(0)
    return (
        rows.join(F.broadcast(few), F.col(key) == F.col("__key"), "left")
        .withColumn("__apart", apart)
        .join(values.withColumn("__apart", F.lit(0).cast("long")), [key, "__apart"], "left")
        .withColumn(value, F.coalesce("__value", value))
        .drop("__key", "__value", "__apart")
    )
