"""Parallel, restart-safe snapshots of source tables into Parquet.

For a database source the table is read over JDBC in ``num_partitions``
parallel range queries on a numeric split column; the first range also takes
the rows whose split value is NULL, so every row is read exactly once.
Credentials are passed in by the caller.  The snapshot is written with
overwrite, so a restarted run replaces a partial earlier attempt instead of
appending to it.

JDBC partitions run as separate transactions.  When several tables must show
one consistent moment, point the reader at a database snapshot (or a replica
paused for the copy) and stage all of them in one run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def split_predicates(column: str, lower: int, upper: int, num_partitions: int) -> list[str]:
    """SQL predicates that cover every row exactly once.

    ``num_partitions`` half-open ranges over [lower, upper]; the first also
    takes values below ``lower`` and NULLs, the last values above ``upper``.
    """
    n = max(1, min(num_partitions, upper - lower + 1))
    step = (upper - lower + 1) / n
    bounds = [lower + round(i * step) for i in range(1, n)]
    preds = []
    prev = None
    for b in bounds:
        if prev is None:
            preds.append(f"({column} < {b} OR {column} IS NULL)")
        else:
            preds.append(f"({column} >= {prev} AND {column} < {b})")
        prev = b
    preds.append(f"{column} >= {prev}" if prev is not None else f"({column} IS NOT NULL OR {column} IS NULL)")
    return preds


def read_jdbc_split(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    num_partitions: int,
    user: str,
    password: str,
    driver: str | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read a database table in parallel ranges of a numeric column."""
    props = {"user": user, "password": password, "fetchsize": str(fetch_size)}
    if driver:
        props["driver"] = driver
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) b", properties=props
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    preds = split_predicates(split_column, int(bounds["lo"]), int(bounds["hi"]), num_partitions)
    return spark.read.jdbc(url, table, predicates=preds, properties=props)


def read_split(table: DataFrame, split_column: str, num_partitions: int) -> DataFrame:
    """A table read as one query per range of a numeric column, every row once.

    For sources that are read through Spark already; each range is pushed down
    to the source.
    """
    column = F.col(split_column)
    bounds = table.agg(F.min(column).cast("long").alias("lo"), F.max(column).cast("long").alias("hi")).first()
    if bounds.lo is None:
        return table
    ranges = [table.filter(p) for p in split_predicates(f"`{split_column}`", bounds.lo, bounds.hi, num_partitions)]
    return reduce(DataFrame.unionByName, ranges)


def write_snapshot(df: DataFrame, target: str) -> DataFrame:
    """Write a snapshot (replacing any earlier attempt) and return it, read back."""
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)
