"""Operators for any client-keyed table (a table with ``clientObjectId``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.operators.history import distinct_count_null_as_value

KEY = "clientObjectId"


def lookup_id(df: DataFrame, client_id: int) -> DataFrame:
    """All rows of one client; empty when unknown."""
    return df.filter(F.col(KEY) == F.lit(client_id).cast("bigint"))


def total_clients(df: DataFrame) -> DataFrame:
    """One row: distinct clients, NULL counting as one more when present."""
    return df.agg(distinct_count_null_as_value(KEY).alias("total_clients"))


def clients_per_location(df: DataFrame, name_col: str) -> DataFrame:
    """Distinct non-NULL clients per non-NULL location name, sorted by name."""
    return (
        df.filter(F.col(name_col).isNotNull())
        .groupBy(name_col)
        .agg(F.count_distinct(KEY).alias("clients"))
        .orderBy(name_col)
    )
