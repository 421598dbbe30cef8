"""Broadcasts of checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a narrow table that every task may receive; larger tables are joined by shuffle.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(rows: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a table for broadcast if it has few enough rows.

    Counts the rows, so pass a table that is already written or checkpointed.
    """
    return F.broadcast(rows) if rows.count() <= limit else rows
