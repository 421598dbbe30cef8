"""Running totals over a whole table without sending it through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.session import shared_dir


def running_totals(rows: DataFrame, order: Sequence[str], amounts: Sequence[str]) -> DataFrame:
    """Add ``<amount>_before`` for each amount: its sum over all earlier rows.

    Rows are dealt into ranges of ``order``; each range is summed, the sums of
    the ranges (one row each) are accumulated, and every range then adds its own
    running sum to what came before it.  No task sees more than one range, and
    rows that tie in ``order`` can lie in several ranges.  Ties are put in an
    arbitrary order that is fixed once, when the ranges are written to the
    shared folder.

    Pass narrow rows: they are written once and shuffled twice.
    """
    shared_dir(rows.sparkSession)
    placed = (
        rows.withColumn("__tie", F.monotonically_increasing_id())
        .repartitionByRange(*order, "__tie")
        .withColumn("__range", F.spark_partition_id())
        .checkpoint()
    )
    earlier_ranges = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("__range").agg(*[F.sum(a).alias(a) for a in amounts])
    offsets = ranges.select(
        F.col("__range").alias("__of"),
        *[F.coalesce(F.sum(a).over(earlier_ranges), F.lit(0)).alias(f"__{a}_offset") for a in amounts],
    )
    earlier_rows = Window.partitionBy("__range").orderBy(*order, "__tie").rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.join(F.broadcast(offsets), F.col("__range") == F.col("__of"))
        .withColumns(
            {
                f"{a}_before": F.col(f"__{a}_offset") + F.coalesce(F.sum(a).over(earlier_rows), F.lit(0))
                for a in amounts
            }
        )
        .select(*rows.columns, *[f"{a}_before" for a in amounts])
    )
