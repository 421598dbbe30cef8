"""Approximate statistics for very large histories.

Distinct counts use HyperLogLog++ sketches (relative standard deviation 1%),
quantiles the Greenwald-Khanna summary of ``percentile_approx``; both merge
partial sketches map-side, so a key owning many rows costs one sketch per
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.plans import cohorts as C
from carelens.settings import DEFAULT, Settings
from carelens.sources.tables import SourceTables

KEY = "clientObjectId"
RSD = 0.01


def approx_clients_per_ward(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """The ward census with sketch-based distinct client counts.

    The sketches take the running assignments as they are: repeated clients are
    not removed first.
    """
    pairs = C.cohort_client_locations(src, s, "residential", distinct=False).filter(F.col("afdelingNaam").isNotNull())
    return (
        pairs.groupBy("afdelingNaam")
        .agg(F.approx_count_distinct(KEY, RSD).cast("double").alias("clients"))
        .orderBy("afdelingNaam")
    )


def approx_clients_per_notification_type(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Sketch-based distinct clients per notification type over the whole feed."""
    n = src.table("client_notifications")
    return n.groupBy("notificationTypeObjectId").agg(
        F.approx_count_distinct(KEY, RSD).cast("double").alias("clients")
    )


def heavy_notification_clients(src: SourceTables, s: Settings = DEFAULT, share: float = 0.01) -> DataFrame:
    """Clients owning at least ``share`` of all notification rows.

    The per-client counts are exact (a partial aggregation bounded by the
    number of clients) and compared with the total row count, a scalar
    subquery of the same plan.
    """
    n = src.table("client_notifications")
    per = n.groupBy(KEY).agg(F.count(F.lit(1)).alias("__rows"))
    # the total is a global aggregate, evaluated once as a scalar subquery
    total = n.agg(F.count(F.lit(1))).scalar()
    return per.filter(F.col("__rows") >= F.lit(share) * total).select(
        KEY, F.col("__rows").cast("double").alias("rowsEstimate")
    )


def allocation_duration_quantiles(
    src: SourceTables, s: Settings = DEFAULT, percentiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles of care-allocation length in days (rank error at
    most 1/accuracy), over distinct allocations with a valid period."""
    a = (
        src.table("care_allocations")
        .distinct()
        .filter(F.col("dateBegin").isNotNull() & F.col("dateEnd").isNotNull() & (F.col("dateEnd") >= F.col("dateBegin")))
        .select(F.datediff("dateEnd", "dateBegin").alias("__len"))
    )
    q = a.agg(F.percentile_approx("__len", list(percentiles), accuracy).alias("__q"))
    pairs = F.array(
        *[F.struct(F.lit(float(p)).alias("percentile"), F.col("__q")[i].alias("days")) for i, p in enumerate(percentiles)]
    )
    return q.select(F.explode(pairs).alias("__p")).select(
        F.col("__p.percentile").alias("percentile"), F.col("__p.days").cast("bigint").alias("days")
    )
