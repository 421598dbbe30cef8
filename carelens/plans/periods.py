"""Period arithmetic: care episodes, length of stay, assignments outside care.

All three reduce periods to per-(key, day) events first (see
``carelens.operators.intervals``), so the ordered pass per client is bounded by
the number of distinct days, never by the client's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions import equals_ci
from carelens.operators.intervals import covered_segments, day_events, far_future, far_past
from carelens.plans.cohorts import main_assignments
from carelens.settings import DEFAULT, Settings
from carelens.sources.tables import SourceTables

KEY = "clientObjectId"


def care_episodes(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Continuous care episodes per client.

    Allocations that overlap, or where one begins the day after another ends,
    join into one episode, transitively.  episodeEnd is NULL when a member is
    open; allocations counts distinct member rows.
    """
    a = src.table("care_allocations").filter(
        F.col(KEY).isNotNull()
        & F.col("dateBegin").isNotNull()
        & (F.col("dateEnd").isNull() | (F.col("dateEnd") >= F.col("dateBegin")))
    )
    # day ranges are half-open [begin, end + 1), so a next-day start touches
    ev = day_events(a, [KEY], F.col("dateBegin"), F.date_add("dateEnd", 1))
    seg = covered_segments(ev, [KEY])
    members = (
        a.distinct()
        .groupBy(F.col(KEY).alias("__c"), F.col("dateBegin").alias("__d"))
        .agg(F.count(F.lit(1)).alias("__rows"))
        .join(ev.select(KEY, "day", "segment"), (F.col("__c") == F.col(KEY)) & (F.col("__d") == F.col("day")), "inner")
        .groupBy(F.col(KEY).alias("__mc"), F.col("segment").alias("__ms"))
        .agg(F.sum("__rows").alias("allocations"))
    )
    return seg.join(members, (F.col(KEY) == F.col("__mc")) & (F.col("segment") == F.col("__ms")), "inner").select(
        KEY,
        F.col("segBegin").alias("episodeBegin"),
        F.date_sub("segEnd", 1).alias("episodeEnd"),
        F.col("allocations").cast("bigint"),
    )


def length_of_stay(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Days each client spent under main assignment at each ward up to the
    reference date, overlaps counted once."""
    as_of = s.as_of_col()
    wards = src.table("care_locations").filter(F.col("type") == 2).select(F.col("objectId").alias("__ward"))
    a = (
        src.table("location_assignments")
        .filter(equals_ci("locationType", s.main_assignment_type) & F.col(KEY).isNotNull())
        .filter(F.col("endDate").isNull() | (F.col("endDate") >= F.col("beginDate")))
        .distinct()
        .join(wards, F.col("locationObjectId") == F.col("__ward"), "left_semi")
    )
    clipped_end = F.least(F.coalesce("endDate", as_of), as_of)
    a = a.filter(F.col("beginDate") <= clipped_end).withColumn("__end", clipped_end)
    keys = [KEY, "locationObjectId"]
    seg = covered_segments(day_events(a, keys, F.col("beginDate"), F.date_add("__end", 1)), keys)
    return (
        seg.groupBy(*keys)
        .agg(F.sum(F.datediff("segEnd", "segBegin")).cast("bigint").alias("days"))
        .filter(F.col("days") > 0)
    )


def assignments_outside_care(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Running main assignments that overlap no care allocation of the client.

    Periods are closed day ranges; a NULL begin is unbounded below, a NULL end
    unbounded above, and reversed periods overlap nothing.

    An assignment [b, e] overlaps some allocation exactly when, among the
    client's allocations beginning on or before e, the latest end is on or
    after b.  That prefix maximum is computed per (client, day) over distinct
    days only, and assignments look it up by an equi-join on (client, e).
    """
    ma = main_assignments(src, s).filter(F.col(KEY).isNotNull()).distinct()
    lo, hi = far_past(), far_future()
    ma = ma.withColumns(
        {
            "__b": F.coalesce("startLocationDate", lo),
            "__e": F.coalesce("endLocationDate", hi),
        }
    )
    al = src.table("care_allocations").filter(F.col(KEY).isNotNull())
    al = al.select(KEY, F.coalesce("dateBegin", lo).alias("__ab"), F.coalesce("dateEnd", hi).alias("__ae"))
    al = al.filter(F.col("__ae") >= F.col("__ab"))
    # per (client, day): latest allocation end among allocations beginning that day
    alloc_days = al.groupBy(KEY, F.col("__ab").alias("day")).agg(F.max("__ae").alias("__max_end"))
    query_days = ma.select(KEY, F.col("__e").alias("day")).distinct().withColumn("__max_end", F.lit(None).cast("date"))
    days = alloc_days.unionByName(query_days).groupBy(KEY, "day").agg(F.max("__max_end").alias("__max_end"))
    w = Window.partitionBy(KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefix = days.select(
        F.col(KEY).alias("__pc"), F.col("day").alias("__pd"), F.max("__max_end").over(w).alias("__reach")
    )
    j = ma.join(prefix, (F.col(KEY) == F.col("__pc")) & (F.col("__e") == F.col("__pd")), "left")
    overlaps = (F.col("__e") >= F.col("__b")) & F.col("__reach").isNotNull() & (F.col("__reach") >= F.col("__b"))
    return j.filter(~overlaps).select(KEY, "locationObjectId", "startLocationDate", "endLocationDate")
