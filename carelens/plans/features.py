"""What was known about clients at the end of each month, as input for models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions import equals_ci
from carelens.operators.intervals import covered_segments, day_events
from carelens.plans.funding import indication_history
from carelens.settings import DEFAULT, Settings
from carelens.sources.tables import SourceTables

KEY = "clientObjectId"
#: Days over which notifications are counted.
RECENT_DAYS = 90
#: Tables whose periods are looked at on every month end.
PERIOD_TABLES = ("care_allocations", "location_assignments", "care_orders", "employee_relations", "careplans")
#: Periods that one task turns into months.
PERIODS_PER_TASK = 100_000


def at_month_ends(rows: DataFrame, begin: Column, end: Column, s: Settings) -> DataFrame:
    """One row for each month end from ``begin`` to ``end`` (NULL: open), both included, up to the reference date."""
    until = F.least(F.coalesce(end, s.as_of_col()), s.as_of_col())
    months = F.sequence(F.trunc(begin, "month"), F.trunc(until, "month"), F.expr("interval 1 month"))
    return (
        rows.withColumns({"__until": until, "__month": F.explode(F.when(begin <= until, months))})
        .withColumn("monthEnd", F.last_day("__month"))
        .filter(F.col("monthEnd") <= F.col("__until"))
        .drop("__until", "__month")
    )


def _known_care(src: SourceTables, s: Settings) -> DataFrame:
    """Periods in which a client's running episode began on ``since``, by what was entered at the time.

    A client's episodes are formed anew only for months in which allocations were
    entered, from all that were known by then, and hold until the next such month.
    """
    begin, end = F.col("dateBegin"), F.col("dateEnd")
    entered = (
        src.table("care_allocations")
        .filter(F.col(KEY).isNotNull() & begin.isNotNull() & (end.isNull() | (end >= begin)) & F.col("createdAt").isNotNull())
        .groupBy(KEY, "dateBegin", "dateEnd")
        .agg(F.last_day(F.min("createdAt")).alias("known"))
    )
    in_order = Window.partitionBy(KEY).orderBy("version")
    versions = entered.select(KEY, F.col("known").alias("version")).distinct()
    versions = versions.withColumn("next", F.lead("version").over(in_order))
    known = entered.join(versions, KEY).filter("known <= version")
    keys = [KEY, "version", "next"]
    episodes = covered_segments(day_events(known, keys, begin, F.date_add(end, 1)), keys)
    first = F.greatest("segBegin", "version")
    last = F.least(F.date_sub("segEnd", 1), F.date_sub("next", 1))
    return episodes.select(KEY, first.alias("begin"), last.alias("end"), F.col("segBegin").alias("since"))


def _states(periods: DataFrame) -> DataFrame:
    """What is known about clients in care from one month end (``month``) until the ``next`` at which it may differ.

    A period counts from the first month end that it reaches (``first``) to the
    one before ``after`` (NULL: open).  A client's periods are put together only
    at month ends where one of them begins to count or no longer does.

    Notifications come too often for that: their number is a running sum.
    """
    of_client = Window.partitionBy(KEY)
    in_order = of_client.orderBy("month")
    lasting = F.col("received").isNull()
    begins, ends = (F.collect_set(F.when(lasting, F.col(c))).over(of_client) for c in ("first", "after"))
    changes = F.filter("changes", lambda m: (m >= F.col("first")) & (F.col("after").isNull() | (m <= F.col("after"))))
    counts = F.col("after").isNull() | (F.col("month") < F.col("after"))

    def different(name: str) -> Column:
        return F.collect_set(F.when(counts, F.col(name)))

    state = F.struct("since", "locationObjectIds", "indications", "employees", "careplans")
    return (
        periods.withColumns({"first": F.last_day("begin"), "after": F.last_day(F.date_add("end", 1))})
        .filter("first < after OR (first IS NOT NULL AND after IS NULL)")
        .withColumn("changes", F.array_union(begins, ends))
        .withColumn("month", F.explode(F.when(lasting, changes).otherwise(F.array("first", "after"))))
        .groupBy(KEY, "month")
        .agg(
            F.bool_or(lasting).alias("changed"),
            F.min(F.when(counts, F.col("since"))).alias("since"),
            F.array_sort(different("location")).alias("locationObjectIds"),
            F.array_sort(different("indication")).alias("indications"),
            F.size(different("employee")).cast("long").alias("employees"),
            F.size(different("careplan")).cast("long").alias("careplans"),
            F.sum(F.when(counts, F.col("received")).otherwise(-F.col("received"))).alias("more"),
        )
        .select(
            KEY,
            "month",
            F.lead("month").over(in_order).alias("next"),
            F.last(F.when(F.col("changed"), state), ignorenulls=True).over(in_order).alias("state"),
            F.coalesce(F.sum("more").over(in_order), F.lit(0)).alias("notifications"),
        )
        .select(KEY, "month", "next", "state.*", "notifications")
        .filter("since IS NOT NULL")
    )


def client_month_features(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """One row per client and month end in care, with what was known when that month ended.

    Care, care plans and notifications count only if they had been entered by then,
    so a model trained on past months sees no more than it will in the present one.

    Each client's periods are brought together first and turned into months where
    they then lie, so what is shuffled does not grow with the length of periods.
    What stays the same for months is worked out once and then repeated for each.

    Columns: clientObjectId, monthEnd, daysInCare (since the running episode began),
    locationObjectIds and indications (main places of stay and funding labels of
    that day), employees, careplans, notifications (of the last 90 days).
    """
    def periods(rows: DataFrame, begin: Column, end: Column, **value: str) -> DataFrame:
        ((name, column),) = value.items()
        return rows.select(KEY, begin.alias("begin"), end.alias("end"), F.col(column).alias(name))

    main = src.table("location_assignments").filter(equals_ci("locationType", s.main_assignment_type))
    labels, staff = indication_history(src, s), src.table("employee_relations")
    plans = src.table("careplans").filter("beginDate IS NOT NULL AND createdAt IS NOT NULL")
    plan_begin = F.greatest("beginDate", F.to_date("createdAt"))
    created, received = F.to_date("createdAt"), F.to_date("receivedAt")
    recent = src.table("client_notifications").filter("createdAt IS NOT NULL AND receivedAt IS NOT NULL").distinct()
    recent = recent.groupBy(
        KEY, F.greatest(created, received).alias("begin"), F.date_add(created, RECENT_DAYS - 1).alias("end")
    )

    known = _known_care(src, s)
    for more in (
        periods(main, F.col("beginDate"), F.col("endDate"), location="locationObjectId"),
        periods(labels, F.col("startIndicationDate"), F.col("endIndicationDate"), indication="indication"),
        periods(staff, F.col("validFrom"), F.col("validTo"), employee="employeeObjectId"),
        periods(plans, plan_begin, F.col("endDate"), careplan="objectId"),
        recent.agg(F.count(F.lit(1)).alias("received")),
    ):
        known = known.unionByName(more, allowMissingColumns=True)
    tasks = sum(src.table(t).count() for t in PERIOD_TABLES) // PERIODS_PER_TASK
    tasks = max(tasks, src.spark.sparkContext.defaultParallelism)
    per_client = known.filter(F.col(KEY).isNotNull()).repartition(tasks, KEY)
    return at_month_ends(_states(per_client), F.col("month"), F.date_sub("next", 1), s).select(
        KEY,
        "monthEnd",
        (F.datediff("monthEnd", "since") + 1).alias("daysInCare"),
        "locationObjectIds",
        "indications",
        "employees",
        "careplans",
        "notifications",
    )
