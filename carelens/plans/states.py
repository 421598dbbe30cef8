"""Where clients stayed and how their care was funded, day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions import equals_ci
from carelens.operators.intervals import covered_segments, day_events
from carelens.plans.funding import indication_history
from carelens.plans.periods import care_episodes
from carelens.settings import DEFAULT, Settings
from carelens.sources.tables import SourceTables

KEY = "clientObjectId"


def _spells(rows: DataFrame, value: str, begin: str, end: str) -> DataFrame:
    """Per client and value, the stretches of days on which it applies: client, value, since, until (exclusive)."""
    valid = rows.filter(
        F.col(KEY).isNotNull()
        & F.col(value).isNotNull()
        & F.col(begin).isNotNull()
        & (F.col(end).isNull() | (F.col(end) >= F.col(begin)))
    )
    keys = [KEY, value]
    found = covered_segments(day_events(valid, keys, F.col(begin), F.date_add(end, 1)), keys)
    return found.select(F.col(KEY).alias("client"), F.col(value).alias("value"), F.col("segBegin").alias("since"), F.col("segEnd").alias("until"))


def _during(day: str) -> Column:
    return (F.col("since") <= F.col(day)) & (F.col("until").isNull() | (F.col("until") > F.col(day)))


def client_state_history(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Per client, the longest runs of days in care with the same wards and funding.

    A client's days in care are cut wherever a stay or a funding label begins or
    ends; each piece gets the sorted lists of what applies, and neighbouring
    pieces with equal lists are joined again.  The pieces of a client are bounded
    by the dates in its records, not by how often they are repeated.

    Columns: clientObjectId, fromDate, toDate (NULL if the run never ends),
    locationObjectIds, indications.
    """
    main = src.table("location_assignments").filter(equals_ci("locationType", s.main_assignment_type))
    stays = _spells(main, "locationObjectId", "beginDate", "endDate")
    labels = _spells(indication_history(src, s), "indication", "startIndicationDate", "endIndicationDate")
    care = care_episodes(src, s).select(
        F.col(KEY).alias("client"), F.col("episodeBegin").alias("since"), F.date_add("episodeEnd", 1).alias("until")
    )

    cuts = None
    for spells in (care, stays, labels):
        days = spells.select("client", F.explode(F.array("since", "until")).alias("day"))
        cuts = days if cuts is None else cuts.unionByName(days)
    in_order = Window.partitionBy("client").orderBy("day")
    pieces = (
        cuts.filter(F.col("day").isNotNull())
        .distinct()
        .withColumn("next", F.lead("day").over(in_order))
        .join(care, "client")
        .filter(_during("day"))
        .select("client", "day", "next")
    )

    def listed(spells: DataFrame, name: str) -> DataFrame:
        here = pieces.join(spells, "client").filter(_during("day"))
        return here.groupBy("client", "day").agg(F.array_sort(F.collect_set("value")).alias(name))

    states = (
        pieces.join(listed(stays, "locationObjectIds"), ["client", "day"], "left")
        .join(listed(labels, "indications"), ["client", "day"], "left")
        .withColumns(
            {
                "locationObjectIds": F.coalesce("locationObjectIds", F.array().cast("array<bigint>")),
                "indications": F.coalesce("indications", F.array().cast("array<string>")),
            }
        )
    )
    state = F.struct("locationObjectIds", "indications")
    same = (F.lag("next").over(in_order) == F.col("day")) & (F.lag(state).over(in_order) == state)
    runs = states.withColumn("new", (~F.coalesce(same, F.lit(False))).cast("int")).withColumn(
        "run", F.sum("new").over(in_order)
    )
    return (
        runs.groupBy("client", "run", "locationObjectIds", "indications")
        .agg(F.min("day").alias("fromDate"), F.max(F.struct("day", "next")).alias("last"))
        .select(
            F.col("client").alias(KEY),
            "fromDate",
            F.date_sub("last.next", 1).alias("toDate"),
            "locationObjectIds",
            "indications",
        )
    )


def care_days_per_month(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Days of care up to the reference date, per month, location and funding label.

    A day counts under each pair of one of its locations and one of its labels;
    where a list is empty, NULL stands for it.  So a NULL indication is care
    without funding.

    A stretch of care, however long, adds only the changes where it begins and
    ends; running sums per location and label turn these into months.  So nothing
    is held for each client and month.
    """
    runs = client_state_history(src, s).filter(F.col("fromDate") <= s.as_of_col())
    last = F.least(F.coalesce("toDate", s.as_of_col()), s.as_of_col())
    place = ["locationObjectId", "indication"]
    stretches = (
        runs.select(KEY, "fromDate", last.alias("last"), "indications", F.explode_outer("locationObjectIds").alias(place[0]))
        .select(KEY, "fromDate", "last", place[0], F.explode_outer("indications").alias(place[1]))
        .withColumn("before", F.lag("last").over(Window.partitionBy(KEY, *place).orderBy("fromDate")))
    )

    def change(day: Column, running: int, days: Column, clients: int) -> Column:
        values = {"running": F.lit(running), "days": days, "clients": F.lit(clients)}
        return F.struct(F.trunc(day, "month").alias("month"), *[v.cast("long").alias(n) for n, v in values.items()])

    # care that runs on a day counts for its whole month, less the days before it began or after it ended
    begin, end, none = F.col("fromDate"), F.date_add("last", 1), F.lit(0)
    # a client that was here earlier in the month is new only in the next one
    counted = F.trunc("before", "month") == F.trunc(begin, "month")
    changes = F.array(
        change(begin, 1, 1 - F.dayofmonth(begin), 0),
        change(end, -1, F.dayofmonth(end) - 1, 0),
        change(F.when(counted, F.add_months(begin, 1)).otherwise(begin), 0, none, 1),
        change(F.add_months("last", 1), 0, none, -1),
    )
    in_order = Window.partitionBy(*place).orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(in_order), -1), F.col("month"))
    return (
        stretches.select(*place, F.inline(changes))
        .groupBy(*place, "month")
        .agg(*[F.sum(c).alias(c) for c in ("running", "days", "clients")])
        .select(
            *place,
            F.col("month").alias("since"),
            until.alias("until"),
            F.sum("running").over(in_order).alias("running"),
            "days",
            F.sum("clients").over(in_order).alias("clients"),
        )
        .filter("clients > 0")
        .withColumn("month", F.explode(F.sequence("since", "until", F.expr("interval 1 month"))))
        .withColumn("days", F.when(F.col("month") == F.col("since"), F.col("days")).otherwise(0))
        .select(
            "month",
            *place,
            (F.col("running") * F.dayofmonth(F.last_day("month")) + F.col("days")).alias("careDays"),
            "clients",
        )
    )


def location_moves_per_month(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Moves of clients between the places they stay at, per month up to the reference date.

    A move is a day on which a client in care is no longer where it was the day
    before, or somewhere new.  A NULL origin is an arrival (care begins, or a
    client without a place gets one), a NULL destination a departure.  Where a
    client leaves or enters several places at once, each pair counts.

    Columns: month, fromLocationObjectId, toLocationObjectId, moves, clients.
    """
    in_order = Window.partitionBy(KEY).orderBy("fromDate")
    nowhere = F.array().cast("array<bigint>")
    goes_on = F.lag("toDate").over(in_order) == F.date_sub("fromDate", 1)
    before = F.when(goes_on, F.lag("locationObjectIds").over(in_order)).otherwise(nowhere)
    stops = F.coalesce(F.lead("fromDate").over(in_order) > F.date_add("toDate", 1), F.col("toDate").isNotNull())

    begin = F.struct(F.col("fromDate").alias("day"), before.alias("before"), F.col("locationObjectIds").alias("after"))
    end = F.struct(F.date_add("toDate", 1).alias("day"), F.col("locationObjectIds").alias("before"), nowhere.alias("after"))
    changes = (
        client_state_history(src, s)
        .select(KEY, F.array(begin, F.when(stops, end)).alias("changes"))
        .select(KEY, F.inline("changes"))
        .filter(F.col("day") <= s.as_of_col())
        .select(
            KEY,
            F.trunc("day", "month").alias("month"),
            F.array_except("before", "after").alias("left"),
            F.array_except("after", "before").alias("entered"),
        )
        .filter((F.size("left") > 0) | (F.size("entered") > 0))
    )
    return (
        changes.select(KEY, "month", "entered", F.explode_outer("left").alias("fromLocationObjectId"))
        .select(KEY, "month", "fromLocationObjectId", F.explode_outer("entered").alias("toLocationObjectId"))
        .groupBy("month", "fromLocationObjectId", "toLocationObjectId")
        .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct(KEY).alias("clients"))
    )
