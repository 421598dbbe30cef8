"""Client cohorts: who is in care, where they stay, and the per-location census.

A cohort pairs a client's running care allocations with its running main
location assignments at a set of locations.  Care and location periods need
not overlap, and a NULL client id matches a NULL client id.

Scale notes.  The pair listing (``clients_at``) deduplicates each side before
the client join, so its output is exactly the distinct result and no repeated
input row multiplies it; rows without a client, which all match each other, are
spread over many tasks (``pair_up``).  The census and totals never build the
pairs at all: they semi-join the distinct (location, client) set against the
distinct set of clients in care, then count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions import equals_ci, not_ended
from carelens.operators.aggregates import group_extreme, sort_rows
from carelens.operators.clients import clients_per_location
from carelens.operators.hierarchy import ancestry
from carelens.operators.history import distinct_count_null_as_value
from carelens.operators.intervals import far_future
from carelens.operators.joins import inner_join_on
from carelens.plans import locations as L
from carelens.settings import DEFAULT, Settings
from carelens.sources.tables import SourceTables

KEY = "clientObjectId"
#: Parts over which the assignments without a client are spread when they meet their periods of care.
PARTS = 64


def all_clients(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Every registered client id."""
    return src.table("care_recipients").select(F.col("objectId").alias(KEY))


def clients_in_care(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Care allocations not ended on the reference date, one row per allocation."""
    a = src.table("care_allocations")
    return a.filter(not_ended("dateEnd", s.as_of_col())).select(
        KEY, "createdAt", F.col("dateBegin").alias("startCareDate"), F.col("dateEnd").alias("endCareDate")
    )


def main_assignments(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Main location assignments not ended on the reference date.

    The type must equal the main type ignoring case; blanks count.
    """
    a = src.table("location_assignments")
    keep = equals_ci("locationType", s.main_assignment_type) & not_ended("endDate", s.as_of_col())
    return a.filter(keep).select(
        KEY,
        "locationObjectId",
        F.col("beginDate").alias("startLocationDate"),
        F.col("endDate").alias("endLocationDate"),
    )


# -- cohort building blocks --------------------------------------------------

def _assigned(src: SourceTables, s: Settings, locations: DataFrame, id_col: str, name_col: str, out_name: str) -> DataFrame:
    """Running main assignments at the given locations, with the name."""
    locs = locations.select(F.col(id_col).alias("__lid"), F.col(name_col).alias(out_name)).distinct()
    ma = main_assignments(src, s)
    return inner_join_on(ma, locs, "locationObjectId", "__lid").drop("__lid")


def pair_up(assigned: DataFrame, care: DataFrame) -> DataFrame:
    """Each assignment with each period of care of the same client, NULL matching NULL.

    Rows without a client all match each other, so their pairs grow with the
    square of the table.  Those assignments are dealt over ``PARTS`` parts, and
    each part meets a copy of those periods of care, so no task makes all pairs.
    """
    unknown = F.col(KEY).isNull()
    part = F.when(unknown, F.pmod(F.xxhash64(*assigned.columns), F.lit(PARTS)).cast("int")).otherwise(0)
    parts = F.when(unknown, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    copied = care.withColumn("__care_part", F.explode(parts)).withColumnRenamed(KEY, "__care_client")
    same = F.col(KEY).eqNullSafe(F.col("__care_client")) & (F.col("__part") == F.col("__care_part"))
    return assigned.withColumn("__part", part).join(copied, same, "inner").drop("__part", "__care_part", "__care_client")


def _care_periods(src: SourceTables, s: Settings) -> DataFrame:
    return clients_in_care(src, s).select(KEY, "startCareDate", "endCareDate")


def clients_at(
    src: SourceTables,
    s: Settings,
    locations: DataFrame,
    id_col: str = "locationId",
    name_col: str = "locatieNaam",
    out_name: str = "locatieNaam",
) -> DataFrame:
    """Clients in care with a running main assignment at one of ``locations``.

    Distinct rows of clientObjectId, startCareDate, endCareDate,
    locationObjectId, <out_name>, startLocationDate, endLocationDate.  Every
    (allocation, assignment) pair of a client counts.
    """
    assigned = _assigned(src, s, locations, id_col, name_col, out_name)
    return pair_up(assigned.distinct(), _care_periods(src, s).distinct()).select(
        KEY, "startCareDate", "endCareDate", "locationObjectId", out_name, "startLocationDate", "endLocationDate"
    )


def _cohort_locations(src: SourceTables, s: Settings, cohort: str) -> tuple[DataFrame, str, str, str]:
    if cohort == "residential":
        rooms = L.residential_rooms(src, s).select("afdelingId", "afdelingNaam").distinct()
        return rooms, "afdelingId", "afdelingNaam", "afdelingNaam"
    if cohort == "home_care":
        return L.home_care_locations(src, s), "locationId", "locatieNaam", "locatieNaam"
    if cohort == "psychogeriatric":
        return L.psychogeriatric_wards(src, s), "afdelingId", "afdelingNaam", "afdelingNaam"
    if cohort == "all":
        loc = src.table("care_locations")
        return loc, "objectId", "name", "locationName"
    raise ValueError(f"unknown cohort {cohort!r}")


def cohort_clients(src: SourceTables, s: Settings, cohort: str) -> DataFrame:
    """The pair listing of a cohort (see ``clients_at``)."""
    locs, id_col, name_col, out = _cohort_locations(src, s, cohort)
    return clients_at(src, s, locs, id_col, name_col, out)


def cohort_sides(src: SourceTables, s: Settings, cohort: str) -> tuple[DataFrame, DataFrame]:
    """The assignments and periods of care whose distinct rows, paired up, are a cohort's pair listing."""
    return _assigned(src, s, *_cohort_locations(src, s, cohort)), _care_periods(src, s)


def cohort_client_locations(src: SourceTables, s: Settings, cohort: str, distinct: bool = True) -> DataFrame:
    """Distinct (clientObjectId, locationObjectId, <name>) of a cohort.

    Same clients and locations as the pair listing, without building the
    (allocation, assignment) pairs: a semi join against the clients in care.
    Assignments elsewhere are gone before rows are compared; without
    ``distinct``, repeated rows stay.
    """
    locs, id_col, name_col, out = _cohort_locations(src, s, cohort)
    names = locs.select(F.col(id_col).alias("__lid"), F.col(name_col).alias(out)).distinct()
    where = main_assignments(src, s).select(KEY, "locationObjectId")
    assigned = inner_join_on(where, names, "locationObjectId", "__lid").drop("__lid")
    if distinct:
        assigned = assigned.distinct()
    care = clients_in_care(src, s).select(F.col(KEY).alias("__care_client")).distinct()
    return assigned.join(care, F.col(KEY).eqNullSafe(F.col("__care_client")), "left_semi")


def census(src: SourceTables, s: Settings, cohort: str) -> DataFrame:
    """Distinct non-NULL clients per non-NULL location name, sorted by name.

    Locations sharing a name are merged; a name whose rows all have a NULL
    client gets 0.
    """
    name = _cohort_locations(src, s, cohort)[3]
    return clients_per_location(cohort_client_locations(src, s, cohort), name)


def residential_clients(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Clients in care whose running main assignment is a ward holding
    residential rooms (the wards of residential_rooms, rental rooms removed)."""
    return cohort_clients(src, s, "residential")


def home_care_clients(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    return cohort_clients(src, s, "home_care")


def psychogeriatric_clients(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    return cohort_clients(src, s, "psychogeriatric")


def clients_at_locations(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    return cohort_clients(src, s, "all")


#: The cohort of each dataset that is a pair listing.
PAIR_LISTINGS = {
    residential_clients: "residential",
    home_care_clients: "home_care",
    psychogeriatric_clients: "psychogeriatric",
    clients_at_locations: "all",
}


def clients_per_ward(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    return census(src, s, "residential")


def clients_per_home_care_location(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    return census(src, s, "home_care")


def clients_per_psychogeriatric_ward(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    return census(src, s, "psychogeriatric")


def cohort_totals(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Distinct clients per cohort; NULL counts as one more client when present.

    The three location cohorts share one pass: the running main assignments are
    matched once against a small table of (cohort, location)
    and once against the clients in care, then counted per cohort.  Every
    cohort gets a row, zero when it has no client.
    """
    cohorts = ["residential", "home_care", "psychogeriatric"]
    at = None
    for cohort in cohorts:
        locs, id_col, _, _ = _cohort_locations(src, s, cohort)
        one = locs.select(F.lit(f"{cohort}_clients").alias("cohort"), F.col(id_col).alias("__lid"))
        at = one if at is None else at.unionByName(one)
    where = main_assignments(src, s).select(KEY, "locationObjectId")
    care = clients_in_care(src, s).select(F.col(KEY).alias("__care_client")).distinct()
    members = (
        inner_join_on(where, at.distinct(), "locationObjectId", "__lid")
        .join(care, F.col(KEY).eqNullSafe(F.col("__care_client")), "left_semi")
        .groupBy("cohort")
        .agg(distinct_count_null_as_value(KEY).alias("total_clients"))
    )
    names = src.spark.createDataFrame([(f"{c}_clients",) for c in cohorts], "cohort string")
    located = names.join(members, "cohort", "left").select(
        "cohort", F.coalesce("total_clients", F.lit(0)).cast("bigint").alias("total_clients")
    )
    out = None
    for name, df in [("all_clients", all_clients(src, s)), ("clients_in_care", clients_in_care(src, s))]:
        one = df.agg(distinct_count_null_as_value(KEY).alias("total_clients")).select(
            F.lit(name).alias("cohort"), F.col("total_clients").cast("bigint")
        )
        out = one if out is None else out.unionByName(one)
    return out.unionByName(located)


def client_wards(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Per non-NULL residential client in care, its smallest non-NULL ward name."""
    pairs = cohort_client_locations(src, s, "residential")
    return group_extreme(pairs.filter(F.col(KEY).isNotNull()), KEY, "afdelingNaam", latest=False)


def monthly_ward_census(
    src: SourceTables,
    s: Settings = DEFAULT,
    from_month: dt.date | None = None,
    to_month: dt.date | None = None,
) -> DataFrame:
    """The ward census at every month end from ``from_month`` to ``to_month``.

    ``to_month`` defaults to the reference date's month, ``from_month`` to the
    23rd month before the last one.
    A client counts at a ward on day d when some main assignment there and some
    care allocation both end after d (start dates are ignored).  So each
    (client, ward) pair is reduced to the last day it counts, and the census at
    d is a suffix count over those days: no per-month copy of the data is made.
    """
    last = F.trunc(s.as_of_col() if to_month is None else F.lit(to_month).cast("date"), "month")
    first = F.add_months(last, -23) if from_month is None else F.trunc(F.lit(from_month).cast("date"), "month")
    months = F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month"))).otherwise(F.array())
    month_ends = F.transform(months, F.last_day)
    far = far_future()
    locs = L.residential_rooms(src, s).select("afdelingId", "afdelingNaam").distinct()
    a = src.table("location_assignments").filter(equals_ci("locationType", s.main_assignment_type))
    assigned = (
        a.join(locs, F.col("locationObjectId") == F.col("afdelingId"), "inner")
        .groupBy(KEY, "afdelingNaam")
        .agg(F.max(F.coalesce("endDate", far)).alias("__assign_end"))
    )
    care = (
        src.table("care_allocations")
        .groupBy(F.col(KEY).alias("__care_client"))
        .agg(F.max(F.coalesce("dateEnd", far)).alias("__care_end"))
    )
    pairs = assigned.join(care, F.col(KEY).eqNullSafe(F.col("__care_client")), "inner").select(
        KEY, "afdelingNaam", F.least("__assign_end", "__care_end").alias("__until")
    )
    pairs = pairs.filter(F.col("afdelingNaam").isNotNull())
    # one row per (ward name, last counted day): clients and rows present
    by_day = pairs.groupBy("afdelingNaam", "__until").agg(
        F.count(KEY).alias("__n"), F.count(F.lit(1)).alias("__rows")
    )
    # each (ward, last day) row counts at every month end before that day
    counted = F.filter(month_ends, lambda m: m < F.col("__until"))
    joined = by_day.select("afdelingNaam", "__n", "__rows", F.explode(counted).alias("asOf"))
    counts = (
        joined.groupBy("asOf", "afdelingNaam")
        .agg(F.sum("__n").cast("bigint").alias("clients"), F.sum("__rows").alias("__rows"))
        .filter(F.col("__rows") > 0)
        .select("asOf", "afdelingNaam", "clients")
    )
    return sort_rows(counts, ["asOf", "afdelingNaam"])


def location_subtree_census(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Per location: distinct clients with a running main assignment at it or
    anywhere below it, and those assigned to it directly.

    Every location gets a row (zero allowed); assignments to unknown location
    ids are ignored.  Each distinct (client, location) pair is lifted to all
    ancestors of the location with one join against the ancestry pairs.
    """
    loc = src.table("care_locations")
    ids = loc.select(F.col("objectId").alias("__id"))
    a = src.table("location_assignments").filter(
        equals_ci("locationType", s.main_assignment_type)
        & not_ended("endDate", s.as_of_col())
        & F.col(KEY).isNotNull()
    )
    direct = (
        a.select(KEY, "locationObjectId").distinct().join(ids, F.col("locationObjectId") == F.col("__id"), "left_semi")
    )
    anc = ancestry(loc).select(F.col("locationId").alias("__below"), F.col("ancestorId").alias("__node"))
    lifted = direct.join(anc, F.col("locationObjectId") == F.col("__below"), "inner").select(KEY, "__node")
    counted = direct.select(KEY, F.col("locationObjectId").alias("__node")).unionByName(lifted).distinct()
    below = counted.groupBy(F.col("__node").alias("__n1")).agg(F.count(F.lit(1)).alias("clients"))
    at = direct.groupBy(F.col("locationObjectId").alias("__n2")).agg(F.count(F.lit(1)).alias("directClients"))
    return (
        loc.select(F.col("objectId").alias("locationId"))
        .join(below, F.col("locationId") == F.col("__n1"), "left")
        .join(at, F.col("locationId") == F.col("__n2"), "left")
        .select(
            "locationId",
            F.coalesce("clients", F.lit(0)).cast("bigint").alias("clients"),
            F.coalesce("directClients", F.lit(0)).cast("bigint").alias("directClients"),
        )
    )
