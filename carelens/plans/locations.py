"""Location datasets: rooms, wards and sites in residential use, rented-out
locations, home-care districts, psychogeriatric wards, and the location tree.

The location table is small and does not grow with the client population, so
Spark's size-checked automatic broadcast (``autoBroadcastJoinThreshold``, also
re-applied by adaptive execution at run time) ships it to the large client-keyed
joins without a shuffle of the big side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions import contains_any_ci
from carelens.operators.aggregates import distinct_rows, override_where
from carelens.operators.filters import drop_empty, filter_codes, match_text, require_present
from carelens.operators.hierarchy import ancestry, rooms_with_ward_and_site, self_and_children
from carelens.operators.joins import exclude_members
from carelens.settings import DEFAULT, Settings
from carelens.sources.tables import SourceTables


def rental_locations(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Rented-out locations: names containing a rental fragment (ignoring
    case), plus their direct children.  Columns: locationId, locatieNaam."""
    loc = src.table("care_locations")
    rented = self_and_children(loc, contains_any_ci("name", s.rental_fragments))
    return rented.select(F.col("objectId").alias("locationId"), F.col("name").alias("locatieNaam"))


def residential_rooms(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Every room with its ward, site and room type.

    Rooms without a ward or site are dropped.  Rooms whose site is the repair
    site are shown under the repair target (named ``repair_name``, by default
    the target's stored name).  Rental rooms are removed last.
    """
    loc = src.table("care_locations")
    rooms = rooms_with_ward_and_site(loc, s.room_type)
    room_types = src.codes("room_type").select(
        F.col("objectId").alias("__room_type"), F.col("description").alias("roomType")
    )
    rooms = rooms.join(room_types, F.col("roomTypeObjectId") == F.col("__room_type"), "left")

    if s.repair_name is not None:
        repair_name = F.lit(s.repair_name)
    else:
        # the target's stored name (ids are unique), as a scalar subquery
        repair_name = loc.filter(F.col("objectId") == s.repair_target_id).agg(F.max("name")).scalar()
    rooms = override_where(
        rooms,
        F.col("locationId") == F.lit(s.repair_site_id),
        {"locationId": F.lit(s.repair_target_id).cast("bigint"), "locatieNaam": repair_name},
    )
    rooms = exclude_members(rooms, "kamerId", rental_locations(src, s), "locationId")
    return rooms.select(
        "kamerId", "kamerNaam", "intramuralLocation", "roomType",
        "afdelingId", "afdelingNaam", "locationId", "locatieNaam",
    )


def residential_wards(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Distinct wards holding residential rooms, less rental wards."""
    wards = distinct_rows(residential_rooms(src, s), ["afdelingId", "afdelingNaam", "locationId", "locatieNaam"])
    return exclude_members(wards, "afdelingId", rental_locations(src, s), "locationId")


def residential_sites(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Distinct sites holding residential wards, less rental sites."""
    sites = distinct_rows(residential_wards(src, s), ["locationId", "locatieNaam"])
    rental = rental_locations(src, s).select(F.col("locationId").alias("__rental"))
    return sites.join(rental, F.col("locationId") == F.col("__rental"), "left_anti")


def home_care_locations(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Locations on the home-care id list, whatever their type or name."""
    loc = filter_codes(src.table("care_locations"), "objectId", s.home_care_ids)
    return loc.select(
        F.col("objectId").alias("locationId"), F.col("name").alias("locatieNaam")
    )


def psychogeriatric_wards(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Locations on the psychogeriatric ward id list (no rental exclusion)."""
    loc = filter_codes(src.table("care_locations"), "objectId", s.pg_ward_ids)
    return loc.select(
        F.col("objectId").alias("afdelingId"), F.col("name").alias("afdelingNaam")
    )


def employees(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Employees with a birth date whose email is not the empty string.

    NULL and blank-only emails are kept, as stored.
    """
    staff = drop_empty(require_present(src.table("staff_members"), "dateOfBirth"), "emailAddress")
    return staff.select(
        F.col("objectId").alias("employeeObjectId"), F.col("emailAddress").alias("employeeEmail")
    )


def locations_by_name(src: SourceTables, s: Settings = DEFAULT, patterns: Sequence[str] = ("%Huur%",)) -> DataFrame:
    """Locations whose whole name matches any SQL LIKE pattern, ignoring case."""
    loc = match_text(src.table("care_locations"), ["name"], patterns)
    return loc.select(
        F.col("objectId").alias("locationId"), F.col("name").alias("locatieNaam"), "type"
    )


def location_ancestry(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Every location with each of its ancestors, depth and whether the chain
    reaches the root."""
    return ancestry(src.table("care_locations"))


def location_hierarchy_issues(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Locations breaking the room-ward-site-organisation layout, one row per
    (location, issue)."""
    loc = src.table("care_locations")
    parents = loc.select(F.col("objectId").alias("__pid"), F.col("type").alias("__ptype"))
    with_parent = loc.join(parents, F.col("parentObjectId") == F.col("__pid"), "left")
    room_parents = (
        loc.filter(F.col("type") == s.room_type)
        .select(F.col("parentObjectId").alias("__has_room"))
        .filter(F.col("__has_room").isNotNull())
        .distinct()
    )
    with_parent = with_parent.join(room_parents, F.col("objectId") == F.col("__has_room"), "left")
    issues = F.array(
        F.when(F.col("parentObjectId").isNotNull() & F.col("__pid").isNull(), F.lit("missing_parent")),
        F.when(F.col("parentObjectId").isNull() & (F.col("type") != 4), F.lit("no_parent")),
        F.when((F.col("type") == 1) & F.col("__pid").isNotNull() & (F.col("__ptype") != 2), F.lit("room_under_non_ward")),
        F.when((F.col("type") == 2) & F.col("__pid").isNotNull() & (F.col("__ptype") != 3), F.lit("ward_under_non_site")),
        F.when(
            (F.col("type") == 2) & F.col("intramuralLocation") & F.col("__has_room").isNull(), F.lit("ward_without_rooms")
        ),
        F.when(F.col("name").isNull() | (F.trim(F.col("name")) == ""), F.lit("unnamed")),
    )
    return (
        with_parent.select(
            F.col("objectId").alias("locationId"), "type", "parentObjectId", F.explode(issues).alias("issue")
        )
        .filter(F.col("issue").isNotNull())
        .select("locationId", "issue", "type", "parentObjectId")
    )
