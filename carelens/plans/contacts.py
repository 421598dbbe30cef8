"""Who is responsible for a client, and who legally represents it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions import contains_any_ci, not_ended, usable_text
from carelens.operators.history import latest_with_ties
from carelens.operators.joins import lookup_chain
from carelens.plans import cohorts as C
from carelens.plans.locations import employees
from carelens.settings import DEFAULT, Settings
from carelens.sources.tables import SourceTables

KEY = "clientObjectId"


def current_relations(src: SourceTables, s: Settings, strict: bool) -> DataFrame:
    """Staff relations of each client created at its newest running relation's time."""
    rel = src.table("employee_relations")
    return latest_with_ties(rel, KEY, "createdAt", not_ended("validTo", s.as_of_col()), strict)


def responsible_employees(src: SourceTables, s: Settings = DEFAULT, strict: bool = False) -> DataFrame:
    """Each client's most recently created, not-ended staff relations.

    Per client, t is the latest createdAt among relations still running on the
    reference date.  All relations of the client created at t are returned
    (also ended ones unless ``strict``), with the employee's email from the
    employees dataset.
    """
    rows = current_relations(src, s, strict)
    emp = employees(src, s).select(F.col("employeeObjectId").alias("__employee"), "employeeEmail")
    return rows.join(emp, F.col("employeeObjectId") == F.col("__employee"), "left").select(
        KEY, "employeeObjectId", "relationName",
        F.col("validFrom").alias("startRelationDate"),
        F.col("validTo").alias("endRelationDate"),
        "employeeEmail",
    )


def _legal_persons(src: SourceTables, s: Settings) -> DataFrame:
    """Contact persons whose relation type names a legal representative, with
    the type and category descriptions."""
    types = (
        src.codes("relation_type")
        .filter(contains_any_ci("description", [s.legal_fragment]))
        .select(
            F.col("objectId").alias("__type"),
            F.col("description").alias("relatieType"),
            F.col("categoryObjectId").alias("__category"),
        )
    )
    cats = src.codes("relation_category").select(
        F.col("objectId").alias("__category_id"), F.col("description").alias("relatieCategorie")
    )
    cp = src.table("contact_persons").join(types, F.col("clientContactRelationTypeId") == F.col("__type"), "inner")
    return lookup_chain(cp, [(cats, "__category", "__category_id")])


def legal_representatives(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Legal representatives of clients, one row per address element (one row
    with NULL contact fields when a person has no addresses)."""
    p = _legal_persons(src, s).select(
        KEY, "relatieType", "relatieCategorie",
        F.col("firstName").alias("fistNameWV"),
        F.col("birthNamePrefix").alias("prefixWV"),
        F.col("birthName").alias("birthnameWV"),
        "updatedAt",
        F.explode_outer("addresses").alias("__a"),
    )
    return p.select(
        KEY, "relatieType", "relatieCategorie", "fistNameWV", "prefixWV", "birthnameWV", "updatedAt",
        F.col("__a.telephoneNumber").alias("telephoneNumber"),
        F.col("__a.telephoneNumber2").alias("telephoneNumber2"),
        F.col("__a.email").alias("email"),
    )


def representatives_per_client(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Per client: legal representatives, reachable distinct addresses, and the
    latest update of any representative."""
    p = _legal_persons(src, s).filter(F.col(KEY).isNotNull())
    people = p.groupBy(KEY).agg(
        F.count_distinct("objectId").alias("representatives"), F.max("updatedAt").alias("latestUpdate")
    )
    a = p.select(KEY, F.explode("addresses").alias("__a"))
    reachable = usable_text("__a.telephoneNumber") | usable_text("__a.telephoneNumber2") | usable_text("__a.email")
    addrs = (
        a.filter(reachable & F.col("__a.objectId").isNotNull())
        .select(F.col(KEY).alias("__client"), F.col("__a.objectId").alias("__address"))
        .groupBy("__client")
        .agg(F.count_distinct("__address").alias("reachable"))
    )
    return people.join(addrs, F.col(KEY) == F.col("__client"), "left").select(
        KEY, "representatives", F.coalesce("reachable", F.lit(0)).alias("reachable"), "latestUpdate"
    )


def clients_without_legal_representative(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Residential clients in care with no legal representative on record."""
    reps = legal_representatives(src, s).select(F.col(KEY).alias("__rep_client"))
    return C.client_wards(src, s).join(reps, F.col(KEY) == F.col("__rep_client"), "left_anti")


def clients_without_responsible_employee(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Residential clients in care with no current (strict) responsible employee."""
    resp = responsible_employees(src, s, strict=True).select(F.col(KEY).alias("__resp_client"))
    return C.client_wards(src, s).join(resp, F.col(KEY) == F.col("__resp_client"), "left_anti")


def staff_caseload(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Per employee: distinct clients and relations they currently hold.

    Relations are counted, with partial counts where they are read, before the
    email is looked up: a team employee on many rows is one row in that join.
    """
    held = current_relations(src, s, strict=True).filter(F.col("employeeObjectId").isNotNull())
    counted = held.groupBy("employeeObjectId").agg(
        F.count_distinct(KEY).alias("clients"), F.count(F.lit(1)).alias("relations")
    )
    emp = employees(src, s).select(F.col("employeeObjectId").alias("__employee"), "employeeEmail")
    return counted.join(emp, F.col("employeeObjectId") == F.col("__employee"), "left").select(
        "employeeObjectId", "clients", "relations", F.col("employeeEmail").isNotNull().alias("hasEmail")
    )
