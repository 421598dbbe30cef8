"""Combined reports per ward and per client.

Reports join several one-row-per-client datasets.  Each input is reduced to
one row per client before it is joined, so no report multiplies rows, and the
ward reports count distinct (ward, client) pairs instead of listing care
periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions import replace_exact
from carelens.operators.joins import add_all_client_info, merge_on_client
from carelens.plans import careplans as P
from carelens.plans import cohorts as C
from carelens.plans import contacts as R
from carelens.plans import documents as D
from carelens.plans import funding as Fu
from carelens.plans import locations as L
from carelens.settings import DEFAULT, Settings
from carelens.sources.tables import SourceTables

KEY = "clientObjectId"


def _client_set(df: DataFrame, name: str) -> DataFrame:
    return df.filter(F.col(KEY).isNotNull()).select(F.col(KEY).alias(name)).distinct()


def paperwork_status_per_ward(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Per residential ward name: clients in care, and how many of them have a
    signed agreement, a calculation module and an active care plan."""
    pairs = (
        C.cohort_client_locations(src, s, "residential")
        .filter(F.col(KEY).isNotNull() & F.col("afdelingNaam").isNotNull())
        .select("afdelingNaam", KEY)
        .distinct()
    )
    signed = _client_set(D.care_agreements(src, s).filter(F.col("Getekend")), "__signed")
    module = _client_set(D.calculation_modules(src, s), "__module")
    plan = _client_set(P.active_careplans(src, s), "__plan")
    j = (
        pairs.join(signed, F.col(KEY) == F.col("__signed"), "left")
        .join(module, F.col(KEY) == F.col("__module"), "left")
        .join(plan, F.col(KEY) == F.col("__plan"), "left")
    )
    return j.groupBy("afdelingNaam").agg(
        F.count(KEY).alias("clients"),
        F.count("__signed").alias("signedAgreement"),
        F.count("__module").alias("calculationModule"),
        F.count("__plan").alias("activePlan"),
    )


def careplan_coverage(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Per client in care: whether it has an active plan and a newest agreement,
    and whether that agreement is flagged signed."""
    clients = _client_set(C.clients_in_care(src, s), KEY)
    plan = _client_set(P.active_careplans(src, s), "__plan")
    agr = D.care_agreements(src, s).filter(F.col(KEY).isNotNull()).select(
        F.col(KEY).alias("__agr"), F.col("Getekend").alias("agreementSigned")
    )
    return (
        clients.join(plan, F.col(KEY) == F.col("__plan"), "left")
        .join(agr, F.col(KEY) == F.col("__agr"), "left")
        .select(
            KEY,
            F.col("__plan").isNotNull().alias("hasActivePlan"),
            F.col("__agr").isNotNull().alias("hasAgreement"),
            "agreementSigned",
        )
    )


def client_overview(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """One row per residential client in care: ward, funding labels, current
    responsible employees, agreement signed flag and calculation-module flag."""
    base = C.client_wards(src, s)
    ind = Fu.indications_per_client(src, s).select(F.col(KEY).alias("__ind"), "indication")
    emp = (
        R.responsible_employees(src, s, strict=True)
        .filter(F.col(KEY).isNotNull())
        .groupBy(F.col(KEY).alias("__emp"))
        .agg(F.array_sort(F.collect_set("employeeObjectId")).alias("__ids"))
    )
    agr = D.care_agreements(src, s).filter(F.col(KEY).isNotNull()).select(
        F.col(KEY).alias("__agr"), F.col("Getekend").alias("agreementSigned")
    )
    module = _client_set(D.calculation_modules(src, s), "__module")
    return (
        base.join(ind, F.col(KEY) == F.col("__ind"), "left")
        .join(emp, F.col(KEY) == F.col("__emp"), "left")
        .join(agr, F.col(KEY) == F.col("__agr"), "left")
        .join(module, F.col(KEY) == F.col("__module"), "left")
        .select(
            KEY, "afdelingNaam", "indication",
            F.coalesce("__ids", F.array().cast("array<bigint>")).alias("employeeObjectIds"),
            "agreementSigned",
            F.col("__module").isNotNull().alias("rekenmodule"),
        )
    )


def care_agreement_report(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Newest agreements merged with calculation-module status (updatedAt_x is
    the agreement's, updatedAt_y the module's) and enriched with the six client
    identity and contact columns."""
    merged = merge_on_client(D.care_agreements(src, s), D.calculation_modules(src, s))
    return add_all_client_info(merged, src.table("care_recipients"))


def funding_mix_per_ward(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Per residential ward name and funding label: distinct clients in care.

    Clients without any current indication are counted under 'none'.
    """
    pairs = (
        C.cohort_client_locations(src, s, "residential")
        .filter(F.col(KEY).isNotNull() & F.col("afdelingNaam").isNotNull())
        .select("afdelingNaam", KEY)
        .distinct()
    )
    labels = Fu.indications(src, s).select(F.col(KEY).alias("__ind"), "indication").distinct()
    j = pairs.join(labels, F.col(KEY) == F.col("__ind"), "left")
    label = F.when(F.col("__ind").isNull(), F.lit("none")).otherwise(F.col("indication"))
    return j.groupBy("afdelingNaam", label.alias("indication")).agg(F.count(KEY).alias("clients"))


def ward_occupancy(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Per residential ward: rooms, current clients, and clients per room."""
    wards = L.residential_wards(src, s).select("afdelingId", "afdelingNaam")
    rooms = L.residential_rooms(src, s).groupBy(F.col("afdelingId").alias("__rw")).agg(
        F.count(F.lit(1)).alias("rooms")
    )
    clients = (
        C.cohort_client_locations(src, s, "residential")
        .groupBy(F.col("locationObjectId").alias("__cw"))
        .agg(F.count_distinct(KEY).alias("clients"))
    )
    return (
        wards.join(rooms, F.col("afdelingId") == F.col("__rw"), "left")
        .join(clients, F.col("afdelingId") == F.col("__cw"), "left")
        .select(
            "afdelingId", "afdelingNaam",
            F.coalesce("rooms", F.lit(0)).alias("rooms"),
            F.coalesce("clients", F.lit(0)).alias("clients"),
        )
        .withColumn("clientsPerRoom", F.col("clients").cast("double") / F.col("rooms").cast("double"))
    )


def enrich_with_client_info(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Clients in care with the six client identity and contact columns."""
    return add_all_client_info(C.clients_in_care(src, s), src.table("care_recipients"))


def merged_care_and_funding(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Clients in care left-merged with their indications (NULL ids matching)."""
    return merge_on_client(C.clients_in_care(src, s), Fu.indications(src, s))


def replace_exact_value(
    src: SourceTables, s: Settings = DEFAULT, column: str = "gender", from_value: str = "V", to_value: str = "F"
) -> DataFrame:
    """The clients table with cells of ``column`` equal to ``from_value``
    replaced by ``to_value``."""
    c = src.table("care_recipients")
    return c.withColumn(column, replace_exact(column, from_value, to_value))
