"""A small pseudonymised sample of clients for exploration outside production.

Clients are sampled by a keyed hash of their id, so the same salt and fraction
always select the same clients, in every table, without a shuffle to decide.
Direct identifiers (name, citizen number, identification number, email,
phone) never leave; the client id is replaced by a keyed SHA-256 pseudonym and
dates are coarsened to years.  Per-client facts are aggregated map-side, so a
client with many rows costs one row per partition.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions import equals_ci, not_ended
from carelens.settings import DEFAULT, Settings
from carelens.sources.tables import SourceTables

KEY = "clientObjectId"


def _keyed_hash(salt: str, col: str) -> F.Column:
    return F.sha2(F.concat(F.lit(salt), F.lit(":"), F.col(col).cast("string")), 256)


def sampled(df: DataFrame, col: str, fraction: float, salt: str) -> DataFrame:
    """Rows whose ``col`` falls in the keyed-hash sample of size ``fraction``."""
    slot = F.pmod(F.xxhash64(F.lit(salt), F.col(col)), F.lit(1_000_000))
    return df.filter(F.col(col).isNotNull() & (slot < F.lit(int(round(fraction * 1_000_000)))))


def pseudonymised_extract(src: SourceTables, s: Settings = DEFAULT, fraction: float = 0.01, salt: str | None = None) -> DataFrame:
    """Sampled clients with pseudonym, gender and coarse care history.

    ``salt`` is a secret: who knows it can recompute every pseudonym from the
    client ids.  Without one, a random secret is made for this extract and not
    kept, so two extracts share no pseudonym.

    Columns: pseudoId, gender, allocations, firstCareYear, inCare,
    mainAssignments, distinctLocations.
    """
    salt = salt or secrets.token_hex(32)
    clients = sampled(src.table("care_recipients"), "objectId", fraction, salt).select(
        F.col("objectId").alias(KEY), F.upper(F.trim("gender")).alias("gender")
    )
    alloc = (
        sampled(src.table("care_allocations"), KEY, fraction, salt)
        .groupBy(F.col(KEY).alias("__a"))
        .agg(
            F.count(F.lit(1)).alias("allocations"),
            F.year(F.min("dateBegin")).alias("firstCareYear"),
            F.max(not_ended("dateEnd", s.as_of_col())).alias("inCare"),
        )
    )
    assign = (
        sampled(src.table("location_assignments"), KEY, fraction, salt)
        .filter(equals_ci("locationType", s.main_assignment_type))
        .groupBy(F.col(KEY).alias("__m"))
        .agg(F.count(F.lit(1)).alias("mainAssignments"), F.count_distinct("locationObjectId").alias("distinctLocations"))
    )
    return (
        clients.join(alloc, F.col(KEY) == F.col("__a"), "left")
        .join(assign, F.col(KEY) == F.col("__m"), "left")
        .select(
            _keyed_hash(salt, KEY).alias("pseudoId"),
            "gender",
            F.coalesce("allocations", F.lit(0)).alias("allocations"),
            "firstCareYear",
            F.coalesce("inCare", F.lit(False)).alias("inCare"),
            F.coalesce("mainAssignments", F.lit(0)).alias("mainAssignments"),
            F.coalesce("distinctLocations", F.lit(0)).alias("distinctLocations"),
        )
    )
