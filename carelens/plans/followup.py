"""Work lists: care plans still to be signed, and clients who returned into care."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions import usable_text
from carelens.plans.contacts import legal_representatives, responsible_employees
from carelens.plans.periods import care_episodes
from carelens.plans.wards import with_ward
from carelens.settings import DEFAULT, Settings
from carelens.sources.tables import SourceTables

KEY = "clientObjectId"


def _emails(rows: DataFrame, column: str, client: str, name: str) -> DataFrame:
    """Per client, its distinct usable emails in code-point order."""
    kept = rows.filter(F.col(KEY).isNotNull() & usable_text(column))
    return kept.groupBy(F.col(KEY).alias(client)).agg(F.array_sort(F.collect_set(column)).alias(name))


def signature_followup(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Active care plans that need a signature and have none, with whom to contact.

    Requests for a signature are counted per plan, answered ones too.  The lists
    hold the emails of the client's responsible staff and legal representatives;
    they are empty where nobody is known.
    """
    plans = src.table("careplans").filter(
        (F.col("status") == s.careplan_active_status)
        & (F.col("endDate") >= s.as_of_col())
        & F.col("signatureMetadata.signatureRequired")
        & ~F.coalesce(F.exists("signatureIds", lambda x: x.isNotNull()), F.lit(False))
    )
    requests = (
        src.table("careplan_signature_requests")
        .filter(F.col("carePlanObjectId").isNotNull())
        .groupBy(F.col("carePlanObjectId").alias("__plan"))
        .agg(F.count(F.lit(1)).alias("requests"), F.max("requestedAt").alias("lastRequestedAt"))
    )
    staff = _emails(responsible_employees(src, s, strict=True), "employeeEmail", "__staff", "employeeEmails")
    family = _emails(legal_representatives(src, s), "email", "__family", "representativeEmails")
    nobody = F.array().cast("array<string>")
    return (
        plans.join(requests, F.col("objectId") == F.col("__plan"), "left")
        .join(staff, F.col(KEY) == F.col("__staff"), "left")
        .join(family, F.col(KEY) == F.col("__family"), "left")
        .select(
            F.col("objectId").alias("careplanId"),
            KEY,
            F.col("endDate").alias("endCareplanDate"),
            F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
            "lastRequestedAt",
            F.coalesce("employeeEmails", nobody).alias("employeeEmails"),
            F.coalesce("representativeEmails", nobody).alias("representativeEmails"),
        )
    )


def readmissions_within_days(src: SourceTables, s: Settings = DEFAULT, days: int = 30) -> DataFrame:
    """Care episodes that begin within ``days`` days after the client's previous one ended.

    The ward of return is that of the client's main assignment to a ward on that
    day; of several, the latest begun, then the lowest id.
    """
    episodes = care_episodes(src, s).select(KEY, "episodeBegin", "episodeEnd")
    # an earlier episode's end is matched to the episode after it by its rank in the client's history
    ends = episodes.groupBy(F.col(KEY).alias("__client")).agg(
        F.array_sort(F.collect_list("episodeEnd")).alias("__ends")
    )
    previous = F.array_max(F.filter("__ends", lambda e: e < F.col("episodeBegin")))
    returns = (
        episodes.join(ends, F.col(KEY) == F.col("__client"))
        .select(KEY, previous.alias("previousEnd"), F.col("episodeBegin").alias("returnDate"))
        .withColumn("gapDays", F.datediff("returnDate", "previousEnd"))
        .filter(F.col("gapDays") <= days)
    )
    return with_ward(returns, "returnDate", src, s)
