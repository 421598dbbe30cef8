"""Care plans: active plans with signature state, first plans, and the newest
care-plan document per client."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions import decode_codes, valid_through
from carelens.operators.history import pick_one_per_key
from carelens.operators.joins import merge_on_client
from carelens.plans.documents import newest_tagged_document
from carelens.settings import DEFAULT, Settings
from carelens.sources.tables import SourceTables

KEY = "clientObjectId"


def active_careplans(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Active plans valid on the reference date, one row per given signature.

    A plan ending on the reference date is still valid; one without an end date
    is not.  A plan without signatures gives one row with signedActive NULL.
    """
    cp = src.table("careplans").filter(
        (F.col("status") == s.careplan_active_status) & valid_through("endDate", s.as_of_col())
    )
    return cp.select(
        KEY,
        F.col("objectId").alias("careplanId"),
        F.col("employeeObjectId").alias("careplanEmployee"),
        F.col("beginDate").alias("startCareplanDate"),
        F.col("endDate").alias("endCareplanDate"),
        decode_codes(F.col("signatureMetadata.discussionType"), s.discussion_labels).alias("discussionType"),
        F.col("signatureMetadata.signatureRequired").alias("signatureRequiredActive"),
        F.explode_outer("signatureIds").alias("signedActive"),
    )


def careplan_documents(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Each client's newest care-plan document, merged with its active plans
    (NULL clients matching NULL clients)."""
    docs = newest_tagged_document(src.table("client_files"), s.careplan_tag)
    return merge_on_client(docs, active_careplans(src, s))


def first_careplans(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Each client's first non-draft plan (earliest createdAt, then lowest id),
    one row per signature."""
    cp = src.table("careplans").filter(
        F.col("status").isNotNull() & (F.col("status") != s.careplan_draft_status)
    )
    cand = cp.select(KEY, "createdAt", "objectId", "status", "signatureMetadata", "signatureIds")
    first = pick_one_per_key(cand, KEY, ["createdAt", "objectId"], latest=False)
    return first.select(
        KEY,
        F.col("signatureMetadata.signatureRequired").alias("signatureRequiredFirst"),
        F.explode_outer("signatureIds").alias("signedFirst"),
        F.col("status").alias("statusFirstPlan"),
    )
