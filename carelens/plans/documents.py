"""Dossier documents and notifications: care agreements, calculation modules,
admissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions import contains_any_ci, contains_flag
from carelens.operators.aggregates import presence_flag
from carelens.operators.filters import filter_codes
from carelens.operators.history import latest_with_ties, pick_one_per_key
from carelens.operators.joins import with_tag
from carelens.settings import DEFAULT, Settings
from carelens.sources.tables import SourceTables

KEY = "clientObjectId"
DOC_COLUMNS = ("clientObjectId", "employeeObjectId", "filename", "status", "updatedAt")


def newest_tagged_document(files: DataFrame, tag: int) -> DataFrame:
    """Per client (NULL clients one group) the newest document carrying ``tag``.

    Documents without updatedAt never qualify; ties on updatedAt go to the
    highest objectId.  Deleted documents are not excluded.
    """
    cand = with_tag(files, "tagIds", tag).filter(F.col("updatedAt").isNotNull()).select(*DOC_COLUMNS, "objectId")
    best = pick_one_per_key(cand, KEY, ["updatedAt", "objectId"], latest=True)
    return best.select(*DOC_COLUMNS)


def care_agreements(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Each client's newest care-agreement document with a signed flag.

    Getekend: the file name contains the signed marker, case-sensitive.  With
    the default marker this also flags 'ongetekend' (unsigned) names and misses
    'Getekend'; the marker is a setting.
    """
    best = newest_tagged_document(src.table("client_files"), s.agreement_tag)
    return best.withColumn("Getekend", contains_flag("filename", s.signed_marker))


def calculation_modules(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Clients with a non-deleted calculation-module document and its latest
    update time."""
    f = filter_codes(src.table("client_files"), "status", [s.deleted_status], negate=True)
    frag = [s.calc_module_fragment]
    mentions = contains_any_ci("filename", frag) | contains_any_ci("description", frag)
    return presence_flag(f, KEY, mentions, "updatedAt", "Rekenmodule")


def admission_notifications(src: SourceTables, s: Settings = DEFAULT, strict: bool = False) -> DataFrame:
    """Per client, the notifications at the moment of its newest admission.

    All notifications of the client at that instant are returned (of any type
    unless ``strict``); repeated rows stay repeated.
    """
    n = src.table("client_notifications")
    is_admission = F.col("notificationTypeObjectId") == s.admission_type
    rows = latest_with_ties(n, KEY, "createdAt", is_admission, strict)
    return rows.select(KEY, "createdAt", "title", "subtitle")


def admissions_per_month(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Distinct admitted clients and distinct admission notifications per month."""
    n = src.table("client_notifications").filter(F.col("notificationTypeObjectId") == s.admission_type)
    d = n.select(KEY, "createdAt").distinct()
    return (
        d.groupBy(F.trunc(F.col("createdAt").cast("date"), "month").alias("month"))
        .agg(F.count_distinct(KEY).alias("clients"), F.count(F.lit(1)).alias("notifications"))
        .orderBy("month")
    )


def _one_client(src: SourceTables, df: DataFrame, client_id: int | None) -> DataFrame:
    if client_id is not None:
        return df.filter(F.col(KEY) == F.lit(client_id).cast("bigint"))
    first = src.table("care_recipients").agg(F.min("objectId").alias("__first"))
    return df.join(first, F.col(KEY) == F.col("__first"), "left_semi")


def client_timeline(src: SourceTables, s: Settings = DEFAULT, client_id: int | None = None) -> DataFrame:
    """All dated records of one client across the dossier, in time order.

    A given ``client_id`` is a literal filter that reaches every Parquet scan,
    so only matching row groups are read.  Without one, the timeline of the
    lowest registered client id is shown.
    """
    parts = [
        ("care_allocations", F.col("dateBegin"), F.col("dateEnd"), F.lit(None).cast("string")),
        ("location_assignments", F.col("beginDate"), F.col("endDate"), F.col("locationObjectId").cast("string")),
        ("care_orders", F.col("beginDate"), F.col("endDate"), F.col("financeTypeObjectId").cast("string")),
        ("employee_relations", F.col("validFrom"), F.col("validTo"), F.col("employeeObjectId").cast("string")),
        ("client_files", F.col("updatedAt").cast("date"), F.lit(None).cast("date"), F.col("filename")),
        ("client_notifications", F.col("createdAt").cast("date"), F.lit(None).cast("date"), F.col("title")),
        ("careplans", F.col("beginDate"), F.col("endDate"), F.col("status").cast("string")),
    ]
    out = None
    for table, event, end, detail in parts:
        t = _one_client(src, src.table(table), client_id).select(
            F.lit(table).alias("source"), event.alias("eventDate"), end.alias("endDate"), detail.alias("detail")
        )
        out = t if out is None else out.unionByName(t)
    return out.orderBy(F.col("eventDate").asc_nulls_last(), "source")
