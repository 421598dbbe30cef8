"""Keep dossiers no longer than allowed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.session import shared_dir
from carelens.settings import DEFAULT, Settings
from carelens.sources.tables import SourceTables

#: Tables with a client's records, and the column that names the client.
CLIENT_TABLES = {
    "care_recipients": "objectId",
    "care_allocations": "clientObjectId",
    "location_assignments": "clientObjectId",
    "care_orders": "clientObjectId",
    "employee_relations": "clientObjectId",
    "contact_persons": "clientObjectId",
    "client_files": "clientObjectId",
    "client_notifications": "clientObjectId",
    "careplans": "clientObjectId",
}
REQUESTS = "careplan_signature_requests"


def expired_clients(src: SourceTables, s: Settings = DEFAULT, keep_years: int = 5) -> DataFrame:
    """Clients whose every care allocation ended more than ``keep_years`` years before the reference date.

    An open allocation keeps a client, and so does having none.
    """
    long_ago = F.coalesce(F.col("dateEnd") < F.add_months(s.as_of_col(), -12 * keep_years), F.lit(False))
    return (
        src.table("care_allocations")
        .filter(F.col("clientObjectId").isNotNull())
        .groupBy(F.col("clientObjectId").alias("__expired"))
        .agg(F.bool_and(long_ago).alias("__gone"))
        .filter("__gone")
        .select("__expired")
    )


def purge_expired_dossiers(src: SourceTables, folder: str, s: Settings = DEFAULT, keep_years: int = 5) -> DataFrame:
    """Write every table without the dossiers of expired clients; report what stayed and what went.

    The kept rows go to ``folder`` as ``<table>.parquet``, unchanged, so that the
    folder can take the place of the source once the report is there.  Nothing is
    ever overwritten: a folder that holds such tables already, the source itself
    included, is refused before anything is written.  After an interrupted run,
    give a new folder; the same tables come out.  Requests for signatures go with
    their care plan; rows without a client or plan stay.
    """
    shared_dir(src.spark)
    expired = expired_clients(src, s, keep_years).checkpoint()
    gone_plans = src.table("careplans").join(expired, F.col("clientObjectId") == F.col("__expired"), "left_semi")
    removals = {t: (expired, F.col(c) == F.col("__expired")) for t, c in CLIENT_TABLES.items()}
    removals[REQUESTS] = (
        gone_plans.select(F.col("objectId").alias("__plan")),
        F.col("carePlanObjectId") == F.col("__plan"),
    )
    report = None
    for table, (gone, same) in removals.items():
        rows = src.table(table)
        path = f"{folder}/{table}.parquet"
        rows.join(gone, same, "left_anti").write.mode("errorifexists").parquet(path)
        kept = src.spark.read.schema(rows.schema).parquet(path).agg(F.count(F.lit(1)).alias("rowsKept"))
        before = rows.agg(F.count(F.lit(1))).scalar()
        one = kept.select(F.lit(table).alias("tableName"), "rowsKept", (before - F.col("rowsKept")).alias("rowsRemoved"))
        report = one if report is None else report.unionByName(one)
    return report
