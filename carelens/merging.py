"""Bring the dossiers of people registered more than once under one client number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.operators.graph import components_through_hubs
from carelens.plans.identity import probable_duplicate_clients
from carelens.retention import CLIENT_TABLES
from carelens.session import shared_dir
from carelens.settings import DEFAULT, Settings
from carelens.sources.tables import SourceTables

CLIENTS = "care_recipients"


def surviving_numbers(pairs: DataFrame, clients: DataFrame) -> DataFrame:
    """The number under which each superfluous client goes on: removedObjectId, survivorObjectId.

    ``pairs`` holds clientObjectId and otherClientObjectId of one person each.
    Pairs chain: the lowest number of all that are linked survives.  A pair with
    a number that is NULL or not registered links nobody.
    """
    known = clients.select(F.col("objectId").alias("__known"))
    sides = ["clientObjectId", "otherClientObjectId"]
    pairs = pairs.select(*sides).distinct()
    for side in sides:
        pairs = pairs.join(known, F.col(side) == F.col("__known"), "left_semi")
    links = pairs.select(F.explode(F.array(*sides)).alias("client"), F.concat_ws("-", *sides).alias("pair"))
    return (
        components_through_hubs(links, "client", "pair")
        .filter("client <> component")
        .select(F.col("client").alias("removedObjectId"), F.col("component").alias("survivorObjectId"))
    )


def merge_duplicate_clients(
    src: SourceTables, folder: str, s: Settings = DEFAULT, pairs: DataFrame | None = None
) -> DataFrame:
    """Write every client table with one number per person; report what moved and what was removed.

    ``pairs`` are confirmed pairs of client numbers of one person each; without
    any, the probable duplicates are taken.  The survivor's own record stays as it
    is.  Records of the person's other clients leave ``care_recipients`` and go to
    ``removed_clients.parquet``, each with its survivor's number, so that a merge
    can be undone.  In all other tables only the client number changes, and rows
    that become equal all stay.

    The tables go to ``folder`` as ``<table>.parquet``.  Nothing is overwritten: a
    folder that holds such tables, the source itself included, is refused.  After
    an interrupted run, give a new folder; the same tables come out.
    """
    shared_dir(src.spark)
    clients = src.table(CLIENTS)
    pairs = probable_duplicate_clients(src, s) if pairs is None else pairs
    survivors = surviving_numbers(pairs, clients).checkpoint()
    report = None
    for table, key in CLIENT_TABLES.items():
        rows = src.table(table)
        found = rows.join(survivors, F.col(key) == F.col("removedObjectId"), "left")
        if table == CLIENTS:
            merged = found.filter("removedObjectId IS NULL")
        else:
            merged = found.withColumn(key, F.coalesce("survivorObjectId", key))
        merged.select(*rows.columns).write.mode("errorifexists").parquet(f"{folder}/{table}.parquet")
        changed, none = F.count("removedObjectId"), F.lit(0).cast("long")
        one = found.agg(
            F.lit(table).alias("tableName"),
            F.count(F.lit(1)).alias("rowsBefore"),
            (none if table == CLIENTS else changed).alias("rowsMoved"),
            (changed if table == CLIENTS else none).alias("rowsRemoved"),
        )
        report = one if report is None else report.unionByName(one)
    removed = clients.join(survivors, F.col("objectId") == F.col("removedObjectId")).drop("removedObjectId")
    removed.write.mode("errorifexists").parquet(f"{folder}/removed_clients.parquet")
    return report
