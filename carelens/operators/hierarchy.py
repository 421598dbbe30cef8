"""Location tree operators.

The location table is an adjacency list (``objectId``, ``parentObjectId``).
Rooms sit under wards, wards under sites, sites under the organisation, but the
data does not always follow that layout, so every walk tolerates missing
parents and cycles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.session import shared_dir


def rooms_with_ward_and_site(locations: DataFrame, room_type: int) -> DataFrame:
    """Each room beside its parent (ward) and grandparent (site).

    Rooms lacking either ancestor are dropped.  Columns: kamerId, kamerNaam,
    intramuralLocation, roomTypeObjectId, afdelingId, afdelingNaam, locationId,
    locatieNaam.
    """
    rooms = locations.filter(F.col("type") == room_type).select(
        F.col("objectId").alias("kamerId"),
        F.col("name").alias("kamerNaam"),
        "intramuralLocation",
        "roomTypeObjectId",
        F.col("parentObjectId").alias("__ward"),
    )
    wards = locations.select(
        F.col("objectId").alias("afdelingId"),
        F.col("name").alias("afdelingNaam"),
        F.col("parentObjectId").alias("__site"),
    )
    sites = locations.select(F.col("objectId").alias("locationId"), F.col("name").alias("locatieNaam"))
    return (
        rooms.join(wards, F.col("__ward") == F.col("afdelingId"), "inner")
        .join(sites, F.col("__site") == F.col("locationId"), "inner")
        .select(
            "kamerId", "kamerNaam", "intramuralLocation", "roomTypeObjectId",
            "afdelingId", "afdelingNaam", "locationId", "locatieNaam",
        )
    )


def self_and_children(nodes: DataFrame, predicate: Column, id_col: str = "objectId", parent_col: str = "parentObjectId") -> DataFrame:
    """Nodes meeting ``predicate`` plus their direct children, each once.

    Only one level is added: grandchildren are included only when they match
    themselves.
    """
    matches = nodes.filter(predicate)
    parents = matches.select(F.col(id_col).alias("__parent"))
    children = nodes.join(parents, F.col(parent_col) == F.col("__parent"), "left_semi")
    return matches.unionByName(children).dropDuplicates([id_col])


def ancestry(locations: DataFrame, checkpoint_every: int = 8) -> DataFrame:
    """Every (location, ancestor) pair reached through parents present in the table.

    Columns: locationId, ancestorId, depth (1 = parent), ancestorType,
    rootReached.  A walk stops at a NULL parent, a parent absent from the table,
    or a parent already on the chain (a cycle).  rootReached is true when the
    chain ends at a location whose parent is NULL.

    The walk extends all chains one level per step with one join, so the number
    of steps is the depth of the deepest chain; no step collects data.
    """
    nodes = locations.select(
        F.col("objectId").alias("__id"), F.col("parentObjectId").alias("__parent"), F.col("type").alias("__type")
    )
    present = nodes.select(F.col("__id").alias("__pid"))
    edges = (
        nodes.filter(F.col("__parent") != F.col("__id"))
        .join(present, F.col("__parent") == F.col("__pid"), "left_semi")
        .select(F.col("__id").alias("child"), F.col("__parent").alias("parent"))
    )
    frontier = edges.select(
        F.col("child").alias("locationId"),
        F.col("parent").alias("ancestorId"),
        F.lit(1).alias("depth"),
        F.array(F.col("child"), F.col("parent")).alias("chain"),
    )
    levels = []
    step = 0
    while True:
        step += 1
        if step % checkpoint_every == 0:
            shared_dir(frontier.sparkSession)
            frontier = frontier.checkpoint()
        levels.append(frontier.drop("chain"))
        nxt = (
            frontier.join(edges, F.col("ancestorId") == F.col("child"), "inner")
            .filter(~F.array_contains(F.col("chain"), F.col("parent")))
            .select(
                "locationId",
                F.col("parent").alias("ancestorId"),
                (F.col("depth") + 1).alias("depth"),
                F.concat(F.col("chain"), F.array(F.col("parent"))).alias("chain"),
            )
        )
        if nxt.isEmpty():
            break
        frontier = nxt
    pairs = levels[0]
    for lv in levels[1:]:
        pairs = pairs.unionByName(lv)
    # the last ancestor of each chain decides whether the root was reached
    ends = pairs.groupBy(F.col("locationId").alias("__loc")).agg(
        F.max(F.struct("depth", "ancestorId")).alias("__last")
    )
    ends = ends.join(nodes, F.col("__last.ancestorId") == F.col("__id"), "inner").select(
        "__loc", F.col("__parent").isNull().alias("rootReached")
    )
    types = nodes.select(F.col("__id").alias("__aid"), F.col("__type").alias("ancestorType"))
    return (
        pairs.join(types, F.col("ancestorId") == F.col("__aid"), "inner")
        .join(ends, F.col("locationId") == F.col("__loc"), "inner")
        .select(
            "locationId", "ancestorId", F.col("depth").cast("int").alias("depth"),
            "ancestorType", "rootReached",
        )
    )
