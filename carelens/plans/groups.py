"""Client groups linked through shared contact addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.operators.graph import components_through_hubs
from carelens.settings import DEFAULT, Settings
from carelens.sources.tables import SourceTables

KEY = "clientObjectId"


def shared_contact_groups(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Clients connected through contact persons listing the same address.

    Only clients with at least one address element (non-NULL address id) take
    part; a client linked to nobody forms a group of one.  groupId is the
    smallest client id of the group.
    """
    cp = src.table("contact_persons").filter(F.col(KEY).isNotNull())
    links = (
        cp.select(KEY, F.explode("addresses").alias("__a"))
        .select(KEY, F.col("__a.objectId").alias("addressId"))
        .filter(F.col("addressId").isNotNull())
    )
    comp = components_through_hubs(links, KEY, "addressId")
    sizes = comp.groupBy(F.col("component").alias("__g")).agg(F.count(F.lit(1)).alias("groupSize"))
    return comp.join(sizes, F.col("component") == F.col("__g"), "inner").select(
        KEY, F.col("component").alias("groupId"), "groupSize"
    )
