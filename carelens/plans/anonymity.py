"""A table of the clients in care in which nobody stands out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.plans.periods import care_episodes
from carelens.plans.wards import with_ward
from carelens.session import shared_dir
from carelens.settings import DEFAULT, Settings
from carelens.sources.tables import SourceTables

KEY = "clientObjectId"


def _traits() -> Column:
    """A row's traits in a form that sorts alike for all: name, number, text (NULL first)."""
    number, text = F.lit(None).cast("long"), F.lit(None).cast("string")
    return F.array(
        F.struct(F.lit("careSince").alias("trait"), F.unix_date("careSince").cast("long").alias("number"), text.alias("text")),
        F.struct(F.lit("gender").alias("trait"), number.alias("number"), F.col("gender").alias("text")),
        F.struct(F.lit("ward").alias("trait"), F.col("locationObjectId").alias("number"), text.alias("text")),
    )


def split_into_groups(cells: DataFrame, k: int) -> DataFrame:
    """Divide ``cells`` (gender, locationObjectId, careSince, clients) into groups of at least k clients: adds ``group``.

    All cells begin as one group.  In every round each group is cut in two between
    two values of one trait, where the smaller half is largest, as long as both
    halves keep k clients.  So equal clients never part, the groups do not
    overlap, and none can be divided further.  A round counts clients per value
    of each trait; its ordered passes are no longer than there are values.
    """
    shared_dir(cells.sparkSession)
    cells = cells.withColumns({"group": F.lit(""), "open": F.lit(True)}).checkpoint()
    in_order = Window.partitionBy("group", "at.trait").orderBy("at")
    below = F.sum("clients").over(in_order)
    above = F.sum("clients").over(Window.partitionBy("group", "at.trait")) - below
    is_below = F.exists(_traits(), lambda t: (t["trait"] == F.col("cut.trait")) & (t <= F.col("cut")))
    while True:
        cuts = (
            cells.filter("open")
            .select("group", "clients", F.explode(_traits()).alias("at"))
            .groupBy("group", "at")
            .agg(F.sum("clients").alias("clients"))
            .select("group", "at", F.least(below, above).alias("smaller"))
            .filter(F.col("smaller") >= k)
            .groupBy("group")
            .agg(F.max(F.struct("smaller", "at")).getField("at").alias("cut"))
        )
        side = F.when(F.col("cut").isNull(), "").when(is_below, "0").otherwise("1")
        cells = (
            cells.join(cuts, "group", "left")
            .withColumns({"group": F.concat("group", side), "open": F.col("cut").isNotNull()})
            .drop("cut")
            .checkpoint()
        )
        if cells.filter("open").isEmpty():
            return cells.drop("open")


def describe_groups(cells: DataFrame, k: int) -> DataFrame:
    """One row per group of ``split_into_groups``, with the values that occur in it; none with fewer than k clients."""
    groups = split_into_groups(cells, k)
    types = dict(groups.dtypes)

    def values(column: str) -> Column:
        found = F.array_sort(F.collect_set(column))
        with_null = F.array_prepend(found, F.lit(None).cast(types[column]))
        return F.when(F.bool_or(F.col(column).isNull()), with_null).otherwise(found)

    return (
        groups.groupBy("group")
        .agg(
            values("gender").alias("genders"),
            values("locationObjectId").alias("locationObjectIds"),
            F.min("careSince").alias("careSinceFrom"),
            F.max("careSince").alias("careSinceTo"),
            F.sum("clients").alias("clients"),
        )
        .filter(F.col("clients") >= k)
        .drop("group")
    )


def k_anonymous_extract(src: SourceTables, s: Settings = DEFAULT, k: int = 10) -> DataFrame:
    """Groups of at least k clients in care on the reference date, described only by what they share.

    A row gives the genders, wards and first days of care that occur in a group
    (NULL first in the lists).  A client fits exactly one row, so it cannot be told
    apart from at least k - 1 others.  With fewer than k clients in care there are
    no rows.

    Columns: genders, locationObjectIds, careSinceFrom, careSinceTo, clients.
    """
    as_of = s.as_of_col()
    in_care = (
        care_episodes(src, s)
        .filter((F.col("episodeBegin") <= as_of) & (F.col("episodeEnd").isNull() | (F.col("episodeEnd") >= as_of)))
        .select(F.col(KEY).alias("__client"), F.col("episodeBegin").alias("careSince"))
    )
    clients = (
        src.table("care_recipients")
        .select(F.col("objectId").alias(KEY), "gender")
        .join(in_care, F.col(KEY) == F.col("__client"))
        .select(KEY, "gender", "careSince", as_of.alias("day"))
    )
    cells = with_ward(clients, "day", src, s).groupBy("gender", "locationObjectId", "careSince")
    return describe_groups(cells.agg(F.count(F.lit(1)).alias("clients")), k)
