"""People who are registered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.operators.skew import crowded_keys, look_up
from carelens.plans.quality import normalised_bsn
from carelens.session import shared_dir
from carelens.settings import DEFAULT, Settings
from carelens.sources.tables import SourceTables

#: Clients who share a value are compared one by one up to this number; beyond it only those with similar names.
SMALL_GROUP = 32
#: Characters of a name that decide which other names it is compared with.
REACH = 24


def _plain_name(name: str) -> Column:
    """Lower case, with single blanks and none at the ends; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(name), r"\s+", " ")), F.lit(""))


def _identifiers(src: SourceTables) -> DataFrame:
    """What may tell that two clients are one person: client, name, kind and value, each once."""
    digits = F.regexp_replace("mobilePhone", "[^0-9]", "")
    values = {
        "bsn": normalised_bsn(),
        "identificationNo": F.trim("identificationNo"),
        "email": F.lower(F.trim("emailAddress")),
        "mobile": F.when(F.length(digits) >= 8, F.right(digits, F.lit(8))),
    }
    clients = src.table("care_recipients").withColumn("name", _plain_name("name")).filter("name IS NOT NULL")
    own = clients.select(
        F.col("objectId").alias("client"),
        "name",
        F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in values.items()])).alias("v"),
    ).select("client", "name", "v.*")
    contacts = src.table("contact_persons").select("clientObjectId", F.explode("addresses.objectId").alias("value"))
    addresses = clients.join(contacts.distinct(), F.col("objectId") == F.col("clientObjectId")).select(
        F.col("objectId").alias("client"), "name", F.lit("address").alias("kind"), F.col("value").cast("string")
    )
    return own.unionByName(addresses).filter("value <> ''")


def deletions(name: Column, edits: int) -> Column:
    """All that is left of a name's beginning when up to ``edits`` characters are taken out.

    Two names that are at most so many edits apart have one of these in common.
    """
    kept = F.array(F.left(name, F.lit(REACH)))
    for _ in range(edits):
        shorter = F.transform(
            kept,
            lambda v: F.transform(
                F.sequence(F.lit(0), F.greatest(F.length(v) - 1, F.lit(0))),
                lambda i: F.concat(F.substring(v, F.lit(1), i), F.substring(v, i + 2, F.lit(REACH))),
            ),
        )
        kept = F.array_distinct(F.concat(kept, F.flatten(shorter)))
    return F.array_distinct(F.transform(kept, lambda v: F.left(v, F.lit(REACH - edits))))


def similar_names(names: DataFrame, edits: int) -> DataFrame:
    """Pairs of distinct names at most ``edits`` apart, each with itself too: name, other, distance."""
    keyed = names.select("name", F.explode(deletions(F.col("name"), edits)).alias("part"))
    keyed = keyed.select("name", F.xxhash64("part").alias("part"))
    others = keyed.select(F.col("name").alias("other"), "part")
    pairs = keyed.join(others, "part").select("name", "other").distinct()
    return pairs.withColumn("distance", F.levenshtein("name", "other", edits)).filter("distance >= 0")


def probable_duplicate_clients(src: SourceTables, s: Settings = DEFAULT, max_edits: int = 2) -> DataFrame:
    """Pairs of clients with nearly the same name and a shared identifier or contact.

    Names may differ by ``max_edits`` characters.  Small groups that share a
    value are compared one by one.  In large ones, such as all who gave the
    reception's telephone number, clients are first brought together by name:
    the different names are compared once, through what is left of them with a
    few characters taken out, so no large group is ever paired with itself.
    """
    shared_dir(src.spark)
    held = _identifiers(src).withColumn("key", F.xxhash64("kind", "value")).checkpoint()
    sizes = held.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared = look_up(held, "key", sizes, "size", crowded_keys(held, "key"), "client").filter("size > 1").checkpoint()

    def sides(rows: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
        return rows.select("kind", "value", *columns), rows.select(
            "kind", "value", *[F.col(c).alias(f"other_{c}") for c in columns]
        )

    one, other = sides(shared.filter(F.col("size") <= SMALL_GROUP), "client", "name")
    few = one.join(other, ["kind", "value"]).filter("client < other_client")
    few = few.withColumn("distance", F.levenshtein("name", "other_name", max_edits)).filter("distance >= 0")

    crowd = shared.filter(F.col("size") > SMALL_GROUP)
    similar = similar_names(crowd.select("name").distinct(), max_edits).withColumnRenamed("other", "other_name")
    one, other = sides(crowd.select("kind", "value", "name").distinct(), "name")
    meeting = one.join(similar, "name").join(other, ["kind", "value", "other_name"])
    one, other = sides(crowd, "client", "name")
    many = (
        meeting.join(one, ["kind", "value", "name"])
        .join(other, ["kind", "value", "other_name"])
        .filter("client < other_client")
    )
    columns = ("client", "other_client", "distance", "kind")
    return (
        few.select(*columns)
        .unionByName(many.select(*columns))
        .groupBy(F.col("client").alias("clientObjectId"), F.col("other_client").alias("otherClientObjectId"))
        .agg(F.min("distance").alias("nameDistance"), F.array_sort(F.collect_set("kind")).alias("sharedOn"))
    )
