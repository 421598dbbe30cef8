"""Where clients stayed on given days, how long they stay in care, and how many each ward may expect."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions import equals_ci
from carelens.plans.periods import care_episodes
from carelens.settings import DEFAULT, Settings
from carelens.sources.tables import SourceTables

KEY = "clientObjectId"
#: Months over which moves between wards are observed for the forecast.
OBSERVED = 12


def _ward_stays(src: SourceTables, s: Settings) -> DataFrame:
    """Main assignments to wards, each once: __guest, __from, __to (NULL if open), __ward and its name."""
    wards = src.table("care_locations").filter(F.col("type") == 2).select(F.col("objectId").alias("__ward"), "name")
    return (
        src.table("location_assignments")
        .filter(equals_ci("locationType", s.main_assignment_type))
        .select(F.col(KEY).alias("__guest"), "locationObjectId", F.col("beginDate").alias("__from"), F.col("endDate").alias("__to"))
        .distinct()
        .join(wards, F.col("locationObjectId") == F.col("__ward"))
        .drop("locationObjectId")
    )


def _holds(day: str) -> Column:
    """Whether a stay's period holds a day."""
    return (F.col("__from") <= F.col(day)) & (F.col("__to").isNull() | (F.col("__to") >= F.col(day)))


def with_ward(rows: DataFrame, day: str, src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Add the ward where each row's client stayed on a day: locationObjectId and afdelingNaam.

    The ward is that of the client's main assignment whose period holds the day,
    both ends included; of several, the latest begun, then the lowest id.  Rows
    must be distinct, and are best few per client: each meets all its stays.
    """
    latest = F.max(F.when(F.col("__ward").isNotNull(), F.struct("__from", -F.col("__ward"), "__ward", "name")))
    return (
        rows.join(_ward_stays(src, s), (F.col(KEY) == F.col("__guest")) & _holds(day), "left")
        .groupBy(*rows.columns)
        .agg(latest.alias("__stay"))
        .select(
            *rows.columns,
            F.col("__stay.__ward").alias("locationObjectId"),
            F.col("__stay.name").alias("afdelingNaam"),
        )
    )


def notifications_with_ward(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """The notification feed with the ward where the client stayed that day.

    The ward is worked out once per client and day, and rows find it by both, so
    a client with a large part of the feed is spread over its days.
    """
    feed = src.table("client_notifications").select(KEY, "notificationTypeObjectId", "createdAt")
    feed = feed.withColumn("__day", F.to_date("createdAt"))
    places = with_ward(feed.select(KEY, "__day").distinct(), "__day", src, s)
    return feed.join(places, [KEY, "__day"], "left").drop("__day")


def care_duration_curves(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Share of clients still in care after so many days, by the ward where their care began.

    Care that has not ended by the reference date counts as unfinished: it is at
    risk up to its present length and never as ended (the Kaplan-Meier estimate).
    Episodes are counted per ward and length first, so the ordered pass over a
    ward has no more rows than there are different lengths.
    """
    as_of = s.as_of_col()
    episodes = care_episodes(src, s).select(KEY, "episodeBegin", "episodeEnd").filter(F.col("episodeBegin") <= as_of)
    ended = F.coalesce(F.col("episodeEnd") <= as_of, F.lit(False))
    lengths = (
        with_ward(episodes, "episodeBegin", src, s)
        .withColumn("days", F.datediff(F.when(ended, F.col("episodeEnd")).otherwise(as_of), "episodeBegin") + 1)
        .groupBy("locationObjectId", "days")
        .agg(F.count(F.lit(1)).alias("episodes"), F.count_if(ended).alias("ended"))
    )
    ward = Window.partitionBy("locationObjectId").orderBy("days")
    return (
        lengths.withColumn("atRisk", F.sum("episodes").over(ward.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("stayShare", F.product(1 - F.col("ended") / F.col("atRisk")).over(ward))
        .filter("ended > 0")
        .select("locationObjectId", "days", "atRisk", "ended", "stayShare")
    )


def _ward_flows(src: SourceTables, s: Settings, last: Column) -> DataFrame:
    """Clients by the wards where a month began and ended, over the year up to ``last``.

    Columns: origin, destination (NULL is outside), moves over all months, and
    latest, those of the last month.  There is at most one row per pair of wards.
    """
    ends = F.transform(
        F.sequence(F.lit(0), F.lit(OBSERVED)),
        lambda i: F.struct(i.alias("step"), F.last_day(F.add_months(last, i - OBSERVED)).alias("day")),
    )
    placed = (
        _ward_stays(src, s)
        .filter(F.col("__guest").isNotNull())
        .select("*", F.inline(ends))
        .filter(_holds("day"))
        .groupBy("__guest", "step")
        .agg(F.max(F.struct("__from", -F.col("__ward"), "__ward")).getField("__ward").alias("ward"))
    )
    nowhere = F.lit(None).cast("long")
    leaves = F.struct("step", F.col("ward").alias("origin"), nowhere.alias("destination"))
    enters = F.struct((F.col("step") - 1).alias("step"), nowhere.alias("origin"), F.col("ward").alias("destination"))
    return (
        placed.select("__guest", F.inline(F.array(leaves, enters)))
        .filter(F.col("step").between(0, OBSERVED - 1))
        .groupBy("__guest", "step")
        .agg(F.max("origin").alias("origin"), F.max("destination").alias("destination"))
        .groupBy("origin", "destination")
        .agg(F.count(F.lit(1)).alias("moves"), F.count_if(F.col("step") == OBSERVED - 1).alias("latest"))
    )


def _expected_clients(months: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from all ward flows to rows of month (from 1), locationObjectId and clients."""

    def forecast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flows = [row for batch in batches for row in batch.to_pylist()]
        wards = sorted({row[side] for row in flows for side in ("origin", "destination")} - {None})
        place = {ward: i for i, ward in enumerate([*wards, None])}
        moves, clients = np.zeros((len(place), len(place))), np.zeros(len(place))
        for row in flows:
            moves[place[row["origin"]], place[row["destination"]]] = row["moves"]
            clients[place[row["destination"]]] += row["latest"]
        newcomers, clients = moves[-1, :-1] / OBSERVED, clients[:-1]
        starts = moves[:-1].sum(axis=1, keepdims=True)
        shares = np.where(starts == 0, np.eye(len(wards)), moves[:-1, :-1] / np.maximum(starts, 1))
        for month in range(1, months + 1):
            clients = newcomers + clients @ shares
            yield pa.RecordBatch.from_pydict(
                {"month": pa.array([month] * len(wards), pa.int32()), "locationObjectId": pa.array(wards, pa.int64()), "clients": clients}
            )

    return forecast


def ward_demand_forecast(src: SourceTables, s: Settings = DEFAULT, months: int = 12) -> DataFrame:
    """Expected clients per ward at the coming month ends, if clients go on moving as in the past year.

    Each month a ward keeps, passes on or loses the shares of its clients that it
    did on average, and gets the average number of newcomers from outside.  A ward
    that held nobody at the start of any observed month keeps its clients.

    Spark counts the moves of all clients; only these counts, at most one per pair
    of wards however many clients there are, meet in one task.

    Columns: monthEnd, locationObjectId, clients.
    """
    as_of = s.as_of_col()
    last = F.when(as_of == F.last_day(as_of), as_of).otherwise(F.last_day(F.add_months(as_of, -1)))
    expected = _ward_flows(src, s, last).coalesce(1).mapInArrow(
        _expected_clients(months), "month int, locationObjectId long, clients double"
    )
    return expected.select(F.last_day(F.add_months(last, F.col("month"))).alias("monthEnd"), "locationObjectId", "clients")
