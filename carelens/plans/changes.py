"""What changed in the published datasets between two dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.plans.cohorts import PAIR_LISTINGS, cohort_sides, pair_up
from carelens.publish import DATASETS, Dataset, reference_date, save_dataset
from carelens.settings import DEFAULT, Settings
from carelens.sources.tables import SourceTables

KEY = "clientObjectId"
#: Days between the two dates where only the later one is given.
USUAL_DAYS = 30
#: Datasets compared at once.
SIDE_BY_SIDE = 8
REPORT = "clientObjectId long, change string, rowsAdded long, rowsRemoved long, dataset string"


def row_changes(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Rows that one table has more often than the other, with ``copies``: how many were added, or removed (negative).

    Rows are equal if all columns are, NULL equalling NULL.  Copies are counted
    map-side, so a row repeated very often costs no more than any other.
    """
    both = older.withColumn("__copies", F.lit(-1)).unionByName(newer.withColumn("__copies", F.lit(1)))
    return both.groupBy(*older.columns).agg(F.sum("__copies").alias("copies")).filter("copies <> 0")


def _seen(older: DataFrame, newer: DataFrame, before: str, after: str) -> DataFrame:
    """The distinct rows of two tables, with 1 or 0 for whether the older and the newer one have each."""
    yes, no = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = older.withColumns({before: yes, after: no}).unionByName(newer.withColumns({before: no, after: yes}))
    return both.groupBy(*older.columns).agg(F.max(before).alias(before), F.max(after).alias(after))


def pair_changes(older: tuple[DataFrame, DataFrame], newer: tuple[DataFrame, DataFrame]) -> DataFrame:
    """``row_changes`` between what ``pair_up`` makes of the distinct rows of two older and of two newer tables.

    Each side is compared first, so every pair tells by itself whether it was
    added or removed: the pairs, which may be many more than the rows of both
    sides, are never grouped.
    """
    pairs = pair_up(
        _seen(older[0], newer[0], "__before", "__after"), _seen(older[1], newer[1], "__care_before", "__care_after")
    )
    copies = F.expr("__after * __care_after - __before * __care_before")
    counts = ("__before", "__after", "__care_before", "__care_after")
    return pairs.withColumn("copies", copies).drop(*counts).filter("copies <> 0")


def apply_changes(older: DataFrame, changes: DataFrame) -> DataFrame:
    """The newer table, from the older one and the ``row_changes`` between them."""
    counted = older.withColumn("copies", F.lit(1).cast("long")).unionByName(changes)
    left = counted.groupBy(*older.columns).agg(F.sum("copies").alias("copies")).filter("copies > 0")
    return left.withColumn("copies", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copies")


def dataset_changes(
    src: SourceTables,
    folder: str,
    s: Settings = DEFAULT,
    from_date: dt.date | None = None,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Clients who entered, left or changed in each dataset between ``from_date`` and the reference date.

    Each dataset that has clients is saved for both dates, and so are the rows
    added and removed, with their number, as ``<dataset>/changes`` (see
    ``apply_changes``).  Datasets are worked on side by side.  Give a new folder
    for each run.
    """
    to_date = reference_date(src, s)
    from_date = from_date or to_date - dt.timedelta(days=USUAL_DAYS)
    with_clients = [d for d in datasets if KEY in d(src, s).columns]

    def compare(dataset: Dataset) -> None:
        saved_at = {day: save_dataset(src, s.with_(as_of=day), dataset, folder) for day in {from_date, to_date}}
        older = saved_at[from_date]
        if dataset in PAIR_LISTINGS:
            sides = (cohort_sides(src, s.with_(as_of=day), PAIR_LISTINGS[dataset]) for day in (from_date, to_date))
            changes = pair_changes(*sides).select(*older.columns, "copies")
        else:
            changes = row_changes(older, saved_at[to_date])
        path = f"{folder}/{dataset.__name__}/changes"
        changes.write.parquet(path)
        counts = (
            src.spark.read.schema(changes.schema)
            .parquet(path)
            .groupBy(KEY)
            .agg(
                F.sum(F.greatest("copies", F.lit(0))).alias("rowsAdded"),
                F.sum(F.greatest(-F.col("copies"), F.lit(0))).alias("rowsRemoved"),
            )
        )
        had = older.groupBy(F.col(KEY).alias("__client")).agg(F.count(F.lit(1)).alias("before"))
        before = F.coalesce("before", F.lit(0))
        gone = before + F.col("rowsAdded") == F.col("rowsRemoved")
        change = F.when(before == 0, "new").when(gone, "gone").otherwise("changed")
        clients = counts.join(had, F.col(KEY).eqNullSafe(F.col("__client")), "left").withColumn("change", change)
        clients.select(KEY, "change", "rowsAdded", "rowsRemoved").write.parquet(
            f"{folder}/changedClients/dataset={dataset.__name__}"
        )

    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        list(pool.map(compare, with_clients))
    report = src.spark.read.schema(REPORT).parquet(f"{folder}/changedClients")
    return report.select("dataset", KEY, "change", "rowsAdded", "rowsRemoved")
