"""Changes between two versions of a table."""

import collections
import datetime as dt

from pyspark.sql import functions as F

from carelens import jobs
from carelens.plans import changes as C
from carelens.plans.changes import apply_changes, row_changes
from carelens.plans.cohorts import clients_at_locations, pair_up
from carelens.settings import DEFAULT
from carelens.sources.tables import SourceTables
from tests.compare import data_dir


def test_changes_turn_the_older_table_into_the_newer(spark):
    older = [(1, "a"), (1, "a"), (1, "a"), (2, None), (None, "n"), (3, "x")]
    newer = [(1, "a"), (2, None), (2, None), (None, "n"), (4, "y")]
    old, new = (spark.createDataFrame(rows, "clientObjectId long, v string") for rows in (older, newer))
    changes = row_changes(old, new)
    assert {tuple(r) for r in changes.collect()} == {(1, "a", -2), (2, None, 1), (3, "x", -1), (4, "y", 1)}
    assert collections.Counter(map(tuple, apply_changes(old, changes).collect())) == collections.Counter(newer)


def test_swapped_dates_swap_additions_and_removals(spark, tmp_path):
    folder, days = data_dir("odd"), (dt.date(2023, 5, 1), dt.date(2024, 2, 1))
    there = jobs.dataset_changes(spark, folder, *days, f"{tmp_path}/there").collect()
    back = jobs.dataset_changes(spark, folder, *days[::-1], f"{tmp_path}/back").collect()
    turned = {"new": "gone", "gone": "new", "changed": "changed"}
    assert there
    assert {(r[0], r[1], turned[r[2]], r[4], r[3]) for r in back} == {tuple(r) for r in there}
    name = there[0].dataset
    older, newer = (spark.read.parquet(f"{tmp_path}/there/{name}/asOf={day}") for day in days)
    changes = spark.read.parquet(f"{tmp_path}/there/{name}/changes")
    got = collections.Counter(map(repr, apply_changes(older, changes).collect()))
    assert got == collections.Counter(map(repr, newer.collect()))
    assert jobs.dataset_changes(spark, folder, days[0], days[0]).isEmpty()


ASSIGNED = "clientObjectId long, locationObjectId long"
CARE = "clientObjectId long, startCareDate int"


def test_changes_of_pairs_follow_from_changes_of_their_sides(spark):
    older = [(None, 1), (None, 2), (None, 3), (1, 1), (2, 1), (3, 1)], [(None, 7), (None, 8), (1, 7), (2, 7), (4, 7)]
    newer = [(None, 2), (None, 3), (None, 4), (1, 1), (2, 2), (4, 1)], [(None, 8), (None, 9), (1, 7), (1, 8), (2, 8), (4, 7)]
    old, new = ([spark.createDataFrame(rows, s) for rows, s in zip(sides, (ASSIGNED, CARE))] for sides in (older, newer))
    expected = row_changes(pair_up(*old), pair_up(*new))
    changes = C.pair_changes(old, new)
    rows = sorted(map(repr, changes.select(*expected.columns).collect()))
    assert rows and rows == sorted(map(repr, expected.collect()))
    plan = changes._jdf.queryExecution().executedPlan().toString()
    keys = [line.split("keys=[")[1].split("]")[0] for line in plan.splitlines() if "Aggregate(keys=[" in line]
    assert keys and not any("locationObjectId#" in k and "startCareDate#" in k for k in keys)


def _without_client(spark, n):
    """Sources in which n periods of care and n assignments have no client, and one client has one of each."""
    day, days = F.lit(dt.date(2020, 1, 1)), F.col("id").cast("int")
    client = F.when(F.col("id") == n, 5).cast("long").alias("clientObjectId")
    ends = F.when(F.col("id") % 4 == 0, F.lit(dt.date(2024, 1, 15))).when(F.col("id") % 4 == 1, F.lit(dt.date(2023, 1, 1)))
    ids = spark.range(n + 1)
    tables = {
        "care_allocations": ids.select(
            client, day.cast("timestamp_ntz").alias("createdAt"), F.date_add(day, days).alias("dateBegin"), ends.alias("dateEnd")
        ),
        "location_assignments": ids.select(
            client, F.lit(1).cast("long").alias("locationObjectId"), F.lit("MAIN").alias("locationType"),
            F.date_add(day, days).alias("beginDate"), ends.alias("endDate"),
        ),
        "care_locations": spark.sql(
            "SELECT 1L AS objectId, 'ward' AS name, NULL::long AS parentObjectId, 2 AS type, true AS intramuralLocation,"
            " NULL::long AS roomTypeObjectId"
        ),
    }
    return SourceTables(spark, kind="custom", loaders={name: lambda rows=rows: rows for name, rows in tables.items()})


def test_rows_without_client_are_paired_in_many_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        pairs = clients_at_locations(_without_client(spark, 200), DEFAULT.with_(as_of=dt.date(2024, 1, 1)))
        sizes = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 150 * 150 + 1
    assert max(sizes) < sum(sizes) / 2


def test_saved_changes_of_a_pair_listing_fit_its_saved_tables(spark, tmp_path):
    days = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    report = C.dataset_changes(
        _without_client(spark, 40), str(tmp_path), DEFAULT.with_(as_of=days[1]), days[0], [clients_at_locations]
    )
    assert {tuple(r) for r in report.collect()} == {
        ("clients_at_locations", None, "changed", 0, 30 * 30 - 20 * 20),
        ("clients_at_locations", 5, "gone", 0, 1),
    }
    older, newer, changes = (
        spark.read.parquet(f"{tmp_path}/clients_at_locations/{part}") for part in (*(f"asOf={d}" for d in days), "changes")
    )
    assert sorted(map(repr, apply_changes(older, changes).collect())) == sorted(map(repr, newer.collect()))
