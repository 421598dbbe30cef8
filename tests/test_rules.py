"""Rules of single datasets on hand-built or changed extracts."""

import collections
import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from carelens import jobs, retention, schemas
from carelens.operators.hierarchy import ancestry
from carelens.operators.history import pick_one_per_key
from carelens.plans.model import plan_features
from carelens.settings import Settings
from carelens.sources import ingest
from carelens.sources.tables import SourceTables, parquet_sources
from tests import compare


def made(spark, **tables):
    """Sources holding the given rows, other tables empty."""
    def load(name):
        return spark.createDataFrame(tables.get(name, []), schemas.SCHEMAS[name])

    return SourceTables(spark, kind="custom", loaders={n: lambda n=n: load(n) for n in schemas.TABLES})


def test_a_location_is_never_its_own_ancestor(spark):
    rows = spark.createDataFrame([(1, None, 4), (2, 2, 3), (3, 2, 1), (4, 1, 3)], "objectId long, parentObjectId long, type int")
    got = sorted((r.locationId, r.ancestorId, r.depth, r.rootReached) for r in ancestry(rows).collect())
    assert got == [(3, 2, 1, False), (4, 1, 1, True)]


def test_oldest_row_needs_a_time(spark):
    rows = spark.createDataFrame([(1, None, 1), (1, 5, 2), (1, 7, 3), (2, None, 4)], "k long, t int, id long")
    assert [tuple(r) for r in pick_one_per_key(rows, "k", ["t", "id"], latest=False).collect()] == [(1, 5, 2)]


def test_census_range_may_give_one_end_only(spark):
    folder, as_of = compare.data_dir("sf0.001"), dt.date(2025, 3, 10)
    whole = jobs.monthly_ward_census(spark, folder, as_of=as_of).collect()
    assert {r.asOf for r in whole} <= {dt.date(y, m, d) for y, m, d in month_ends(2023, 4, 24)}
    since = jobs.monthly_ward_census(spark, folder, as_of=as_of, from_month=dt.date(2024, 12, 5)).collect()
    assert since == [r for r in whole if r.asOf >= dt.date(2024, 12, 31)] and since
    until = jobs.monthly_ward_census(spark, folder, to_month=dt.date(2025, 3, 1)).collect()
    assert until == whole
    assert jobs.monthly_ward_census(spark, folder, as_of=as_of, from_month=dt.date(2026, 1, 1)).count() == 0


def month_ends(year, month, n):
    for i in range(n):
        first = dt.date(year + (month + i) // 12, (month + i) % 12 + 1, 1)
        last = first - dt.timedelta(1)
        yield last.year, last.month, last.day


def test_profile_shows_fractions_of_a_second(spark):
    t = dt.datetime(2024, 5, 1, 10, 0, 0, 250000)
    src = made(spark, care_allocations=[(1, t, None, None), (1, dt.datetime(2024, 5, 1, 10), None, None)])
    row = next(r for r in jobs.column_profile(spark, src).collect() if r.tableName == "care_allocations" and r.columnName == "createdAt")
    assert (row.minValue, row.maxValue) == ("2024-05-01 10:00:00", "2024-05-01 10:00:00.25")


def test_ingest_counts_what_the_source_holds(spark, tmp_path):
    src = parquet_sources(spark, compare.data_dir("sf0.001"))
    ingest.ingest_table(src, "care_orders", str(tmp_path))
    clean = spark.read.parquet(f"{tmp_path}/clean/care_orders")
    clean.limit(clean.count() - 3).write.parquet(f"{tmp_path}/short/clean/care_orders")
    spark.read.parquet(f"{tmp_path}/quarantine/care_orders").write.parquet(f"{tmp_path}/short/quarantine/care_orders")
    row = ingest.ingest_counts(src, f"{tmp_path}/short", ["care_orders"]).first()
    assert row.rowsRead == row.rowsWritten + row.rowsQuarantined + 3 == src.table("care_orders").count()


def test_snapshot_is_read_in_ranges_without_losing_rows(spark, tmp_path):
    folder = compare.data_dir("odd")
    for column, parts in (("clientObjectId", 5), ("notificationTypeObjectId", 1)):
        got = jobs.snapshot_source_table(spark, folder, split_column=column, partitions=parts, target=str(tmp_path / column))
        want = spark.read.parquet(f"{folder}/client_notifications.parquet")
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_default_extracts_share_no_pseudonym(spark):
    one, two = ({r.pseudoId for r in jobs.pseudonymised_extract(spark, compare.data_dir("odd"), fraction=1.0).collect()} for _ in range(2))
    assert one and two and not one & two


def test_plan_features_ignore_what_came_later(spark):
    began = dt.date(2024, 3, 1)
    plan = (1, 10, 50, 2, began, None, dt.datetime(2024, 2, 1), None, None)
    early = (7, 10, 50, "getekend.pdf", None, 1, dt.datetime(2024, 2, 29), [14])
    late = [(8, 10, 50, "new.pdf", None, 1, dt.datetime(2024, 3, 2), [14]), (9, 10, 50, "x", None, 1, None, [14])]
    relation = (10, 50, "arts", began, None, dt.datetime(2024, 4, 1))
    before = plan_features(made(spark, careplans=[plan], client_files=[early]), Settings()).first()
    after = plan_features(made(spark, careplans=[plan], client_files=[early, *late], employee_relations=[relation]), Settings()).first()
    assert before == after and before.agreementSigned == 1.0


def test_client_expressions_are_null_without_a_client(spark):
    client = (1, "A1", None, "Jo", "X", "", None)
    notes = [(1, 5, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), "t", None), (2, 5, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), "t", None)]
    got = jobs.enrich_with_client_expressions(spark, made(spark, care_recipients=[client], client_notifications=notes))
    assert {r.clientObjectId: (r.identificationNo, r.clientLabel, r.lacksEmail) for r in got.collect()} == {
        1: ("A1", "Jo (X)", True), 2: (None, None, None)
    }


def test_purge_removes_whole_dossiers_once(spark, tmp_path):
    folder, as_of = compare.data_dir("odd"), dt.date(2026, 6, 1)
    report = {r.tableName: r for r in jobs.purge_expired_dossiers(spark, folder, 3, str(tmp_path), as_of=as_of).collect()}
    ends = collections.defaultdict(list)
    for r in spark.read.parquet(f"{folder}/care_allocations.parquet").collect():
        ends[r.clientObjectId].append(r.dateEnd)
    gone = {c for c, e in ends.items() if c is not None and all(x is not None and x < dt.date(2023, 6, 1) for x in e)}
    assert gone and len(report) == 10
    for table, row in report.items():
        rows = spark.read.parquet(f"{folder}/{table}.parquet")
        key = "objectId" if table == "care_recipients" else "clientObjectId"
        if key in rows.columns:
            removed = rows.filter(F.col(key).isin(list(gone))).count()
            assert (row.rowsKept, row.rowsRemoved) == (rows.count() - removed, removed)
    assert report["careplan_signature_requests"].rowsRemoved > 0
    again = jobs.purge_expired_dossiers(spark, str(tmp_path), 3, str(tmp_path) + "-again", as_of=as_of).collect()
    assert {r.rowsRemoved for r in again} == {0}


def test_purge_never_writes_over_tables(spark, tmp_path):
    """A source given as its own target is refused untouched, and so is the rest of a run that was stopped."""
    for table in (*retention.CLIENT_TABLES, retention.REQUESTS):
        spark.read.parquet(f"{compare.data_dir('odd')}/{table}.parquet").write.parquet(f"{tmp_path}/in/{table}.parquet")
    before = {t: spark.read.parquet(f"{tmp_path}/in/{t}.parquet").count() for t in retention.CLIENT_TABLES}
    for target in ("in", "stopped"):
        if target == "stopped":
            spark.range(1).write.parquet(f"{tmp_path}/stopped/care_recipients.parquet")
        with pytest.raises(AnalysisException, match="already exists"):
            jobs.purge_expired_dossiers(spark, f"{tmp_path}/in", 3, f"{tmp_path}/{target}", as_of=dt.date(2026, 6, 1))
    assert {t: spark.read.parquet(f"{tmp_path}/in/{t}.parquet").count() for t in before} == before
    report = jobs.purge_expired_dossiers(spark, f"{tmp_path}/in", 3, f"{tmp_path}/new", as_of=dt.date(2026, 6, 1)).collect()
    assert {r.tableName: r.rowsKept + r.rowsRemoved for r in report if r.tableName in before} == before
