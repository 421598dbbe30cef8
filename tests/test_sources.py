"""Source handling: split predicates, table checks, ingest with quarantine, SQL."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from carelens import jobs, schemas
from carelens.operators.clients import clients_per_location, lookup_id, total_clients
from carelens.sources.checks import source_table_check, table_exists
from carelens.sources.ingest import ingest_source_tables
from carelens.sources.snapshot import split_predicates
from carelens.sources.sql import sql_over_sources
from carelens.sources.tables import MissingColumnsError, SourceTables, parquet_sources
from tests import compare


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("parts", [1, 3, 8, 50])
def test_split_predicates_cover_every_row_once(spark, parts):
    df = parquet_sources(spark, compare.data_dir("odd")).table("care_allocations")
    lo, hi = df.agg(F.min("clientObjectId"), F.max("clientObjectId")).first()
    pieces = [df.filter(p) for p in split_predicates("clientObjectId", lo + 5, hi - 5, parts)]
    union = pieces[0]
    for p in pieces[1:]:
        union = union.unionByName(p)
    assert _rows(union) == _rows(df)
    assert df.filter(F.col("clientObjectId").isNull()).count() > 0


def _copy_without(spark, folder, out, table, drop):
    spark.read.parquet(f"{folder}/{table}.parquet").drop(*drop).write.mode("overwrite").parquet(f"{out}/{table}.parquet")


def test_table_check_reports_missing_tables_and_columns(spark, tmp_path):
    folder = compare.data_dir("sf0.001")
    out = str(tmp_path)
    _copy_without(spark, folder, out, "care_recipients", ["gender", "bsn"])
    _copy_without(spark, folder, out, "care_locations", [])
    src = parquet_sources(spark, out)
    rows = {r.tableName: (r.present, r.missingColumns) for r in source_table_check(src).collect()}
    assert rows["care_recipients"] == (True, ["bsn", "gender"])
    assert rows["care_locations"] == (True, [])
    assert rows["careplans"] == (False, None)
    assert table_exists(src, "care_locations") and not table_exists(src, "careplans")
    with pytest.raises(MissingColumnsError):
        src.table("care_recipients")


def test_ingest_quarantines_null_keys_and_repeated_ids_and_reruns_cleanly(spark, tmp_path):
    folder = str(tmp_path / "in")
    os.makedirs(folder)
    # made-up rows for the test: id 2 occurs twice, one id is NULL
    recips = spark.createDataFrame(
        [(1, "a"), (2, "b"), (2, "c"), (None, "d")], "objectId bigint, name string"
    ).select(*[F.col(c) if c in ("objectId", "name") else F.lit(None).cast(t).alias(c)
               for c, t in [(f.name, f.dataType) for f in schemas.SCHEMAS["care_recipients"].fields]])
    recips.write.parquet(f"{folder}/care_recipients.parquet")
    alloc = spark.createDataFrame(
        [(1, None, None, None), (1, None, None, None), (None, None, None, None)],
        schemas.SCHEMAS["care_allocations"],
    )
    alloc.write.parquet(f"{folder}/care_allocations.parquet")
    src = parquet_sources(spark, folder)
    out = str(tmp_path / "out")
    for _ in range(2):  # a rerun replaces the earlier output
        counts = {r.tableName: tuple(r)[1:] for r in ingest_source_tables(src, out, ["care_recipients", "care_allocations"]).collect()}
        assert counts == {"care_recipients": (4, 1, 3), "care_allocations": (3, 2, 1)}
    reasons = sorted(r.quarantineReason for r in spark.read.parquet(f"{out}/quarantine/care_recipients").collect())
    assert reasons == ["null objectId", "repeated objectId", "repeated objectId"]


def test_sql_over_sources_with_client_operators(spark):
    src = parquet_sources(spark, compare.data_dir("sf0.001"))
    df = sql_over_sources(src, "SELECT clientObjectId, locationObjectId FROM location_assignments WHERE beginDate >= :d",
                          {"d": "2016-01-01"})
    n = df.count()
    assert n > 0
    some = df.filter(F.col("clientObjectId").isNotNull()).first().clientObjectId
    assert lookup_id(df, some).count() == df.filter(F.col("clientObjectId") == some).count()
    assert total_clients(df).first()[0] == df.select("clientObjectId").distinct().count()
    per = clients_per_location(df.withColumn("name", F.col("locationObjectId").cast("string")), "name").collect()
    assert [r.name for r in per] == sorted(r.name for r in per)


def test_custom_loaders(spark):
    folder = compare.data_dir("sf0.001")
    src = SourceTables(spark, kind="custom", loaders={"care_recipients": lambda: spark.read.parquet(f"{folder}/care_recipients.parquet")})
    assert src.table("care_recipients").columns == schemas.SCHEMAS["care_recipients"].fieldNames()
    assert jobs.all_clients(spark, folder).count() == src.table("care_recipients").count()
