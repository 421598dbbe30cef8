"""Merging the dossiers of people registered twice, checked row by row."""

import collections

import pytest
from pyspark.errors import AnalysisException

from carelens import jobs
from carelens.merging import surviving_numbers
from carelens.retention import CLIENT_TABLES
from tests import compare

PAIRS = "clientObjectId long, otherClientObjectId long"


def rows_of(spark, folder, table):
    return collections.Counter(map(repr, spark.read.parquet(f"{folder}/{table}.parquet").collect()))


def test_linked_pairs_share_the_lowest_registered_number(spark):
    clients = spark.createDataFrame([(i,) for i in range(1, 9)], "objectId long")
    pairs = [(5, 3), (3, 4), (4, 5), (5, 3), (7, 8), (8, 99), (99, 1), (None, 2), (2, None), (6, 6)]
    found = surviving_numbers(spark.createDataFrame(pairs, PAIRS), clients).collect()
    assert {tuple(r) for r in found} == {(4, 3), (5, 3), (8, 7)}
    assert surviving_numbers(spark.createDataFrame([], PAIRS), clients).count() == 0


def test_only_client_numbers_change_and_a_second_run_changes_nothing(spark, tmp_path):
    source, merged = compare.data_dir("odd"), str(tmp_path / "merged")
    # the busiest client of the feed is taken for the same person as three others
    ids = [r[0] for r in spark.read.parquet(f"{source}/care_recipients.parquet").select("objectId").orderBy("objectId").head(9)]
    assert 1000007 in ids
    pairs = spark.createDataFrame([(ids[8], 1000007), (1000007, ids[2]), (ids[2], ids[1]), (ids[0], -1)], PAIRS)
    survivor = dict.fromkeys((ids[8], 1000007, ids[2]), ids[1])
    report = {r.tableName: r for r in jobs.merge_duplicate_clients(spark, source, pairs, merged).collect()}
    assert list(report) == list(CLIENT_TABLES)

    for table, key in CLIENT_TABLES.items():
        before = spark.read.parquet(f"{source}/{table}.parquet").collect()
        touched = [r for r in before if r[key] in survivor]
        if table == "care_recipients":
            want = [r for r in before if r[key] not in survivor]
            assert tuple(report[table])[1:] == (len(before), 0, len(touched))
        else:
            at = before[0].__fields__.index(key)
            want = [tuple(r[:at]) + (survivor.get(r[key], r[key]),) + tuple(r[at + 1 :]) for r in before]
            assert tuple(report[table])[1:] == (len(before), len(touched), 0)
        got = spark.read.parquet(f"{merged}/{table}.parquet").collect()
        assert collections.Counter(repr(tuple(r)) for r in got) == collections.Counter(repr(tuple(r)) for r in want)
    removed = spark.read.parquet(f"{merged}/removed_clients.parquet").collect()
    assert {r.objectId: r.survivorObjectId for r in removed} == survivor

    again = jobs.merge_duplicate_clients(spark, merged, pairs, str(tmp_path / "again")).collect()
    assert [(r.rowsMoved, r.rowsRemoved) for r in again] == [(0, 0)] * len(CLIENT_TABLES)


def test_a_folder_that_holds_tables_is_refused(spark, tmp_path):
    source, merged = compare.data_dir("sf0.001"), str(tmp_path / "merged")
    none = spark.createDataFrame([], PAIRS)
    jobs.merge_duplicate_clients(spark, source, none, merged)
    before = {t: rows_of(spark, merged, t) for t in CLIENT_TABLES}
    with pytest.raises(AnalysisException):
        jobs.merge_duplicate_clients(spark, merged, none, merged)
    assert {t: rows_of(spark, merged, t) for t in CLIENT_TABLES} == before
