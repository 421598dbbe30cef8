"""Saved datasets: one version per reference date, replaced by reruns."""

import datetime as dt
import os

from carelens import jobs, publish
from carelens.plans import cohorts
from carelens.settings import Settings
from carelens.sources.tables import parquet_sources
from tests import compare


def test_a_rerun_replaces_only_its_own_date(spark, tmp_path):
    folder = compare.data_dir("odd")
    early, late = dt.date(2021, 6, 1), dt.date(2024, 6, 1)
    wanted = {d: cohorts.clients_in_care(parquet_sources(spark, folder), Settings(as_of=d)).count() for d in (early, late)}
    assert wanted[early] != wanted[late]
    for d in (early, late, early):
        assert jobs.clients_in_care(spark, folder, as_of=d, target=str(tmp_path)).count() == wanted[d]
    saved = tmp_path / "clients_in_care"
    assert sorted(os.listdir(saved)) == [f"asOf={early}", f"asOf={late}"]
    assert spark.read.parquet(str(saved / f"asOf={late}")).count() == wanted[late]


def test_nightly_run_reports_every_dataset(spark, tmp_path):
    folder, day = compare.data_dir("sf0.001"), dt.date(2024, 6, 1)
    report = {r.dataset: r for r in jobs.publish_datasets(spark, folder, target=str(tmp_path), as_of=day).collect()}
    assert set(report) == {d.__name__ for d in publish.DATASETS} == set(os.listdir(tmp_path))
    assert {r.asOf for r in report.values()} == {day}
    saved = spark.read.parquet(str(tmp_path / "residential_clients" / f"asOf={day}"))
    row = report["residential_clients"]
    assert (row.rowsWritten, row.clients) == (saved.count(), saved.select("clientObjectId").dropna().distinct().count())
    assert report["residential_rooms"].clients is None
