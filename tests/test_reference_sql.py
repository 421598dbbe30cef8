"""Every dataset equals its reference SQL statement run by DuckDB on the same extracts."""

import datetime as dt

import pytest

from carelens import jobs
from carelens.plans.reference_sql import BY_QUERY, at_date
from tests import compare

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections():
    return {s: compare.duck(compare.data_dir(s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, connections, name, scale):
    folder = compare.data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    con = connections[scale]
    expected = con.execute(BY_QUERY[name]).fetchall()
    columns = [c[0] for c in con.description]
    assert df.columns == columns
    problem = compare.diff(df.collect(), expected)
    assert not problem, problem


# days inside the records' span on which some care and location periods end
DATES = ["2020-12-31", "2024-02-29"]
DATED = sorted(name for name, statement in BY_QUERY.items() if "CURRENT_DATE" in statement)


@pytest.mark.parametrize("day", DATES)
@pytest.mark.parametrize("name", DATED)
def test_matches_reference_sql_at_a_past_date(spark, connections, name, day):
    date = "to_date" if name == "dataset_changes" else "as_of"
    df = getattr(jobs, name)(spark, compare.data_dir("odd"), **{date: dt.date.fromisoformat(day)})
    problem = compare.diff(df.collect(), connections["odd"].execute(at_date(BY_QUERY[name], day)).fetchall())
    assert not problem, problem


@pytest.mark.parametrize("name", ["clients_per_ward", "residential_clients", "care_episodes", "shared_contact_groups"])
def test_runs_at_sf001(spark, name):
    assert getattr(jobs, name)(spark, compare.data_dir("sf0.01")).count() > 0
