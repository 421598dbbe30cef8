"""Cohort totals on small hand-built extracts: NULL clients, ended care and an
empty cohort."""

import datetime as dt

from carelens import schemas
from carelens.plans import cohorts
from carelens.settings import Settings
from carelens.sources.tables import SourceTables

AS_OF = dt.date(2025, 1, 1)
OPEN = None
T = dt.datetime(2020, 1, 1, 9, 0)


def _sources(spark, rows):
    loaders = {
        name: (lambda name=name, data=data: spark.createDataFrame(data, schemas.SCHEMAS[name]))
        for name, data in rows.items()
    }
    return SourceTables(spark, kind="custom", loaders=loaders)


def test_totals_count_null_once_and_keep_empty_cohorts(spark):
    src = _sources(
        spark,
        {
            "care_recipients": [(1, None, None, None, None, None, None), (2, None, None, None, None, None, None)],
            "care_locations": [
                (1, "Organisation", None, 4, False, None),
                (10, "Site", 1, 3, True, None),
                (48, "Ward", 10, 2, True, None),
                (100000, "Room", 48, 1, True, 5),
            ],
            "code_lists": [("room_type", 5, "Standard", None)],
            "care_allocations": [
                (1, T, dt.date(2019, 1, 1), OPEN),
                (2, T, dt.date(2019, 1, 1), dt.date(2020, 1, 1)),  # care has ended
                (None, T, dt.date(2019, 1, 1), OPEN),
            ],
            "location_assignments": [
                (1, 48, "MAIN", dt.date(2019, 1, 1), OPEN),
                (1, 48, "main", dt.date(2019, 1, 1), OPEN),
                (2, 48, "MAIN", dt.date(2019, 1, 1), OPEN),
                (None, 48, "Main", dt.date(2019, 1, 1), OPEN),
                (1, 100000, "TEMP", dt.date(2019, 1, 1), OPEN),
            ],
        },
    )
    out = {r.cohort: r.total_clients for r in cohorts.cohort_totals(src, Settings(as_of=AS_OF)).collect()}
    assert out == {
        "all_clients": 2,
        "clients_in_care": 2,
        "residential_clients": 2,
        "home_care_clients": 0,
        "psychogeriatric_clients": 2,
    }
