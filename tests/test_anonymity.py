"""The extract in which nobody stands out: groups checked against the clients they describe."""

import collections
import datetime as dt
import random
from bisect import bisect_right

import pytest

from carelens import jobs
from carelens.plans.anonymity import describe_groups
from carelens.plans.reference_sql import CARE_EPISODES
from tests import compare

CELLS = "gender string, locationObjectId long, careSince date, clients long"
TRAITS = ("gender", "ward", "since")


def made_up_clients(seed, number):
    """Invented clients: one ward and one day hold a third of them, and genders and wards may be missing."""
    r = random.Random(seed)
    day = dt.date(2024, 1, 1)
    return [
        (
            r.choice([None, "", "F", "M", "M", "V"]),
            r.choice([None, 7, 7, 7, *range(20, 26)]),
            day if r.random() < 0.3 else day + dt.timedelta(days=int(r.expovariate(0.01))),
        )
        for _ in range(number)
    ]


def cells_of(spark, clients):
    counted = collections.Counter(clients)
    return spark.createDataFrame([(*client, number) for client, number in counted.items()], CELLS)


def fits(client, row):
    gender, ward, since = client
    return gender in row.genders and ward in row.locationObjectIds and row.careSinceFrom <= since <= row.careSinceTo


@pytest.mark.parametrize(("number", "k"), [(400, 10), (400, 1), (45, 20), (10, 10)])
def test_every_client_fits_one_group_that_cannot_be_divided(spark, number, k):
    clients = made_up_clients(number + k, number)
    rows = describe_groups(cells_of(spark, clients), k).collect()
    assert sum(r.clients for r in rows) == number
    groups = [[c for c in clients if fits(c, r)] for r in rows]
    assert [len(g) for g in groups] == [r.clients for r in rows]
    assert sum(map(len, groups)) == number
    for row, group in zip(rows, groups, strict=True):
        assert row.clients >= k
        for trait in range(3):
            values = sorted((c[trait] is not None, c[trait]) if c[trait] is not None else (False,) for c in group)
            below = {bisect_right(values, v) for v in values}
            assert not [n for n in below if n >= k and len(group) - n >= k], TRAITS[trait]
        for listed in (row.genders, row.locationObjectIds):
            assert listed == sorted(listed, key=lambda v: (v is not None, v if v is not None else 0))


def test_too_few_clients_give_no_rows(spark):
    assert describe_groups(cells_of(spark, made_up_clients(1, 9)), 10).count() == 0
    assert describe_groups(spark.createDataFrame([], CELLS), 10).count() == 0


def test_extract_counts_all_clients_in_care(spark):
    folder = compare.data_dir("odd")
    in_care = f"""SELECT count(*) FROM care_recipients JOIN ({CARE_EPISODES}) ON objectId = clientObjectId
                  WHERE episodeBegin <= DATE '2024-02-29' AND coalesce(episodeEnd, DATE '9999-12-31') >= DATE '2024-02-29'"""
    rows = jobs.k_anonymous_extract(spark, folder, k=25, as_of=dt.date(2024, 2, 29)).collect()
    assert sum(r.clients for r in rows) == compare.duck(folder).execute(in_care).fetchone()[0] > 0
    assert min(r.clients for r in rows) >= 25
