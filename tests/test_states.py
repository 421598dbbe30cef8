"""Day-by-day histories against a count of single days, on small made-up tables."""

import collections
import datetime as dt
import random

import pytest

from carelens import jobs, schemas
from carelens.sources.tables import SourceTables

START = dt.date(2024, 1, 20)
HORIZON = 90  # every bounded period ends well before this day


def day(n):
    return None if n is None else START + dt.timedelta(n)


@pytest.fixture(scope="module")
def records():
    r = random.Random(12)

    def period():
        begin = r.randint(0, 50)
        return begin, r.choice([None, begin + r.randint(-2, 25), begin + r.randint(0, 10)])

    clients = [*range(12), None]
    care = [(r.choice(clients), *period()) for _ in range(30)]
    stays = [(r.choice(clients), r.choice([5, 6, None]), r.choice(["MAIN", "main", "TEMP"]), *period()) for _ in range(40)]
    orders = [(r.choice(clients[:-1]), r.choice([1, 2, 3]), *period()) for _ in range(40)]
    return care + care[:5], stays + stays[:5], orders + orders[:5]


@pytest.fixture(scope="module")
def source(spark, records):
    care, stays, orders = records
    codes = [("finance_type", 1, "WLZ", None), ("finance_type", 2, "Zorgverzekeringswet", None), ("finance_type", 3, "Niet declarabel", None)]
    tables = {
        "care_allocations": [(c, dt.datetime(2024, 1, 1), day(b), day(e)) for c, b, e in care],
        "location_assignments": [(c, at, kind, day(b), day(e)) for c, at, kind, b, e in stays],
        "care_orders": [(c, kind, day(b), day(e)) for c, kind, b, e in orders],
        "code_lists": codes,
    }
    return SourceTables(
        spark, kind="custom", loaders={n: lambda n=n: spark.createDataFrame(tables[n], schemas.SCHEMAS[n]) for n in tables}
    )


@pytest.fixture(scope="module")
def days(records):
    """Locations and labels of every client and day in care up to the horizon."""
    care, stays, orders = records

    def on(n, begin, end):
        return begin <= n and (end is None or n <= end)

    labels = {1: "WLZ", 2: "ZVW"}
    return {
        (c, n): (
            sorted({at for who, at, kind, b, e in stays if who == c and at and kind.lower() == "main" and on(n, b, e)}),
            sorted({labels[k] for who, k, b, e in orders if who == c and k in labels and on(n, b, e)}),
        )
        for c in range(12)
        for n in range(HORIZON + 1)
        if any(who == c and on(n, b, e) for who, b, e in care)
    }


def test_runs_cover_each_day_in_care_with_its_state(spark, source, days):
    got, runs = {}, collections.defaultdict(list)
    for r in jobs.client_state_history(spark, source).collect():
        first = (r.fromDate - START).days
        last = HORIZON if r.toDate is None else (r.toDate - START).days
        runs[r.clientObjectId].append((first, last, r.locationObjectIds, r.indications))
        for n in range(first, last + 1):
            assert (r.clientObjectId, n) not in got
            got[r.clientObjectId, n] = (r.locationObjectIds, r.indications)
    assert got == days
    for own in runs.values():
        own.sort(key=lambda x: x[:2])
        assert all(a[1] + 1 < b[0] or a[2:] != b[2:] for a, b in zip(own, own[1:], strict=False))


def test_care_days_count_each_pair_of_location_and_label(spark, source, days):
    as_of = day(60)
    seen = collections.defaultdict(set)
    for (client, n), (places, labels) in days.items():
        if n <= 60:
            for place in places or [None]:
                for label in labels or [None]:
                    seen[day(n).replace(day=1), place, label].add((client, n))
    want = {k: (len(v), len({c for c, _ in v})) for k, v in seen.items()}
    got = jobs.care_days_per_month(spark, source, as_of=as_of).collect()
    assert {(r.month, r.locationObjectId, r.indication): (r.careDays, r.clients) for r in got} == want


def test_moves_are_changes_from_one_day_to_the_next(spark, source, days):
    seen = collections.defaultdict(list)
    for client in range(12):
        for n in range(61):
            before, after = (set(days.get((client, at), ([], []))[0]) for at in (n - 1, n))
            if before != after:
                for left in before - after or [None]:
                    for entered in after - before or [None]:
                        seen[day(n).replace(day=1), left, entered].append(client)
    want = {k: (len(v), len(set(v))) for k, v in seen.items()}
    got = jobs.location_moves_per_month(spark, source, as_of=day(60)).collect()
    assert {(r.month, r.fromLocationObjectId, r.toLocationObjectId): (r.moves, r.clients) for r in got} == want
