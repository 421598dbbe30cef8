"""Monthly features against a count at each single month end, on small made-up tables."""

import datetime as dt
import random

from carelens import jobs, schemas
from carelens.sources.tables import SourceTables
from tests import compare
from tests.test_plan_shape import plan_text

START = dt.date(2023, 1, 10)
AS_OF = dt.date(2024, 12, 20)
MONTH_ENDS = [dt.date(y, m, 1) - dt.timedelta(1) for y in (2023, 2024) for m in range(2, 13)] + [dt.date(2023, 12, 31)]


def day(n):
    return None if n is None else START + dt.timedelta(n)


def at(n):
    return None if n is None else dt.datetime(2023, 1, 10, 9) + dt.timedelta(n)


def test_features_equal_a_count_at_each_month_end(spark):
    r = random.Random(5)
    clients = [*range(8), None]

    def periods(n, *values):
        rows = []
        for _ in range(n):
            begin = r.randint(0, 500)
            end = r.choice([None, begin + r.randint(-3, 40), begin + r.randint(0, 300)])
            rows.append((r.choice(clients), *[r.choice(v) for v in values], begin, end))
        return rows + rows[:6]

    care = periods(25)
    stays = periods(50, [5, 6, None], ["MAIN", "main", "TEMP"])
    orders = periods(50, [1, 2, 3, None])
    staff = periods(60, [20, 21, None])
    plans = [(i, *p) for i, p in enumerate(periods(40))] * 2
    notes = [(r.choice(clients), n := r.randint(0, 600), n + r.choice([0, 3, 100]), r.randint(1, 2)) for _ in range(150)] * 2

    tables = {
        "care_allocations": [(c, at(0), day(b), day(e)) for c, b, e in care],
        "location_assignments": [(c, where, kind, day(b), day(e)) for c, where, kind, b, e in stays],
        "care_orders": [(c, kind, day(b), day(e)) for c, kind, b, e in orders],
        "code_lists": [("finance_type", 1, "WLZ", None), ("finance_type", 2, "WMO", None)],
        "employee_relations": [dict(clientObjectId=c, employeeObjectId=who, validFrom=day(b), validTo=day(e)) for c, who, b, e in staff],
        "careplans": [dict(objectId=i, clientObjectId=c, createdAt=at(b + 5), beginDate=day(b), endDate=day(e)) for i, c, b, e in plans],
        "client_notifications": [
            dict(clientObjectId=c, createdAt=at(b), receivedAt=at(e), notificationTypeObjectId=kind) for c, b, e, kind in notes
        ],
    }

    def load(name):
        schema = schemas.SCHEMAS[name]
        rows = [tuple(x.get(f) for f in schema.names) if isinstance(x, dict) else x for x in tables[name]]
        return spark.createDataFrame(rows, schema)

    src = SourceTables(spark, kind="custom", loaders={n: lambda n=n: load(n) for n in tables})
    got = {(x.clientObjectId, x.monthEnd): tuple(x)[2:] for x in jobs.client_month_features(spark, src, as_of=AS_OF).collect()}

    def on(n, begin, end):
        return begin <= n and (end is None or n <= end)

    want = {}
    for client in clients[:-1]:
        for month_end in MONTH_ENDS:
            n = first = (month_end - START).days
            if month_end > AS_OF or not any(c == client and on(n, b, e) for c, b, e in care):
                continue
            while any(c == client and on(first - 1, b, e) for c, b, e in care):
                first -= 1
            want[client, month_end] = (
                n - first + 1,
                sorted({w for c, w, kind, b, e in stays if c == client and w and kind.lower() == "main" and on(n, b, e)}),
                sorted({{1: "WLZ", 2: "WMO"}[k] for c, k, b, e in orders if c == client and k in (1, 2) and on(n, b, e)}),
                len({w for c, w, b, e in staff if c == client and w and on(n, b, e)}),
                len({i for i, c, b, e in plans if c == client and on(n, b, e) and b + 5 <= n}),
                len({x for x in notes if x[0] == client and n - 89 <= x[1] <= n and x[2] <= n}),
            )
    assert got == want and len(want) > 40


def test_periods_are_not_put_together_at_every_month_end(spark):
    text = plan_text(jobs.client_month_features(spark, compare.data_dir("sf0.001")))
    keys = [line.split("keys=[")[1].split("]")[0] for line in text.splitlines() if "Aggregate(keys=[" in line]
    assert keys and not any("monthEnd#" in k for k in keys)
