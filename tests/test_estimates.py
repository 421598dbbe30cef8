"""Approximate and learned outputs, checked against exact answers or held-out data."""

import math
import random

import pytest
from pyspark.sql import functions as F

from carelens import jobs
from carelens.plans.model import FEATURES, fit_unsigned_model, plan_features, score
from carelens.settings import Settings
from carelens.sources.tables import parquet_sources
from tests import compare

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def folder():
    return compare.data_dir(SCALE)


@pytest.fixture(scope="module")
def con(folder):
    return compare.duck(folder)


def test_approx_ward_census_within_five_percent(spark, folder):
    exact = {r.afdelingNaam: r.clients for r in jobs.clients_per_ward(spark, folder).collect()}
    approx = {r.afdelingNaam: r.clients for r in jobs.approx_clients_per_ward(spark, folder).collect()}
    assert set(exact) == set(approx)
    for name, n in exact.items():
        assert approx[name] == 0 if n == 0 else abs(approx[name] - n) <= 0.05 * n


def test_approx_clients_per_type_within_five_percent(spark, folder, con):
    exact = dict(
        con.execute(
            "SELECT notificationTypeObjectId, count(DISTINCT clientObjectId) FROM client_notifications GROUP BY 1"
        ).fetchall()
    )
    got = {r.notificationTypeObjectId: r.clients for r in jobs.approx_clients_per_notification_type(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_heavy_clients_are_the_ones_above_the_share(spark, folder, con):
    total = con.execute("SELECT count(*) FROM client_notifications").fetchone()[0]
    per = dict(con.execute("SELECT clientObjectId, count(*) FROM client_notifications GROUP BY 1").fetchall())
    got = {r.clientObjectId: r.rowsEstimate for r in jobs.heavy_notification_clients(spark, folder).collect()}
    for c, n in per.items():
        if n >= 0.01 * total:
            assert c in got and abs(got[c] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert c not in got


def test_duration_quantiles_rank_error(spark, folder, con):
    lengths = sorted(
        r[0]
        for r in con.execute(
            "SELECT datediff('day', dateBegin, dateEnd) FROM (SELECT DISTINCT * FROM care_allocations) "
            "WHERE dateBegin IS NOT NULL AND dateEnd IS NOT NULL AND dateEnd >= dateBegin"
        ).fetchall()
    )
    n = len(lengths)
    for r in jobs.allocation_duration_quantiles(spark, folder).collect():
        lo = sum(1 for x in lengths if x < r.days)
        hi = sum(1 for x in lengths if x <= r.days)
        target = r.percentile * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shared_contact_groups_match_union_find(spark, scale):
    folder = compare.data_dir(scale)
    links = compare.duck(folder).execute(
        "SELECT p.clientObjectId, u.a.objectId FROM contact_persons p, LATERAL (SELECT unnest(p.addresses) AS a) u "
        "WHERE p.clientObjectId IS NOT NULL AND u.a.objectId IS NOT NULL"
    ).fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent.setdefault(parent[x], parent[x])
            x = parent[x]
        return x

    first_at = {}
    for client, addr in links:
        find(client)
        if addr in first_at:
            a, b = find(first_at[addr]), find(client)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_at[addr] = client
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    expected = {(c, min(g), len(g)) for g in groups.values() for c in g}
    got = {(r.clientObjectId, r.groupId, r.groupSize) for r in jobs.shared_contact_groups(spark, folder).collect()}
    assert got == expected


def test_pseudonymised_extract_is_stable_and_identifier_free(spark, folder, con):
    small = {r.pseudoId for r in jobs.pseudonymised_extract(spark, folder, fraction=0.2, salt="k").collect()}
    large = jobs.pseudonymised_extract(spark, folder, fraction=0.5, salt="k")
    assert small and small <= {r.pseudoId for r in large.collect()}
    assert not {"name", "bsn", "clientObjectId", "emailAddress", "mobilePhone"} & set(large.columns)
    whole = jobs.pseudonymised_extract(spark, folder, fraction=1.0, salt="k")
    assert whole.count() == con.execute("SELECT count(*) FROM care_recipients").fetchone()[0]
    expected = sorted(
        r[0]
        for r in con.execute(
            "SELECT count(a.clientObjectId) FROM care_recipients c "
            "LEFT JOIN care_allocations a ON a.clientObjectId = c.objectId GROUP BY c.objectId"
        ).fetchall()
    )
    assert sorted(r.allocations for r in whole.collect()) == expected


def test_model_learns_a_planted_signal(spark):
    # made-up plans for the test: unsigned when no signature is required, with 10% noise
    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        req = rnd.random() < 0.5
        label = (not req) != (rnd.random() < 0.1)
        feats = [1.0 if req else 0.0] + [rnd.random() for _ in FEATURES[1:]]
        rows.append((i, i % 97, float(label), *feats))
    df = spark.createDataFrame(rows, ["careplanId", "clientObjectId", "unsigned", *FEATURES])
    train, test = df.filter(F.col("careplanId") % 5 != 0), df.filter(F.col("careplanId") % 5 == 0)
    scored = score(fit_unsigned_model(train), test).join(test.select("careplanId", "unsigned"), "careplanId")
    acc = scored.select(F.avg((F.col("predictedUnsigned").cast("double") == F.col("unsigned")).cast("double"))).first()[0]
    assert acc > 0.85


def test_model_is_no_worse_than_base_rate_on_held_out_plans(spark, folder):
    feats = plan_features(parquet_sources(spark, folder), Settings()).filter(F.col("status") == 2)
    train, test = feats.filter(F.col("careplanId") % 4 != 0), feats.filter(F.col("careplanId") % 4 == 0)
    base = train.select(F.avg("unsigned")).first()[0]
    scored = score(fit_unsigned_model(train), test).join(test.select("careplanId", "unsigned"), "careplanId")
    rows = scored.select("probabilityUnsigned", "unsigned").collect()

    def loss(p, y):
        p = min(max(p, 1e-9), 1 - 1e-9)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model_loss = sum(loss(r.probabilityUnsigned, r.unsigned) for r in rows) / len(rows)
    base_loss = sum(loss(base, r.unsigned) for r in rows) / len(rows)
    assert model_loss <= base_loss + 0.01
