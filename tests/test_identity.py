"""People registered twice: similar names and pairs against plain comparison of all clients.

All clients here are made up for the tests.
"""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from carelens import jobs
from carelens.plans import identity
from carelens.sources.tables import SourceTables
from tests.compare import data_dir


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(r, name, edits):
    name = list(name)
    for _ in range(edits):
        at = r.randint(0, len(name))
        name[at : at + r.randint(0, 1)] = r.choice(["", "a", "é", " "])
    return "".join(name)


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_similar_names_equal_plain_comparison(spark, edits):
    r = random.Random(edits)
    base = ["jan vos", "li", "a", "anna van der berg", "zoë", "very long name " * 5, "x" * identity.REACH]
    names = sorted({edited(r, n, r.randint(0, 3)) for n in base for _ in range(12)} - {""})
    df = spark.createDataFrame([(n,) for n in names], "name string")
    found = {(p.name, p.other): p.distance for p in identity.similar_names(df, edits).collect()}
    want = {(a, b): distance(a, b) for a, b in itertools.product(names, names)}
    assert found == {pair: d for pair, d in want.items() if d <= edits}


def by_hand(clients, contacts, max_edits):
    held = {}
    for c in clients:
        bsn = (c.bsn or "").replace(" ", "")
        digits = re.sub("[^0-9]", "", c.mobilePhone or "")
        values = {
            ("bsn", bsn.zfill(9) if re.fullmatch("[0-9]+", bsn) else bsn),
            ("identificationNo", (c.identificationNo or "").strip(" ")),
            ("email", (c.emailAddress or "").strip(" ").lower()),
            ("mobile", digits[-8:] if len(digits) >= 8 else ""),
        }
        values |= {("address", a.objectId) for p in contacts if p.clientObjectId == c.objectId for a in p.addresses or []}
        name = re.sub(r"[ \t\n]+", " ", (c.name or "").lower()).strip(" ")
        held[c.objectId] = (name, {v for v in values if v[1] not in ("", None)})
    found = {}
    for a, b in itertools.combinations(sorted(held), 2):
        (one, mine), (other, theirs) = held[a], held[b]
        if one and other and mine & theirs and abs(len(one) - len(other)) <= max_edits and distance(one, other) <= max_edits:
            found[a, b] = (distance(one, other), sorted({kind for kind, _ in mine & theirs}))
    return found


@pytest.mark.parametrize("crowded", [False, True])
def test_pairs_equal_plain_comparison(spark, crowded, monkeypatch):
    monkeypatch.setattr(identity, "SMALL_GROUP", 3 if crowded else 32)
    r = random.Random(5)
    names = ["Jan Vos", " jan  vos", "Jans Vos", "Zoë Bakker", "Zoe Bakker", "ANNA", "Ana", "", None, "Piet de Groot"]
    clients = [
        (
            i,
            r.choice([None, "", "17", " 17", str(i)]),
            r.choice([None, " ", "12345678", "012345678", str(900_000_000 + i)]),
            r.choice(names),
            "V",
            r.choice([None, "reception@home.example", "RECEPTION@home.example ", f"c{i}@x.example"]),
            r.choice([None, "123", "06-12345678", "+31 6 12345678", f"06{10_000_000 + i}"]),
        )
        for i in range(150)
    ]
    tables = SourceTables(spark, data_dir("odd"))
    real = tables.table("contact_persons").filter("clientObjectId IS NOT NULL").limit(60)
    contacts = spark.createDataFrame(
        [p.asDict(recursive=True) | {"clientObjectId": i % 40} for i, p in enumerate(real.collect())], real.schema
    )
    loaders = {
        "care_recipients": lambda: spark.createDataFrame(clients, tables.table("care_recipients").schema),
        "contact_persons": lambda: contacts,
    }
    src = SourceTables(spark, kind="custom", loaders=loaders)
    found = jobs.probable_duplicate_clients(spark, src).collect()
    want = by_hand(src.table("care_recipients").collect(), contacts.collect(), 2)
    assert len(want) > 50
    assert {(f.clientObjectId, f.otherClientObjectId): (f.nameDistance, f.sharedOn) for f in found} == want


def test_extract_equals_plain_comparison(spark):
    folder = data_dir("odd")
    src = SourceTables(spark, folder)
    want = by_hand(src.table("care_recipients").collect(), src.table("contact_persons").collect(), 2)
    found = jobs.probable_duplicate_clients(spark, folder).collect()
    assert {(f.clientObjectId, f.otherClientObjectId): (f.nameDistance, f.sharedOn) for f in found} == want


def test_no_group_is_paired_with_itself(spark):
    """Five thousand clients with one telephone number and different names make few pairs of names to compare."""
    r = random.Random(1)
    names = spark.createDataFrame([("".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=14)),) for _ in range(5000)], "name string")
    parts = names.select(F.explode(identity.deletions(F.col("name"), 2)).alias("part")).groupBy("part").count()
    assert parts.agg(F.max("count")).first()[0] < 20
